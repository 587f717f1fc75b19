"""Order-independent paragraph multiset fingerprints that can be updated without the full text.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo
2**32 in every lane (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997).
Inserting paragraphs adds their fingerprint, and deleting them subtracts it. Vector entries are
small relative to the modulus, so the sum is also a random projection of the multiset and can be
used to estimate the overlap of two texts. It resists accidental collisions, not adversarial ones.

A paragraph is a non-empty run of characters between line breaks ("\\n"), compared exactly. Null and
empty texts have no paragraphs, so their fingerprint is all zeros. Texts may have any length.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    greatest,
    lit,
    lower,
    pmod,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillbook.llm.arrays import pack_lists

LANES = 128

_MODULUS = 2**32
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`. Other columns pass through.

    All rows are preserved, including duplicates and null IDs. Empty input returns an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text's paragraphs as an array of LANES signed integers."""
    return arrow_udf(_sum_paragraph_hashes, "array<int>")(text)


def inserted(base: Column, delta: Column) -> Column:
    """Return fingerprint `base` after inserting the paragraphs whose fingerprint is `delta`."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def deleted(base: Column, delta: Column) -> Column:
    """Return fingerprint `base` after deleting the paragraphs whose fingerprint is `delta`."""
    return zip_with(base, delta, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two fingerprints as a Dice coefficient from 0 to 1.

    Equal fingerprints return 1. The standard error is at most about 1 / sqrt(LANES).
    """

    def sum_lanes(term_fn) -> Column:
        terms = zip_with(
            left.cast("array<double>"), right.cast("array<double>"), term_fn
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    dice = try_divide(
        sum_lanes(lambda a, b: 2 * a * b), sum_lanes(lambda a, b: a * a + b * b)
    )
    return when(left == right, 1.0).when(left != right, greatest(dice, lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as lowercase hexadecimal, with eight digits per lane."""
    hex_lanes = transform(
        lanes, lambda lane: F.right(F.hex(lane + 2 * _MODULUS), lit(8))
    )
    return lower(array_join(hex_lanes, ""))


def _wrap_to_int32(lane: Column) -> Column:
    return (pmod(lane + _MODULUS // 2, lit(_MODULUS)) - _MODULUS // 2).cast("int")


def _sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
    totals = np.zeros((len(texts), LANES), np.int32)
    for total, text in zip(totals, texts.cast(pa.large_binary())):
        paragraphs = list(filter(None, (text.as_py() or b"").split(b"\n")))
        for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
            batch = paragraphs[start : start + _PARAGRAPHS_PER_BATCH]
            digests = b"".join(
                [hashlib.shake_128(para).digest(2 * LANES) for para in batch]
            )
            total += (
                np.frombuffer(digests, "<i2")
                .reshape(-1, LANES)
                .sum(axis=0, dtype=np.int32)
            )
    return pack_lists(totals.ravel(), LANES * np.arange(len(texts) + 1))
