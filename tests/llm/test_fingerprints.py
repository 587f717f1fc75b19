"""Test additive paragraph fingerprints: order independence, incremental updates and similarity."""

import hashlib
import struct

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns
from tests.support.frames import assert_rows_equal, create_df, listed
from tillbook.llm.fingerprints import (
    LANES,
    deleted,
    fingerprint,
    fingerprint_documents,
    inserted,
    estimate_similarity,
    to_hex,
)

PAIRS_SCHEMA = "one string, other string"


def compute_reference_fingerprint(text: str | None) -> str:
    paragraphs = filter(None, (text or "").split("\n"))
    digests = [
        hashlib.shake_128(paragraph.encode()).digest(2 * LANES)
        for paragraph in paragraphs
    ]
    vectors = [struct.unpack(f"<{LANES}h", digest) for digest in digests]
    return "".join(
        f"{sum(vector[lane] for vector in vectors) % 2**32:08x}"
        for lane in range(LANES)
    )


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_case_rows_match_reference(spark):
    texts = [
        "a\nb",
        "é 漢\r\n \n\n\x00",
        "",
        None,
        "\n\n",
        make_paragraphs(range(10_000)),
        "x" * 10**6,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows)).withColumn(
        "fingerprint", lit(1)
    )
    result = fingerprint_documents(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", to_hex(col("fingerprint"))),
        [(doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows],
    )
    assert fingerprint_documents(docs.limit(0)).isEmpty()


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equal = [("a\nb\nb", "b\n\na\nb\n"), (None, "")]
    different = [("a\nb\nb", "a\nb"), ("a b", "b a"), ("a", "A"), ("a\n" * 2**16, "")]
    pairs = create_df(spark, PAIRS_SCHEMA, equal + different)
    matches = pairs.select(fingerprint(pairs.one) == fingerprint(pairs.other))
    assert listed(matches) == [(True,)] * 2 + [(False,)] * 4


def test_incremental_insert_and_delete_match_full_recompute(spark):
    # The repeat count is high enough to make most lanes wrap around the modulus.
    pairs = create_df(
        spark,
        PAIRS_SCHEMA,
        [("a\nb", "b\nc"), ("x\n" * 150_000, "x\n" * 150_000), ("", None)],
    )
    left = fingerprint(pairs.one)
    right = fingerprint(pairs.other)
    combined = fingerprint(concat_ws("\n", pairs.one, pairs.other))
    checks = pairs.select(
        inserted(left, right) == combined, deleted(combined, right) == left
    )
    assert listed(checks) == [(True, True)] * 3


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    shifts = [0, 10, 25, 50, 75, 100]
    rows = [
        (make_paragraphs(range(100)), make_paragraphs(range(shift, shift + 100)))
        for shift in shifts
    ]
    pairs = create_df(spark, PAIRS_SCHEMA, [*rows, (None, ""), ("", "a")])
    similarities = pairs.select(
        estimate_similarity(fingerprint(pairs.one), fingerprint(pairs.other))
    )
    *estimates, both_empty, one_empty = (row[0] for row in similarities.collect())
    assert estimates == pytest.approx([1 - shift / 100 for shift in shifts], abs=0.2)
    assert (estimates[0], both_empty, one_empty) == (1, 1, 0)
    assert min(estimates) >= 0
