"""Encode texts as their N-best SentencePiece segmentations, and decode token ids to text."""

import heapq
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillbook.llm.arrays import (
    counts_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    sum_segments,
    split_text_batches,
    unpack_bytes,
)
from tillbook.llm.piece_lattice import SCORE_UNIT, Lattice, PieceIndex

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_REPLACEMENT_BYTES = "�".encode()
_ENCODED_SCHEMA = (
    "ids array<int>, n_tokens long, score double, alternatives array<struct<score: double,"
    " edits: array<struct<start: int, length: int, ids: array<int>>>>>, round_trip boolean"
)


@dataclass(frozen=True)
class Vocabulary:
    """A model's piece index and its id-to-bytes lookup table, which ends with a U+FFFD entry."""

    index: PieceIndex
    spellings: pa.Array

    @classmethod
    def load(cls, model_file: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback, defaulting to DEFAULT_MODEL in $TOKENIZER_DIR.

        Unigram scores are log-probabilities and are used unchanged. BPE models have only integer
        merge ranks, which are converted to log-probabilities using Zipf's law. The resulting best
        path is a valid encoding, but may differ from the output of greedy merging.
        """
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        ids = list(range(len(model)))
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
            for piece_id in ids
            if not any(check(piece_id) for check in special_token_checks)
        }
        scores = {piece_id: model.get_score(piece_id) for piece_id in pieces}
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
            scores = {
                piece_id: -math.log(rank * harmonic_sum)
                for rank, piece_id in enumerate(pieces, start=1)
            }

        bytes_by_id = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        bytes_by_id |= pieces | {model.unk_id(): _REPLACEMENT_BYTES}
        piece_bytes = pa.array(
            [*(bytes_by_id.get(piece_id, b"") for piece_id in ids), _REPLACEMENT_BYTES]
        )
        return cls(PieceIndex.of(pieces, scores, byte_ids), piece_bytes)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = 4,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the `n_best` highest-scoring segmentations of each full `text`, without a shuffle.

    Returns the `carry` columns, the best path's `ids`, `n_tokens` and `score`, the `alternatives`,
    and `round_trip` (whether the ids decode to the original text). Alternatives are ordered best
    first. They differ from the best path in only a few positions, so each is stored as `edits` to
    that path, which `explode_segmentations` applies. Ties are broken deterministically.

    Texts are prefixed with a space and are not normalized. Out-of-vocabulary characters, including
    the space marker U+2581, use byte fallback, so encoding is lossless. Empty text yields empty ids
    and null text yields null ids; both have 0 tokens, score 0 and no alternatives. Text and word
    lengths are unlimited. Each input row produces one output row, including duplicates and rows
    with a null id. Columns not in `carry` are dropped, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    # Broadcast plain arrays so executors can unpickle them without importing this package.
    sc = docs.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast((vars(vocabulary.index), vocabulary.spellings))
    encoded_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    alternatives_type = to_arrow_type(encoded_schema["alternatives"].dataType)
    carry = list(carry)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_fields, piece_bytes = broadcast_vocab.value
        for batch in split_text_batches(batches, 2**21):
            texts = batch["text"].cast(pa.string())
            segmentation = _Segmentation(PieceIndex(**index_fields), texts)
            ids = pack_lists(segmentation.ids, segmentation.id_offsets, texts.is_null())
            columns = [
                ids,
                pa.array(np.diff(segmentation.id_offsets)),
                pa.array(segmentation.scores / SCORE_UNIT),
                pa.array(
                    list(segmentation.alternatives(n_best - 1)), alternatives_type
                ),
                pc.equal(_decode_ids(ids, piece_bytes), texts).fill_null(True),
            ]
            yield pa.record_batch(
                batch.select(carry).columns + columns, carry + encoded_schema.names
            )

    schema = StructType(docs.select(carry).schema.fields + encoded_schema.fields)
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(
        encode_batches, schema
    )


def explode_segmentations(
    encoded: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return one row per segmentation from `encode`: `carry`, rank (1-based), score and ids."""

    def apply_edit(ids, edit):
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    best_path = struct(col("score"), array().alias("edits"))
    exploded_paths = posexplode(concat(array(best_path), "alternatives")).alias(
        "place", "path"
    )
    return encoded.select(*carry, "ids", exploded_paths).select(
        *carry,
        (col("place") + 1).alias("rank"),
        "path.score",
        aggregate(reverse("path.edits"), col("ids"), apply_edit).alias("ids"),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into `text`, removing the leading space. Other columns pass through.

    A null array decodes to null, and control ids produce no output. Null or unknown ids within the
    array, and invalid UTF-8 bytes, decode to U+FFFD.
    """
    broadcast_piece_bytes = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.spellings
    )

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, broadcast_piece_bytes.value)

    return encoded.withColumn("text", decode_udf("ids"))


def _decode_ids(ids: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    unknown_id = len(piece_bytes) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = unpack_bytes(
        piece_bytes.take(
            np.where(flat_ids < 0, unknown_id, flat_ids.clip(max=unknown_id))
        )
    )
    texts = pack_bytes(
        data, offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    decoded = [
        text.decode(errors="replace").removeprefix(" ") for text in texts.to_pylist()
    ]
    return pa.array(
        decoded, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


class _Segmentation:
    """The best paths for a batch of texts. Each distinct chunk is searched only once."""

    def __init__(self, index: PieceIndex, texts: pa.Array):
        texts = texts.fill_null("")
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = unpack_bytes(prefixed_texts)
        chunk_offsets = index.cuts(data, offsets)
        chunks = pack_bytes(data, chunk_offsets).dictionary_encode()
        self._chunks = chunks.indices.to_numpy().astype(np.int64)
        self._text_offsets = np.searchsorted(chunk_offsets, offsets)
        self._lattice = Lattice(index, *unpack_bytes(chunks.dictionary))

        self._paths, self._path_offsets = self._lattice.best_paths()
        token_counts = np.diff(self._path_offsets)[self._chunks]
        self._firsts = counts_to_offsets(token_counts)
        self.ids = self._paths[
            concat_ranges(self._path_offsets[self._chunks], token_counts)
        ]
        self.id_offsets = self._firsts[self._text_offsets]
        self.scores = sum_segments(
            self._lattice.scores[self._chunks], self._text_offsets
        )

    def alternatives(self, k: int) -> Iterator[list[tuple[float, tuple]]]:
        """Yield the scores and edits of the `k` next-best paths for each text.

        A path's score is a sum over chunks, so these paths can differ from the best path only in
        the `k` chunks with the smallest margins. Only those chunks are searched.
        """

        @cache
        def get_chunk_alternatives(chunk: int) -> list[tuple[int, int, list[int]]]:
            best_ids = self._paths[
                slice(*self._path_offsets[chunk : chunk + 2])
            ].tolist()
            best_score = int(self._lattice.scores[chunk])
            other_paths = (
                path for path in self._lattice.paths(chunk) if path[1] != best_ids
            )
            return [
                (best_score - score, len(best_ids), ids)
                for score, ids in islice(other_paths, k)
            ]

        margins = self._lattice.margins[self._chunks]
        for score, (chunk_start, chunk_stop) in zip(
            self.scores.tolist(), pairwise(self._text_offsets)
        ):
            beam = [(0, ())]
            for pos in chunk_start + _smallest_k_indices(
                margins[chunk_start:chunk_stop], k
            ):
                edit_start = int(self._firsts[pos] - self._firsts[chunk_start])
                extended_paths = [
                    (path_cost + edit_cost, (*edits, (edit_start, length, ids)))
                    for edit_cost, length, ids in get_chunk_alternatives(
                        int(self._chunks[pos])
                    )
                    for path_cost, edits in beam
                ]
                beam = heapq.nsmallest(k + 1, beam + extended_paths)
            yield [
                ((score - path_cost) / SCORE_UNIT, edits)
                for path_cost, edits in beam[1:]
            ]


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values in index order. Ties go to the lower index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
