"""Corpus-wide span deduplication by hashing sliding windows of sentences and words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    NEWLINE_BYTE,
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    split_words,
    sum_segments,
    split_text_batches,
)
from tillbook.llm.frames import (
    bind_once,
    deduplicate_by_id,
    with_document_results,
    workspace,
)
from tillbook.sources.scratch import materialize

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_HASH_COLUMNS = ["high", "low"]
_RUNS_SCHEMA = "doc_id long, start int, stop int, high long, low long"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a run of sentences or words is unlikely to repeat by chance.

    A span has `sentences` sentences and at least `min_words` words, which excludes "Yes. No. Why?".
    Fewer sentences qualify once they reach `long_words` words, so long sentences are not missed.
    A passage is any `passage_words` consecutive words, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 25
    passage_words: int = 51

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words, self.passage_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def deduplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every word in a sentence span or passage that duplicates an earlier one.

    A sentence ends at a line break, or with a word that ends in . ! or ? and at most one closing
    quote or bracket. Spans match if their sentences have the same words, and passages if they have
    the same words; both are compared by 128-bit hash. The first occurrence by doc_id and offset is
    kept, including for duplicates within a document. Words are removed with their trailing
    whitespace, except that a removed range starting mid-line preserves its final line break.

    Returns `docs` with the remaining `text`, `removed` (the start and stop of each removed range,
    as UTF-8 byte offsets in the original) and `n_removed_chars`. Input columns with these names are
    replaced, and all others pass through. Null and empty texts are unchanged, and texts may have
    any length. Rows with a null doc_id are dropped, and the rest are deduplicated by doc_id
    (keeping the greatest text). Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    with workspace(docs.sparkSession) as persist_result:
        texts = docs.select(col("doc_id").cast("long"), "text")
        removals = persist_result(
            _merge_overlapping_spans(
                _find_duplicate_spans(texts, rule).union(
                    _find_duplicate_passages(texts, rule)
                )
            )
        )
    return with_document_results(
        docs, removals, lambda text: _remove_spans_from_text(text, col("cuts"))
    )


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    with workspace(texts.sparkSession) as persist_result:
        return persist_result(
            _find_duplicate_runs(_compute_run_hashes(texts, _extract_spans, rule))
        )


def _find_duplicate_passages(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return byte ranges that cover exactly the repeats of earlier `passage_words`-word windows.

    One row per passage would mean one row per word, so adjacent passages are grouped by minimizer
    (`seed`). Duplicate groups are removed whole. Equal passages have the same minimizer, so only
    the remaining groups that share a minimizer need to be compared passage by passage.
    """
    with workspace(texts.sparkSession) as persist_result:
        groups = _compute_run_hashes(
            texts, _group_passages_by_minimizer, rule, f"{_RUNS_SCHEMA}, seed long"
        )
        duplicate_groups = materialize(_find_duplicate_runs(groups))
        hashes_differ = (F.min("high") != F.max("high")) | (
            F.min("low") != F.max("low")
        )
        minimizers = groups.groupBy("seed").agg(hashes_differ.alias("shared"))
        shared_minimizers = materialize(minimizers.filter("shared").select("seed"))
        candidate_groups = (
            groups.join(shared_minimizers.hint("merge"), "seed", "semi")
            .join(duplicate_groups.hint("merge"), ["doc_id", "start"], "anti")
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "stop")).alias("stretches"))
        )
        candidate_texts = texts.join(
            materialize(candidate_groups).hint("merge"), "doc_id"
        )
        return persist_result(
            duplicate_groups.union(
                _find_duplicate_runs(
                    _compute_run_hashes(candidate_texts, _extract_passages, rule)
                )
            )
        )


def _compute_run_hashes(
    texts: DataFrame,
    extract_runs: Callable[[pa.RecordBatch, SpanRule], pa.RecordBatch],
    rule: SpanRule,
    schema: str = _RUNS_SCHEMA,
) -> DataFrame:
    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (extract_runs(batch, rule) for batch in split_text_batches(batches))

    return materialize(texts.mapInArrow(hash_runs, schema))


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the doc_id, start and stop of every run except the first occurrence of each hash."""
    # Aggregate and join instead of using a window, to avoid skew when many documents share a run.
    position = struct("doc_id", "start")
    hash_stats = runs.groupBy(_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    # The number of duplicate hashes grows with the corpus, so never broadcast them.
    duplicate_hashes = materialize(hash_stats.filter("times > 1").drop("times")).hint(
        "merge"
    )
    duplicates = runs.join(duplicate_hashes, _HASH_COLUMNS).filter(
        position != col("first")
    )
    return duplicates.select("doc_id", "start", "stop")


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    words = split_words(batch["text"])
    sentence_offsets = _find_sentence_offsets(words)
    doc_indices = np.searchsorted(words.offsets, sentence_offsets[:-1], "right") - 1
    start, stop = _find_shortest_spans(sentence_offsets, doc_indices, rule)

    span_hashes = {}
    for salt, name in enumerate(_HASH_COLUMNS):
        sentence_hashes = _hash_sequences(
            words.hashes + np.uint64(salt), np.diff(sentence_offsets)
        )
        span_hashes[name] = _hash_sequences(
            sentence_hashes[concat_ranges(start, stop - start)], stop - start
        )
    return _build_runs_batch(
        batch, words, sentence_offsets[start], sentence_offsets[stop], span_hashes
    )


def _group_passages_by_minimizer(
    batch: pa.RecordBatch, rule: SpanRule
) -> pa.RecordBatch:
    """Group adjacent passages whose minimizer is at the same position in the text.

    A passage's minimizer is the smallest hash among its n-grams of a third of its length, the
    rightmost on ties. It depends only on the passage's words, so no group has duplicate passages.
    """
    words = split_words(batch["text"])
    width = rule.passage_words
    ngram_size = max(1, width // 3)
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    passage_starts = concat_ranges(words.offsets[:-1], counts)

    ngram_hashes = _reduce_sliding_windows(words.hashes, ngram_size, _combine_hashes)
    minimizers = _reduce_sliding_windows(
        ngram_hashes, width - ngram_size + 1, np.minimum
    )[passage_starts]
    ends_in_minimizer = ngram_hashes[passage_starts + width - ngram_size] == minimizers
    group_starts = np.flatnonzero(
        mark_run_starts(minimizers)
        | ends_in_minimizer
        | mark_run_starts(counts_to_segment_ids(counts))
    )
    offsets = np.append(group_starts, len(passage_starts))

    hashes = {
        name: sum_segments(values[passage_starts], offsets)
        for name, values in _hash_passages(words, width)
    }
    start = passage_starts[group_starts]
    stop = passage_starts[offsets[1:] - 1] + width
    return _build_runs_batch(
        batch, words, start, stop, hashes | {"seed": minimizers[group_starts]}
    )


def _extract_passages(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Extract and hash every passage in each text's passage groups (the `stretches` column)."""
    words = split_words(batch["text"])
    width = rule.passage_words
    counts = pc.list_value_length(batch["stretches"]).to_numpy()
    groups = batch["stretches"].flatten()
    doc_starts = words.text_offsets[counts_to_segment_ids(counts)]
    start, stop = (
        np.searchsorted(words.starts, doc_starts + groups.field(name).to_numpy())
        for name in ("start", "stop")
    )
    passage_starts = concat_ranges(start, stop - start - width + 1)
    hashes = {
        name: values[passage_starts] for name, values in _hash_passages(words, width)
    }
    return _build_runs_batch(
        batch, words, passage_starts, passage_starts + width, hashes
    )


def _hash_passages(
    words: TokenizedTexts, width: int
) -> Iterator[tuple[str, np.ndarray]]:
    for salt, name in enumerate(_HASH_COLUMNS, 1):
        yield name, _reduce_sliding_windows(
            mix64(words.hashes + np.uint64(salt)), width, _combine_hashes
        )


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of `width` values by combining two shorter windows that cover it."""
    window_size = 1
    while step := min(window_size, width - window_size):
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * GOLDEN_RATIO_64 + right)


def _build_runs_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    start: np.ndarray,
    stop: np.ndarray,
    hashes: dict[str, np.ndarray],
) -> pa.RecordBatch:
    """Convert word ranges [start, stop) to a batch of per-document byte ranges and hashes."""
    doc_indices = np.searchsorted(words.offsets, start, "right") - 1
    word_starts = np.append(words.starts, len(words.data))
    doc_starts = words.text_offsets[doc_indices]
    doc_ends = words.text_offsets[doc_indices + 1] - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].to_numpy()[doc_indices],
            "start": (word_starts[start] - doc_starts).astype(np.int32),
            "stop": (np.minimum(word_starts[stop], doc_ends) - doc_starts).astype(
                np.int32
            ),
            **{name: values.view(np.int64) for name, values in hashes.items()},
        }
    )


def _find_sentence_offsets(words: TokenizedTexts) -> np.ndarray:
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    is_end = np.isin(last_byte, _SENTENCE_TERMINATORS) | (
        np.isin(last_byte, _CLOSING_PUNCTUATION)
        & np.isin(prev_byte, _SENTENCE_TERMINATORS)
    )
    is_start = np.append(True, is_end)
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == NEWLINE_BYTE))
    ] = True
    return np.flatnonzero(is_start)


def _find_shortest_spans(
    sentence_offsets: np.ndarray, doc_indices: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop indices of the shortest spans starting and ending at each sentence.

    Any longer span is fully covered by the shortest spans it contains, so only these are hashed.
    """
    indices = np.arange(len(sentence_offsets))

    def boundary_after(n_words: int) -> np.ndarray:
        return np.searchsorted(sentence_offsets, sentence_offsets + n_words)

    def boundary_before(n_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_offsets, sentence_offsets - n_words, "right") - 1
        )

    forward_stop = np.maximum(indices + rule.sentences, boundary_after(rule.min_words))
    backward_start = np.minimum(
        indices - rule.sentences, boundary_before(rule.min_words)
    )
    start = np.concatenate(
        (indices, np.maximum(backward_start, boundary_before(rule.long_words)))
    )
    stop = np.concatenate(
        (np.minimum(forward_stop, boundary_after(rule.long_words)), indices)
    )
    keys = np.sort((start << 32 | stop)[(start >= 0) & (stop < len(sentence_offsets))])
    start, stop = np.divmod(keys[mark_run_starts(keys)], 1 << 32)
    is_same_doc = doc_indices[start] == doc_indices[stop - 1]
    return start[is_same_doc], stop[is_same_doc]


def _hash_sequences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return sum_segments(
        mix64(hashes + concat_ranges(1, counts).view(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(counts),
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `cuts` array per doc_id."""
    window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = isnull("reach") | (col("start") > col("reach"))
    starts, stops = (
        sort_array(collect_list(when(is_new_span, col(name))))
        for name in ("start", "reach")
    )
    merged = zip_with(starts, array_append(stops, F.max("stop")), _make_span_struct)
    return (
        spans.withColumn("reach", prev_max_stop)
        .groupBy("doc_id")
        .agg(merged.alias("cuts"))
    )


def _make_span_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`, returning a struct of text, removed and n_removed_chars."""

    def remove_from_bytes(data: Column) -> Column:
        def is_line_start(offset: Column) -> Column:
            return (offset == 0) | (substring(data, offset, 1) == lit(b"\n"))

        def preserve_line_break(span: Column) -> Column:
            keep_newline = is_line_start(span["stop"]) & ~is_line_start(span["start"])
            return _make_span_struct(
                span["start"], span["stop"] - keep_newline.cast("int")
            )

        def build_result(removed: Column) -> Column:
            segments = zip_with(
                array_prepend(removed["stop"], 0),
                array_append(removed["start"], length(data)),
                lambda start, stop: substring(data, start + 1, stop - start).cast(
                    "string"
                ),
            )
            return bind_once(
                when(text.isNotNull(), array_join(segments, "")),
                lambda remaining_text: struct(
                    remaining_text.alias("text"),
                    removed.alias("removed"),
                    coalesce(length(text) - length(remaining_text), lit(0))
                    .cast("long")
                    .alias("n_removed_chars"),
                ),
            )

        return bind_once(
            transform(coalesce(spans, array()), preserve_line_break), build_result
        )

    return bind_once(text.cast("binary"), remove_from_bytes)
