"""Remove exact and near-duplicate lines using an exact similarity join.

Lines with identical word sets are deduplicated first, so boilerplate costs one row however often it
occurs. The distinct sets then pass through the prefix, positional and length filters. One earlier
match is enough to mark a duplicate, so each line is first verified against its closest candidate.
Only unresolved lines are compared with all their candidates, which avoids an all-pairs comparison
within large clusters of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    NEWLINE_BYTE,
    concat_ranges,
    split_words,
    split_text_batches,
)
from tillbook.llm.frames import (
    WORD_PATTERN,
    ascii_lower,
    bind_once,
    deduplicate_by_id,
    with_document_results,
    extract_words,
    workspace,
)
from tillbook.llm.prefix_filter import (
    DEFAULT_NUM_COUNTERS,
    sort_by_tile_and_size,
    generate_candidate_pairs,
    threshold_to_fraction,
    thresholded_jaccard,
    summarize_sets,
    estimate_token_frequencies,
)
from tillbook.llm.tiles import map_tiles, assign_tiles
from tillbook.sources.scratch import materialize

# Postings are small and the filters prune most pairs, so blocks can be large. This limits
# replication when a word appears in the prefix of very many lines.
BLOCK_ROWS = 8192

_LINE_KEY = ["doc_id", "line"]
_EARLIER_LINE_KEY = ["earlier_doc", "earlier_line"]
_PAIR_SCHEMA = "doc_id long, line long, earlier_doc long, earlier_line long"


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on "\\n" and ordered by doc_id, then line number. The earlier line may be in the
    same document and may itself be removed. Words are compared after ASCII lowercasing.

    Returns `docs` with the deduplicated `text`, `n_lines` (before removal) and `n_removed`. Input
    columns with these names are overwritten, and all others pass through. Lines without words are
    always kept; null and empty texts are returned unchanged, with 0 lines. Line and text lengths are
    unlimited. Rows with a null doc_id are dropped, duplicate doc_ids are deduplicated (keeping the
    greatest text), and empty input produces empty output. `block_rows` and `counters` only tune
    performance and never affect the result.
    """
    min_similarity = threshold_to_fraction(threshold)
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession) as persist_result:
        unique_lines = materialize(
            _deduplicate_word_sets(texts, min_similarity, counters)
        )
        candidates = materialize(
            _find_candidate_postings(unique_lines, min_similarity, block_rows)
        )
        lines = materialize(_get_candidate_line_texts(texts, candidates))
        first_pass_dups = materialize(
            _verify_line_pairs(
                _get_closest_candidates(candidates), lines, min_similarity
            )
        )
        second_pass_dups = _verify_line_pairs(
            _find_remaining_candidates(
                candidates, first_pass_dups, min_similarity, block_rows
            ),
            lines,
            min_similarity,
        )
        keep_flags = unique_lines.select(*_LINE_KEY, lit(True).alias("stays"))
        line_flags = keep_flags.union(
            first_pass_dups.union(second_pass_dups).withColumn("stays", lit(False))
        )
        unique_numbers, duplicate_numbers = (
            collect_set(when(col("stays") == flag, col("line")))
            for flag in (True, False)
        )
        retained_lines = persist_result(
            line_flags.groupBy("doc_id").agg(
                array_except(unique_numbers, duplicate_numbers).alias("kept")
            )
        )
    return with_document_results(
        docs, retained_lines, lambda text: _rebuild_text(text, col("kept"))
    )


def _deduplicate_word_sets(
    texts: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Return the earliest line for each distinct word set: doc_id, line, size, prefix and bitmap."""
    frequencies = estimate_token_frequencies(
        texts, lambda text_batch: split_words(text_batch, True).hashes, counters
    )

    def summarize_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], fold_case=True)
            newline_positions = np.flatnonzero(words.data == NEWLINE_BYTE)
            line_counts = np.diff(
                np.searchsorted(newline_positions, words.text_offsets)
            )
            word_counts = np.diff(
                np.searchsorted(words.starts, newline_positions), prepend=0
            )
            summaries = summarize_sets(
                words.hashes, word_counts, frequencies.value, threshold, 2, np.int32
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), line_counts)
            rows = pa.record_batch(
                {"doc_id": doc_ids, "line": concat_ranges(0, line_counts), **summaries}
            )
            yield rows.drop_columns("prefix_digest").filter(word_counts > 0)

    schema = "doc_id long, line long, size long, digest binary, prefix array<int>, bitmap binary"
    earliest = F.min(struct(*_LINE_KEY, "size", "prefix", "bitmap")).alias("earliest")
    return (
        texts.mapInArrow(summarize_lines, schema)
        .groupBy("digest")
        .agg(earliest)
        .select("earliest.*")
    )


def _find_candidate_postings(
    unique_lines: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return the postings that may match, each with its closest earlier candidate, if any.

    Postings of a hot token are split into blocks and compared only within each block. All of them
    remain candidates, since their match may be in another block.
    """
    postings = unique_lines.select("*", posexplode("prefix").alias("position", "token"))
    block_counts = postings.groupBy("token").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    postings = postings.join(
        materialize(block_counts.filter("blocks > 1")), "token", "left"
    )
    block = coalesce(pmod(xxhash64("token", *_LINE_KEY), "blocks") + 1, lit(0))
    tile = (shiftleft(col("token").cast("long"), 32) + block).alias("tile")

    def find_closest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = sort_by_tile_and_size(batch)
        comparator = _LineComparator(batch)
        is_candidate = (batch["tile"].to_numpy() & 0xFFFFFFFF) > 0
        no_match = np.iinfo(np.int64).max
        closest = np.full(len(batch), no_match)
        for left, right, distance in generate_candidate_pairs(
            batch, threshold, comparator.differ
        ):
            later, earlier = comparator.later_first(left, right)
            is_candidate[left] = is_candidate[right] = True
            np.minimum.at(closest, later, distance << 32 | earlier)
        closest = closest[is_candidate]
        earlier = batch.select(_LINE_KEY).take(
            pa.array(closest & 0xFFFFFFFF, mask=closest == no_match)
        )
        columns = [
            *batch.filter(is_candidate).columns,
            *earlier.columns,
            pa.array(closest >> 32),
        ]
        yield pa.record_batch(
            columns, names=[*batch.schema.names, *_EARLIER_LINE_KEY, "distance"]
        )

    candidates = map_tiles(
        postings.select(tile, "size", "position", "bitmap", *_LINE_KEY),
        find_closest,
        f"tile long, size long, position int, bitmap binary, {_PAIR_SCHEMA}, distance long",
    )
    is_hot_token = col("tile").bitwiseAND(0xFFFFFFFF) > 0
    return candidates.withColumns(
        {"token": shiftright("tile", 32), "crowded": is_hot_token}
    ).drop("tile")


def _get_closest_candidates(candidates: DataFrame) -> DataFrame:
    closest = F.min(struct("distance", *_EARLIER_LINE_KEY)).alias("closest")
    closest_per_line = (
        candidates.filter(isnotnull("earlier_doc")).groupBy(_LINE_KEY).agg(closest)
    )
    return closest_per_line.select(*_LINE_KEY, "closest.*").drop("distance")


def _find_remaining_candidates(
    candidates: DataFrame,
    confirmed_duplicates: DataFrame,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Return all earlier candidates for lines not yet confirmed as duplicates."""
    flagged = candidates.join(
        confirmed_duplicates.withColumn("settled", lit(True)), _LINE_KEY, "left"
    )
    is_probe = isnull("settled") & (col("crowded") | isnotnull("earlier_doc"))
    role_cols = [is_probe.alias("asks"), lit(True).alias("answers")]
    postings = flagged.select(
        "token", "size", "position", "bitmap", *_LINE_KEY, *role_cols
    )

    def find_all_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = sort_by_tile_and_size(batch)
        comparator = _LineComparator(batch)
        line_keys = batch.select(_LINE_KEY)
        probe_mask = batch["asks"].to_numpy(zero_copy_only=False)

        def is_eligible_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            later, earlier = comparator.later_first(left, right)
            return (
                probe_mask[later]
                & ~probe_mask[earlier]
                & comparator.differ(left, right)
            )

        for left, right, _ in generate_candidate_pairs(
            batch, threshold, is_eligible_pair
        ):
            later, earlier = map(line_keys.take, comparator.later_first(left, right))
            yield pa.record_batch(
                [*later.columns, *earlier.columns],
                names=[*_LINE_KEY, *_EARLIER_LINE_KEY],
            )

    return map_tiles(
        assign_tiles(postings, "token", _LINE_KEY, block_rows),
        find_all_pairs,
        _PAIR_SCHEMA,
    ).distinct()


class _LineComparator:
    """Compares rows in a batch of postings by (doc_id, line)."""

    def __init__(self, postings: pa.RecordBatch):
        self._docs, self._lines = (postings[name].to_numpy() for name in _LINE_KEY)

    def differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._docs[left] != self._docs[right]) | (
            self._lines[left] != self._lines[right]
        )

    def later_first(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_doc = self._docs[left]
        right_doc = self._docs[right]
        left_is_later = np.where(
            left_doc == right_doc,
            self._lines[left] > self._lines[right],
            left_doc > right_doc,
        )
        return np.where(left_is_later, left, right), np.where(
            left_is_later, right, left
        )


def _get_candidate_line_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return doc_id, line and ASCII-lowercased text for each candidate line."""
    line_numbers = candidates.groupBy("doc_id").agg(
        collect_set("line").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda i: struct(i.alias("line"), lines[i.cast("int")].alias("text")),
        )

    selected_lines = inline(bind_once(split("text", "\n"), select_lines))
    lines = texts.join(line_numbers, "doc_id").select("doc_id", selected_lines)
    return lines.withColumn("text", ascii_lower(col("text")))


def _verify_line_pairs(
    pairs: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line of each pair that meets the threshold, comparing words, not hashes."""
    pair_texts = pairs.join(lines, _LINE_KEY).join(
        lines.toDF(*_EARLIER_LINE_KEY, "earlier_text"), _EARLIER_LINE_KEY
    )
    similarity = thresholded_jaccard(
        threshold, extract_words(col("text")), extract_words(col("earlier_text"))
    )
    return pair_texts.filter(similarity.isNotNull()).select(_LINE_KEY)


def _rebuild_text(text: Column, retained_numbers: Column) -> Column:
    """Rebuild the text from its retained and blank lines, and return it with the line counts."""

    def rebuild_from_lines(lines: Column) -> Column:
        blank_numbers = array_compact(
            transform(lines, lambda line, i: when(~line.rlike(WORD_PATTERN), i))
        )
        output_numbers = sort_array(
            concat(
                blank_numbers, coalesce(retained_numbers.cast("array<int>"), array())
            )
        )
        n_lines = when(text != "", size(lines)).otherwise(0).cast("long")
        return bind_once(
            output_numbers,
            lambda line_numbers: struct(
                array_join(transform(line_numbers, lambda i: lines[i]), "\n").alias(
                    "text"
                ),
                n_lines.alias("n_lines"),
                when(n_lines > 0, n_lines - size(line_numbers))
                .otherwise(0)
                .alias("n_removed"),
            ),
        )

    return bind_once(split(text, "\n"), rebuild_from_lines)
