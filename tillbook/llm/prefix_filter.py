"""Lossless candidate filters for an exact Jaccard similarity join between token sets.

With tokens in a global order, rarest first, two sufficiently similar sets must share a token in
their prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
A posting is one prefix token of one set. Two postings of the same token form a candidate pair only
if the set sizes, token positions and parity bitmaps (Sandes et al., "Bitmap filter", 2020) all
allow the required overlap.

Tokens are identified by a 64-bit hash, and sets by a 128-bit digest of their token hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    size,
    try_divide,
    when,
)

from tillbook.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_bytes,
    pack_lists,
    concat_ranges,
    mark_run_starts,
    sum_segments,
    split_text_batches,
    unpack_bytes,
)
from tillbook.llm.frames import bind_once
from tillbook.llm.tiles import iter_index_pair_batches

DEFAULT_NUM_COUNTERS = 2**22
_COUNTERS_PER_ROW = 2**12
_MAX_BITMAP_BITS = 2**12

Indices = np.ndarray


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so boundary cases use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check if two sets whose sizes sum to `total_size` meet the threshold (columns or arrays)."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def thresholded_jaccard(threshold: Fraction, left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two token arrays, or null if it is below the threshold."""

    def compute_similarity(sets: Column) -> Column:
        total_size = size(sets[0]).cast("long") + size(sets[1])
        return bind_once(
            size(array_intersect(sets[0], sets[1])).cast("long"),
            lambda overlap: when(
                meets_jaccard_threshold(overlap, total_size, threshold),
                try_divide(overlap, total_size - overlap),
            ),
        )

    return bind_once(
        array(array_distinct(left), array_distinct(right)), compute_similarity
    )


def estimate_token_frequencies(
    docs: DataFrame, tokenize: Callable[[pa.Array], np.ndarray], num_counters: int
) -> Broadcast:
    """Estimate corpus token frequencies and broadcast them as 16-bit log-scaled hash buckets.

    The table has about `num_counters` entries regardless of corpus size. Collisions overestimate
    frequencies, which may affect performance but not correctness: any consistent token order works.
    """
    shape = (-(-num_counters // _COUNTERS_PER_ROW), _COUNTERS_PER_ROW)
    schema = "part int, counts binary"

    def serialize_counts(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero_rows = np.flatnonzero(table.any(axis=1)).astype(np.int32)
        for parts in np.array_split(nonzero_rows, 1 + len(nonzero_rows) // 64):
            counts = pack_bytes(
                table[parts], np.arange(len(parts) + 1) * table[0].nbytes
            )
            yield pa.record_batch({"part": parts, "counts": counts})

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(shape, np.float32)
        for batch in filter(len, batches):
            counts = (
                unpack_bytes(batch["counts"])[0]
                .view(np.float32)
                .reshape(len(batch), -1)
            )
            for part, row in zip(batch["part"].to_pylist(), counts):
                table[part] += row
        return table

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape, np.float32)
        for batch in split_text_batches(batches):
            np.add.at(
                table.ravel(),
                _hashes_to_slots(tokenize(batch["text"]), table),
                np.float32(1),
            )
        return serialize_counts(table)

    partial_counts = (
        docs.select("text").mapInArrow(count_tokens, schema).repartition("part")
    )
    total_counts = partial_counts.mapInArrow(
        lambda batches: serialize_counts(merge_counts(batches)), schema
    )
    table = merge_counts(total_counts.toArrow().to_batches()).ravel()
    table -= table.min()
    np.log1p(table, out=table)
    table *= 1024
    return docs.sparkSession.sparkContext.broadcast(table.astype(np.uint16))


def summarize_sets(
    hashes: np.ndarray,
    counts: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    bits_per_token: int,
    token_type: type = np.int64,
) -> dict[str, pa.Array]:
    """Compute the size, digest, prefix, prefix_digest and bitmap of each token set.

    `counts` gives the number of consecutive entries in `hashes` that belong to each set.
    """
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    frequency_order = np.argsort(
        frequencies[_hashes_to_slots(unique_hashes, frequencies)], kind="stable"
    )
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(unique_hashes))
    keys = np.sort(counts_to_segment_ids(counts) << 32 | ranks[inverse])
    keys = keys[mark_run_starts(keys)]
    tokens = unique_hashes[frequency_order][keys & 0xFFFFFFFF]
    offsets = np.searchsorted(keys, np.arange(len(counts) + 1) << 32)

    sizes = np.diff(offsets)
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(max_unmatched + 1, sizes)
    prefixes = tokens[concat_ranges(offsets[:-1], prefix_lengths)]
    return {
        "size": pa.array(sizes),
        "digest": _compute_digests(tokens, offsets),
        "prefix": pack_lists(
            prefixes.astype(token_type), counts_to_offsets(prefix_lengths)
        ),
        "prefix_digest": _compute_digests(prefixes, counts_to_offsets(prefix_lengths)),
        "bitmap": _build_bitmaps(tokens, sizes, bits_per_token),
    }


def sort_by_tile_and_size(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Sort postings by size within each tile, as required by `generate_candidate_pairs`."""
    return postings.take(
        np.argsort(_compute_tile_sort_keys(postings) | postings["size"].to_numpy())
    )


def generate_candidate_pairs(
    postings: pa.RecordBatch,
    threshold: Fraction,
    pair_filter: Callable[[Indices, Indices], np.ndarray],
) -> Iterator[tuple[Indices, Indices, np.ndarray]]:
    """Yield row pairs within a tile that pass all filters, with their bitmap Hamming distances.

    `postings` has tile, size, position and bitmap columns, and `pair_filter` is an extra predicate
    on row indices. The length filter and the smaller set's positional filter together define a
    range of valid sizes, so pairs outside that range are never generated.
    """
    tile_keys = _compute_tile_sort_keys(postings)
    sizes = postings["size"].to_numpy()
    remaining_tokens = sizes - postings["position"].to_numpy()
    max_sizes = (
        remaining_tokens
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - sizes
    )
    stops = np.searchsorted(
        tile_keys | sizes, tile_keys | max_sizes.clip(0, 2**31), "right"
    )
    data, offsets = unpack_bytes(postings["bitmap"])
    bitmap_words = data.view(np.uint64)
    starts = offsets[:-1] // 8
    widths = np.diff(offsets) // 8

    for small_idx, large_idx in iter_index_pair_batches(
        np.arange(len(sizes)) + 1, stops
    ):
        total_size = sizes[small_idx] + sizes[large_idx]
        mask = meets_jaccard_threshold(
            remaining_tokens[large_idx], total_size, threshold
        ) & pair_filter(small_idx, large_idx)
        small_idx = small_idx[mask]
        large_idx = large_idx[mask]
        total_size = total_size[mask]
        distance = _compute_hamming_distances(
            bitmap_words, starts, widths, small_idx, large_idx
        )
        mask = meets_jaccard_threshold(
            (total_size - distance) // 2, total_size, threshold
        )
        if mask.any():
            yield small_idx[mask], large_idx[mask], distance[mask]


def _hashes_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return ((hashes >> 32) % table.size).view(np.int64)


def _compute_tile_sort_keys(postings: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(mark_run_starts(postings["tile"].to_numpy())) << 32


def _compute_digests(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    halves = np.column_stack(
        [sum_segments(tokens, offsets), sum_segments(mix64(tokens), offsets)]
    )
    return pack_bytes(halves, 16 * np.arange(len(offsets)))


def _build_bitmaps(
    tokens: np.ndarray, sizes: np.ndarray, bits_per_token: int
) -> pa.Array:
    """Build a parity bitmap for each set, in which every token toggles one bit.

    Widths are powers of two, so a wider bitmap can be XOR-folded onto a narrower one.
    """
    required_bits = np.clip(sizes * bits_per_token, 64, _MAX_BITMAP_BITS)
    widths = 1 << np.ceil(np.log2(required_bits)).astype(np.int64)
    offsets = counts_to_offsets(widths)
    bit_positions = np.repeat(offsets[:-1], sizes) + (
        tokens.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    toggle_counts = np.bincount(bit_positions, minlength=offsets[-1]).astype(np.uint8)
    return pack_bytes(np.packbits(toggle_counts & 1), offsets // 8)


def _compute_hamming_distances(
    bitmap_words: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
    small_idx: Indices,
    large_idx: Indices,
) -> np.ndarray:
    """Compute bitmap Hamming distances, a lower bound on the size of the sets' symmetric difference.

    An empty bitmap carries no information and has distance 0 to every other bitmap.
    """
    distances = np.zeros(len(small_idx), np.int64)
    width_keys = widths[small_idx] << 8 | widths[large_idx]
    for width_key in np.flatnonzero(np.bincount(width_keys)):
        small_width, large_width = divmod(width_key, 1 << 8)
        if not small_width or not large_width:
            continue
        pairs = np.flatnonzero(width_keys == width_key)
        xor_words = bitmap_words[
            starts[small_idx[pairs]] + np.arange(small_width)[:, None]
        ]
        for fold_offsets in np.arange(large_width).reshape(-1, small_width, 1):
            xor_words ^= bitmap_words[starts[large_idx[pairs]] + fold_offsets]
        distances[pairs] = np.bitwise_count(xor_words).sum(axis=0)
    return distances
