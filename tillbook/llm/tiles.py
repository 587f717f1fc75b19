"""Tiled pairwise comparison of the rows in a bucket, for buckets of any size.

Query rows (`asks`) are compared with candidate rows (`answers`). Both sides of a bucket are split
into blocks, and each pair of blocks forms a tile that is processed by one task. Row pairs are
generated only inside tasks, in bounded batches, and only the comparison results are emitted.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.llm.arrays import concat_ranges, mark_run_starts
from tillbook.operators.joins import force_reshuffle

BLOCK_ROWS = 512
_PAIRS_PER_BATCH = 2**15


def assign_tiles(
    df: DataFrame, bucket_col: str, id_cols: list[str], block_rows: int
) -> DataFrame:
    """Assign rows flagged with `asks` and `answers` to tiles of about `block_rows` rows per side.

    Each row is replicated per tile and role, with a `tile` ID and with `asks` indicating its role.
    Every query row is paired with every candidate row of its bucket in exactly one tile.
    """
    block_counts = [
        ceil(count_if(role) / block_rows).alias(f"{role}_blocks")
        for role in ("asks", "answers")
    ]
    bucket_sizes = df.groupBy(bucket_col).agg(
        count("*").alias("bucket_rows"), *block_counts
    )
    eligible_buckets = bucket_sizes.filter(
        "bucket_rows > 1 AND asks_blocks > 0 AND answers_blocks > 0"
    )
    roles = array_compact(array(when(col("asks"), True), when(col("answers"), False)))
    roles_df = df.join(force_reshuffle(eligible_buckets), bucket_col).withColumn(
        "asks", explode(roles)
    )

    is_query = col("asks")
    n_other_blocks = when(is_query, col("answers_blocks")).otherwise(col("asks_blocks"))
    replicated_df = roles_df.withColumn(
        "other", explode(sequence(lit(0).cast("long"), n_other_blocks - 1))
    )
    row_hash = xxhash64(bucket_col, *id_cols)
    query_block = when(is_query, pmod(row_hash, "asks_blocks")).otherwise(col("other"))
    candidate_block = when(is_query, col("other")).otherwise(
        pmod(row_hash, "answers_blocks")
    )
    output_cols = [name for name in df.columns if name not in (bucket_col, "answers")]
    return replicated_df.select(
        xxhash64(bucket_col, query_block, candidate_block).alias("tile"), *output_cols
    )


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches that are sorted by `tile` and contain only complete tiles.

    Most tiles have only a few rows, so the overhead of one call per tile would dominate.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            tile_ids = batch["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
            pending = [batch.slice(last_tile_start)]
            if last_tile_start:
                yield from func(batch.slice(0, last_tile_start))
        for batch in pending:
            yield from func(batch)

    sorted_df = df.repartition("tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(process_partition, schema)


def iter_index_pair_batches(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs (i, j) with `starts[i] <= j < stops[i]`, in bounded batches."""
    indices = np.flatnonzero(stops > starts)
    counts = stops[indices] - starts[indices]
    batch_starts = np.flatnonzero(
        mark_run_starts(np.cumsum(counts) // _PAIRS_PER_BATCH)
    )
    for low, high in pairwise([*batch_starts, len(indices)]):
        batch_indices = indices[low:high]
        batch_counts = counts[low:high]
        yield np.repeat(batch_indices, batch_counts), concat_ranges(
            starts[batch_indices], batch_counts
        )
