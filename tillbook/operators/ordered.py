"""Row numbers and running aggregates that never move a whole table or hot key to one task.

A window sends all rows of a key to one task, so keys are counted first and only those that fit use
a plain window. The rows of hot keys are range-partitioned into evenly sized slices. Each slice is
processed independently, and only one summary row per key and slice is carried between slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillbook.operators.joins import force_reshuffle
from tillbook.session import task_rows
from tillbook.sources.scratch import checkpoint, materialize_with_count

SLICE_COLUMN = "_slice"

# Each aggregate function, paired with a null-safe function that merges two partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def split_hot_keys(
    df: DataFrame, key_counts: DataFrame, row_count: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of keys that fit one task and rows of hot keys (None if there are none).

    `key_counts` has the key column and `count`, an upper bound on the key's row count.
    Counting is skipped if `row_count` shows that no key can be too large.
    """
    key = key_counts.columns[0]
    limit = task_rows(df.sparkSession)
    if row_count is not None and row_count <= limit:
        return df, None
    is_hot = isnotnull(key) & (col("count") > limit)
    hot_keys, hot_key_count = materialize_with_count(key_counts.filter(is_hot))
    if not hot_key_count:
        return df, None
    regular_df, hot_df = (
        df.join(hot_keys, key, how).select(df.columns) for how in ("anti", "semi")
    )
    return force_reshuffle(regular_df), force_reshuffle(hot_df)


def range_partition(
    df: DataFrame, *order_by: Column | str, **extra_columns: Column
) -> DataFrame:
    """Range-partition and sort `df`, adding the slice (partition) id and any `extra_columns`.

    The boundaries come from a sample, so the result is checkpointed: every later pass and every
    retried task sees the same slices.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns({SLICE_COLUMN: spark_partition_id(), **extra_columns})
    )


def assign_row_numbers(
    df: DataFrame, order_by: str, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows from `after` + 1 by the unique column `order_by`; also return the last number."""
    slices = range_partition(df, order_by, _serial=monotonically_increasing_id())
    slice_stats = sorted(
        slices.groupBy(SLICE_COLUMN).agg(F.min("_serial"), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in slice_stats), initial=after + 1))
    offsets = {
        slice_id: start - serial
        for (slice_id, serial, _), start in zip(slice_stats, starts)
    }
    offset = lit([offsets.get(n, 0) for n in range(max(offsets, default=0) + 1)])[
        col(SLICE_COLUMN)
    ]
    return (
        slices.withColumn(output_col, col("_serial") + offset).drop(
            SLICE_COLUMN, "_serial"
        ),
        starts[-1] - 1,
    )


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[str, Column]],
    row_count: int | None = None,
    ties: bool = False,
) -> DataFrame:
    """Add one column per aggregate: a "sum", "min" or "max" over the key's preceding rows.

    The result is null for a key's first row. `key` must not be null. `order_by` is unique within a
    key or, with `ties`, a single integer column whose tied rows do not count as preceding. If
    `row_count` shows that the whole input fits one task, the keys are not counted.
    """

    def aggregate(name: str, value: Column | str) -> Column:
        return _AGGREGATES[aggregates[name][0]][0](value)

    def aggregate_preceding(
        partition_cols: list[str], order_cols: Sequence[Column | str], values: dict
    ) -> dict:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        between = window.rangeBetween if ties else window.rowsBetween
        frame = between(Window.unboundedPreceding, -1)
        return {
            name: aggregate(name, value).over(frame) for name, value in values.items()
        }

    values = {name: value for name, (_, value) in aggregates.items()}
    regular_df, hot_df = split_hot_keys(df, df.groupBy(key).count(), row_count)
    regular_df = regular_df.withColumns(aggregate_preceding([key], order_by, values))
    if hot_df is None:
        return regular_df

    slices = range_partition(hot_df, key, *order_by)
    totals = slices.groupBy(SLICE_COLUMN, key).agg(
        *(aggregate(name, value).alias(name) for name, value in values.items())
    )
    prior_totals = aggregate_preceding(
        [key], [SLICE_COLUMN], {name: name for name in values}
    )
    carried = totals.select(
        SLICE_COLUMN, key, *(prior_totals[name].alias(f"_to_{name}") for name in values)
    )
    within_slice = aggregate_preceding([SLICE_COLUMN, key], order_by, values)
    merged = [
        _AGGREGATES[agg_type][1](col(f"_to_{name}"), within_slice[name]).alias(name)
        for name, (agg_type, _) in aggregates.items()
    ]
    return regular_df.unionByName(
        slices.join(carried, [SLICE_COLUMN, key]).select(*df.columns, *merged)
    )
