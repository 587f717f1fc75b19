"""Joins and aggregations with a bounded number of rows per task, regardless of table size.

Spark sizes tasks by compressed bytes and by a fixed number of partitions. Narrow rows of ids
compress so well that one task can end up sorting or grouping many millions of them. These helpers
repartition by row count instead. Spark does not split such partitions, so hot keys are detected
from a sample and handled separately. The sample never affects the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull

from tillbook.session import task_rows

# Expected number of sampled rows for a key that exactly fills one task.
_SAMPLES_PER_TASK = 100


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for `row_count` rows, at least one per core."""
    return max(
        math.ceil(row_count / task_rows(spark)), spark.sparkContext.defaultParallelism
    )


def hot_key_condition(df: DataFrame, key: str) -> Column | None:
    """Return a predicate for keys estimated to exceed the task row limit, or None if none do."""
    limit = task_rows(df.sparkSession)
    fraction = min(_SAMPLES_PER_TASK / limit, 1.0)
    counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys = [
        value for value, _ in counts.filter(col("count") > limit * fraction).collect()
    ]
    return isnotnull(key) & col(key).isin(hot_keys) if hot_keys else None


def join_parents(
    df: DataFrame, parents: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join the rows with a non-null `key` to a narrow projection of their parent table.

    Each task holds only its partition of `parents` and streams `df` against it without sorting.
    Both inputs are read more than once, so they should be stored tables.
    """
    spark = df.sparkSession
    df = df.filter(isnotnull(key))
    parent_count = parents.count()
    if parent_count <= task_rows(spark):
        return df.join(broadcast(parents), key, how)
    num_partitions = task_count(spark, max(parent_count, df.count()))
    build_side = parents.repartition(num_partitions, key).hint("shuffle_hash")
    is_hot = hot_key_condition(df, key)
    if is_hot is None:
        return df.repartition(num_partitions, key).join(build_side, key, how)
    regular_df = (
        df.filter(~is_hot).repartition(num_partitions, key).join(build_side, key, how)
    )
    return regular_df.union(df.filter(is_hot).join(parents.filter(is_hot), key, how))


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Sum the non-key columns of hot-key rows by `keys`, leaving all other rows unchanged."""
    if is_hot is None:
        return df
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.filter(~is_hot).unionByName(df.filter(is_hot).groupBy(*keys).agg(*sums))


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], source: DataFrame
) -> DataFrame:
    """Repartition by the first of `keys`, ahead of summing the other columns by `keys`.

    That aggregation, and joins and windows on the first key, then need no further shuffle. The row
    count and the sample are taken from `source`, the stored table that `df` derives from.
    """
    num_partitions = task_count(df.sparkSession, source.count())
    return preaggregate_hot_keys(
        df, keys, hot_key_condition(source, keys[0])
    ).repartition(num_partitions, keys[0])
