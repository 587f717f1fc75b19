"""Join helpers that keep plans eligible for Spark's skew join optimization.

Adaptive execution splits a skewed partition only on the preserved side of an inner, left, semi
or anti join, only if both inputs come straight from a shuffle, and by default only if the next
step does not reuse the join's partitioning. So throughout the library the large, possibly
skewed table goes on the left, and `force_reshuffle` isolates the join from adjacent operations on
the same key. Spark decides whether to broadcast the right side, based on its size.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillbook.functions.conversion import cast_or_fail


def force_reshuffle(df: DataFrame) -> DataFrame:
    """Force the next join or aggregation to shuffle instead of reusing the partitioning of `df`.

    Coalescing to more partitions than there are moves no data, and costs nothing if the next step
    is a broadcast.
    """
    return df.coalesce(2**24)


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, ready to be joined."""
    return force_reshuffle(df.select(column).filter(col(column).isNotNull()).distinct())


def with_match_flag(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean `flag` for whether `column` is in `ids`, a single column of distinct values."""
    flagged_ids = ids.toDF(column).withColumn(flag, lit(True))
    is_matched = col(flag).isNotNull().alias(flag)
    return df.join(flagged_ids, column, "left").select(*df.columns, is_matched)


def apply_patch(df: DataFrame, key: str, patch: DataFrame) -> DataFrame:
    """Update matching rows with the values in `patch`, nulls included. Its keys must be unique."""
    columns = [name for name in patch.columns if name != key]
    joined = df.join(patch.select(key, struct(columns).alias("_patch")), key, "left")
    updates = {
        name: when(isnull("_patch"), col(name)).otherwise(
            cast_or_fail(col("_patch")[name], df.schema[name].dataType, name)
        )
        for name in columns
    }
    return joined.withColumns(updates).select(df.columns)


def id_range_condition(df: DataFrame, column: str) -> Column:
    """Return a predicate that `column` lies between its minimum and maximum in `df`.

    Ids increase in arrival order, so filtering a large table by the range of a small batch lets the
    scan skip most of its files. It removes no row that a join on that column would have matched.
    """
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    return lit(False) if min_id is None else col(column).between(min_id, max_id)


def id_batch_conditions(df: DataFrame, column: str, num_batches: int) -> list[Column]:
    """Return predicates that split the non-null ids into `num_batches` equal-width ranges."""
    min_id, max_id = (
        value or 0 for value in df.agg(F.min(column), F.max(column)).first()
    )
    bounds = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [col(column).between(start, end - 1) for start, end in pairwise(bounds)]
