"""First-come, first-served allocation: each request gets all of its resources or none.

A spreadsheet of order items needs stock of several products; a new customer needs an email and a
phone. Both are the same problem, since a unique value is a resource with a capacity of one.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from tillbook.operators.joins import distinct_ids, force_reshuffle, with_match_flag
from tillbook.operators.ordered import with_running_aggregates
from tillbook.operators.rows import union_all
from tillbook.operators.settlement import ClaimRules, resolve_claims
from tillbook.sources.scratch import materialize_with_count


def resource(column: str, kind: str | None = None) -> Column:
    """Build a resource name from a column's value, prefixed by its kind. Nulls stay null."""
    return concat(lit(f"{kind or column}:"), col(column).cast("string"))


def explode_resources(
    df: DataFrame, columns: Sequence[str], *passthrough: Column | str
) -> DataFrame:
    """Return one `resource` row per non-null value in `columns`, with the `passthrough` columns."""
    resource_col = explode(array(*map(resource, columns))).alias("resource")
    return df.select(*passthrough, resource_col).where(col("resource").isNotNull())


def build_unique_demands(
    df: DataFrame, seq: str, columns: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Build demands that enforce uniqueness on `columns`. Values in `existing` are unavailable.

    A request whose rows repeat a value demands it twice, so it can never be granted. A value that
    is neither in `existing` nor requested twice cannot cause a rejection and produces no demand.
    """
    requested = explode_resources(df, columns, col(seq).alias("seq"))
    in_use = [
        existing.join(distinct_ids(df, name), name, "semi").select(
            lit(None), resource(name)
        )
        for name in columns
    ]
    occurrences = union_all(
        part.toDF(*requested.columns) for part in (requested, *in_use)
    )
    is_available = bool_and(isnotnull("seq"))
    contended = (
        occurrences.groupBy("resource")
        .agg(count("*").alias("mentions"), is_available.cast("long").alias("capacity"))
        .where(col("mentions") > 1)
    )
    demands = force_reshuffle(requested.join(force_reshuffle(contended), "resource"))
    demands = demands.groupBy("seq", "resource", "capacity")
    return demands.agg(count("*").alias("amount"), lit(False).alias("lifts"))


def find_rejected_requests(demands: DataFrame) -> DataFrame:
    """Return the `seq` of each request that exceeds the capacity left by earlier requests.

    `demands` has one row per request and resource: seq, resource, amount, the resource's initial
    capacity, and `lifts`, true if granting the request also removes the resource's limit. A null
    amount or capacity always passes. Callers should omit resources that can satisfy all demands.
    """
    return _resolve_demands(demands)[-1]


def find_unmet_demands(demands: DataFrame) -> DataFrame:
    """Return the demands that caused a rejection, with the `capacity` remaining at that point."""
    claims, size, rejected = _resolve_demands(demands)
    flagged = with_match_flag(claims, "seq", rejected, "refused")
    with_capacity = _with_remaining_capacity(flagged, ~col("refused"), size)
    return with_capacity.where(col("capacity") < col("amount")).select(demands.columns)


def _resolve_demands(demands: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    claims, size = materialize_with_count(demands.withColumn("granted", lit(False)))
    return (
        claims,
        size,
        resolve_claims(
            claims,
            size,
            ClaimRules(
                _evaluate_claims,
                _deduct_granted_claims,
                _decide_sequentially,
                _aggregate_granted_demands,
            ),
        ),
    )


def _with_remaining_capacity(
    demands: DataFrame, served: Column, size: int
) -> DataFrame:
    """Reduce each demand's capacity by the amounts of earlier demands that match `served`."""
    with_usage = _with_prior_usage(demands, served, size)
    remaining = when(~col("lifted"), col("capacity") - col("used"))
    return with_usage.withColumn("capacity", remaining).drop("used", "lifted")


def _with_prior_usage(demands: DataFrame, condition: Column, size: int) -> DataFrame:
    aggregates = {
        "used": ("sum", when(condition, col("amount"))),
        "lifted": ("max", condition & col("lifts")),
    }
    running = with_running_aggregates(demands, "resource", ["seq"], aggregates, size)
    return running.fillna({"used": 0, "lifted": False})


def _evaluate_claims(claims: DataFrame, size: int) -> DataFrame:
    """Pass demands that fit even after all earlier ones, and fail those that do not fit alone."""
    headroom = col("capacity") - col("amount")
    passes = when(headroom.isNull() | (headroom >= col("used")), True)
    passes = passes.when((headroom < 0) & ~col("lifted"), False)
    with_usage = _with_prior_usage(claims, lit(True), size)
    return with_usage.select(*claims.columns, passes.alias("passes"))


def _deduct_granted_claims(claims: DataFrame, size: int) -> DataFrame:
    return _with_remaining_capacity(claims, col("granted"), size).where(~col("granted"))


def _decide_sequentially(requests: Iterable[list]) -> Iterator[bool]:
    """Yield whether each request is granted. Null amounts and capacities arrive as NaN and pass."""
    used = defaultdict(float)
    for demands in requests:
        exceeds_capacity = any(
            row.capacity - used[row.resource] < row.amount for row in demands
        )
        passed = demands[0].granted or not exceeds_capacity
        for row in demands if passed else ():
            if row.lifts:
                used[row.resource] = -math.inf
            elif not math.isnan(row.amount):
                used[row.resource] += row.amount
        yield passed


def _aggregate_granted_demands(served: pd.DataFrame) -> pd.DataFrame:
    """Aggregate the granted demands into one row per resource."""
    grouped = served.groupby("resource")
    amount = grouped["amount"].transform("sum")
    lifts = grouped["lifts"].transform("any")
    return served.assign(amount=amount, lifts=lifts).drop_duplicates("resource")
