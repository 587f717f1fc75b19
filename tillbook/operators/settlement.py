"""Resolve competing requests in parallel, with the same result as sequential processing.

Whether a request is granted depends on which earlier ones were: a rejected request holds no
resources, so it cannot block a later one. Requests that are not transitively linked by shared
resources are independent, so connected components are resolved in parallel, each in request order.

A component too large for one task is a hot key, e.g. when one phone number appears in a third of
all requests. Most of its requests do not depend on the outcome of earlier pending ones, and a few
parallel passes resolve those. Any component that is still too large is split once into slices,
each of which forwards its granted claims directly to the next slice that depends on them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice, tee
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    floor,
    isnull,
    lead,
    lit,
)

from tillbook.operators.components import components_by_shared_value
from tillbook.operators.joins import distinct_ids, force_reshuffle
from tillbook.operators.ordered import split_hot_keys, with_running_aggregates
from tillbook.operators.rows import union_all
from tillbook.session import task_rows
from tillbook.sources.folder import Folder
from tillbook.sources.scratch import materialize, materialize_with_count, scratch_path

SequentialDecider = Callable[[Iterable[list]], Iterator[bool]]

# Sentinel slice numbers for the claims of rejected requests and for "no later slice".
_REJECTED = -1
_NEVER = 2**62


@dataclass(frozen=True)
class ClaimRules:
    """Rules for resolving one type of claim. Claims have the columns seq, resource and granted.

    assess:  takes the claims and their count; adds `passes`, which is null while undecided.
    absorb:  takes the claims and an upper bound on their count; merges in newly granted requests.
    walk:    takes each request's claims in order; yields whether the request is granted.
    lasting: takes the claims of granted requests; reduces them to the state later requests need.
    party:   the column that, like `resource`, links claims that share a value.
    """

    assess: Callable[[DataFrame, int], DataFrame]
    absorb: Callable[[DataFrame, int], DataFrame]
    walk: SequentialDecider
    lasting: Callable[[pd.DataFrame], pd.DataFrame]
    party: str = "seq"


def resolve_claims(claims: DataFrame, num_claims: int, rules: ClaimRules) -> DataFrame:
    """Return the `seq` of every rejected request, given `num_claims` materialized claims.

    `seq` identifies and orders the requests. A request is granted only if all its claims pass.
    """
    if not num_claims:
        return claims.select("seq")
    small_df, hot_df = _split_by_component_size(claims, num_claims, rules.party)
    rejected_dfs = [_resolve_components(small_df, rules.walk)]
    if hot_df is not None:
        hot_rejected_dfs, claims, num_claims = _run_parallel_passes(
            hot_df.drop("component"), rules
        )
        small_df, hot_df = _split_by_component_size(claims, num_claims, rules.party)
        rejected_dfs += [*hot_rejected_dfs, _resolve_components(small_df, rules.walk)]
    if hot_df is not None:
        rejected_dfs.append(_resolve_slices(_assign_slices(hot_df, rules.party), rules))
    return materialize(union_all(rejected_dfs))


def _split_by_component_size(
    claims: DataFrame, num_claims: int, party_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Add `component` and split the claims into components that fit one task and any hot ones."""
    components = components_by_shared_value(claims, party_col, "resource").toDF(
        party_col, "component"
    )
    labelled_df = claims.join(components, party_col, "left")
    labelled_df = labelled_df.withColumn("component", coalesce("component", party_col))
    return split_hot_keys(
        labelled_df, labelled_df.groupBy("component").count(), num_claims
    )


def _iter_rejected_seqs(
    claims: Iterable[tuple], decider: SequentialDecider
) -> Iterator[object]:
    """Evaluate claims already sorted by `seq` and yield the `seq` of each rejected request."""
    requests, requests_copy = tee(
        list(group) for _, group in groupby(claims, attrgetter("seq"))
    )
    return (
        request[0].seq
        for request, granted in zip(requests, decider(requests_copy))
        if not granted
    )


def _resolve_components(claims: DataFrame, decider: SequentialDecider) -> DataFrame:
    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(pdf.itertuples(index=False) for pdf in batches)
        components = groupby(rows, attrgetter("component"))
        rejected_seqs = chain.from_iterable(
            _iter_rejected_seqs(group, decider) for _, group in components
        )
        while chunk := list(islice(rejected_seqs, 10_000)):
            yield pd.DataFrame({"seq": chunk})

    sorted_df = claims.repartition("component").sortWithinPartitions("component", "seq")
    return sorted_df.mapInPandas(resolve_partition, claims.select("seq").schema)


def _run_parallel_passes(
    claims: DataFrame, rules: ClaimRules
) -> tuple[list[DataFrame], DataFrame, int]:
    """Return the requests rejected by parallel passes, the remaining claims and their count.

    Iteration continues while every two passes halve the claim count, so total work is linear.
    """
    claims, num_claims = materialize_with_count(claims)
    rejected_dfs, claim_counts = [], [num_claims]
    while num_claims and (len(claim_counts) < 3 or num_claims <= claim_counts[-3] / 2):
        decisions = materialize(_with_request_decisions(claims, num_claims, rules))
        rejected_dfs.append(decisions.where("refused").select("seq").distinct())
        claims, num_claims = materialize_with_count(
            _filter_contested_claims(decisions, num_claims, rules)
        )
        claim_counts.append(num_claims)
    return rejected_dfs, claims, num_claims


def _with_request_decisions(
    claims: DataFrame, num_claims: int, rules: ClaimRules
) -> DataFrame:
    """Evaluate the claims and add request-level `refused` and `granted` flags."""
    request_window = Window.partitionBy("seq", rules.party)
    passes = col("passes")
    decision_columns = {
        "refused": bool_or(passes.eqNullSafe(False)).over(request_window),
        "granted": bool_and(passes.eqNullSafe(True)).over(request_window),
    }
    return rules.assess(claims, num_claims).withColumns(decision_columns)


def _filter_contested_claims(
    decisions: DataFrame, num_claims: int, rules: ClaimRules
) -> DataFrame:
    """Keep the non-rejected claims on resources that still have an undecided claim."""
    active_claims = decisions.where(~col("refused"))
    contested_resources = distinct_ids(
        active_claims.where(isnull("passes")), "resource"
    )
    return rules.absorb(active_claims.drop("refused", "passes"), num_claims).join(
        contested_resources, "resource", "semi"
    )


def _assign_slices(claims: DataFrame, party_col: str) -> DataFrame:
    """Add each claim's `slice` and the next slices that contain its resource and its party.

    All claims of a request are assigned to the same slice.
    """
    claims = materialize(claims)
    request_keys = list(dict.fromkeys(["seq", party_col]))
    claim_counts = materialize(claims.groupBy("component", *request_keys).count())
    offsets = with_running_aggregates(
        claim_counts, "component", request_keys, {"ahead": ("sum", col("count"))}
    )
    slice_no = floor(coalesce("ahead", lit(0)) / task_rows(claims.sparkSession))
    request_slices = offsets.select(*request_keys, slice_no.alias("slice"))
    claims = sliced_df = materialize(claims.join(request_slices, request_keys))
    for key, next_col in (("resource", "resource_next"), (party_col, "party_next")):
        next_slice = lead("slice", 1, _NEVER).over(
            Window.partitionBy(key).orderBy("slice")
        )
        slice_links = (
            sliced_df.select(key, "slice").distinct().withColumn(next_col, next_slice)
        )
        claims = claims.join(force_reshuffle(slice_links), [key, "slice"])
    return claims


def _resolve_slices(claims: DataFrame, rules: ClaimRules) -> DataFrame:
    """Resolve slices in order, processing the components within each slice in parallel.

    Each slice is a partition directory to which earlier slices append their granted claims.
    """
    spark = claims.sparkSession
    path = scratch_path(claims.sparkSession, "slices")
    decider = rules.walk
    reduce_granted = rules.lasting
    party_col = rules.party

    def resolve_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_rows = pdf.sort_values("seq").itertuples(index=False)
        is_rejected = pdf["seq"].isin(list(_iter_rejected_seqs(sorted_rows, decider)))
        for key, next_col in (("resource", "resource_next"), (party_col, "party_next")):
            pdf[next_col] = pdf.groupby(key)[next_col].transform("max")
        carryover = reduce_granted(pdf[~is_rejected])
        carryover = carryover[carryover["resource_next"] < _NEVER]
        next_slice = (
            carryover[["resource_next", "party_next"]].min(axis=1).astype("int64")
        )
        return pd.concat(
            [
                carryover.assign(granted=True, slice=next_slice),
                pdf[is_rejected].assign(slice=_REJECTED),
            ]
        )

    def read_slice(slice_no: int) -> DataFrame:
        return spark.read.schema(claims.drop("slice").schema).parquet(
            f"{path}/slice={slice_no}"
        )

    claims.write.partitionBy("slice").parquet(path)
    for slice_no in Folder(spark, path).partitions():
        resolved_df = (
            read_slice(slice_no)
            .groupBy("component")
            .applyInPandas(resolve_slice, claims.schema)
        )
        resolved_df.write.partitionBy("slice").parquet(path, mode="append")
    rejected_df = (
        read_slice(_REJECTED)
        if _REJECTED in Folder(spark, path).partitions()
        else claims.limit(0)
    )
    return rejected_df.select("seq").distinct()
