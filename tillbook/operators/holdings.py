"""Requests that acquire and release resources, resolved as if they ran sequentially.

Every request belongs to an owner, such as a customer, and is granted if each resource it claims
meets its `need` at that point. A granted request replaces its owner's holdings: an update releases
the old email, and a request that removes the owner releases its id as well.

A holding is an interval of sequence numbers. Its end is bounded below by the owner's next request
that may still end it, and above by the next one that is known to. Comparing a request's `seq` with
the maximum bounds of earlier holdings shows whether a resource is definitely held or definitely not.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from tillbook.operators.joins import distinct_ids, with_match_flag
from tillbook.operators.ordered import with_running_aggregates
from tillbook.operators.settlement import ClaimRules, resolve_claims
from tillbook.sources.scratch import materialize, materialize_with_count

# Preconditions (`need`) on a resource: no other holder, no holder at all, or at least one holder.
FREE = "free"
ABSENT = "absent"
PRESENT = "present"

# Holding durations (`keeps`): until the owner's next granted request, or until it is removed.
UNTIL_CHANGED = "until changed"
UNTIL_REMOVED = "until removed"

_START = -(2**63)
_END = 2**63 - 1


def claim(
    name: Column,
    need: str | None = None,
    rejection_reason: Column | str | None = None,
    keeps: str | None = None,
) -> Column:
    """Build a claim struct. `rejection_reason` is reported for the request if `need` is not met."""
    fields = {"need": need, "refusal": rejection_reason, "keeps": keeps}
    columns = (
        lit(value).cast("string").alias(field) for field, value in fields.items()
    )
    return struct(name.alias("resource"), *columns)


def find_rejections(requests: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the `seq` of each rejected request, with the `refusal` of its first unmet claim.

    `requests` has seq, owner, the boolean `removes`, and `claims`: an array of claims on
    distinct resources, where null resources are ignored and FREE claims come last and share one
    rejection reason. `holdings` has the owner, resource and `keeps` of each initial holding.
    """
    requested = requests.select("*", posexplode("claims").alias("position", "claim"))
    requested = requested.select("seq", "owner", "removes", "position", "claim.*")
    requested, requested_count = materialize_with_count(
        requested.where(isnotnull("resource"))
    )
    initial, initial_count = materialize_with_count(
        _initial_claims(holdings, requested)
    )
    claims = requested.withColumn("granted", lit(False)).unionByName(initial, True)
    claims = claims.withColumn("until", lit(_END))
    size = requested_count + initial_count

    bounded_claims = materialize(
        _with_end_bounds(claims.drop("position", "refusal"), size)
    )
    rejected = resolve_claims(
        bounded_claims,
        size,
        ClaimRules(
            _evaluate_claims,
            _with_end_bounds,
            _decide_sequentially,
            _active_holdings,
            "owner",
        ),
    )
    return _first_unmet_claims(
        with_match_flag(claims, "seq", rejected, "refused"), size
    )


def _initial_claims(holdings: DataFrame, requested: DataFrame) -> DataFrame:
    """Build granted claims for the initial holdings that some precondition depends on.

    Owners without requests are merged into one per resource, since they never release it.
    """
    needed = distinct_ids(requested.where(isnotnull("need")), "resource")
    relevant = holdings.join(needed, "resource", "semi")
    flagged = with_match_flag(
        relevant, "owner", distinct_ids(requested, "owner"), "active"
    )
    owner = when(col("active"), col("owner")).otherwise(
        concat(lit("idle "), "resource")
    )
    deduplicated = flagged.select(owner.alias("owner"), "resource", "keeps").distinct()
    return deduplicated.withColumns(
        {"seq": lit(_START), "removes": lit(False), "granted": lit(True)}
    )


def _with_end_bounds(claims: DataFrame, size: int) -> DataFrame:
    """Set `surely_until` and `until`, the earliest and latest possible end of each holding."""
    seq, granted, removes = map(col, ("seq", "granted", "removes"))
    aggregates = {
        "change": ("min", seq),
        "granted_change": ("min", when(granted, seq)),
        "removal": ("min", when(removes, seq)),
        "granted_removal": ("min", when(granted & removes, seq)),
    }
    df = with_running_aggregates(
        claims, "owner", [seq.desc()], aggregates, size, ties=True
    )

    def get_end_bound(change_col: str, removal_col: str) -> Column:
        ends_on_removal = col("keeps") == UNTIL_REMOVED
        return least(
            "until", when(ends_on_removal, col(removal_col)).otherwise(col(change_col))
        )

    bounds = {
        "surely_until": get_end_bound("change", "removal"),
        "until": get_end_bound("granted_change", "granted_removal"),
    }
    return df.withColumns(bounds).drop(*aggregates)


def _evaluate_claims(claims: DataFrame, size: int) -> DataFrame:
    seq, owner, need, granted = map(col, ("seq", "owner", "need", "granted"))
    is_holding = isnotnull("keeps")
    aggregates = {
        "sure_end": ("max", when(is_holding & granted, col("surely_until"))),
        "last_end": ("max", when(is_holding, col("until"))),
        "first_holder": ("min", when(is_holding, owner)),
        "last_holder": ("max", when(is_holding, owner)),
    }
    df = with_running_aggregates(claims, "resource", ["seq", "owner"], aggregates, size)
    earliest_end, latest_end = (
        coalesce(name, lit(_START)) for name in ("sure_end", "last_end")
    )
    # A holding that ends exactly at this request belongs to the request's owner.
    is_present = when(earliest_end >= seq, True).when(latest_end < seq, False)
    is_sole_holder = (col("first_holder") == owner) & (col("last_holder") == owner)
    is_free = when(earliest_end > seq, False).when(
        (latest_end < seq) | is_sole_holder, True
    )
    passes = (
        when(granted | need.isNull(), True)
        .when(need == FREE, is_free)
        .when(need == PRESENT, is_present)
        .otherwise(~is_present)
    )
    # A holding with a known end has now resolved every precondition it can, so it is dropped.
    is_finalized = granted & (col("surely_until") == col("until"))
    evaluated = df.where(~is_finalized).select(*claims.columns, passes.alias("passes"))
    return evaluated.withColumn("need", when(isnull("passes"), need))


def _first_unmet_claims(claims: DataFrame, size: int) -> DataFrame:
    """Find the reason for each rejection, once all requests are resolved and holdings are exact."""
    is_rejected = col("refused")
    df = _with_end_bounds(claims.withColumn("granted", ~is_rejected), size)
    df = df.where(when(is_rejected, col("need")).otherwise(col("keeps")).isNotNull())
    aggregates = {"last_end": ("max", when(~is_rejected, col("until")))}
    df = with_running_aggregates(df, "resource", ["seq", "owner"], aggregates, size)
    is_held = coalesce("last_end", lit(_START)) > col("seq")
    unmet = df.where(is_rejected & (is_held != (col("need") == PRESENT)))
    return unmet.groupBy("seq").agg(min_by("refusal", "position").alias("refusal"))


def _decide_sequentially(requests: Iterable[list]) -> Iterator[bool]:
    holdings = defaultdict(list)
    last_release = {UNTIL_CHANGED: {}, UNTIL_REMOVED: {}}

    def has_holder(resource: str, seq: int, exclude_owner: str | None = None) -> bool:
        stack, excluded = holdings[resource], []
        while stack:
            row = stack[-1]
            is_active = (
                last_release[row.keeps].get(row.owner, _START) <= row.seq
                and row.until > seq
            )
            if is_active and row.owner != exclude_owner:
                break
            stack.pop()
            excluded += [row] if is_active else []
        found = bool(stack)
        stack += excluded
        return found

    def is_satisfied(row) -> bool:
        if row.granted or row.need is None:
            return True
        if row.need == FREE:
            return not has_holder(row.resource, row.seq, exclude_owner=row.owner)
        return has_holder(row.resource, row.seq) == (row.need == PRESENT)

    for claims in requests:
        passed = all(map(is_satisfied, claims))
        for row in claims if passed else ():
            last_release[UNTIL_CHANGED][row.owner] = row.seq
            if row.removes:
                last_release[UNTIL_REMOVED][row.owner] = row.seq
            if row.keeps:
                holdings[row.resource].append(row)
        yield passed


def _active_holdings(passed: pd.DataFrame) -> pd.DataFrame:
    """Return the holdings that no later request in `passed` has released."""
    seq, owner = passed["seq"], passed["owner"]
    last_change = seq.groupby(owner).transform("max")
    last_removal = seq.where(passed["removes"], _START).groupby(owner).transform("max")
    last_release = last_removal.where(passed["keeps"] == UNTIL_REMOVED, last_change)
    return passed[passed["keeps"].notna() & (seq >= last_release)]
