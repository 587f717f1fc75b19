"""A running balance per key that rejects any change that would make it negative.

This is not a cumulative sum: from a balance of 10, the changes -6, -7 and -4 leave 0, because the
-7 is rejected. Each decision depends on all earlier ones, so changes must be scanned in order.

Keys that fit one task are shuffled, sorted and scanned in a single pass. The changes of a hot key
are instead range-partitioned into evenly sized slices, which are scanned in parallel. A slice that
continues a key needs the previous slice's closing balance, which is estimated at first. Each scan
also reports the range of opening balances for which its decisions hold, so most estimates are
corrected arithmetically and only the remaining slices are rescanned.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from tillbook.operators.ordered import SLICE_COLUMN, range_partition, split_hot_keys

# Opening balances carried over from the previous slice, keyed by (slice id, key).
_CarriedBalances = Mapping[tuple[int, int], float]


class _SliceSummary(NamedTuple):
    """The result of scanning one key's changes in one slice. NaN represents a null balance."""

    opening: float
    closing: float
    total: float
    lowest_total: float
    lowest_applied: float
    highest_refused: float

    def closing_from(self, opening: float) -> float | None:
        """Return the closing balance for another opening balance, or None if a rescan is needed."""
        if math.isnan(opening) or math.isnan(self.closing):
            return math.nan
        if opening + self.lowest_total >= 0:
            return opening + self.total
        offset = opening - self.opening
        if self.highest_refused + offset < 0 <= self.lowest_applied + offset:
            return self.closing + offset
        return None

    def likely_closing_from(self, opening: float) -> float:
        """Estimate the closing balance. After a rejection it tends not to depend on `opening`."""
        has_rejection = self.highest_refused > -math.inf
        return self.closing if has_rejection else max(opening + self.total, 0.0)


def compute_non_negative_balance(
    changes: DataFrame,
    accounts: DataFrame,
    order_by: str,
    change: Column,
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join changes to their accounts, and add the `applied` flag and the resulting `balance`.

    `accounts` has the key as its first column, which must not be null in `changes`, and the
    `opening` balance. `order_by` is unique within a key, and amounts are integers. A null change
    or opening balance is applied and leaves the balance null, so that every later change of the
    key is applied too. Pass `key_counts` if the changes have been counted by key already.
    """
    key = accounts.columns[0]
    scan_columns = {"_key": col(key), "_change": change}
    schema = changes.join(accounts, key, how).schema
    columns = schema.fieldNames()
    schema = StructType(list(schema)).add("applied", "boolean").add("balance", "long")

    def with_balances(df: DataFrame, carried: _CarriedBalances) -> DataFrame:
        def apply_changes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, tentative, balance in _scan_partition(batches, carried):
                new_columns = [
                    pa.array(~(tentative < 0)),
                    pa.array(balance, "int64", from_pandas=True),
                ]
                yield pa.record_batch(
                    batch.select(columns).columns + new_columns, schema.names
                )

        return df.mapInArrow(apply_changes, schema)

    if key_counts is None:
        key_counts = changes.groupBy(key).count()
    regular_df, hot_df = split_hot_keys(changes, key_counts)
    regular_df = (
        regular_df.join(accounts, key, how)
        .repartition(key)
        .sortWithinPartitions(key, order_by)
    )
    regular_df = with_balances(regular_df.withColumns(scan_columns), {})
    if hot_df is None:
        return regular_df
    slices = range_partition(
        hot_df.join(accounts, key, how), key, order_by
    ).withColumns(scan_columns)
    return regular_df.unionByName(
        with_balances(slices, _compute_carried_balances(slices))
    )


def _compute_carried_balances(slices: DataFrame) -> _CarriedBalances:
    """Compute the opening balance of each key that continues from the previous slice."""
    key_ranges = sorted(
        slices.groupBy(SLICE_COLUMN).agg(F.min("_key"), F.max("_key")).collect()
    )
    boundaries = [
        (slice_id, next_slice_id, last_key)
        for (slice_id, _, last_key), (next_slice_id, first_key, _) in pairwise(
            key_ranges
        )
        if last_key == first_key
    ]
    carried: dict[tuple[int, int], float] = {}
    summaries: dict[int, _SliceSummary] = {}
    pending = {slice_id: key for slice_id, _, key in boundaries}
    while pending:
        summaries |= _summarize_last_keys(slices, pending, dict(carried))
        pending = {}
        for slice_id, next_slice_id, key in boundaries:
            opening = carried.get((slice_id, key), summaries[slice_id].opening)
            closing = summaries[slice_id].closing_from(opening)
            if closing is None:
                pending[slice_id] = key
                closing = summaries[slice_id].likely_closing_from(opening)
            carried[next_slice_id, key] = closing
    return carried


def _summarize_last_keys(
    slices: DataFrame, last_keys: Mapping[int, int], carried: _CarriedBalances
) -> dict[int, _SliceSummary]:
    """Scan the last key of each given slice, and collect one summary per slice."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch, change, tentative, balance in _scan_partition(batches, carried):
            slice_id = batch[SLICE_COLUMN][0].as_py()
            summary = summary or _SliceSummary(
                tentative[0] - change[0], 0.0, 0.0, math.inf, math.inf, -math.inf
            )
            totals = summary.total + np.cumsum(change)
            summary = summary._replace(
                closing=balance[-1],
                total=totals[-1],
                lowest_total=totals.min(initial=summary.lowest_total),
                lowest_applied=tentative[tentative >= 0].min(
                    initial=summary.lowest_applied
                ),
                highest_refused=tentative[tentative < 0].max(
                    initial=summary.highest_refused
                ),
            )
        if summary:
            yield pa.record_batch({"slice": [slice_id], "run": [list(summary)]})

    # Safe to broadcast: one row per slice, so its size is bounded by the number of partitions.
    target_keys = pa.table(
        {SLICE_COLUMN: list(last_keys), "_key": list(last_keys.values())}
    )
    target_keys = broadcast(slices.sparkSession.createDataFrame(target_keys))
    df = slices.select(SLICE_COLUMN, "_key", "_change", "opening").join(
        target_keys, [SLICE_COLUMN, "_key"], "semi"
    )
    summaries = df.mapInArrow(summarize, "slice long, run array<double>").collect()
    return {slice_id: _SliceSummary(*summary) for slice_id, summary in summaries}


def _scan_partition(
    batches: Iterable[pa.RecordBatch], carried: _CarriedBalances
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Scan a sorted partition, yielding (batch, changes, tentative balances, actual balances)."""
    last_key, last_balance = None, math.nan
    for batch in filter(len, batches):
        keys = batch["_key"].to_numpy()
        changes, openings = (
            batch[name].cast("float64").to_numpy(zero_copy_only=False)
            for name in ("_change", "opening")
        )
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        openings = openings[starts]
        first_key = keys[0].item()
        if first_key == last_key:
            openings[0] = last_balance
        elif carried:
            openings[0] = carried.get(
                (batch[SLICE_COLUMN][0].as_py(), first_key), openings[0]
            )
        tentative, balances = _non_negative_running_sums(changes, starts, openings)
        last_key = keys[-1].item()
        last_balance = balances[-1]
        yield batch, changes, tentative, balances


def _non_negative_running_sums(
    changes: np.ndarray, starts: np.ndarray, openings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's tentative and actual balance, for keys beginning at the indices `starts`.

    Until a key's first rejection both are a plain cumulative sum, so only the rows from there on
    are processed sequentially. Nulls are NaN, which is never negative and propagates to later rows.
    """
    ends = np.append(starts[1:], len(changes))
    group_ids = np.repeat(np.arange(len(starts)), ends - starts)

    def cumsum_by_key(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values)
        return sums - (sums - values)[starts][group_ids]

    tentative = openings[group_ids] + cumsum_by_key(np.nan_to_num(changes))
    tentative[cumsum_by_key(np.isnan(changes)) > 0] = math.nan
    balances = tentative.copy()

    overdrawn = np.flatnonzero(tentative < 0)
    for first_rejected in overdrawn[
        np.unique(group_ids[overdrawn], return_index=True)[1]
    ]:
        tail = slice(first_rejected, ends[group_ids[first_rejected]])
        prior_balance = (tentative[first_rejected] - changes[first_rejected]).item()
        running = np.array(
            list(
                accumulate(
                    changes[tail].tolist(), _add_unless_overdrawn, initial=prior_balance
                )
            )
        )
        tentative[tail], balances[tail] = running[:-1] + changes[tail], running[1:]
    return tentative, balances


def _add_unless_overdrawn(balance: float, change: float) -> float:
    return balance if balance + change < 0 else balance + change
