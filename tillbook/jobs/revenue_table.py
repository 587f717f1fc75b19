"""Incrementally maintain a materialized monthly revenue table.

Each order's contribution is recorded in a ledger when it is added, and the recorded values are
subtracted when it is removed. The ledger also makes both jobs idempotent: an order is added at
most once and removed at most once, regardless of batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillbook.functions.money import line_revenue, total
from tillbook.operators.joins import (
    distinct_ids,
    id_batch_conditions,
    id_range_condition,
)
from tillbook.reports.sales import year_and_month
from tillbook.sources.stored import Partitioning
from tillbook.sources.warehouse import Upsert, Warehouse

REVENUE_TABLE = "monthly_revenue"
ADDED_ORDERS_TABLE = "monthly_revenue_added_orders"
REMOVED_ORDERS_TABLE = "monthly_revenue_removed_orders"

_STORE_MONTH_KEY = ["store_id", "year", "month"]
_MEASURE_COLUMNS = ["item_count", "priced_count", "monthly_revenue"]


def add_orders(warehouse: Warehouse, orders: DataFrame, items: DataFrame) -> None:
    """Add a batch of orders and their items. Late-arriving orders update their original month."""
    entries = _build_new_ledger_entries(
        warehouse, orders, items, id_range_condition(orders, "order_id")
    )
    _commit_ledger_entries(warehouse, ADDED_ORDERS_TABLE, entries, sign=1)


def backfill(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, batches: int = 1
) -> None:
    """Backfill orders in batches of ascending ids, so an interruption loses at most one batch."""
    for batch_number, batch_filter in enumerate(
        id_batch_conditions(orders, "order_id", batches), start=1
    ):
        entries = _build_new_ledger_entries(
            warehouse, orders.filter(batch_filter), items, batch_filter
        )
        _commit_ledger_entries(
            warehouse,
            ADDED_ORDERS_TABLE,
            entries,
            sign=1,
            final=batch_number == batches,
        )


def remove_orders(warehouse: Warehouse, requests: DataFrame) -> None:
    """Subtract the requested orders from the totals, deleting rows with no remaining items."""
    if ADDED_ORDERS_TABLE not in warehouse:
        return
    entries = warehouse[ADDED_ORDERS_TABLE].join(
        distinct_ids(requests, "order_id"), "order_id", "semi"
    )
    _commit_ledger_entries(
        warehouse,
        REMOVED_ORDERS_TABLE,
        warehouse.new_rows(REMOVED_ORDERS_TABLE, entries, "order_id"),
        sign=-1,
    )


def monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current revenue table: store_id, year, month, item_count and monthly_revenue."""
    return warehouse[REVENUE_TABLE].drop("priced_count")


def _build_new_ledger_entries(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, batch_filter: Column
) -> DataFrame:
    """Build one entry per new order, reading items and the ledger only in the batch's id range."""
    order_totals = items.filter(batch_filter).groupBy("order_id")
    order_totals = order_totals.agg(
        count("*").alias("item_count"),
        count(line_revenue()).alias("priced_count"),
        total(line_revenue()).alias("monthly_revenue"),
    )
    new_orders = orders.join(warehouse["stores"], "store_id", "semi")
    if ADDED_ORDERS_TABLE in warehouse:
        new_orders = new_orders.join(
            warehouse[ADDED_ORDERS_TABLE].filter(batch_filter), "order_id", "anti"
        )
    return new_orders.select("order_id", "store_id", *year_and_month()).join(
        order_totals, "order_id"
    )


def _commit_ledger_entries(
    warehouse: Warehouse,
    ledger_table: str,
    entries: DataFrame,
    sign: int,
    final: bool = True,
) -> None:
    """Append entries to a ledger and upsert the affected monthly totals in a single commit."""
    staged = warehouse.write(ledger_table, entries)
    signed_sums = [
        (F.sum(name) if sign > 0 else -F.sum(name)).alias(name)
        for name in _MEASURE_COLUMNS
    ]
    monthly_totals = (
        staged.read(warehouse.spark).groupBy(_STORE_MONTH_KEY).agg(*signed_sums)
    )
    if REVENUE_TABLE in warehouse:
        monthly_totals = monthly_totals.unionByName(
            warehouse[REVENUE_TABLE].join(monthly_totals, _STORE_MONTH_KEY, "semi")
        )
    merged = monthly_totals.groupBy(_STORE_MONTH_KEY).agg(
        F.sum("item_count").alias("item_count"),
        F.sum("priced_count").alias("priced_count"),
        when(F.sum("priced_count") > 0, total("monthly_revenue")).alias(
            "monthly_revenue"
        ),
    )
    revenue_upsert = Upsert(
        merged, _STORE_MONTH_KEY, col("item_count") == 0, Partitioning("year", span=1)
    )
    warehouse.commit(
        append={ledger_table: staged},
        upsert={REVENUE_TABLE: revenue_upsert},
        final=final,
    )
