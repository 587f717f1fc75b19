"""Streaming jobs that validate payments and reconcile them with orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators.joins import with_match_flag
from tillbook.quality.rules import bad_value
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.warehouse import Upsert, Warehouse
from tillbook.streaming.runtime import start, read_matching_rows

PAYMENTS_TABLE = RETAIL_TABLES["payments"]
REJECTED_PAYMENTS_TABLE = "rejected_payment_records"
OPEN_ORDERS_TABLE = "open_orders"
LEDGER_TABLE = "order_ledger"


def load_payments(
    warehouse: Warehouse, payments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert valid rows into `payments` by payment_id and quarantine invalid rows with a reason.

    Deduplication keeps the row with the earliest date, then the lowest order_id, amount and
    method, with nulls last. The result is independent of arrival order.
    """
    dedup_order = struct(
        "payment_date",
        isnull("order_id"),
        "order_id",
        isnull("amount"),
        "amount",
        "payment_method",
    )

    def process_batch(batch: DataFrame) -> None:
        orders = warehouse.near("store_orders", batch, "order_id").select("order_id")
        unknown_order_reason = when(
            isnotnull("order_id") & ~col("known"), "order_id is unknown"
        )
        reason = coalesce(bad_value(PAYMENTS_TABLE), unknown_order_reason).alias(
            "reason"
        )
        validated = with_match_flag(batch, "order_id", orders, "known").select(
            *batch.columns, reason
        )

        valid_payments = validated.filter(isnull("reason")).drop("reason")
        versions = valid_payments.unionByName(
            read_matching_rows(warehouse, "payments", batch, "payment_id")
        )
        deduplicated = versions.groupBy("payment_id").agg(
            F.min(dedup_order).alias("best")
        )
        deduplicated = deduplicated.select("payment_id", "best.*")
        warehouse.commit(
            upsert={
                "payments": Upsert(
                    deduplicated.select(PAYMENTS_TABLE.columns), ["payment_id"]
                )
            },
            append={REJECTED_PAYMENTS_TABLE: validated.filter(isnotnull("reason"))},
        )

    return start(warehouse, "payment_load", payments, process_batch, every)


def track_open_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    payments: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the orders that are not fully paid in `open_orders`, with their open_amount.

    Both streams are appended to `order_ledger`, and each batch recomputes the balances of the
    affected orders. A payment can therefore arrive before its order or any time after it without
    in-memory state. Redelivered payment records are deduplicated. An order is removed from
    `open_orders` once paid and reinserted if a refund reopens it.
    """
    total_amount = F.max("total_amount")
    paid_total = coalesce(F.sum("amount"), lit(0))

    def process_batch(batch: DataFrame) -> None:
        entries = batch.unionByName(
            read_matching_rows(warehouse, LEDGER_TABLE, batch, "order_id")
        )
        balances = entries.distinct().groupBy("order_id")
        balances = balances.agg(
            total_amount.alias("total_amount"),
            paid_total.cast(TOTAL_TYPE).alias("paid_total"),
            (total_amount - paid_total).cast(TOTAL_TYPE).alias("open_amount"),
        )
        # Most orders are paid immediately. Only previously open orders need a delete written.
        previously_open = read_matching_rows(
            warehouse, OPEN_ORDERS_TABLE, batch, "order_id"
        ).select("order_id")
        is_paid = col("open_amount") <= 0
        updates = with_match_flag(balances, "order_id", previously_open, "was_open")
        updates = updates.filter(col("was_open") | ~is_paid).drop("was_open")
        warehouse.commit(
            append={LEDGER_TABLE: batch},
            upsert={OPEN_ORDERS_TABLE: Upsert(updates, ["order_id"], remove=is_paid)},
        )

    order_totals = orders.select("order_id", "total_amount")
    entries = order_totals.unionByName(payments, allowMissingColumns=True).filter(
        isnotnull("order_id")
    )
    return start(warehouse, OPEN_ORDERS_TABLE, entries, process_batch, every)
