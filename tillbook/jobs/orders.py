"""Insert manually entered orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from tillbook.operators.joins import with_match_flag
from tillbook.operators.rows import first_per_key
from tillbook.quality.rules import bad_value, parse_order_values
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

ORDERS_TABLE = RETAIL_TABLES["store_orders"]
QUARANTINE_TABLE = "rejected_order_requests"


def insert_orders(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Parse, validate and insert orders. Returns the new orders, each with its request_id.

    Requests with an invalid value or an unknown customer or store are quarantined in
    `rejected_order_requests` with a reason. Of the rest, only the first request for each new
    order id is inserted, so rerunning a batch inserts nothing.
    """
    validated = parse_order_requests(requests)
    for foreign_key in ORDERS_TABLE.foreign_keys:
        parent_keys = warehouse[foreign_key.parent].select(
            RETAIL_TABLES[foreign_key.parent].key
        )
        validated = with_match_flag(validated, foreign_key.name, parent_keys, "known")
        orphan_reason = when(
            isnotnull(foreign_key.name) & ~col("known"),
            f"{foreign_key.name} is unknown",
        )
        validated = validated.withColumn(
            "reason", coalesce("reason", orphan_reason)
        ).drop("known")
    validated = materialize(validated)

    valid_orders = validated.filter(isnull("reason")).select(
        *ORDERS_TABLE.columns, "request_id"
    )
    deduplicated = first_per_key(valid_orders, ["order_id"], "request_id")
    staged = warehouse.write(
        "store_orders", warehouse.new_rows("store_orders", deduplicated, "order_id")
    )
    rejected = validated.filter(isnotnull("reason")).select(*requests.columns, "reason")
    rejected = warehouse.new_rows(QUARANTINE_TABLE, rejected, "request_id")
    warehouse.commit(
        append={
            "store_orders": staged.only(ORDERS_TABLE.columns),
            QUARANTINE_TABLE: rejected,
        }
    )
    return staged.read(warehouse.spark)


def parse_order_requests(requests: DataFrame) -> DataFrame:
    """Add order_date, total_amount, and a `reason` if a value fails parsing or validation."""
    parse_errors = [
        when(
            col(status_column).isin("malformed", "overflow"),
            concat(lit(f"{text_column}: "), status_column),
        )
        for text_column, status_column in (
            ("date_text", "date_status"),
            ("amount_text", "amount_status"),
        )
    ]
    reason = coalesce(*parse_errors, bad_value(ORDERS_TABLE))
    parsed = parse_order_values(requests).withColumn("reason", reason)
    return parsed.drop("date_status", "amount_status")
