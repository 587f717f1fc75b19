"""Delete rows according to the schema's foreign key actions: cascade, set null or restrict."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillbook.operators.cascade import CascadeDelete
from tillbook.operators.joins import distinct_ids, with_match_flag
from tillbook.operators.rows import union_all
from tillbook.reports.customers import inactive_customers
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse


def delete_inactive_customers(
    warehouse: Warehouse,
    today: date | None = None,
    years: int = 2,
    ignore_anonymous_orders: bool = False,
) -> DataFrame:
    """Delete customers with no order in the last `years`, cascading to orders, items and payments.

    Nothing is deleted if a recent order has no customer, unless `ignore_anonymous_orders` is
    set. Returns each deleted customer with the counts of dependent rows deleted.
    """
    customers = warehouse["customers"]
    orders = warehouse["store_orders"]
    inactive = inactive_customers(
        customers, orders, today, years, ignore_anonymous_orders
    )
    inactive = materialize(inactive.select("customer_id", "name"))
    cascade = CascadeDelete(
        warehouse, "customers", inactive.select("customer_id"), reused=True
    )
    warehouse.commit(replace=cascade.new_tables())
    counts = cascade.row_counts(
        orders_deleted="store_orders",
        items_deleted="order_items",
        payments_deleted="payments",
    )
    return inactive.join(counts, "customer_id")


def delete_orders(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete orders, cascading to their items and payments. Stock is not restored.

    Returns each requested order_id with existed_before, items_deleted, payments_deleted, and
    exists_after, which is checked against the committed table.
    """
    counts = {"items_deleted": "order_items", "payments_deleted": "payments"}
    report = _apply_deletes(warehouse, "store_orders", requests, **counts)
    existed_before = (col("status") == "deleted").alias("existed_before")
    report = report.select("order_id", existed_before, *counts)
    remaining = warehouse["store_orders"].select("order_id")
    return with_match_flag(report, "order_id", remaining, "exists_after")


def delete_suppliers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete suppliers, cascading to products and their order items, unless blocked by a shipment.

    Returns each requested supplier_id with its status, products_deleted and items_deleted.
    """
    counts = {"products_deleted": "products", "items_deleted": "order_items"}
    return _apply_deletes(warehouse, "suppliers", requests, **counts)


def delete_stores(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete stores with no monthly figures and set store_id to null on their orders and employees.

    Returns each requested store_id with its status, orders_cleared and employees_cleared.
    """
    counts = {"orders_cleared": "store_orders", "employees_cleared": "employees"}
    return _apply_deletes(warehouse, "stores", requests, **counts)


def validate_deletes(
    tables: Mapping[str, DataFrame], table: str, requests: DataFrame
) -> DataFrame:
    """Return one row per requested key, with the status 'unknown', 'blocked' or 'deleted'."""
    key = RETAIL_TABLES[table].key
    requested_keys = with_match_flag(
        distinct_ids(requests, key), key, tables[table].select(key), "known"
    )
    blockers = CascadeDelete(
        tables, table, requested_keys.filter("known").select(key)
    ).blockers()
    requested_keys = with_match_flag(
        requested_keys, key, blockers.select("target_id").distinct(), "blocked"
    )
    status = when(~col("known"), "unknown").when(col("blocked"), "blocked")
    return requested_keys.select(key, status.otherwise("deleted").alias("status"))


def delete_blockers(
    tables: Mapping[str, DataFrame], requests: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the foreign key references that block each table's deletes, without deleting anything.

    Columns: target_table, target_id, referenced_id, blocking_table and blocking_rows.
    """
    reports = []
    for table, table_requests in requests.items():
        key = RETAIL_TABLES[table].key
        existing_keys = (
            tables[table]
            .join(distinct_ids(table_requests, key), key, "semi")
            .select(key)
        )
        blockers = CascadeDelete(tables, table, existing_keys).blockers()
        reports.append(blockers.select(lit(table).alias("target_table"), "*"))
    return union_all(reports)


def _apply_deletes(
    warehouse: Warehouse, table: str, requests: DataFrame, **counts: str
) -> DataFrame:
    key = RETAIL_TABLES[table].key
    results = materialize(validate_deletes(warehouse, table, requests))
    keys_to_delete = results.filter(col("status") == "deleted").select(key)
    cascade = CascadeDelete(warehouse, table, keys_to_delete, reused=True)
    warehouse.commit(replace=cascade.new_tables())
    return results.join(cascade.row_counts(**counts), key, "left").fillna(
        0, list(counts)
    )
