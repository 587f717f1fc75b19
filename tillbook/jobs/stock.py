"""Jobs that update product stock. Stock never goes below zero, and null stock stays null.

Summed quantities can overflow an int, so these jobs store stock as a bigint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when

from tillbook.operators.joins import apply_patch
from tillbook.operators.rows import align_to_schema
from tillbook.quality.rules import with_defaults
from tillbook.reports import inventory
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.scratch import materialize, materialize_with_count
from tillbook.sources.warehouse import Warehouse

ITEMS = RETAIL_TABLES["order_items"]
SHIPMENTS = RETAIL_TABLES["shipments"]
REQUEST_LOG = "stock_request_log"
REJECTED_REQUESTS = "rejected_stock_requests"
REJECTED_ITEMS = "rejected_item_records"


def correct_stock(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply signed stock adjustments in request order.

    Every decision is logged to `stock_request_log`. Requests already in the log are skipped, so
    reruns are idempotent. Returns request_id, product_id, status and stock_after.
    """
    products = warehouse["products"]
    requests = requests.select("request_id", "product_id", "quantity")
    requests = warehouse.new_rows(REQUEST_LOG, requests, "request_id")
    staged_log = warehouse.write(
        REQUEST_LOG, evaluate_stock_changes(requests, products, "request_id")
    )
    decisions = staged_log.read(warehouse.spark)
    rejected = decisions.filter(col("status") != "applied")
    warehouse.commit(
        replace={
            "products": with_updated_stock(
                products, get_final_stock(decisions, "request_id")
            )
        },
        append={REQUEST_LOG: staged_log, REJECTED_REQUESTS: rejected},
    )
    return decisions.drop("quantity")


def restock(warehouse: Warehouse, shipments: DataFrame) -> DataFrame:
    """Overwrite the shipments table and add each product's shipped total to its stock.

    Identical shipment rows are deduplicated. Returns one row per product with shipments:
    product_id, name, old_stock, shipped, refused (stock would go negative) and new_stock.
    """
    products = warehouse["products"]
    unique_shipments = align_to_schema(
        with_defaults(shipments, SHIPMENTS), SHIPMENTS.struct
    ).distinct()
    unique_shipments = warehouse.write("shipments", unique_shipments)
    shipped_totals = unique_shipments.read(warehouse.spark).groupBy("product_id")
    shipped_totals = shipped_totals.agg(F.sum("quantity").alias("shipped"))
    old_stock = col("stock").cast("long")
    is_rejected = coalesce(old_stock + col("shipped") < 0, lit(False))
    report = products.join(shipped_totals, "product_id").select(
        "product_id",
        "name",
        old_stock.alias("old_stock"),
        "shipped",
        is_rejected.alias("refused"),
        when(is_rejected, old_stock)
        .otherwise(old_stock + col("shipped"))
        .alias("new_stock"),
    )
    stock = report.select("product_id", col("new_stock").alias("stock"))
    warehouse.commit(
        replace={
            "shipments": unique_shipments,
            "products": with_updated_stock(products, stock),
        }
    )
    return report


def load_items_each(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Load the items that pass the stock check, decrement stock, and quarantine the rest.

    Items already loaded or quarantined are skipped, so reruns are idempotent. Returns
    order_item_id, product_id, status and stock_after for each new item.
    """
    spark = warehouse.spark
    products = warehouse["products"]
    decisions = inventory.item_decisions(_filter_new_items(warehouse, items), products)
    accepted, rejected = warehouse.split(
        "order_items", decisions, col("status") == "accepted"
    )
    stock = get_final_stock(accepted.read(spark), "order_item_id")
    warehouse.commit(
        replace={"products": with_updated_stock(products, stock)},
        append={"order_items": accepted.only(ITEMS.columns), REJECTED_ITEMS: rejected},
    )
    processed = accepted.read(spark).unionByName(rejected.read(spark))
    return processed.select("order_item_id", "product_id", "status", "stock_after")


def load_items_together(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Load a batch of items only if there is enough stock for the entire batch.

    Returns each product's first shortfall. If there are any shortfalls, no table is modified.
    """
    shortfalls = inventory.first_shortfalls(
        _filter_new_items(warehouse, items), warehouse["products"]
    )
    shortfalls, shortfall_count = materialize_with_count(shortfalls)
    if not shortfall_count:
        load_items_each(warehouse, items)
    return shortfalls


def decrement_stock(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Decrement stock for the items that pass the stock check; see `inventory.closing_stock`."""
    products = warehouse["products"]
    closing_stock = materialize(inventory.closing_stock(items, products))
    stock = closing_stock.select("product_id", col("closing_stock").alias("stock"))
    warehouse.commit(replace={"products": with_updated_stock(products, stock)})
    return closing_stock


def evaluate_stock_changes(
    changes: DataFrame, products: DataFrame, order_by: str
) -> DataFrame:
    """Apply signed quantities sequentially, adding `status` and `stock_after` to each row.

    The status is 'unknown' if the product does not exist, 'refused' if stock would go negative,
    and 'applied' otherwise.
    """
    balances = inventory.apply_stock_changes(
        changes, products, order_by, col("quantity")
    )
    status = when(~col("listed"), "unknown").when(col("applied"), "applied")
    decisions = balances.select(
        *changes.columns,
        status.otherwise("refused").alias("status"),
        col("balance").alias("stock_after"),
    )
    without_product = changes.filter(isnull("product_id")).withColumn(
        "status", lit("unknown")
    )
    return decisions.unionByName(without_product, allowMissingColumns=True)


def get_final_stock(decisions: DataFrame, order_by: str) -> DataFrame:
    """Return product_id and the latest `stock` for products with an applied or accepted change."""
    applied = decisions.filter(col("status").isin("applied", "accepted"))
    return applied.groupBy("product_id").agg(
        max_by("stock_after", order_by).alias("stock")
    )


def with_updated_stock(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Cast product stock to bigint and update it from `stock`, matching on product_id."""
    return apply_patch(
        products.withColumn("stock", col("stock").cast("long")), "product_id", stock
    )


def _filter_new_items(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    not_loaded = warehouse.new_rows(
        ITEMS.name, align_to_schema(items, ITEMS.struct), ITEMS.key
    )
    return warehouse.new_rows(REJECTED_ITEMS, not_loaded, ITEMS.key)
