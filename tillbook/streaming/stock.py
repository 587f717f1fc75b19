"""Stock levels updated incrementally from order item and shipment streams.

The products table holds the state between batches, and each batch uses the same operator as the
batch job. Keyed streaming state would cause skew by routing a best seller's rows to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs.stock import get_final_stock, evaluate_stock_changes
from tillbook.reports.inventory import item_decisions
from tillbook.sources.warehouse import Upsert, Warehouse
from tillbook.streaming.runtime import start, filter_new_rows

ITEM_DECISIONS_TABLE = "item_decisions"
SHIPMENT_DECISIONS_TABLE = "shipment_decisions"


def guard_stock(
    warehouse: Warehouse, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Accept or refuse incoming items, append them to `item_decisions`, and reduce stock."""

    def process_batch(batch: DataFrame) -> None:
        products = warehouse.near("products", batch, "product_id")
        _commit_stock_decisions(
            warehouse,
            ITEM_DECISIONS_TABLE,
            item_decisions(batch, products),
            products,
            "order_item_id",
        )

    return start(warehouse, "stock_guard", items, process_batch, every)


def restock(
    warehouse: Warehouse, shipments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming shipments, add them to stock, and log them in `shipment_decisions`.

    A return that would leave stock negative is refused.
    """

    def process_batch(batch: DataFrame) -> None:
        new_shipments = filter_new_rows(
            warehouse, SHIPMENT_DECISIONS_TABLE, batch, "shipment_id"
        )
        new_shipments = new_shipments.select(
            "shipment_id", "product_id", "quantity"
        ).distinct()
        products = warehouse.near("products", batch, "product_id")
        decisions = evaluate_stock_changes(new_shipments, products, "shipment_id")
        _commit_stock_decisions(
            warehouse, SHIPMENT_DECISIONS_TABLE, decisions, products, "shipment_id"
        )

    return start(warehouse, "restock", shipments, process_batch, every)


def restock_summary(warehouse: Warehouse) -> DataFrame:
    """Return the applied and refused shipment counts and current stock for every product."""
    products = warehouse["products"]
    empty_decisions = products.select("product_id", lit("").alias("status")).limit(0)
    counts = warehouse.get(SHIPMENT_DECISIONS_TABLE, empty_decisions).groupBy(
        "product_id"
    )
    counts = counts.agg(
        count_if(col("status") == "applied").alias("applied_count"),
        count_if(col("status") == "refused").alias("refused_count"),
    )
    summary = products.join(counts, "product_id", "left").select(
        *counts.columns, "stock"
    )
    return summary.fillna(0, counts.columns).withColumn(
        "stock", col("stock").cast("long")
    )


def _commit_stock_decisions(
    warehouse: Warehouse,
    log_table: str,
    decisions: DataFrame,
    products: DataFrame,
    order_by: str,
) -> None:
    staged_decisions = warehouse.write(log_table, decisions)
    stock = get_final_stock(staged_decisions.read(warehouse.spark), order_by)
    updates = products.drop("stock").join(stock, "product_id")
    warehouse.commit(
        append={log_table: staged_decisions},
        upsert={"products": Upsert(updates, ["product_id"])},
    )
