"""Revenue tables updated incrementally from order and item streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import coalesce_zero, total
from tillbook.reports.sales import revenue_by_store_name_month
from tillbook.sources.stored import Partitioning
from tillbook.sources.warehouse import Upsert, Warehouse
from tillbook.streaming.runtime import start

DAILY_REVENUE_TABLE = "daily_store_revenue"
MONTHLY_REVENUE_TABLE = "monthly_store_revenue"

_QUARTERLY_PARTITIONING = Partitioning("unix_date(order_date)", span=91)
_YEARLY_PARTITIONING = Partitioning("year", span=1)


def track_daily_revenue(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain order_count and total_revenue per known store and day in `daily_store_revenue`.

    The streaming state has one row per store and day, regardless of order volume.
    """
    group_keys = ["store_id", "order_date"]
    totals = orders.groupBy(group_keys).agg(
        count("*").alias("order_count"),
        coalesce_zero(total("total_amount")).alias("total_revenue"),
    )

    def process_batch(updated_totals: DataFrame) -> None:
        known_store_totals = updated_totals.join(
            warehouse["stores"], "store_id", "semi"
        )
        warehouse.commit(
            upsert={
                DAILY_REVENUE_TABLE: Upsert(
                    known_store_totals, group_keys, by=_QUARTERLY_PARTITIONING
                )
            }
        )

    return start(
        warehouse,
        DAILY_REVENUE_TABLE,
        totals,
        process_batch,
        every,
        output_mode="update",
    )


def track_monthly_revenue(
    warehouse: Warehouse, items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain item revenue per store name, year and month in `monthly_store_revenue`.

    A stream-static join would scan all orders for every batch. Instead, each batch reads only the
    partitions of the orders it references and adds its revenue to the stored monthly totals.
    """
    group_keys = ["store_name", "year", "month"]

    def process_batch(batch: DataFrame) -> None:
        orders = warehouse.near("store_orders", batch, "order_id")
        batch_revenue = revenue_by_store_name_month(warehouse["stores"], orders, batch)
        existing_revenue = warehouse.get(MONTHLY_REVENUE_TABLE, batch_revenue.limit(0))
        merged = (
            batch_revenue.withColumn("new", lit(True))
            .unionByName(existing_revenue, allowMissingColumns=True)
            .groupBy(group_keys)
            .agg(
                total("monthly_revenue").alias("monthly_revenue"),
                F.max("new").alias("new"),
            )
        )
        updates = merged.filter("new").drop("new")
        warehouse.commit(
            upsert={
                MONTHLY_REVENUE_TABLE: Upsert(
                    updates, group_keys, by=_YEARLY_PARTITIONING
                )
            }
        )

    line_items = items.select("order_id", "quantity", "price")
    return start(warehouse, MONTHLY_REVENUE_TABLE, line_items, process_batch, every)
