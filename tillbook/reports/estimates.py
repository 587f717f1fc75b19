"""Fast summaries of large tables, using partial aggregates that Spark merges across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    isnotnull,
    percentile_approx,
    year,
)


def active_customers(
    orders: DataFrame, stores: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate distinct customers per store and year, and per year overall (null store_id).

    The HyperLogLog estimate has a relative standard error of `relative_error` and is unaffected
    by duplicates or row order.
    """
    valid_orders = orders.filter(isnotnull("customer_id")).join(
        stores, "store_id", "semi"
    )
    purchases = valid_orders.select(
        "store_id", year("order_date").alias("year"), "customer_id"
    )
    grouped = purchases.groupingSets(
        [["store_id", "year"], ["year"]], "store_id", "year"
    )
    estimate = approx_count_distinct("customer_id", relative_error)
    return grouped.agg(estimate.alias("active_customers"))


def order_value_quantiles(
    orders: DataFrame, stores: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Return order_count and the approximate p50, p90 and p99 order totals per store.

    Each percentile is an actual order total with a rank error of at most order_count / `accuracy`.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    orders_with_total = orders.filter(isnotnull("total_amount"))
    summary = orders_with_total.groupBy("store_id").agg(
        count("*").alias("order_count"),
        percentile_approx("total_amount", list(percentiles.values()), accuracy).alias(
            "totals"
        ),
    )
    quantiles = [
        col("totals")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    return summary.join(stores, "store_id", "semi").select(
        "store_id", "order_count", *quantiles
    )


def top_products(items: DataFrame, top: int = 50) -> DataFrame:
    """Return the `top` products by estimated_units, breaking ties by lowest product_id.

    The totals are exact. Each task pre-aggregates before the shuffle and keeps only its `top`
    products after it, which is faster than passing every item through a sketch.
    """
    sold_items = items.filter(isnotnull("product_id") & (col("quantity") > 0))
    units = sold_items.groupBy("product_id").agg(
        F.sum("quantity").alias("estimated_units")
    )
    return units.orderBy(desc("estimated_units"), "product_id").limit(top)
