"""Sales reports.

There are two revenue measures, which may differ: the order header total, and item revenue (price
times quantity). Reports by name merge entities that share a name; reports by id keep them separate.

Facts are pre-aggregated by join key before each join, so skewed keys (such as the web store, the
walk-in customer account and the carrier bag product) each contribute a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    grouping,
    isnotnull,
    lit,
    row_number,
    when,
)

from tillbook.functions.dates import MONTH_LABELS, is_in_month, month_label
from tillbook.functions.money import TOTAL_TYPE, line_revenue, coalesce_zero, total
from tillbook.operators.bounded import repartition_for_aggregation, join_parents
from tillbook.operators.joins import id_range_condition


def top_selling_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return units sold per product, highest first. Products without order items are excluded."""
    units_sold = items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    return (
        _select_id_and_name(products, "product")
        .join(units_sold, "product_id")
        .orderBy(desc_nulls_first("total_quantity_sold"), "product_id")
    )


def store_revenue(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum order header totals per store, highest first. Stores without any get 0.00."""
    totals = orders.groupBy("store_id").agg(
        total("total_amount").alias("total_revenue")
    )
    return (
        _select_id_and_name(stores, "store")
        .join(totals, "store_id", "left")
        .withColumn("total_revenue", coalesce_zero("total_revenue"))
        .orderBy(desc("total_revenue"), "store_id")
    )


def monthly_sales_report(
    stores: DataFrame, orders: DataFrame, items: DataFrame, year: int, month: int
) -> DataFrame:
    """Return item revenue per store name for the given month, highest first."""
    orders = orders.filter(is_in_month("order_date", year, month))
    # The month filter is selective, so joining first drops most items before aggregation.
    order_lines = items.filter(id_range_condition(orders, "order_id")).join(
        orders, "order_id"
    )
    by_store = order_lines.groupBy("store_id").agg(
        total(line_revenue()).alias("revenue")
    )
    return _revenue_by_name(by_store, stores, "store", "monthly_revenue").orderBy(
        desc_nulls_first("monthly_revenue"), "store_name"
    )


def revenue_by_store_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return item `revenue` per store_id, year and month, including null and unknown stores."""
    return _item_revenue(orders, items, "store_id", *year_and_month())


def revenue_by_store_name_month(
    stores: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return item revenue as monthly_revenue per store_name, year and month number."""
    by_store = revenue_by_store_month(orders, items)
    return _revenue_by_name(
        by_store, stores, "store", "monthly_revenue", "year", "month"
    )


def monthly_store_revenue(
    stores: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return item revenue per store name and month, labelled 'Jan' to 'Dec', in calendar order."""
    return (
        revenue_by_store_name_month(stores, orders, items)
        .orderBy("store_name", "year", "month")
        .select(
            "store_name", month_label("month").alias("month"), "year", "monthly_revenue"
        )
    )


def customer_spending(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return item revenue per customer name, highest first, excluding customers without items."""
    by_customer = _item_revenue(orders, items, "customer_id")
    return _revenue_by_name(
        by_customer, customers, "customer", "total_spending"
    ).orderBy(desc_nulls_first("total_spending"), "customer_name")


def order_line_facts(
    items: DataFrame, orders: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich items with order date, store name, customer name and revenue, dropping orphans."""
    order_headers = orders.join(
        _select_id_and_name(stores, "store"), "store_id", "left"
    ).join(_select_id_and_name(customers, "customer"), "customer_id", "left")
    return items.join(order_headers, "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_date",
        "store_name",
        "customer_name",
        line_revenue().cast(TOTAL_TYPE).alias("line_revenue"),
    )


def monthly_sales_pivot(figures: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot reported sales to one row per store and one column per month label; 0.00 if missing.

    Months are matched by label, and multiple values for the same store and month are summed.
    Column names are the lowercased labels, so labels must be unique ignoring case.
    """
    if len({label.lower() for label in months}) < len(months):
        raise ValueError(f"the months {list(months)} would give two columns one name")
    return _pivot_by_month(
        figures, ["store_id"], {label: label.lower() for label in months}, "total_sales"
    ).orderBy(asc_nulls_last("store_id"))


def store_revenue_year_pivot(
    stores: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Pivot item revenue to one row per store and year, with 12 month columns and year_total."""
    monthly = revenue_by_store_month(orders, items).join(stores, "store_id", "semi")
    months = {
        number: label.lower() for number, label in enumerate(MONTH_LABELS, start=1)
    }
    year_total = coalesce_zero(total("revenue")).alias("year_total")
    return _pivot_by_month(monthly, ["store_id", "year"], months, "revenue", year_total)


def top_products_per_store(
    stores: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    top: int = 10,
) -> DataFrame:
    """Return each store's `top` products by units sold, ranked from 1, breaking ties by lowest id.

    Spark applies the per-store limit within each task before the window shuffle, so even a store
    that sells the whole catalogue contributes only a few rows per task to its window partition.
    """
    keys = ["product_id", "store_id"]
    store_orders = orders.select("order_id", "store_id").join(
        stores, "store_id", "semi"
    )
    sold_items = join_parents(
        items.filter(isnotnull("quantity")), store_orders, "order_id"
    )
    units_sold = (
        repartition_for_aggregation(sold_items.select(*keys, "quantity"), keys, items)
        .groupBy(keys)
        .agg(F.sum("quantity").alias("units_sold"))
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        desc("units_sold"), "product_id"
    )
    return (
        units_sold.join(_select_id_and_name(products, "product"), "product_id")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select("store_id", "sales_rank", "product_id", "product_name", "units_sold")
    )


def category_revenue_rollup(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up order count, units and revenue per category and year, per category, and overall.

    Items are pre-aggregated by order and category. Each order falls in one year, so counting those
    rows gives the distinct order count. The grand total counts only the first row of each order.
    """
    order_lines = items.join(products.select("product_id", "category"), "product_id")
    per_order = order_lines.groupBy("order_id", "category").agg(
        F.sum("quantity").alias("units_sold"), F.sum(line_revenue()).alias("revenue")
    )
    is_first = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    with_dates = per_order.join(
        orders.select("order_id", *year_and_month()), "order_id"
    )
    is_total = grouping("category") == 1
    is_subtotal = grouping("year") == 1
    level = (
        when(is_total, "total").when(is_subtotal, "category").otherwise("category_year")
    )
    return (
        with_dates.withColumn("is_first", is_first)
        .rollup("category", "year")
        .agg(
            level.alias("level"),
            when(is_total, count_if("is_first"))
            .otherwise(count("*"))
            .alias("order_count"),
            coalesce(F.sum("units_sold"), lit(0)).alias("units_sold"),
            coalesce_zero(total("revenue")).alias("revenue"),
        )
        .select("level", "category", "year", "order_count", "units_sold", "revenue")
    )


def order_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each order's header total against its item total and payment total.

    Identical payment records are deduplicated before summing.
    """
    payment_totals = (
        payments.distinct().groupBy("order_id").agg(total("amount").alias("paid"))
    )
    header_total = col("total_amount")
    item_total = coalesce_zero("revenue")
    paid_total = coalesce_zero("paid")
    payment_status = (
        when(paid_total == header_total, "paid")
        .when(paid_total < header_total, "underpaid")
        .when(paid_total > header_total, "overpaid")
    )
    return (
        orders.join(_order_revenue(items), "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            header_total.alias("header_total"),
            item_total.alias("item_total"),
            paid_total.alias("paid_total"),
            (item_total == header_total).alias("items_match"),
            payment_status.alias("payment_status"),
        )
    )


def year_and_month() -> list[Column]:
    """Return numeric `year` and `month` columns derived from order_date."""
    return [F.year("order_date").alias("year"), F.month("order_date").alias("month")]


def _select_id_and_name(df: DataFrame, entity: str) -> DataFrame:
    return df.select(f"{entity}_id", col("name").alias(f"{entity}_name"))


def _order_revenue(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))


def _item_revenue(
    orders: DataFrame, items: DataFrame, *group_cols: Column | str
) -> DataFrame:
    per_order = orders.join(_order_revenue(items), "order_id")
    return per_order.groupBy(*group_cols).agg(total("revenue").alias("revenue"))


def _revenue_by_name(
    revenue_by_id: DataFrame,
    dimension: DataFrame,
    entity: str,
    output_col: str,
    *group_cols: str,
) -> DataFrame:
    joined = revenue_by_id.join(_select_id_and_name(dimension, entity), f"{entity}_id")
    return joined.groupBy(f"{entity}_name", *group_cols).agg(
        total("revenue").alias(output_col)
    )


def _pivot_by_month(
    df: DataFrame,
    group_cols: list[str],
    months: dict,
    value_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot `month` in a single aggregation; `months` maps its values to column names."""
    month_aggs = [
        coalesce_zero(total(when(col("month") == month, col(value_col)))).alias(name)
        for month, name in months.items()
    ]
    return df.groupBy(group_cols).agg(*month_aggs, *extra_aggs)
