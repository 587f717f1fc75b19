"""Row lookups and counts. Literal predicates are pushed down to the Parquet scan."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from tillbook.functions.dates import is_in_month
from tillbook.operators.joins import distinct_ids, with_match_flag
from tillbook.operators.rows import union_all

Ids = int | Iterable[int] | DataFrame


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Filter on `column` by a single id, an iterable of ids, or a DataFrame with that column."""
    if isinstance(ids, DataFrame):
        return df.join(distinct_ids(ids, column), column, "semi").select(df.columns)
    return df.filter(col(column).isin([ids] if isinstance(ids, int) else list(ids)))


def customer_orders(orders: DataFrame, customer_ids: Ids) -> DataFrame:
    """Return all orders for the given customers. Repeated ids do not duplicate orders."""
    return filter_by_ids(orders, "customer_id", customer_ids)


def stock_of_products(products: DataFrame, product_ids: Ids) -> DataFrame:
    """Return product_id, name and stock for the given products."""
    return filter_by_ids(products, "product_id", product_ids).select(
        "product_id", "name", "stock"
    )


def products_in_category(products: DataFrame, category: str) -> DataFrame:
    """Return product_id, name and price for products whose category matches exactly."""
    return products.filter(col("category") == category).select(
        "product_id", "name", "price"
    )


def orders_exist(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct requested order_id with a boolean order_exists flag."""
    requested_ids = distinct_ids(requests, "order_id")
    return with_match_flag(
        requested_ids, "order_id", orders.select("order_id"), "order_exists"
    )


def orders_in_month(orders: DataFrame, year: int, month: int) -> DataFrame:
    """Return orders placed in the given calendar month."""
    return orders.filter(is_in_month("order_date", year, month))


def orders_recent_and_older(orders: DataFrame, today: date | None = None) -> DataFrame:
    """Label orders as recent (current calendar year) or older. Future years are excluded."""
    year = (today or date.today()).year
    is_recent = col("order_date") >= date(year, 1, 1)
    category = (
        when(is_recent, "Recent Order").otherwise("Older Order").alias("order_category")
    )
    until_year_end = orders.filter(col("order_date") <= date(year, 12, 31))
    return until_year_end.select("order_id", "order_date", category)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column in ascending order, with nulls last."""
    return df.select(column).distinct().orderBy(asc_nulls_last(column))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return table_name, column_names and row_count (0 if empty) for each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns).lower()).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )
