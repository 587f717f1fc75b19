"""Reports exposed to SQL users as temporary views. Views store no data; publishing replaces them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import sales

_TABLE_FUNCTIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION orders_of_customer(wanted_id BIGINT)
    RETURNS TABLE
    RETURN SELECT * FROM store_orders WHERE customer_id = wanted_id
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION sales_report(report_year INT, report_month INT)
    RETURNS TABLE (store_name STRING, monthly_revenue DECIMAL(38, 2))
    RETURN
        SELECT name, sum(revenue)
        FROM (
            SELECT store_id, sum(price * quantity) AS revenue
            FROM order_items JOIN store_orders USING (order_id)
            WHERE order_date >= make_date(report_year, report_month, 1)
                AND order_date <= last_day(make_date(report_year, report_month, 1))
            GROUP BY store_id
        ) JOIN stores USING (store_id)
        GROUP BY name
    """,
)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temporary view `name` and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_sql(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register the tables, two report views and two table functions for `spark.sql`.

    The views are top_selling_products and store_revenue. The functions are
    orders_of_customer(id) and sales_report(year, month). Call again after the tables change.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    best_sellers = sales.top_selling_products(tables["order_items"], tables["products"])
    publish_view("top_selling_products", best_sellers)
    publish_view(
        "store_revenue", sales.store_revenue(tables["stores"], tables["store_orders"])
    )
    for definition in _TABLE_FUNCTIONS:
        spark.sql(definition)
