"""Joins, unions and lookups over customers, orders and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import REPORTING_DATE, read
from tillbook.reports import customers, lookups
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.tables import read_requests, read_table, read_tables

_BUYING = ("customers", "store_orders")
_JOIN = """
SELECT c.customer_id, c.name, o.order_id, o.order_date
FROM customers c {} JOIN store_orders o ON c.customer_id = o.customer_id
"""


def join_customers_orders_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join customers to their orders."""
    return customers.customers_with_orders(*read(spark, data_dir, *_BUYING), "inner")


def join_customers_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    return customers.customers_with_orders(*read(spark, data_dir, *_BUYING), "left")


def join_customers_orders_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join customers to orders, keeping orders with no matching customer."""
    return customers.customers_with_orders(*read(spark, data_dir, *_BUYING), "right")


def join_customers_orders_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join customers to orders, keeping unmatched rows from both sides."""
    return customers.customers_with_orders(*read(spark, data_dir, *_BUYING), "full")


JOIN_CUSTOMERS_ORDERS_INNER_SQL = _JOIN.format("INNER")
JOIN_CUSTOMERS_ORDERS_LEFT_SQL = _JOIN.format("LEFT")
JOIN_CUSTOMERS_ORDERS_RIGHT_SQL = _JOIN.format("RIGHT")
JOIN_CUSTOMERS_ORDERS_FULL_SQL = _JOIN.format("FULL")


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders, who are eligible for individual deletion."""
    return customers.customers_without_orders(*read(spark, data_dir, *_BUYING))


CUSTOMERS_WITHOUT_ORDERS_SQL = (
    "SELECT * FROM customers ANTI JOIN store_orders USING (customer_id)"
)


def inactive_customers(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return the customers a purge would delete, ignoring orders with a null customer_id."""
    tables = read(spark, data_dir, *_BUYING)
    inactive = customers.inactive_customers(
        *tables, today, ignore_anonymous_orders=True
    )
    return inactive.select("customer_id", "name")


INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, name
FROM customers ANTI JOIN (FROM store_orders WHERE order_date >= '2023-06-30') USING (customer_id)
"""


def inactive_customer_counts(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Count the customers a purge would delete, both including and ignoring anonymous orders."""
    return customers.inactive_customer_counts(*read(spark, data_dir, *_BUYING), today)


INACTIVE_CUSTOMER_COUNTS_SQL = f"""
WITH recent AS (SELECT customer_id FROM store_orders WHERE order_date >= '2023-06-30')
SELECT (SELECT count(*) FROM customers) AS customer_count,
    (SELECT count(*) FROM ({CUSTOMERS_WITHOUT_ORDERS_SQL})) AS never_ordered,
    (SELECT count(DISTINCT customer_id) FROM recent) AS recent_buyers,
    (SELECT count(*) FROM recent WHERE customer_id IS NULL) AS anonymous_recent_orders,
    (SELECT count(*) FROM ({INACTIVE_CUSTOMERS_SQL})) AS inactive_ignoring_nulls,
    (SELECT count(*) FROM customers WHERE customer_id NOT IN (FROM recent)) AS inactive_strict
"""


def union_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customer and employee names, deduplicated within each person type."""
    return customers.all_people(*read(spark, data_dir, "customers", "employees"))


UNION_PEOPLE_SQL = """
SELECT DISTINCT name, 'Customer' AS person_type FROM customers
UNION ALL
SELECT DISTINCT name, 'Employee' FROM employees
"""


def orders_recent_and_older(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return orders labeled as recent (current year) or older (prior years)."""
    return lookups.orders_recent_and_older(
        read_table(spark, data_dir, "store_orders"), today
    )


ORDERS_RECENT_AND_OLDER_SQL = """
SELECT order_id, order_date,
    if(year(order_date) = 2025, 'Recent Order', 'Older Order') AS order_category
FROM store_orders
WHERE year(order_date) <= 2025
"""


def orders_in_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Return the orders placed in the given calendar month."""
    return lookups.orders_in_month(
        read_table(spark, data_dir, "store_orders"), year, month
    )


ORDERS_IN_MONTH_SQL = (
    "SELECT * FROM store_orders WHERE strftime(order_date, '%Y-%m') = '2024-12'"
)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders for the customers requested in the change feed."""
    requests = read_requests(spark, data_dir, "get_customer_orders")
    return lookups.customer_orders(
        read_table(spark, data_dir, "store_orders"), requests
    )


CUSTOMER_ORDERS_SQL = """
SELECT * FROM store_orders
WHERE customer_id IN (
    SELECT customer_id FROM change_requests WHERE request_type = 'get_customer_orders'
)
"""


def order_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order requested for deletion exists."""
    requests = read_requests(spark, data_dir, "delete_order")
    return lookups.orders_exist(read_table(spark, data_dir, "store_orders"), requests)


ORDER_EXISTS_SQL = """
SELECT DISTINCT order_id, order_id IN (SELECT order_id FROM store_orders) AS order_exists
FROM change_requests
WHERE request_type = 'delete_order' AND order_id IS NOT NULL
"""


def products_in_category(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Return the products in the given category with their prices."""
    return lookups.products_in_category(
        read_table(spark, data_dir, "products"), category
    )


PRODUCTS_IN_CATEGORY_SQL = """
FROM products SELECT product_id, name, price WHERE category = 'Electronics'
"""


def products_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels for the products referenced by shipments."""
    return lookups.stock_of_products(*read(spark, data_dir, "products", "shipments"))


PRODUCTS_BY_IDS_SQL = """
SELECT product_id, name, stock FROM products SEMI JOIN shipments USING (product_id)
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct month labels in monthly_sales, for choosing pivot columns."""
    return lookups.distinct_values(
        read_table(spark, data_dir, "monthly_sales"), "month"
    )


DISTINCT_VALUES_SQL = "SELECT month FROM monthly_sales GROUP BY 1 ORDER BY 1 NULLS LAST"


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and row count of each retail table."""
    return lookups.row_counts(read_tables(spark, data_dir))


ROW_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {name})) AS column_names,
        count(*) AS row_count
    FROM {name}
    """ for name in RETAIL_TABLES)
