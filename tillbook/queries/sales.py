"""Sales reports and their exports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import MONTH_LABELS
from tillbook.jobs import exports, loading, revenue_table
from tillbook.queries import read, create_scratch_warehouse
from tillbook.reports import baskets, sales, views
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import read_requests, read_tables
from tillbook.sources.warehouse import Warehouse

STORE_SALES = ("stores", "store_orders", "order_items")
CUSTOMER_SALES = ("customers", "store_orders", "order_items")

_STORE_LINES = (
    "order_items JOIN store_orders USING (order_id) JOIN stores USING (store_id)"
)


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and query the view of units sold per product, best sellers first."""
    report = sales.top_selling_products(
        *read(spark, data_dir, "order_items", "products")
    )
    return views.publish_view("top_selling_products", report)


TOP_SELLING_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM order_items JOIN products USING (product_id)
GROUP BY product_id, name
ORDER BY total_quantity_sold DESC NULLS FIRST, product_id
"""


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and query the view of order totals per store, highest first."""
    report = sales.store_revenue(*read(spark, data_dir, "stores", "store_orders"))
    return views.publish_view("store_revenue", report)


STORE_REVENUE_SQL = """
SELECT store_id, name AS store_name, coalesce(sum(total_amount), 0) AS total_revenue
FROM stores LEFT JOIN store_orders USING (store_id)
GROUP BY store_id, name
ORDER BY total_revenue DESC, store_id
"""


def monthly_sales_report(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Return line-item revenue by store name for the given month, highest first."""
    return sales.monthly_sales_report(*read(spark, data_dir, *STORE_SALES), year, month)


def sales_report_function(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Query the monthly sales report through the published SQL table-valued function."""
    views.publish_sql(spark, read_tables(spark, data_dir, (*STORE_SALES, "products")))
    return spark.sql(
        "SELECT * FROM sales_report(:year, :month)"
        " ORDER BY monthly_revenue DESC NULLS FIRST, store_name",
        args={"year": year, "month": month},
    )


MONTHLY_SALES_REPORT_SQL = f"""
SELECT name AS store_name, sum(price * quantity) AS monthly_revenue
FROM {_STORE_LINES}
WHERE year(order_date) = 2024 AND month(order_date) = 12
GROUP BY name
ORDER BY monthly_revenue DESC NULLS FIRST, store_name
"""


def monthly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-item revenue by store name and month, sorted chronologically per store."""
    return sales.monthly_store_revenue(*read(spark, data_dir, *STORE_SALES))


def export_monthly_revenue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly revenue as CSV and read the files back."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STORE_SALES)
    return _export_and_read_back(
        warehouse, exports.export_monthly_revenue, exports.MONTHLY_REVENUE_EXPORT, "CSV"
    )


def export_monthly_revenue_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly revenue as XLSX and read the files back."""
    warehouse = create_scratch_warehouse(spark, data_dir, *STORE_SALES)
    return _export_and_read_back(
        warehouse,
        exports.export_monthly_revenue,
        exports.MONTHLY_REVENUE_EXPORT,
        "XLSX",
    )


MONTHLY_STORE_REVENUE_SQL = f"""
SELECT name AS store_name, strftime(order_date, '%b') AS month, year(order_date)::INT AS year,
    sum(price * quantity) AS monthly_revenue
FROM {_STORE_LINES}
GROUP BY 1, 2, 3
ORDER BY store_name, min(order_date)
"""


def customer_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-item revenue by customer name, highest first."""
    return sales.customer_spending(*read(spark, data_dir, *CUSTOMER_SALES))


def export_customer_spending_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer spending as CSV and read the files back."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CUSTOMER_SALES)
    return _export_and_read_back(
        warehouse,
        exports.export_customer_spending,
        exports.CUSTOMER_SPENDING_EXPORT,
        "CSV",
    )


def export_customer_spending_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer spending as XLSX and read the files back."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CUSTOMER_SALES)
    return _export_and_read_back(
        warehouse,
        exports.export_customer_spending,
        exports.CUSTOMER_SPENDING_EXPORT,
        "XLSX",
    )


CUSTOMER_SPENDING_SQL = """
SELECT name AS customer_name, sum(price * quantity) AS total_spending
FROM order_items JOIN store_orders USING (order_id) JOIN customers USING (customer_id)
GROUP BY name
ORDER BY total_spending DESC NULLS FIRST, customer_name
"""


def order_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich items with order date, store and customer, as the base for all revenue reports."""
    tables = read(spark, data_dir, "order_items", "store_orders", "stores", "customers")
    return sales.order_line_facts(*tables)


ORDER_LINE_FACTS_SQL = """
SELECT order_item_id, order_id, product_id, order_date, stores.name AS store_name,
    customers.name AS customer_name, (price * quantity)::DECIMAL(38, 2) AS line_revenue
FROM order_items JOIN store_orders USING (order_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN customers USING (customer_id)
"""


def monthly_sales_pivot(
    spark: SparkSession, data_dir: str, months: Sequence[str] = ("Jan", "Feb", "Mar")
) -> DataFrame:
    """Reload the monthly_sales table and pivot it to one column per month."""
    warehouse = Warehouse.scratch(spark)
    loading.create_tables(warehouse, ["monthly_sales"])
    loading.replace_rows(warehouse, read_tables(spark, data_dir, ["monthly_sales"]))
    return sales.monthly_sales_pivot(warehouse["monthly_sales"], months)


MONTHLY_SALES_PIVOT_SQL = """
SELECT store_id,
    coalesce(sum(total_sales) FILTER (month = 'Jan'), 0) AS jan,
    coalesce(sum(total_sales) FILTER (month = 'Feb'), 0) AS feb,
    coalesce(sum(total_sales) FILTER (month = 'Mar'), 0) AS mar
FROM monthly_sales
GROUP BY store_id
ORDER BY store_id NULLS LAST
"""


def store_revenue_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-item revenue by store and year, pivoted to one column per month."""
    return sales.store_revenue_year_pivot(*read(spark, data_dir, *STORE_SALES))


_MONTH_CELLS = ", ".join(
    f'coalesce(sum(price * quantity) FILTER (month(order_date) = {month}), 0) AS "{label.lower()}"'
    for month, label in enumerate(MONTH_LABELS, start=1)
)
STORE_REVENUE_YEAR_PIVOT_SQL = f"""
SELECT store_id, year(order_date)::INT AS year, {_MONTH_CELLS},
    coalesce(sum(price * quantity), 0) AS year_total
FROM {_STORE_LINES}
GROUP BY 1, 2
"""


def top_products_per_store(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products for each store, ranked by units sold."""
    return sales.top_products_per_store(
        *read(spark, data_dir, *STORE_SALES, "products"), top
    )


TOP_PRODUCTS_PER_STORE_SQL = f"""
SELECT store_id,
    row_number() OVER (
        PARTITION BY store_id ORDER BY sum(quantity) DESC, product_id
    )::INT AS sales_rank,
    product_id, products.name AS product_name, sum(quantity)::BIGINT AS units_sold
FROM {_STORE_LINES} JOIN products USING (product_id)
WHERE quantity IS NOT NULL
GROUP BY store_id, product_id, products.name
QUALIFY sales_rank <= 10
"""


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, units and revenue by category and year, with subtotals and a grand total."""
    tables = read(spark, data_dir, "store_orders", "order_items", "products")
    return sales.category_revenue_rollup(*tables)


CATEGORY_REVENUE_ROLLUP_SQL = """
SELECT ['category_year', 'category', NULL, 'total'][grouping(category, year) + 1] AS level,
    category, year, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(amount), 0) AS revenue
FROM (
    SELECT category, year(order_date)::INT AS year, order_id, quantity,
        order_items.price * quantity AS amount
    FROM order_items JOIN store_orders USING (order_id) JOIN products USING (product_id)
)
GROUP BY ROLLUP (category, year)
HAVING count(*) > 0
"""


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's header total against its line items and payments."""
    tables = read(spark, data_dir, "store_orders", "order_items", "payments")
    return sales.order_reconciliation(*tables)


ORDER_RECONCILIATION_SQL = """
SELECT order_id, total_amount AS header_total,
    coalesce(sold, 0) AS item_total, coalesce(paid, 0) AS paid_total,
    item_total = total_amount AS items_match,
    ['underpaid', 'paid', 'overpaid'][sign(paid_total - total_amount) + 2] AS payment_status
FROM store_orders
LEFT JOIN (SELECT order_id, sum(price * quantity) AS sold FROM order_items GROUP BY 1)
    USING (order_id)
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)
    USING (order_id)
"""


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    return baskets.products_bought_together(
        *read(spark, data_dir, "order_items"), min_orders
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders_with
    FROM order_items
    WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM lines)
        / a.orders_with / b.orders_with AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders_with, b.orders_with
HAVING count(*) >= 5
"""


def monthly_revenue_incremental(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Backfill the monthly revenue table in batches, then apply order deletions."""
    warehouse = create_scratch_warehouse(spark, data_dir, "stores")
    orders, items = read(spark, data_dir, "store_orders", "order_items")
    revenue_table.backfill(warehouse, orders, items, batches)
    revenue_table.remove_orders(
        warehouse, read_requests(spark, data_dir, "delete_order")
    )
    return revenue_table.monthly_revenue(warehouse)


MONTHLY_REVENUE_INCREMENTAL_SQL = f"""
SELECT store_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
    count(*) AS item_count, sum(price * quantity) AS monthly_revenue
FROM {_STORE_LINES}
ANTI JOIN (SELECT order_id FROM change_requests WHERE request_type = 'delete_order')
    USING (order_id)
GROUP BY 1, 2, 3
"""


def _export_and_read_back(
    warehouse: Warehouse,
    export_job: Callable,
    spec: exports.ExportSpec,
    file_format: str,
) -> DataFrame:
    path = scratch_path(warehouse.spark, "exports")
    export_job(warehouse, path, file_format)
    return exports.read_export(warehouse.spark, spec, path, file_format)
