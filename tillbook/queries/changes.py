"""Inserts, updates and deletes from the change feed, as individual jobs and as full runs.

Results that depend on which earlier requests were accepted have no reference SQL. The tests compare
them with a sequential replay of the requests.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs import calls, customers, deletes, exports, orders
from tillbook.plans import maintenance, replay
from tillbook.plans.runner import run_jobs
from tillbook.queries import REPORTING_DATE, read, create_scratch_warehouse
from tillbook.queries.lookups import INACTIVE_CUSTOMERS_SQL
from tillbook.queries.quality import CONFORM_ORDER_TYPES_SQL, any_violation_sql
from tillbook.queries.staff import BACKFILL_HIRE_DATES_SQL
from tillbook.queries.stock import RESTOCK_FROM_SHIPMENTS_SQL, UPDATE_CATEGORY_PRICE_SQL
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import read_requests, read_tables
from tillbook.sources.warehouse import Warehouse

ORDER_TABLES = ("store_orders", "order_items", "payments")


def _requested_ids_sql(request_type: str, key: str) -> str:
    return f"""(
    SELECT DISTINCT {key} FROM change_requests
    WHERE request_type = '{request_type}' AND {key} IS NOT NULL
    )"""


def insert_customers_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert customers, skipping existing ids and rejecting duplicate emails or phones."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers")
    return customers.insert_customers(
        warehouse, read_requests(spark, data_dir, "insert_customer")
    )


def add_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers with generated ids, keeping emails and phones unique."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers")
    return customers.add_customers(
        warehouse, read_requests(spark, data_dir, "add_customer")
    )


def update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite customer details, rejecting requests that would violate a constraint."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers")
    return customers.update_customers(
        warehouse, read_requests(spark, data_dir, "update_customer")
    )


UPDATE_CUSTOMERS_SQL = f"""
WITH requests AS (
    SELECT DISTINCT request_id, customer_id, email, phone,
        CASE WHEN NOT coalesce(customer_id IN (SELECT customer_id FROM customers), false)
                THEN 'unknown'
            WHEN {any_violation_sql(customers.CUSTOMERS_TABLE, ["not_null", "length"])} THEN 'invalid'
        END AS fault
    FROM change_requests WHERE request_type = 'update_customer'
),
rivals AS (
    SELECT request_id, customer_id, email, phone FROM requests WHERE fault IS NULL
    UNION ALL
    SELECT NULL, customer_id, email, phone FROM customers
),
clashing AS (
    SELECT mine.request_id FROM (
        SELECT mine, other FROM requests mine JOIN rivals other ON mine.email = other.email
        UNION ALL
        SELECT mine, other FROM requests mine JOIN rivals other ON mine.phone = other.phone
    )
    WHERE mine.customer_id <> other.customer_id
        AND (other.request_id IS NULL OR other.request_id < mine.request_id)
),
judged AS (
    SELECT *, coalesce(fault, if(request_id IN (FROM clashing), 'duplicate', NULL)) AS refusal
    FROM requests
)
SELECT request_id, customer_id, coalesce(
    refusal,
    if(request_id < max(request_id) OVER (PARTITION BY customer_id, refusal), 'superseded', NULL),
    'applied'
) AS status
FROM judged
"""


def replay_customer_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay mixed add, update and delete calls as if they had run sequentially."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers", "store_orders")
    requests = read_requests(
        spark, data_dir, "add_customer", "update_customer", "delete_customer"
    )
    return calls.replay_customer_calls(warehouse, requests)


def insert_orders_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate manually entered orders, and insert the first valid row per new id."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "store_orders", "customers", "stores"
    )
    return orders.insert_orders(
        warehouse, read_requests(spark, data_dir, "insert_order")
    )


INSERT_ORDERS_IF_ABSENT_SQL = f"""
SELECT DISTINCT ON (order_id) order_id, customer_id, store_id, order_date, total_amount, request_id
FROM change_requests JOIN ({CONFORM_ORDER_TYPES_SQL}) USING (request_id)
WHERE date_status = 'ok' AND (amount_status = 'missing' OR total_amount >= 0)
    AND order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM store_orders)
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
    AND (store_id IS NULL OR store_id IN (SELECT store_id FROM stores))
ORDER BY request_id
"""


def delete_customers_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested customers, but only those who have no orders."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers", "store_orders")
    requests = read_requests(spark, data_dir, "delete_customer")
    return customers.delete_customers_without_orders(warehouse, requests)


DELETE_CUSTOMERS_GUARDED_SQL = f"""
SELECT customer_id,
    CASE WHEN customer_id IN (SELECT customer_id FROM store_orders) THEN 'has_orders'
        WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'deleted'
        ELSE 'unknown' END AS status
FROM {_requested_ids_sql("delete_customer", "customer_id")}
"""


def delete_inactive_customers(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE, years: int = 2
) -> DataFrame:
    """Cascade-delete inactive customers, ignoring orders without a customer."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers", *ORDER_TABLES)
    return deletes.delete_inactive_customers(
        warehouse, today, years, ignore_anonymous_orders=True
    )


DELETE_INACTIVE_CUSTOMERS_SQL = f"""
SELECT customer_id, name,
    (SELECT count(*) FROM store_orders WHERE customer_id = gone.customer_id) AS orders_deleted,
    (
        SELECT count(*) FROM store_orders JOIN order_items USING (order_id)
        WHERE customer_id = gone.customer_id
    ) AS items_deleted,
    (
        SELECT count(*) FROM store_orders JOIN payments USING (order_id)
        WHERE customer_id = gone.customer_id
    ) AS payments_deleted
FROM ({INACTIVE_CUSTOMERS_SQL}) gone
"""


def delete_orders_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested orders with their items and payments, and verify the deletion."""
    warehouse = create_scratch_warehouse(spark, data_dir, *ORDER_TABLES)
    return deletes.delete_orders(
        warehouse, read_requests(spark, data_dir, "delete_order")
    )


DELETE_ORDERS_CASCADE_SQL = f"""
SELECT wanted.order_id, gone.order_id IS NOT NULL AS existed_before,
    (SELECT count(*) FROM order_items WHERE order_id = gone.order_id) AS items_deleted,
    (SELECT count(*) FROM payments WHERE order_id = gone.order_id) AS payments_deleted,
    false AS exists_after
FROM {_requested_ids_sql("delete_order", "order_id")} wanted
LEFT JOIN store_orders gone ON gone.order_id = wanted.order_id
"""


def delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that block the requested store and supplier deletes. Nothing is deleted."""
    table_names = ("stores", "suppliers", "products", "shipments", "monthly_sales")
    requests = {
        "stores": read_requests(spark, data_dir, "delete_store"),
        "suppliers": read_requests(spark, data_dir, "delete_supplier"),
    }
    return deletes.delete_blockers(read_tables(spark, data_dir, table_names), requests)


DELETE_BLOCKERS_SQL = f"""
SELECT 'stores' AS target_table, store_id AS target_id, store_id AS referenced_id,
    'monthly_sales' AS blocking_table, count(*) AS blocking_rows
FROM stores JOIN monthly_sales USING (store_id)
WHERE store_id IN {_requested_ids_sql("delete_store", "store_id")}
GROUP BY store_id
UNION ALL
SELECT 'suppliers', supplier_id, product_id, 'shipments', count(*)
FROM suppliers JOIN products USING (supplier_id) JOIN shipments USING (product_id)
WHERE supplier_id IN {_requested_ids_sql("delete_supplier", "supplier_id")}
GROUP BY supplier_id, product_id
"""


def _delete_status_sql(table_name: str, request_type: str) -> str:
    key = RETAIL_TABLES[table_name].key
    return f"""
    SELECT {key},
        CASE WHEN {key} NOT IN (SELECT {key} FROM {table_name}) THEN 'unknown'
            WHEN {key} IN (
                SELECT target_id FROM ({DELETE_BLOCKERS_SQL}) WHERE target_table = '{table_name}'
            ) THEN 'blocked'
            ELSE 'deleted' END AS status
    FROM {_requested_ids_sql(request_type, key)}
    """


def delete_suppliers_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete suppliers, cascading to products and order items, unless blocked by shipments."""
    table_names = ("suppliers", "products", "order_items", "shipments")
    warehouse = create_scratch_warehouse(spark, data_dir, *table_names)
    return deletes.delete_suppliers(
        warehouse, read_requests(spark, data_dir, "delete_supplier")
    )


DELETE_SUPPLIERS_CASCADE_SQL = f"""
SELECT judged.supplier_id, status, count(DISTINCT product_id) AS products_deleted,
    count(order_item_id) AS items_deleted
FROM ({_delete_status_sql("suppliers", "delete_supplier")}) judged
LEFT JOIN products ON products.supplier_id = judged.supplier_id AND status = 'deleted'
LEFT JOIN order_items USING (product_id)
GROUP BY 1, 2
"""


def delete_stores_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stores unless blocked by monthly sales, nulling store_id on orders and employees."""
    table_names = ("stores", "monthly_sales", "store_orders", "employees")
    warehouse = create_scratch_warehouse(spark, data_dir, *table_names)
    return deletes.delete_stores(
        warehouse, read_requests(spark, data_dir, "delete_store")
    )


DELETE_STORES_SET_NULL_SQL = f"""
SELECT store_id, status,
    (SELECT count(*) FROM store_orders WHERE store_id = judged.store_id AND status = 'deleted')
        AS orders_cleared,
    (SELECT count(*) FROM employees WHERE store_id = judged.store_id AND status = 'deleted')
        AS employees_cleared
FROM ({_delete_status_sql("stores", "delete_store")}) judged
"""


def maintenance_updates(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run the price increase, hire date backfill, tenure raise and restock; report each change."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products", "employees")
    change_feed, shipments = read(spark, data_dir, "change_requests", "shipments")
    return maintenance.run_updates(warehouse, change_feed, shipments, today)


MAINTENANCE_UPDATES_SQL = f"""
WITH hired AS ({BACKFILL_HIRE_DATES_SQL}),
cells(table_name, row_key, column_name, old_value, new_value) AS (
    SELECT 'products', product_id, 'price', old_price::TEXT, new_price::TEXT
    FROM ({UPDATE_CATEGORY_PRICE_SQL})
    UNION ALL
    SELECT 'employees', employee_id, 'hire_date', NULL, hire_date::TEXT FROM hired WHERE was_filled
    UNION ALL
    SELECT 'employees', employee_id, 'salary', salary::TEXT, round(salary * 1.05, 2)::TEXT
    FROM employees JOIN hired USING (employee_id) WHERE hired.hire_date < '2020-06-30'
    UNION ALL
    SELECT 'products', product_id, 'stock', old_stock::TEXT, new_stock::TEXT
    FROM ({RESTOCK_FROM_SHIPMENTS_SQL})
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
"""


def replay_all_changes(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Replay every request and upload across all tables, and report the outcome of each."""
    warehouse = create_scratch_warehouse(spark, data_dir, *RETAIL_TABLES)
    change_feed, workbooks = read(spark, data_dir, "change_requests", "workbooks")
    outcomes = replay.replay_all(warehouse, change_feed, workbooks, today)
    return outcomes.withColumn("source_id", col("source_id").cast("long"))


def run_jobs_by_name(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Run the customer purge, order delete and revenue export jobs, resuming after the first.

    Jobs are looked up by name. Returns the export, read back from storage.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, "customers", "stores", "change_requests", *ORDER_TABLES
    )
    path = scratch_path(spark, "exports")
    jobs = [
        (
            "delete_inactive_customers",
            {"today": today, "ignore_anonymous_orders": True},
        ),
        "delete_orders",
        ("export_monthly_revenue", {"path": path}),
    ]
    run_jobs(warehouse, "clean-up", jobs[:1])
    run_jobs(Warehouse(spark, warehouse.location), "clean-up", jobs)
    return exports.read_export(spark, exports.MONTHLY_REVENUE_EXPORT, path)


RUN_JOBS_BY_NAME_SQL = f"""
SELECT name AS store_name, strftime(order_date, '%b') AS month, year(order_date)::INT AS year,
    sum(price * quantity) AS monthly_revenue
FROM order_items JOIN store_orders USING (order_id) JOIN stores USING (store_id)
ANTI JOIN ({INACTIVE_CUSTOMERS_SQL}) USING (customer_id)
WHERE order_id NOT IN {_requested_ids_sql("delete_order", "order_id")}
GROUP BY 1, 2, 3
"""
