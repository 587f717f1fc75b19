"""Queries for price updates, shipments and the non-negative stock constraint."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import stock, updates
from tillbook.queries import read, create_scratch_warehouse
from tillbook.reports import inventory
from tillbook.sources.tables import read_requests, read_table


def running_stock_sql(changes_sql: str) -> str:
    """Build SQL that applies `changes_sql` (seq, product_id, change) to known products in order."""
    return f"""
    WITH RECURSIVE changes AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS turn FROM ({changes_sql})
    ),
    walk(product_id, turn, seq, refused, stock_after) AS (
        SELECT product_id, 0::BIGINT, NULL::BIGINT, false, stock::BIGINT FROM products
        UNION ALL
        SELECT walk.product_id, changes.turn, changes.seq,
            coalesce(stock_after + change < 0, false),
            if(stock_after + change < 0, stock_after, stock_after + change)
        FROM walk JOIN changes
            ON changes.product_id = walk.product_id AND changes.turn = walk.turn + 1
    )
    SELECT seq, refused, stock_after FROM walk WHERE turn > 0
    """


_INVALID_ITEM = "coalesce(quantity <= 0 OR order_items.price < 0, false)"
_ITEM_WALK = running_stock_sql(
    "SELECT order_item_id AS seq, product_id, -quantity AS change"
    f" FROM order_items WHERE NOT {_INVALID_ITEM}"
)
_DECIDED_ITEMS = f"(FROM order_items JOIN ({_ITEM_WALK}) ON seq = order_item_id) items"


def stock_guard_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each order item based on remaining stock to prevent overselling."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products")
    return stock.load_items_each(warehouse, read_table(spark, data_dir, "order_items"))


STOCK_GUARD_EACH_SQL = f"""
SELECT order_item_id, product_id,
    CASE WHEN {_INVALID_ITEM} OR (product_id IS NOT NULL AND seq IS NULL) THEN 'invalid'
        WHEN refused THEN 'refused'
        ELSE 'accepted' END AS status,
    stock_after
FROM order_items LEFT JOIN ({_ITEM_WALK}) ON seq = order_item_id
"""


def stock_guard_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all items as one batch if stock allows, or return each product's first shortfall."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products")
    return stock.load_items_together(
        warehouse, read_table(spark, data_dir, "order_items")
    )


STOCK_GUARD_BATCH_SQL = f"""
SELECT DISTINCT ON (product_id) * FROM (
    SELECT product_id, order_item_id, quantity,
        (stock - sum(quantity) OVER so_far + quantity)::BIGINT AS stock_left
    FROM order_items JOIN products USING (product_id)
    WHERE NOT {_INVALID_ITEM}
    WINDOW so_far AS (PARTITION BY product_id ORDER BY order_item_id)
    QUALIFY stock_left < quantity AND bool_and(quantity IS NOT NULL) OVER so_far
)
ORDER BY order_item_id
"""


def stock_decrement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrement each product's stock by the quantities of items that pass the stock check."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products")
    return stock.decrement_stock(warehouse, read_table(spark, data_dir, "order_items"))


STOCK_DECREMENT_SQL = f"""
SELECT product_id, stock::BIGINT AS opening_stock,
    count(*) FILTER (NOT refused) AS accepted_items,
    coalesce(sum(quantity) FILTER (NOT refused), 0)::BIGINT AS accepted_units,
    if(count(seq) = 0, stock, last(stock_after ORDER BY seq)) AS closing_stock
FROM products LEFT JOIN {_DECIDED_ITEMS} USING (product_id)
GROUP BY product_id, stock
"""


def refused_demand_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order items rejected for insufficient stock, per supplier."""
    tables = read(spark, data_dir, "order_items", "products", "suppliers")
    return inventory.refused_demand_by_supplier(*tables)


REFUSED_DEMAND_BY_SUPPLIER_SQL = f"""
SELECT supplier_id, suppliers.name AS supplier_name,
    count(DISTINCT product_id) AS products_short, count(*) AS refused_items,
    sum(quantity)::BIGINT AS refused_units,
    coalesce(sum(items.price * quantity), 0) AS refused_revenue
FROM {_DECIDED_ITEMS} JOIN products USING (product_id) LEFT JOIN suppliers USING (supplier_id)
WHERE refused
GROUP BY 1, 2
"""


def add_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply signed stock adjustments in order, rejecting any that would make stock negative."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products")
    return stock.correct_stock(warehouse, read_requests(spark, data_dir, "add_stock"))


_CORRECTIONS = """
SELECT DISTINCT request_id AS seq, product_id, quantity AS change
FROM change_requests WHERE request_type = 'add_stock'
"""
ADD_PRODUCT_STOCK_SQL = f"""
SELECT seq AS request_id, product_id,
    CASE refused WHEN true THEN 'refused' WHEN false THEN 'applied' ELSE 'unknown' END AS status,
    stock_after
FROM ({_CORRECTIONS}) LEFT JOIN ({running_stock_sql(_CORRECTIONS)}) USING (seq)
"""


def restock_from_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shipments, add their quantities to stock and return the old and new stock levels."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products")
    return stock.restock(warehouse, read_table(spark, data_dir, "shipments"))


RESTOCK_FROM_SHIPMENTS_SQL = """
SELECT product_id, name, stock::BIGINT AS old_stock, sum(quantity)::BIGINT AS shipped,
    coalesce(stock + shipped < 0, false) AS refused,
    if(refused, stock, stock + shipped) AS new_stock
FROM products JOIN (SELECT DISTINCT * FROM shipments) USING (product_id)
GROUP BY product_id, name, stock
"""


def monthly_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly closing stock from units received and units ordered."""
    tables = read(
        spark, data_dir, "products", "shipments", "order_items", "store_orders"
    )
    return inventory.monthly_stock_balance(*tables)


MONTHLY_STOCK_BALANCE_SQL = """
WITH movements(product_id, day, received, sold) AS (
    SELECT product_id, shipment_date, quantity, 0
    FROM (SELECT DISTINCT * FROM shipments) WHERE shipment_date IS NOT NULL
    UNION ALL
    SELECT product_id, order_date, 0, quantity
    FROM order_items JOIN store_orders USING (order_id) WHERE quantity > 0
),
monthly AS (
    SELECT product_id, date_trunc('month', day)::DATE AS month_start,
        sum(received)::BIGINT AS units_in, sum(sold)::BIGINT AS units_out
    FROM movements GROUP BY 1, 2
)
SELECT monthly.*, (
    stock + sum(units_in - units_out) OVER (PARTITION BY product_id ORDER BY month_start)
)::BIGINT AS closing_balance
FROM monthly JOIN products USING (product_id)
"""


def update_category_price(
    spark: SparkSession,
    data_dir: str,
    category: str = "Electronics",
    factor: Decimal = Decimal("1.10"),
) -> DataFrame:
    """Raise prices in the given category and return the old and new prices."""
    warehouse = create_scratch_warehouse(spark, data_dir, "products")
    return updates.raise_category_prices(warehouse, category, factor)


UPDATE_CATEGORY_PRICE_SQL = """
SELECT product_id, name, price AS old_price, round(price * 1.10, 2)::DECIMAL(10, 2) AS new_price
FROM products WHERE category = 'Electronics'
"""
