"""Stock allocation for order items, and inventory reports.

Stock is allocated in order_item_id order. An item is refused if its quantity exceeds the remaining
stock. If the stock or quantity is null, the item is accepted and the stock becomes null (untracked).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from tillbook.functions.money import line_revenue, coalesce_zero, total
from tillbook.operators.balance import compute_non_negative_balance
from tillbook.operators.bounded import repartition_for_aggregation, join_parents
from tillbook.operators.ordered import with_running_aggregates
from tillbook.quality.rules import bad_value
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.scratch import materialize


def apply_stock_changes(
    df: DataFrame, products: DataFrame, order_by: str, delta: Column
) -> DataFrame:
    """Apply each row's `delta` to its product's stock in order, unless stock would go negative.

    Adds `listed` (whether the product exists), `applied` and `balance` (the resulting stock).
    Rows with a null product_id are dropped.
    """
    opening_stock = products.select("product_id", "stock", lit(True))
    opening_stock = opening_stock.toDF("product_id", "opening", "listed")
    balances = compute_non_negative_balance(
        df.filter(isnotnull("product_id")), opening_stock, order_by, delta
    )
    return balances.fillna({"listed": False})


def item_decisions(items: DataFrame, products: DataFrame) -> DataFrame:
    """Allocate stock item by item, adding `status` and `stock_after`.

    The status is 'accepted', 'refused', or 'invalid' for a bad quantity or price or an unknown
    product. A refused item consumes no stock, so a later, smaller item may still be accepted.
    """
    is_valid = _is_valid_item() & col("listed")
    delta = when(is_valid, -col("quantity")).otherwise(0)
    balances = apply_stock_changes(items, products, "order_item_id", delta)
    status = (
        when(~is_valid, "invalid").when(col("applied"), "accepted").otherwise("refused")
    )
    decisions = balances.select(
        *items.columns,
        status.alias("status"),
        when(is_valid, col("balance")).alias("stock_after"),
    )
    without_product = items.filter(isnull("product_id")).withColumn(
        "status", when(_is_valid_item(), "accepted").otherwise("invalid")
    )
    return decisions.unionByName(without_product, allowMissingColumns=True)


def refused_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return items refused for insufficient stock, with `stock_left`.

    Items can only be refused if their product's total demand exceeds its stock, so the sort and
    running balance are limited to those products.
    """
    valid_items = items.filter(_is_valid_item()).select(
        "order_item_id", "product_id", "quantity", "price"
    )
    understocked = _understocked_products(valid_items, products)
    delta = -col("quantity")
    balances = compute_non_negative_balance(
        valid_items,
        understocked.drop("count"),
        "order_item_id",
        delta,
        "inner",
        understocked,
    )
    refused = balances.filter(~col("applied"))
    return refused.select(*valid_items.columns, col("balance").alias("stock_left"))


def first_shortfalls(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first refused item per product, or no rows if stock covers all demand.

    All earlier items are accepted, so a simple running sum gives the remaining stock.
    """
    valid_items = items.filter(_is_valid_item()).select(
        "product_id", "order_item_id", "quantity"
    )
    understocked_items = valid_items.join(
        _understocked_products(valid_items, products), "product_id"
    )
    aggregates = {
        "taken": ("sum", col("quantity")),
        "untracked": ("max", isnull("quantity")),
    }
    cumulative = with_running_aggregates(
        understocked_items, "product_id", ["order_item_id"], aggregates
    )
    remaining_stock = col("opening") - coalesce("taken", lit(0))
    all_prior_in_stock = isnull("untracked") | (
        ~col("untracked") & (remaining_stock >= 0)
    )
    first_refused = cumulative.filter(
        all_prior_in_stock & (remaining_stock < col("quantity"))
    )
    return first_refused.select(
        *valid_items.columns, remaining_stock.alias("stock_left")
    )


def closing_stock(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return opening_stock, accepted_items, accepted_units and closing_stock per product."""
    refused = _demand_by_product(refused_items(items, products)).select(
        "product_id", "lines", "units"
    )
    product_totals = (
        products.join(
            _demand_by_product(items.filter(_is_valid_item())), "product_id", "left"
        )
        .join(
            refused.toDF("product_id", "refused_lines", "refused_units"),
            "product_id",
            "left",
        )
        .fillna(
            0, ["lines", "units", "counted_lines", "refused_lines", "refused_units"]
        )
    )
    accepted_units = col("units") - col("refused_units")
    is_tracked = col("lines") == col("counted_lines")
    return product_totals.select(
        "product_id",
        col("stock").cast("long").alias("opening_stock"),
        (col("lines") - col("refused_lines")).alias("accepted_items"),
        accepted_units.alias("accepted_units"),
        when(is_tracked, col("stock") - accepted_units).alias("closing_stock"),
    )


def refused_demand_by_supplier(
    items: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Aggregate sales lost to insufficient stock per supplier, to guide reordering."""
    lost_sales = refused_items(items, products).groupBy("product_id")
    lost_sales = lost_sales.agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        total(line_revenue()).alias("revenue"),
    )
    per_supplier = lost_sales.join(products, "product_id").groupBy("supplier_id")
    per_supplier = per_supplier.agg(
        count("*").alias("products_short"),
        F.sum("lines").alias("refused_items"),
        F.sum("units").alias("refused_units"),
        coalesce_zero(total("revenue")).alias("refused_revenue"),
    )
    supplier_names = suppliers.select("supplier_id", col("name").alias("supplier_name"))
    joined = per_supplier.join(supplier_names, "supplier_id", "left")
    return joined.select(*supplier_names.columns, *per_supplier.columns[1:])


def monthly_stock_balance(
    products: DataFrame, shipments: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return units_in, units_out and closing_balance per product and month with stock movements.

    No item is refused here, so the balance may be negative. The window processes one row per
    product and month, regardless of sales volume.
    """

    def select_movements(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        month_start = trunc(date_col, "month").alias("month_start")
        return df.select("product_id", month_start, col("quantity").alias(output_col))

    received = shipments.filter(isnotnull("shipment_date")).distinct()
    order_dates = orders.select("order_id", "order_date")
    sold_items = join_parents(
        items.filter(col("quantity") > 0), order_dates, "order_id"
    )
    movements = select_movements(received, "shipment_date", "units_in").unionByName(
        select_movements(sold_items, "order_date", "units_out"),
        allowMissingColumns=True,
    )
    keys = ["product_id", "month_start"]
    monthly = (
        repartition_for_aggregation(
            movements, keys, items.select(keys[0]).union(shipments.select(keys[0]))
        )
        .groupBy(keys)
        .agg(F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"))
        .fillna(0, ["units_in", "units_out"])
    )
    running_window = Window.partitionBy("product_id").orderBy("month_start")
    balance = col("stock") + F.sum(col("units_in") - col("units_out")).over(
        running_window
    )
    with_stock = monthly.join(products, "product_id")
    return with_stock.select(*monthly.columns, balance.alias("closing_balance"))


def _is_valid_item() -> Column:
    return bad_value(RETAIL_TABLES["order_items"], ["quantity", "price"]).isNull()


def _understocked_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return product_id, `opening` stock and item `count` where demand exceeds stock."""
    understocked = products.join(_demand_by_product(items), "product_id").filter(
        col("units") > col("stock")
    )
    understocked = understocked.select("product_id", "stock", "lines").toDF(
        "product_id", "opening", "count"
    )
    return materialize(understocked)


def _demand_by_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        count("*").alias("lines"),
        count("quantity").alias("counted_lines"),
        F.sum("quantity").alias("units"),
    )
