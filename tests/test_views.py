"""Tests for the published SQL views and table-valued functions."""

from datetime import date
from decimal import Decimal

from tests.support.frames import create_df, listed, create_populated_warehouse
from tillbook.jobs.loading import append_rows
from tillbook.reports.views import publish_sql


def test_republishing_refreshes_views_and_functions(spark):
    first_order = (1, 7, 1, date(2025, 6, 30), Decimal(5))
    warehouse = create_populated_warehouse(
        spark,
        stores=[(1, "Mall"), (2, "Mall")],
        products=[(1, "Rake"), (2, "Unsold")],
        store_orders=[first_order],
        order_items=[(1, 1, 1, 2, Decimal("1.50"))],
    )
    publish_sql(spark, warehouse)
    assert listed(spark.sql("SELECT * FROM store_revenue")) == [
        (1, "Mall", 5),
        (2, "Mall", 0),
    ]
    assert listed(spark.sql("SELECT * FROM top_selling_products")) == [(1, "Rake", 2)]
    assert listed(spark.sql("SELECT * FROM sales_report(2025, 6)")) == [("Mall", 3)]
    assert listed(spark.sql("SELECT * FROM orders_of_customer(7)")) == [first_order]

    second_order = (2, 8, 2, date(2025, 7, 1), Decimal(9))
    append_rows(
        warehouse, {"store_orders": create_df(spark, "store_orders", [second_order])}
    )
    publish_sql(spark, warehouse)
    assert listed(spark.sql("SELECT * FROM store_revenue")) == [
        (2, "Mall", 9),
        (1, "Mall", 5),
    ]
    assert listed(spark.sql("SELECT * FROM orders_of_customer(8)")) == [second_order]
