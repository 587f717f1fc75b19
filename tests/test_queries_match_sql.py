"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.support.frames import assert_matches_sql
from tillbook.queries import changes, loading, lookups, quality, sales, staff, stock

SQL_BY_QUERY = {
    getattr(module, name): getattr(module, f"{name.upper()}_SQL")
    for module in (sales, lookups, staff, stock, quality, loading, changes)
    for name in vars(module)
    if hasattr(module, f"{name.upper()}_SQL")
} | {
    sales.sales_report_function: sales.MONTHLY_SALES_REPORT_SQL,
    sales.export_monthly_revenue_csv: sales.MONTHLY_STORE_REVENUE_SQL,
    sales.export_monthly_revenue_xlsx: sales.MONTHLY_STORE_REVENUE_SQL,
    sales.export_customer_spending_csv: sales.CUSTOMER_SPENDING_SQL,
    sales.export_customer_spending_xlsx: sales.CUSTOMER_SPENDING_SQL,
}
ORDERED_QUERIES = {
    sales.top_selling_products,
    sales.store_revenue,
    sales.monthly_sales_report,
    sales.sales_report_function,
    sales.monthly_store_revenue,
    sales.customer_spending,
    sales.monthly_sales_pivot,
    staff.employee_hierarchy,
    lookups.distinct_values,
}
# For these queries, the sample data covers cases the edge-case dataset is too small for: deep trees, large orders.
SAMPLE_DATA_QUERIES = [
    sales.products_bought_together,
    sales.export_customer_spending_csv,
    sales.export_customer_spending_xlsx,
    staff.hierarchy_unreachable,
    staff.manager_team_rollup,
    stock.add_product_stock,
    quality.customer_contact_clusters,
    changes.insert_orders_if_absent,
    changes.update_customers,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_data(spark, odd_data, query):
    assert_matches_sql(
        query(spark, odd_data), odd_data, SQL_BY_QUERY[query], query in ORDERED_QUERIES
    )


@pytest.mark.parametrize("query", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_data(spark, sample_data, query):
    assert_matches_sql(query(spark, sample_data), sample_data, SQL_BY_QUERY[query])
