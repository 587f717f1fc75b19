"""Tests for reports and quality checks against hand-computed results on a small synthetic dataset."""

from datetime import date
from decimal import Decimal as Money

import pytest

from tests.support.frames import assert_rows_equal, create_df, listed, write_data_dir
from tillbook.queries import lookups, quality, sales, staff, stock
from tillbook.reports.sales import monthly_sales_pivot

OLD, EDGE = date(2023, 6, 29), date(2023, 6, 30)
JANUARY = date(2025, 1, 31)
DECEMBER = date(2025, 12, 31)
NEXT_YEAR = date(2026, 1, 1)

TABLES = {
    "stores": [(1, "Mall", "North"), (2, "Mall", "South"), (3, "mall", "")],
    "employees": [
        (1, "Al", "Chief", 1, Money(0), None),
        (2, "Di", "Clerk", 9, Money(-1), 1),
        (3, "Di", "é" * 100, None, None, 3),
        (4, "", "é" * 101, 2, Money(5), 99),
    ],
    "customers": [
        (1, "Al", "a@x", "0", "Here"),
        (2, "Al", "A@x", "0", "NULL"),
        (3, "Al ", None, "0", ""),
        (4, "Cy", None, "1" * 21, None),
    ],
    "suppliers": [(1, "Acme", "Ed", "0", "There"), (2, "Bolt", None, None, "There")],
    "products": [
        (1, "Rake", "Garden", Money(99), 10, 1),
        (2, "Rake", "garden", Money(-2), 0, None),
        (3, "Hose", "Garden", None, None, 7),
    ],
    "store_orders": [
        (1, 1, 1, JANUARY, Money(27)),
        (2, 2, 2, JANUARY, Money(9)),
        (3, 3, 3, OLD, None),
        (4, None, 1, DECEMBER, Money(-1)),
        (5, 9, None, NEXT_YEAR, Money(0)),
        (6, 2, 9, EDGE, Money(1)),
    ],
    "order_items": [
        (1, 1, 1, 6, Money("2.50")),
        (2, 1, 3, 6, Money(2)),
        (3, 2, 1, 7, Money(1)),
        (4, 3, 2, 1, None),
        (5, 4, 2, -2, Money(3)),
        (6, 77, 1, 4, Money(1)),
        (7, None, 1, 1, Money("0.25")),
        (8, 5, 8, None, Money(-1)),
    ],
    "payments": [
        (1, 1, Money(20), "Card", JANUARY),
        (1, 1, Money(20), "Card", JANUARY),
        (1, 1, Money(7), "Card", JANUARY),
        (2, 2, Money(-1), "", JANUARY),
        (None, 88, None, None, JANUARY),
        (None, 88, None, None, JANUARY),
    ],
    "shipments": [
        (1, 1, 5, OLD),
        (1, 1, 5, OLD),
        (2, 1, -1, DECEMBER),
        (3, 2, 9, None),
    ],
    "monthly_sales": [
        (1, "Feb", Money(2)),
        (1, "Jan", Money(1)),
        (1, "Jan", Money(1)),
        (9, "jan", Money(5)),
        (None, "Mar", Money(-3)),
        (None, "Feb", None),
    ],
}

MATCHED_ROWS = [
    (1, "Al", 1, JANUARY),
    (2, "Al", 2, JANUARY),
    (3, "Al ", 3, OLD),
    (2, "Al", 6, EDGE),
]
CUSTOMERS_WITHOUT_ORDERS = [(4, "Cy", None, None)]
ORDERS_WITHOUT_CUSTOMERS = [(None, None, 4, DECEMBER), (None, None, 5, NEXT_YEAR)]

EXPECTED_UNORDERED = {
    lookups.join_customers_orders_inner: MATCHED_ROWS,
    lookups.join_customers_orders_left: MATCHED_ROWS + CUSTOMERS_WITHOUT_ORDERS,
    lookups.join_customers_orders_right: MATCHED_ROWS + ORDERS_WITHOUT_CUSTOMERS,
    lookups.join_customers_orders_full: MATCHED_ROWS
    + CUSTOMERS_WITHOUT_ORDERS
    + ORDERS_WITHOUT_CUSTOMERS,
    lookups.union_people: [
        *((name, "Customer") for name in ("Al", "Al ", "Cy")),
        *((name, "Employee") for name in ("Al", "Di", "")),
    ],
    lookups.orders_recent_and_older: [
        (1, JANUARY, "Recent Order"),
        (2, JANUARY, "Recent Order"),
        (3, OLD, "Older Order"),
        (4, DECEMBER, "Recent Order"),
        (6, EDGE, "Older Order"),
    ],
    lookups.inactive_customer_counts: [(4, 1, 3, 1, 2, 0)],
    staff.employee_manager_pairs: [(2, "Di", 1, "Al"), (3, "Di", 3, "Di")],
    sales.order_line_facts: [
        (1, 1, 1, JANUARY, "Mall", "Al", 15),
        (2, 1, 3, JANUARY, "Mall", "Al", 12),
        (3, 2, 1, JANUARY, "Mall", "Al", 7),
        (4, 3, 2, OLD, "mall", "Al ", None),
        (5, 4, 2, DECEMBER, "Mall", None, -6),
        (8, 5, 8, NEXT_YEAR, None, None, None),
    ],
    sales.store_revenue_year_pivot: [
        (1, 2025, 27, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, -6, 21),
        (2, 2025, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 7),
        (3, 2023, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    sales.top_products_per_store: [
        (1, 1, 1, "Rake", 6),
        (1, 2, 3, "Hose", 6),
        (1, 3, 2, "Rake", -2),
        (2, 1, 1, "Rake", 7),
        (3, 1, 2, "Rake", 1),
    ],
    sales.category_revenue_rollup: [
        ("category_year", "Garden", 2025, 2, 19, 34),
        ("category_year", "garden", 2023, 1, 1, 0),
        ("category_year", "garden", 2025, 1, -2, -6),
        ("category", "Garden", None, 2, 19, 34),
        ("category", "garden", None, 2, -1, -6),
        ("total", None, None, 4, 18, 28),
    ],
    sales.order_reconciliation: [
        (1, 27, 27, 27, True, "paid"),
        (2, 9, 7, -1, False, "underpaid"),
        (3, None, 0, 0, None, None),
        (4, -1, -6, 0, False, "overpaid"),
        (5, 0, 0, 0, True, "paid"),
        (6, 1, 0, 0, False, "underpaid"),
    ],
    stock.monthly_stock_balance: [
        (1, date(2023, 6, 1), 5, 0, 15),
        (1, date(2025, 1, 1), 0, 13, 2),
        (1, date(2025, 12, 1), -1, 0, 1),
        (2, date(2023, 6, 1), 0, 1, -1),
        (3, date(2025, 1, 1), 0, 6, None),
    ],
    stock.refused_demand_by_supplier: [
        (1, "Acme", 1, 2, 8, Money("7.25")),
        (None, None, 1, 1, 1, 0),
    ],
    stock.stock_guard_batch: [(1, 3, 7, 4), (2, 4, 1, 0)],
    quality.check_primary_keys: [
        ("payments", 1, "duplicate_key", 3, 2),
        ("payments", None, "null_key", 2, 1),
        ("shipments", 1, "duplicate_key", 2, 1),
    ],
    quality.check_unique_contacts: [
        ("customers", "phone", key, "0", 3) for key in (1, 2, 3)
    ],
    quality.check_required_columns: [
        ("customers", "email", 3),
        ("customers", "email", 4),
        ("customers", "city", 4),
        ("suppliers", "contact_person", 2),
        ("suppliers", "phone", 2),
        ("payments", "payment_method", None),
        ("payments", "payment_method", None),
    ],
    quality.check_value_ranges: [
        ("employees", "salary", 2, -1),
        ("products", "price", 2, -2),
        ("store_orders", "total_amount", 4, -1),
        ("order_items", "quantity", 5, -2),
        ("order_items", "price", 8, -1),
        ("payments", "amount", 2, -1),
    ],
    quality.check_text_lengths: [
        ("employees", "role", 4, 101, 100),
        ("customers", "phone", 4, 21, 20),
    ],
    quality.check_foreign_keys: [
        ("employees", "store_id", 2, 9),
        ("employees", "manager_id", 4, 99),
        ("products", "supplier_id", 3, 7),
        ("store_orders", "customer_id", 5, 9),
        ("store_orders", "store_id", 6, 9),
        ("order_items", "order_id", 6, 77),
        ("order_items", "product_id", 8, 8),
        ("payments", "order_id", None, 88),
        ("payments", "order_id", None, 88),
        ("monthly_sales", "store_id", None, 9),
    ],
}
EXPECTED_ORDERED = {
    sales.monthly_sales_pivot: [(1, 2, 2, 0), (9, 0, 0, 0), (None, 0, 0, -3)],
    sales.monthly_store_revenue: [
        ("Mall", "Jan", 2025, 34),
        ("Mall", "Dec", 2025, -6),
        ("mall", "Jun", 2023, None),
    ],
    sales.customer_spending: [("Al ", None), ("Al", 34)],
}


@pytest.fixture(scope="module")
def tiny_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_UNORDERED)
def test_query_returns_expected_rows(spark, tiny_data, query):
    assert_rows_equal(query(spark, tiny_data), EXPECTED_UNORDERED[query])


@pytest.mark.parametrize("query", EXPECTED_ORDERED)
def test_query_returns_expected_rows_in_order(spark, tiny_data, query):
    assert listed(query(spark, tiny_data)) == EXPECTED_ORDERED[query]


def test_scorecard_counts_each_row_once_per_rule(spark, tiny_data):
    scores = listed(quality.integrity_scorecard(spark, tiny_data))
    assert len(scores) == 60
    assert all(
        rows_checked == len(TABLES[table]) for table, _, rows_checked, _ in scores
    )
    expected_failures = {
        "employees": {"range": 1, "length": 1, "foreign_key": 2},
        "customers": {"unique": 3, "not_null": 2, "length": 1},
        "suppliers": {"not_null": 1},
        "products": {"range": 1, "foreign_key": 1},
        "store_orders": {"range": 1, "foreign_key": 2},
        "order_items": {"range": 2, "foreign_key": 2},
        "payments": {"primary_key": 5, "not_null": 2, "range": 1, "foreign_key": 2},
        "shipments": {"primary_key": 2},
        "monthly_sales": {"foreign_key": 1},
    }
    assert_rows_equal(
        [(table, rule, count) for table, rule, _, count in scores if count],
        [
            (table, *score)
            for table, rules in expected_failures.items()
            for score in rules.items()
        ],
    )


def test_pivot_rejects_case_insensitive_duplicate_month_labels(spark):
    with pytest.raises(ValueError, match="two columns one name"):
        monthly_sales_pivot(create_df(spark, "monthly_sales", []), ["Jan", "jan"])
