"""Test column expressions and row validation rules against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, month
from pyspark.sql.types import IntegerType

from tests.support.frames import configured, create_df, listed
from tillbook.functions.conversion import parse_date, parse_number
from tillbook.functions.dates import is_in_month, month_label, years_before
from tillbook.functions.money import scale_amount
from tillbook.quality.rules import bad_value, with_defaults
from tillbook.schema import MONEY, RETAIL_TABLES, TABLES, OnDelete, get_child_references


def apply_parser(spark, texts, parser) -> dict:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(listed(df.select("text", parser(col("text")))))


def test_parse_number_rounds_half_away_from_zero_and_rejects_invalid_amounts(spark):
    expected = {
        " +1.005 ": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.00" + "4" + "9" * 50: Decimal("0.00"),
        "0" * 50 + "7": Decimal("7.00"),
        "99999999.994": Decimal("99999999.99"),
    }
    invalid = [
        "99999999.995",
        "9" * 50,
        "1e2",
        "1.",
        ".5",
        "1,000",
        "",
        "1\n",
        "\t1",
        "٣",
        "NaN",
    ]
    expected |= dict.fromkeys(invalid)
    assert (
        apply_parser(spark, expected, lambda text: parse_number(text, MONEY))
        == expected
    )


def test_parse_number_rounds_to_integer_instead_of_truncating(spark):
    expected = {
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "2147483647.4": 2**31 - 1,
        "2147483647.5": None,
    }
    assert (
        apply_parser(spark, expected, lambda text: parse_number(text, IntegerType()))
        == expected
    )


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2025-02-29",
        "2025-6-1",
        "2025",
        "0000-01-01",
        "2025-06-01T10",
        "2025-06-01\n",
        "",
    ]
    expected = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert apply_parser(spark, expected, parse_date) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_scale_amount_rounds_and_raises_on_overflow(spark, ansi):
    def scale_prices(*prices):
        df = create_df(
            spark, "price decimal(10,2)", [(text and Decimal(text),) for text in prices]
        )
        return [
            row[0]
            for row in df.select(scale_amount("price", Decimal("1.10"))).collect()
        ]

    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert scale_prices("0.15", "-0.15", None) == [
            Decimal("0.17"),
            Decimal("-0.17"),
            None,
        ]
        with pytest.raises(PySparkException, match="price does not fit"):
            scale_prices("99999999.99")


def test_years_before_preserves_day_of_month_when_valid():
    assert years_before(date(2025, 6, 30), 5) == date(2020, 6, 30)
    assert years_before(date(2024, 2, 29), 2) == date(2022, 2, 28)
    assert years_before(None, 0) == date.today()


def test_is_in_month_includes_first_and_last_day(spark):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1)]
    february_df = create_df(spark, "day date", zip(days)).filter(
        is_in_month("day", 2024, 2)
    )
    labelled_df = february_df.select("day", month_label(month("day")))
    assert listed(labelled_df) == [(days[1], "Feb"), (days[2], "Feb")]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    orders_table = TABLES["store_orders"]
    today = date(2025, 6, 30)
    omitted_date_df = with_defaults(
        create_df(spark, "order_id long", [(1,)]), orders_table, today
    )
    null_date_df = with_defaults(
        create_df(spark, "order_id long, ORDER_DATE date", [(1,)]), orders_table, today
    )
    assert listed(omitted_date_df.select("order_date", "total_amount")) == [
        (today, None)
    ]
    assert listed(null_date_df.select(bad_value(orders_table))) == [
        ("order_date is missing",)
    ]

    noon = datetime(2025, 6, 30, 12)
    audit_df = with_defaults(
        create_df(spark, "audit_id long", [(1,)]), TABLES["employee_audit"], noon
    )
    assert listed(audit_df.select("deleted_at")) == [(noon,)]


def test_row_validation_at_boundary_values(spark):
    items = [
        (1, None, None, 1, Decimal(0)),
        (2,),
        (3, 1, 1, 0),
        (4, 1, 1, 1, Decimal("-0.01")),
        (),
    ]
    reasons_df = create_df(spark, "order_items", items).select(
        bad_value(TABLES["order_items"])
    )
    assert [reason for (reason,) in listed(reasons_df)] == [
        None,
        None,
        "quantity is out of range",
        "price is out of range",
        "order_item_id is missing",
    ]
    customers = [(1, "", "", "😀" * 20, " "), (2, "", "", "5" * 20 + " ", "")]
    reasons_df = create_df(spark, "customers", customers).select(
        bad_value(TABLES["customers"])
    )
    assert listed(reasons_df) == [(None,), ("phone is too long",)]


def test_schema_declares_expected_on_delete_actions():
    def get_foreign_keys(action):
        references = (
            ref
            for parent in RETAIL_TABLES
            for ref in get_child_references(parent, action)
        )
        return {f"{table.name}.{column}" for table, column in references}

    assert get_foreign_keys(OnDelete.BLOCK) == {
        "monthly_sales.store_id",
        "shipments.product_id",
    }
    assert get_foreign_keys(OnDelete.SET_NULL) == {
        "employees.store_id",
        "employees.manager_id",
        "store_orders.store_id",
    }
    assert get_foreign_keys(OnDelete.CASCADE) == {
        "products.supplier_id",
        "store_orders.customer_id",
        "order_items.order_id",
        "order_items.product_id",
        "payments.order_id",
    }


def test_parent_tables_are_declared_before_child_tables():
    names = list(RETAIL_TABLES)
    for position, table in enumerate(RETAIL_TABLES.values()):
        assert all(
            field.parent in names[: position + 1] for field in table.foreign_keys
        )


def test_schema_declares_expected_column_constraints():
    fields = {
        f"{name}.{f.name}": f
        for name, table in RETAIL_TABLES.items()
        for f in table.fields
    }
    custom_max_lengths = {
        name: f.max_length
        for name, f in fields.items()
        if f.max_length not in (None, 255)
    }
    assert custom_max_lengths == {
        "employees.role": 100,
        "products.category": 100,
        "payments.payment_method": 50,
        "customers.phone": 20,
        "suppliers.phone": 20,
    }
    assert {name: f.minimum for name, f in fields.items() if f.minimum is not None} == {
        "employees.salary": 0,
        "products.price": 0,
        "products.stock": 0,
        "store_orders.total_amount": 0,
        "order_items.quantity": 1,
        "order_items.price": 0,
        "payments.amount": 0,
    }
    unique_columns = {name for name, f in fields.items() if f.unique}
    assert unique_columns == {"customers.email", "customers.phone", "suppliers.phone"}
