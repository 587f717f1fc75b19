"""Tests for warehouse state after updates, inserts and deletes. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support.frames import (
    assert_rows_equal,
    create_df,
    listed,
    create_populated_warehouse,
)
from tillbook.jobs import (
    customers,
    deletes,
    employees,
    orders,
    revenue_table,
    stock,
    updates,
)
from tillbook.operators.diff import diff_cells
from tillbook.sources.tables import REQUEST_ARGUMENTS, select_requests
from tillbook.sources.warehouse import Warehouse

TODAY = date(2025, 6, 30)
LONG_AGO = date(2020, 1, 1)


def create_requests_df(spark, request_type: str, *request_args: tuple):
    rows = [
        {
            "request_id": request_id,
            "request_type": request_type,
            **dict(zip(REQUEST_ARGUMENTS[request_type], values)),
        }
        for request_id, values in enumerate(request_args, start=1)
    ]
    return select_requests(
        create_df(spark, "change_requests", rows + rows[:1]), request_type
    )


def ids(df) -> list[int]:
    return sorted(row[0] for row in listed(df))


def get_stock_by_product(warehouse: Warehouse) -> dict:
    return dict(listed(warehouse["products"].select("product_id", "stock")))


def products(**stock_by_name: int | None) -> list[tuple]:
    indexed_stock = enumerate(stock_by_name.items(), start=1)
    return [
        (product_id, name, "Garden", None, units)
        for product_id, (name, units) in indexed_stock
    ]


def test_price_increase_updates_one_category_and_writes_nothing_on_overflow(spark):
    rows = [
        (1, "TV", "Electronics", Decimal("0.15")),
        (2, "TV", "electronics", Decimal(10**8 - 1)),
    ]
    warehouse = create_populated_warehouse(spark, products=rows)
    updates.raise_category_prices(warehouse)
    with pytest.raises(PySparkException, match="price does not fit"):
        updates.raise_category_prices(warehouse, "electronics")
    stored_df = Warehouse(spark, warehouse.location)["products"].select(
        "product_id", "price"
    )
    assert_rows_equal(stored_df, [(1, Decimal("0.17")), (2, rows[1][3])])


def test_hire_date_backfill_adds_column_and_does_not_overwrite(spark):
    warehouse = Warehouse.scratch(spark)
    employees_df = create_df(
        spark, "employees", [(1, "Al", "Clerk", None, Decimal(100)), (2, "Bo", "Clerk")]
    )
    warehouse.commit(replace={"employees": employees_df.drop("hire_date")})
    requests_df = create_requests_df(
        spark, "set_hire_date", (1, None), (1, LONG_AGO), (1, TODAY), (9, TODAY)
    )
    assert_rows_equal(
        updates.backfill_hire_dates(warehouse, requests_df),
        [(1, LONG_AGO, True), (2, None, False)],
    )
    updates.backfill_hire_dates(
        warehouse, create_requests_df(spark, "set_hire_date", (1, TODAY))
    )
    updates.raise_tenure_salaries(warehouse, TODAY)
    assert warehouse["employees"].dtypes == employees_df.dtypes
    stored_df = warehouse["employees"].select("salary", "hire_date")
    assert_rows_equal(stored_df, [(105, LONG_AGO), (None, None)])


def test_customer_and_order_inserts_are_idempotent(spark):
    warehouse = create_populated_warehouse(
        spark, customers=[], stores=[], store_orders=[]
    )
    customer_requests_df = create_requests_df(
        spark, "insert_customer", (1, "Al", "a", "1", "X"), (2, "Bo", "a", "2", "X")
    )
    order_args = [
        (5, 2, None, "2025-06-30"),
        (5, 1, None, "soon"),
        (5, 1, None, "2025-06-30", "1.005"),
    ]
    for expected_status, expected_order_count in (("inserted", 1), ("skipped", 0)):
        report_df = customers.insert_customers(warehouse, customer_requests_df)
        assert_rows_equal(report_df, [(1, 1, expected_status), (2, 2, "duplicate")])
        inserted_df = orders.insert_orders(
            warehouse, create_requests_df(spark, "insert_order", *order_args)
        )
        assert inserted_df.count() == expected_order_count
    assert ids(warehouse["customers"]) == [1]
    assert listed(warehouse["store_orders"]) == [(5, 1, None, TODAY, Decimal("1.01"))]
    assert_rows_equal(
        warehouse["rejected_order_requests"].select("request_id", "reason"),
        [(1, "customer_id is unknown"), (2, "date_text: malformed")],
    )
    assert ids(warehouse[customers.QUARANTINE_TABLE]) == [2]


def test_generated_ids_skip_orphaned_foreign_keys_and_are_never_reused(spark):
    warehouse = create_populated_warehouse(
        spark, customers=[(20, "Al")], store_orders=[(1, 21)]
    )
    add_requests_df = create_requests_df(spark, "add_customer", ("Bo", "b", "2", "X"))
    assert listed(customers.add_customers(warehouse, add_requests_df)) == [
        (1, "added", 22)
    ]
    delete_requests_df = create_requests_df(
        spark, "delete_customer", (22,), (21,), (23,), (None,)
    )
    assert_rows_equal(
        customers.delete_customers_without_orders(warehouse, delete_requests_df),
        [(22, "deleted"), (21, "has_orders"), (23, "unknown")],
    )
    customers.add_customers(warehouse, add_requests_df)
    assert ids(warehouse["customers"]) == [20, 23]


def test_customer_update_overwrites_all_fields_with_latest_valid_request(spark):
    existing_rows = [(1, "Al", "a", "1", "X"), (2, "Bo", "b", "2", "X")]
    warehouse = create_populated_warehouse(spark, customers=existing_rows)
    requests = [
        (1, "A", "a", "7", "Y"),
        (1, "", "c", "1", "Z"),
        (1, "A", "b", "1", "Y"),
    ]
    requests += [
        (2, "Bo", "b", "7", "X"),
        (2, "Bo", None, "2", "X"),
        (3, "Cy", "d", "4", "X"),
    ]
    report_df = customers.update_customers(
        warehouse, create_requests_df(spark, "update_customer", *requests)
    )
    expected_statuses = [
        "superseded",
        "applied",
        "duplicate",
        "duplicate",
        "invalid",
        "unknown",
    ]
    assert [row[-1] for row in sorted(listed(report_df))] == expected_statuses
    assert_rows_equal(warehouse["customers"], [requests[1], existing_rows[1]])
    assert ids(warehouse[customers.QUARANTINE_TABLE]) == [3, 4, 5]


def test_corrections_and_shipments_never_leave_stock_negative(spark):
    warehouse = create_populated_warehouse(
        spark, products=products(rake=10, hose=5, seeds=None, pot=1)
    )
    corrections = [(1, -11), (1, -10), (2, None), (9, 1)]
    stock.correct_stock(warehouse, create_requests_df(spark, "add_stock", *corrections))
    assert get_stock_by_product(warehouse) == {1: 0, 2: None, 3: None, 4: 1}
    assert ids(warehouse["rejected_stock_requests"]) == [1, 4]

    shipment_rows = [(1, 1, 5), (1, 1, 5), (2, 1, 7), (3, 3, 4), (4, 4, -2)]
    stock.restock(warehouse, create_df(spark, "shipments", shipment_rows))
    assert get_stock_by_product(warehouse) == {1: 12, 2: None, 3: None, 4: 1}
    assert ids(warehouse["shipments"]) == [1, 2, 3, 4]


def test_batch_load_is_atomic_and_per_item_load_accepts_items_in_stock(spark):
    items_df = create_df(
        spark, "order_items", [(n, 1, 1, q) for n, q in enumerate([6, 7, 4, 1, 0])]
    )
    warehouse = create_populated_warehouse(spark, products=products(rake=10))
    assert listed(stock.load_items_together(warehouse, items_df)) == [(1, 1, 7, 4)]
    assert warehouse.version == 1
    assert [stock.load_items_each(warehouse, items_df).count() for _ in range(2)] == [
        5,
        0,
    ]
    assert (ids(warehouse["order_items"]), get_stock_by_product(warehouse)) == (
        [0, 2],
        {1: 0},
    )
    assert ids(warehouse[stock.REJECTED_ITEMS]) == [1, 3, 4]

    warehouse = create_populated_warehouse(spark, products=products(rake=25))
    assert listed(stock.load_items_together(warehouse, items_df)) == []
    assert (ids(warehouse["order_items"]), get_stock_by_product(warehouse)) == (
        [0, 1, 2, 3],
        {1: 7},
    )
    stock.decrement_stock(warehouse, items_df)
    assert get_stock_by_product(warehouse) == {1: 0}


def test_rerun_skips_rejected_items_and_applied_corrections(spark):
    warehouse = create_populated_warehouse(spark, products=products(rake=10, hose=10))
    items_df = create_df(spark, "order_items", [(1, 1, 1, 50), (2, 1, 1, None)])
    for _ in range(2):
        stock.load_items_each(warehouse, items_df)
        stock.correct_stock(warehouse, create_requests_df(spark, "add_stock", (2, 5)))
    assert (ids(warehouse["order_items"]), ids(warehouse[stock.REJECTED_ITEMS])) == (
        [2],
        [1],
    )
    assert get_stock_by_product(warehouse) == {1: None, 2: 15}


def test_stock_can_exceed_int32_range(spark):
    warehouse = create_populated_warehouse(spark, products=products(rake=1, hose=2))
    quantity = 2_000_000_000
    stock.restock(
        warehouse, create_df(spark, "shipments", [(1, 1, quantity), (2, 1, quantity)])
    )
    stock.correct_stock(
        warehouse, create_requests_df(spark, "add_stock", (2, quantity), (2, quantity))
    )
    assert get_stock_by_product(warehouse) == {1: 4_000_000_001, 2: 4_000_000_002}


def test_recent_order_with_null_customer_id_blocks_purge_by_default(spark):
    order_rows = [(1, 1, None, date(2023, 6, 30)), (2, 2, None, date(2023, 6, 29))]
    order_rows += [(3, None, None, TODAY), (4, 99, None, LONG_AGO)]
    warehouse = create_populated_warehouse(
        spark,
        customers=[(1, "Al"), (2, "Bo"), (3, "Cy")],
        store_orders=order_rows,
        order_items=[(1, 1), (2, 2), (3, None), (4, 77)],
        payments=[(5, 1), (5, 2), (5, 2), (6, 77)],
    )
    assert listed(deletes.delete_inactive_customers(warehouse, TODAY)) == []
    assert ids(warehouse["customers"]) == [1, 2, 3]

    requests_df = create_requests_df(spark, "delete_order", (3,), (77,))
    assert_rows_equal(
        deletes.delete_orders(warehouse, requests_df).select("existed_before"),
        [(1,), (0,)],
    )
    assert_rows_equal(
        deletes.delete_orders(warehouse, requests_df).select("existed_before"),
        [(0,), (0,)],
    )
    purged_df = deletes.delete_inactive_customers(warehouse, TODAY)
    assert_rows_equal(purged_df, [(2, "Bo", 1, 1, 2), (3, "Cy", 0, 0, 0)])
    assert {name: ids(df) for name, df in warehouse.items()} == {
        "customers": [1],
        "store_orders": [1, 4],
        "order_items": [1, 3, 4],
        "payments": [5, 6],
    }


def test_supplier_and_store_deletes_cascade_set_null_or_restrict(spark):
    warehouse = create_populated_warehouse(
        spark,
        suppliers=[(1,), (2,)],
        products=[
            {"product_id": key, "supplier_id": key // 10} for key in (10, 20, 21, 30)
        ],
        shipments=[(1, 21, 5)],
        order_items=[(1, 1, 10), (2, 1, 20), (3, 1, 30)],
        stores=[(1,), (2,)],
        monthly_sales=[(2,)],
        store_orders=[(1, None, 1), (2, None, 2), (3, None, 3)],
        employees=[(1, "Al", "Clerk", 1)],
    )
    deletes.delete_suppliers(
        warehouse, create_requests_df(spark, "delete_supplier", (1,), (2,), (3,))
    )
    deletes.delete_stores(
        warehouse, create_requests_df(spark, "delete_store", (1,), (2,), (3,))
    )
    expected_ids = {
        "suppliers": [2],
        "products": [20, 21, 30],
        "order_items": [2, 3],
        "stores": [2],
    }
    assert {name: ids(warehouse[name]) for name in expected_ids} == expected_ids
    assert_rows_equal(
        warehouse["store_orders"].select("store_id"), [(None,), (2,), (3,)]
    )
    assert listed(warehouse["employees"]) == [
        (1, "Al", "Clerk", None, None, None, None)
    ]


def test_audit_logs_pre_delete_values_and_continues_id_sequence_after_reset(spark):
    employee_rows = [
        (n, "Al", "Clerk", None, None, manager_id)
        for n, manager_id in enumerate([None, 0, 0, 2])
    ]
    warehouse = create_populated_warehouse(spark, employees=employee_rows)
    deleted_at = datetime(2025, 6, 1, 12)
    requests_df = create_requests_df(
        spark,
        "delete_employee",
        (1, deleted_at),
        (0, deleted_at),
        (1, None),
        (9, deleted_at),
    )
    assert_rows_equal(
        employees.delete_employees(warehouse, requests_df),
        [(2, None, True), (3, 2, False)],
    )
    employees.delete_employees(warehouse, requests_df)
    audit_df = warehouse["employee_audit"].drop("name", "role", "store_id", "salary")
    assert_rows_equal(audit_df, [(1, 1, 0, deleted_at), (2, 0, None, deleted_at)])

    employees.reset_audit(warehouse)
    reopened_warehouse = Warehouse(spark, warehouse.location)
    employees.delete_employees(
        reopened_warehouse,
        create_requests_df(spark, "delete_employee", (3, deleted_at)),
    )
    assert ids(reopened_warehouse["employee_audit"]) == [3]


def test_revenue_table_handles_overlapping_batches_and_repeated_deletes(spark):
    order_dates = [
        date(2025, 1, 5),
        date(2025, 2, 5),
        date(2025, 1, 9),
        date(2025, 3, 1),
    ]
    orders_df = create_df(
        spark, "store_orders", [(n, None, 1, day) for n, day in enumerate(order_dates)]
    )
    prices = [Decimal(3), Decimal(5), None, Decimal(7)]
    items_df = create_df(
        spark, "order_items", [(n, n, 1, 2, price) for n, price in enumerate(prices)]
    )
    warehouse = create_populated_warehouse(spark, stores=[(1,)])
    for batch_filter in ("order_id <= 1", "order_id >= 1", "order_id >= 1"):
        revenue_table.add_orders(
            Warehouse(spark, warehouse.location),
            orders_df.filter(batch_filter),
            items_df,
        )

    warehouse = Warehouse(spark, warehouse.location)
    for _ in range(2):
        revenue_table.remove_orders(
            warehouse, create_requests_df(spark, "delete_order", (0,), (1,), (9,))
        )
    assert_rows_equal(
        revenue_table.monthly_revenue(warehouse),
        [(1, 2025, 1, 1, None), (1, 2025, 3, 1, 14)],
    )


def test_diff_distinguishes_null_from_empty_string(spark):
    schema = "id long, name string, city string"
    old_df = create_df(
        spark, schema, [(1, "Al", None), (2, None, "X"), (3, "Cy", None)]
    )
    new_df = create_df(spark, schema, [(1, "Al", None), (2, "", "X"), (4, None, "Y")])
    assert_rows_equal(
        diff_cells(old_df, new_df, "id"),
        [
            (2, "name", "updated", None, ""),
            (3, "name", "deleted", "Cy", None),
            (3, "city", "deleted", None, None),
            (4, "name", "inserted", None, None),
            (4, "city", "inserted", None, "Y"),
        ],
    )
