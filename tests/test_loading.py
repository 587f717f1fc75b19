"""Test table creation, loading and file layout, and workbook ingestion from folders."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.support.frames import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    listed,
    create_populated_warehouse,
    force_small_tasks,
)
from tests.support.workbooks import build_workbook
from tillbook.jobs import layouts, loading, uploads
from tillbook.reports.lookups import customer_orders
from tillbook.sources.warehouse import Warehouse

TODAY = date(2025, 6, 30)


def read_input_files(df):
    return [pq.read_table(urlparse(path).path).to_pylist() for path in df.inputFiles()]


def test_create_tables_preserves_existing_rows(spark):
    warehouse = Warehouse.scratch(spark)
    loading.create_tables(warehouse)
    orders_df = create_df(spark, "total_amount string, order_id int", [("1.50", 7)])
    loading.append_rows(warehouse, {"store_orders": orders_df}, TODAY)
    loading.create_tables(warehouse)
    assert len(warehouse) == 11
    assert listed(warehouse["store_orders"]) == [
        (7, None, None, TODAY, Decimal("1.50"))
    ]


def test_replace_rows_is_idempotent_and_truncate_preserves_schema(spark):
    warehouse = Warehouse.scratch(spark)
    sales_df = create_df(spark, "monthly_sales", [(1, "Jan")] * 2)
    for _ in range(2):
        loading.replace_rows(warehouse, {"monthly_sales": sales_df})
    assert_rows_equal(warehouse["monthly_sales"], sales_df)
    loading.truncate(warehouse, "monthly_sales")
    assert warehouse["monthly_sales"].dtypes == sales_df.dtypes
    assert warehouse["monthly_sales"].isEmpty()


def test_compact_merges_files_and_preserves_rows(spark):
    warehouse = Warehouse.scratch(spark)
    sales_df = create_df(spark, "monthly_sales", [(1, "Jan")])
    for _ in range(3):
        loading.append_rows(warehouse, {"monthly_sales": sales_df})
    loading.compact(warehouse, ["monthly_sales"])
    assert [len(rows) for rows in read_input_files(warehouse["monthly_sales"])] == [3]


def test_load_if_absent_skips_existing_keys_and_keeps_first_row_per_key(spark):
    warehouse = create_populated_warehouse(spark, stores=[(1, "stored")])
    source_rows = [(1, "ignored", 1), (2, "second", 3), (2, "first", 2)]
    source_tables = {
        "stores": create_df(spark, "store_id long, name string, line int", source_rows)
    }
    assert listed(loading.load_if_absent(warehouse, source_tables, "line")) == [
        ("stores", 1, 2, 2)
    ]
    assert_rows_equal(
        warehouse["stores"].select("store_id", "name"), [(1, "stored"), (2, "first")]
    )


def test_clustered_product_files_are_range_partitioned_by_name(spark):
    products = [(n, "Bag" if n % 3 else f"{'aZé '[n % 4]}{n}") for n in range(300)]
    warehouse = create_populated_warehouse(spark, products=products)
    clustered_df = layouts.cluster_products_by_name(warehouse, files=6)
    names_per_file = sorted(
        [row["name"] for row in rows] for rows in read_input_files(clustered_df)
    )
    assert len(names_per_file) == 6 and max(map(len, names_per_file)) < 100
    assert all(names == sorted(names) for names in names_per_file)
    assert all(lower[-1] <= higher[0] for lower, higher in pairwise(names_per_file))
    assert "EqualTo(name,Z9)" in get_executed_plan(clustered_df.filter("name = 'Z9'"))
    assert_rows_equal(
        layouts.cluster_products_by_name(warehouse).select("product_id", "name"),
        products,
    )


def test_customer_lookup_prunes_buckets_and_hot_key_spans_multiple_files(spark):
    orders = [
        (n, [1, n, None][n % 3], 1, date(2025, 1, 1 + n % 28)) for n in range(900)
    ]
    warehouse = create_populated_warehouse(spark, store_orders=orders)
    with force_small_tasks(spark, 100):
        layouts.cluster_orders_by_customer(warehouse, buckets=4)
        clustered_df = layouts.cluster_orders_by_customer(warehouse, buckets=4)
    assert_rows_equal(clustered_df.drop("total_amount"), orders)
    assert_rows_equal(warehouse["store_orders"], clustered_df)

    rows_per_file = [
        [(row["customer_id"] or -1, row["order_date"]) for row in rows]
        for rows in read_input_files(clustered_df)
    ]
    assert all(rows == sorted(rows) for rows in rows_per_file)
    assert sum(1 in dict(rows) for rows in rows_per_file) > 1

    # Corrupt the files in the other buckets to verify that the lookup does not read them.
    target_bucket = spark.sql("SELECT pmod(hash(4L), 4)").first()[0]
    for path in clustered_df.inputFiles():
        if f"_{target_bucket:05}." not in path:
            Path(urlparse(path).path).write_bytes(b"garbage")
    assert [row.order_id for row in customer_orders(clustered_df, 4).collect()] == [4]


def test_bucket_count_scales_with_order_count():
    order_counts = [0, 1, 64_000_000, 64_000_001, 10**10, 10**14]
    assert list(map(layouts.bucket_count, order_counts)) == [8, 8, 8, 16, 2048, 65_536]


def test_load_folder_infers_target_tables_from_subfolder_names(spark, tmp_path):
    # All files and employee records are synthetic test data.
    header = ["employee_id", "name", "role", "manager_id"]
    files = {
        "employees/1 first.xlsx": build_workbook(
            header, [1, "Al", "Chief", None], [2, "Bo", "Clerk", 1]
        ),
        "employees/2 révisé.XLSX": build_workbook(
            header, [3, "Cy", "Clerk", None], [2, "Bo", "Chief"]
        ),
        "employees/3.xlsx": build_workbook(header, [3, "Cy", "Clerk", 99]),
        "employees/4.xlsx": build_workbook(
            header, [3, "Cy", "Clerk", None, "no header above me"]
        ),
        "employees/empty.xlsx": b"",
        "employees/notes.txt": b"not a workbook",
        "monthly_sales/till.xlsx": build_workbook(
            ["Month ", "TOTAL_SALES"], ["Jan", " 1.005"]
        ),
        "returns/a.xlsx": build_workbook(["id"]),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    warehouse = Warehouse.scratch(spark)
    status_df = uploads.load_folder(warehouse, str(tmp_path)).orderBy("file_id")
    assert listed(status_df.select("status", "reason", "rows_loaded")) == [
        ("loaded", None, 2),
        ("duplicate", "a key or unique value is taken", 0),
        ("orphan", "row 2: manager_id is unknown", 0),
        ("bad_header", "row 2: unknown column (no header)", 0),
        ("unreadable", "BadZipFile: File is not a zip file", 0),
        ("loaded", None, 1),
        ("bad_header", "its table cannot be loaded", 0),
    ]
    rerun_df = uploads.load_folder(warehouse, str(tmp_path))
    assert_rows_equal(
        rerun_df, [(*row, False) for row in listed(status_df.drop("judged_now"))]
    )
    assert listed(warehouse["monthly_sales"]) == [(None, "Jan", Decimal("1.01"))]
    assert_rows_equal(
        warehouse["employees"].select("name", "role"),
        [("Al", "Chief"), ("Bo", "Clerk")],
    )
    quarantined = dict(listed(warehouse[uploads.REJECTED].select("status", "content")))
    assert quarantined["orphan"] == files["employees/3.xlsx"]


def test_out_of_stock_item_rejects_entire_file_and_loaded_files_reduce_stock(
    spark, tmp_path
):
    header = ["order_item_id", "product_id", "quantity"]
    sheets = [
        [[1, 1, 6]],
        [[2, 2, 1], [3, 1, 3], [4, 1, 2], [5, 2, 9]],
        [[2, 1, 4], [3, 2, None]],
    ]
    for index, rows in enumerate(sheets):
        (tmp_path / f"{index}.xlsx").write_bytes(build_workbook(header, *rows))
    products = [
        {"product_id": key, "stock": units}
        for key, units in {1: 10, 2: 5, 3: 7}.items()
    ]
    warehouse = create_populated_warehouse(spark, products=products)
    status_df = uploads.load_folder(
        warehouse, str(tmp_path), "order_items", guard_stock=True
    )
    assert listed(
        status_df.orderBy("file_id").select("status", "short_product_id")
    ) == [
        ("loaded", None),
        ("out_of_stock", 1),
        ("loaded", None),
    ]
    assert_rows_equal(
        warehouse["products"].select("product_id", "stock"), [(1, 0), (2, None), (3, 7)]
    )
    assert_rows_equal(
        warehouse["order_items"].select(header), [(1, 1, 6), (2, 1, 4), (3, 2, None)]
    )


def test_rejected_file_loads_on_explicit_retry_once_parent_row_exists(spark, tmp_path):
    header = ["order_id", "customer_id"]
    for name, row in {"1": [1, None], "2": [2, 7], "3": [1, 7]}.items():
        (tmp_path / f"{name}.xlsx").write_bytes(build_workbook(header, row))
    warehouse = create_populated_warehouse(spark, customers=[])

    def load_orders(**options) -> list[tuple]:
        status_df = uploads.load_folder(
            warehouse, str(tmp_path), "store_orders", **options
        )
        return listed(
            status_df.orderBy("file_id").select("status", "attempts", "judged_now")
        )

    assert load_orders() == [
        ("loaded", 1, True),
        ("orphan", 1, True),
        ("orphan", 1, True),
    ]
    loading.append_rows(
        warehouse, {"customers": create_df(spark, "customers", [(7, "Al")])}
    )
    assert load_orders() == [
        ("loaded", 1, False),
        ("orphan", 1, False),
        ("orphan", 1, False),
    ]
    retry_results = load_orders(retry_refused=True)
    assert retry_results == [
        ("loaded", 1, False),
        ("loaded", 2, True),
        ("duplicate", 2, True),
    ]
    assert_rows_equal(warehouse["store_orders"].select(header), [(1, None), (2, 7)])
    assert listed(warehouse[uploads.REJECTED].select("status")) == [("duplicate",)]
    assert warehouse[uploads.LOG].count() == 3
