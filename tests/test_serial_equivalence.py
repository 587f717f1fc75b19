"""Jobs with conflicting rows match a reference implementation that processes rows serially."""

from collections import Counter
from datetime import datetime
from itertools import accumulate

import pytest

from tests.support import serial
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    listed,
    read_data_dir,
    create_populated_warehouse,
)
from tests.support.workbooks import read_cell_values, build_workbook
from tillbook.jobs import calls, customers, uploads
from tillbook.jobs.validated_load import validated_load
from tillbook.plans.replay import replay_all
from tillbook.quality.sheets import ERROR_TYPES
from tillbook.queries import (
    REPORTING_DATE,
    changes,
    loading,
    read,
    create_scratch_warehouse,
)
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.tables import read_requests, read_table, read_tables
from tillbook.sources.warehouse import Warehouse

CUSTOMER_REQUEST_TYPES = ("add_customer", "update_customer", "delete_customer")


def replay_requests(
    data_dir: str, *request_types: str
) -> tuple[serial.ReferenceDatabase, list[tuple[dict, str]]]:
    tables = read_data_dir(data_dir)
    database = serial.ReferenceDatabase(tables)
    requests = serial.get_ordered_requests(tables["change_requests"], *request_types)
    return database, [(request, database.run(request)) for request in requests]


def load_files_serially(data_dir: str, table: str, **options) -> dict:
    tables = read_data_dir(data_dir)
    files = [file for file in tables["workbooks"] if file["target_table"] == table]
    return serial.ReferenceDatabase(tables).load_files(files, REPORTING_DATE, **options)


def assert_same_customers(
    warehouse: Warehouse, database: serial.ReferenceDatabase
) -> None:
    """Assert that customers match. Generated ids may differ but must increase in request order."""
    actual = sorted(listed(warehouse["customers"]), key=lambda row: row[0])
    expected = listed(database.rows("customers"))
    reference_by_id = database.tables["customers"]
    assert_rows_equal(
        [row for row in actual if row[0] in reference_by_id],
        [row for row in expected if isinstance(row[0], int)],
    )
    added = [row[1:] for row in expected if isinstance(row[0], str)]
    assert [row[1:] for row in actual if row[0] not in reference_by_id] == added
    assert len({row[0] for row in actual}) == len(actual)


def test_insert_customers_matches_reference(spark, data_dir):
    _, outcomes = replay_requests(data_dir, "insert_customer")
    expected = [
        (
            request["request_id"],
            request["customer_id"],
            status.replace("applied", "inserted"),
        )
        for request, status in outcomes
    ]
    assert_rows_equal(changes.insert_customers_if_absent(spark, data_dir), expected)


def test_add_customers_matches_reference(spark, data_dir):
    _, outcomes = replay_requests(data_dir, "add_customer")
    result = sorted(listed(changes.add_customers(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (request["request_id"], status.replace("applied", "added"))
        for request, status in outcomes
    ]
    assert all(
        (status == "added") == (new_id is not None) for _, status, new_id in result
    )
    max_id = max(row["customer_id"] for row in read_data_dir(data_dir)["customers"])
    ids = [max_id] + [new_id for *_, new_id in result if new_id is not None]
    assert ids == sorted(set(ids))


def test_mixed_customer_requests_match_reference(spark, data_dir):
    _, outcomes = replay_requests(data_dir, *CUSTOMER_REQUEST_TYPES)
    expected = [
        (request["request_id"], request["request_type"], status)
        for request, status in outcomes
    ]
    assert_rows_equal(changes.replay_customer_calls(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job, request_types",
    [
        (customers.insert_customers, ["insert_customer"]),
        (customers.add_customers, ["add_customer"]),
        (calls.replay_customer_calls, CUSTOMER_REQUEST_TYPES),
    ],
)
def test_customer_jobs_apply_accepted_and_quarantine_rejected_requests(
    spark, odd_data, job, request_types
):
    database, outcomes = replay_requests(odd_data, *request_types)
    warehouse = create_scratch_warehouse(spark, odd_data, "customers", "store_orders")
    job(warehouse, read_requests(spark, odd_data, *request_types))
    assert_same_customers(warehouse, database)
    assert_rows_equal(
        warehouse[customers.QUARANTINE_TABLE].select("request_id", "status"),
        [
            (request["request_id"], status)
            for request, status in outcomes
            if status not in ("applied", "skipped")
        ],
    )


def test_validated_load_counts(spark, sample_data):
    outcomes = serial.compute_load_outcomes(read_data_dir(sample_data))
    counts = Counter(
        (name, outcome) for name, rows in outcomes.items() for outcome, _ in rows
    )
    expected = [(*group, count) for group, count in counts.items()]
    assert_rows_equal(loading.validated_warehouse_load(spark, sample_data), expected)


def test_validated_load_stores_or_quarantines_every_row(spark, odd_data):
    warehouse = Warehouse.scratch(spark).attach(odd_data, RETAIL_TABLES)
    validated_load(warehouse, read_tables(spark, odd_data))
    for name, rows in serial.compute_load_outcomes(read_data_dir(odd_data)).items():
        quarantined = listed(warehouse[f"rejected_{name}"])
        actual = [(*row, "loaded") for row in listed(warehouse[name])]
        actual += [tuple(row) for *row, copies in quarantined for _ in range(copies)]
        assert_rows_equal(actual, [(*row.values(), outcome) for outcome, row in rows])


def test_read_cells_matches_reference(spark, data_dir):
    expected, unreadable = [], []
    for file in read_data_dir(data_dir)["workbooks"]:
        cells = read_cell_values(file["content"])
        unreadable += [(file["file_id"],)] if cells is None else []
        for position, value in (cells or {}).items():
            by_type = {type(value).__name__: value}
            number = float(value) if "Decimal" in by_type else None
            expected.append(
                (
                    file["file_id"],
                    *position,
                    by_type.get("str"),
                    number,
                    by_type.get("date"),
                )
            )
    assert_rows_equal(loading.xlsx_read_cells(spark, data_dir), expected)
    assert_rows_equal(
        loading.xlsx_unreadable_files(spark, data_dir).select("file_id"), unreadable
    )


def test_load_order_files_matches_reference(spark, data_dir):
    outcomes = load_files_serially(data_dir, "store_orders")
    expected = [
        (*row.values(), file_id)
        for file_id, (*_, rows) in outcomes.items()
        for row in rows
    ]
    assert_rows_equal(loading.xlsx_load_orders(spark, data_dir), expected)


def test_load_item_files_with_stock_guard_matches_reference(spark, data_dir):
    outcomes = load_files_serially(data_dir, "order_items", guard_stock=True)
    expected = [
        (
            file_id,
            status if status in ("loaded", "out_of_stock") else "invalid",
            shortage,
            len(rows),
        )
        for file_id, (status, shortage, rows) in outcomes.items()
    ]
    assert_rows_equal(
        loading.xlsx_load_items_with_stock_guard(spark, data_dir), expected
    )


def test_multi_table_load_matches_reference_and_is_idempotent(spark, odd_data):
    tables = read_data_dir(odd_data)
    database = serial.ReferenceDatabase(tables)
    outcomes = database.load_files(tables["workbooks"], REPORTING_DATE)
    warehouse = create_scratch_warehouse(spark, odd_data, *RETAIL_TABLES)
    workbooks = read_table(spark, odd_data, "workbooks")
    upload = uploads.load_workbooks(warehouse, workbooks, today=REPORTING_DATE)
    assert_rows_equal(
        upload.files.select("file_id", "status", "rows_loaded"),
        [
            (file_id, status, len(rows))
            for file_id, (status, _, rows) in outcomes.items()
        ],
    )
    rerun = uploads.load_workbooks(warehouse, workbooks, today=REPORTING_DATE).files
    assert_rows_equal(
        rerun.filter("NOT judged_now").drop("judged_now"),
        upload.files.drop("judged_now"),
    )
    for name in RETAIL_TABLES:
        assert_rows_equal(warehouse[name], database.rows(name))


def replay_all_feeds(data_dir: str) -> tuple[serial.ReferenceDatabase, list[tuple]]:
    """Replay requests, then uploads, in weekly batches based on each feed's running maximum date."""
    tables = read_data_dir(data_dir)
    database = serial.ReferenceDatabase(tables)
    outcomes = []
    requests = serial.get_ordered_requests(tables["change_requests"])
    files = sorted(tables["workbooks"], key=lambda file: file["file_id"])
    request_days = [request["requested_at"].toordinal() for request in requests]
    file_days = [file["uploaded_at"].toordinal() for file in files]

    for start in range(
        min(request_days + file_days), max(request_days + file_days) + 1, 7
    ):
        batch_requests, batch_files = (
            [
                row
                for row, day in zip(rows, accumulate(days, max))
                if start <= day < start + 7
            ]
            for rows, days in ((requests, request_days), (files, file_days))
        )
        for row in batch_requests:
            outcomes.append(
                ("request", row["request_id"], row["request_type"], database.run(row))
            )
        loads = database.load_files(
            batch_files, REPORTING_DATE, guard_stock=True, chained=True
        )
        for row in batch_files:
            outcomes.append(
                (
                    "upload",
                    row["file_id"],
                    row["target_table"],
                    loads[row["file_id"]][0],
                )
            )
    return database, outcomes


def test_replay_interleaves_uploads_and_requests(spark):
    # The customer is synthetic. The last request has an out-of-order timestamp.
    customer = {"customer_id": 1, "name": "Al", "email": "a", "phone": "1", "city": "X"}
    request_specs = [
        ("insert_customer", 1),
        ("get_customer_orders", 3),
        ("delete_customer", 1),
    ]
    requests = [
        {
            "request_id": n,
            "request_type": request_type,
            "requested_at": datetime(2025, 6, day),
            **customer,
        }
        for n, (request_type, day) in enumerate(request_specs)
    ]
    workbook = build_workbook(["order_id", "customer_id"], [5, 1])
    files = [(9, "order.xlsx", "store_orders", datetime(2025, 6, 2), workbook)]
    warehouse = create_populated_warehouse(spark, **dict.fromkeys(RETAIL_TABLES, []))
    feeds = create_df(spark, "change_requests", requests), create_df(
        spark, "workbooks", files
    )
    outcomes = replay_all(warehouse, *feeds, REPORTING_DATE, period_days=1)
    expected = [
        ("0", "applied"),
        ("9", "loaded"),
        ("1", "answered"),
        ("2", "has_orders"),
    ]
    assert_rows_equal(outcomes.select("source_id", "status"), expected)
    version = warehouse.version
    assert_rows_equal(
        replay_all(warehouse, *feeds, REPORTING_DATE, period_days=1), outcomes
    )
    assert warehouse.version == version


def test_edge_case_data_covers_every_status(odd_data):
    assert {status for *_, status in replay_all_feeds(odd_data)[1]} == {
        *(
            "applied",
            "answered",
            "unknown",
            "invalid",
            "orphan",
            "skipped",
            "duplicate",
        ),
        *("has_orders", "blocked", "refused", "loaded", "out_of_stock", *ERROR_TYPES),
    }


def test_replay_all_statuses_match_reference(spark, sample_data):
    assert_rows_equal(
        changes.replay_all_changes(spark, sample_data), replay_all_feeds(sample_data)[1]
    )


def test_replay_all_tables_match_reference(spark, odd_data):
    database, outcomes = replay_all_feeds(odd_data)
    warehouse = create_scratch_warehouse(spark, odd_data, *RETAIL_TABLES)
    feeds = read(spark, odd_data, "change_requests", "workbooks")
    report = replay_all(warehouse, *feeds, REPORTING_DATE)
    assert_rows_equal(
        report,
        [(source, str(source_id), *rest) for source, source_id, *rest in outcomes],
    )
    assert_same_customers(warehouse, database)
    assert_rows_equal(warehouse["employee_audit"], database.audit)
    for name in RETAIL_TABLES.keys() - {"customers"}:
        assert_rows_equal(warehouse[name], database.rows(name))
