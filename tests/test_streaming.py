"""Tests for streaming jobs, restarted for each input batch. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.frames import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    listed,
    create_populated_warehouse,
)
from tests.support.workbooks import build_workbook
from tillbook.jobs import customers, uploads
from tillbook.schema import TABLES
from tillbook.sources.stored import FOLDERS_PER_TIER, Partitioning
from tillbook.sources.tables import REQUEST_ARGUMENTS
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import payments, people, revenue, stock
from tillbook.streaming.runtime import read_table_stream

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


class StreamJobHarness:
    """Run a streaming job on landing directories, restarting it to process each new batch."""

    def __init__(self, spark, folder: Path, job, streams: list[str], **tables):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.streams = streams
        self.location = create_populated_warehouse(spark, **tables).location
        for name in streams:
            (folder / name).mkdir()

    def deliver(self, *batches: list) -> Warehouse:
        for name, rows in zip(self.streams, batches):
            part_file = (
                self.folder
                / name
                / f"{len(list((self.folder / name).iterdir()))}.parquet"
            )
            pq.write_table(create_arrow_table(TABLES[name].struct, rows), part_file)
        sources = [
            read_table_stream(self.spark, f"{self.folder}/{n}", n) for n in self.streams
        ]
        warehouse = Warehouse(self.spark, self.location)
        self.job(warehouse, *sources).awaitTermination()
        return warehouse

    def crash_before_saving_progress(self) -> None:
        """Simulate a crash between the warehouse commit and Spark's checkpoint commit."""
        [commits_dir] = Path(urlparse(self.location).path).glob("streams/*/commits")
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in list(commits_dir.iterdir()):
            if entry.name.strip(".").partition(".")[0] == str(last_batch_id):
                entry.unlink()


@pytest.fixture
def landing(spark, tmp_path):
    return lambda *args, **tables: StreamJobHarness(spark, tmp_path, *args, **tables)


def request(request_id: int, request_type: str, *values) -> dict:
    return {"request_id": request_id, "request_type": request_type} | dict(
        zip(REQUEST_ARGUMENTS[request_type], values)
    )


def test_stock_state_persists_across_batches_and_crash(landing):
    products = [{"product_id": 1, "stock": 10}, {"product_id": 2, "stock": 1}]
    stream = landing(stock.guard_stock, ["order_items"], products=products)
    stream.deliver([(2, 1, 1, 7), (1, 1, 1, 6), (3, 1, 2, None), (4, 1, 1, 0)])
    stream.crash_before_saving_progress()
    stream.deliver()
    warehouse = stream.deliver(
        [(5, 1, 1, 4), (6, 1, 1, 1), (7, 1, 2, 99), (8, 1, 3, 1)]
    )
    decisions = warehouse[stock.ITEM_DECISIONS_TABLE].drop(
        "order_id", "quantity", "price"
    )
    assert sorted(listed(decisions)) == [
        (1, 1, "accepted", 4),
        (2, 1, "refused", 4),
        (3, 2, "accepted", None),
        (4, 1, "invalid", None),
        (5, 1, "accepted", 0),
        (6, 1, "refused", 0),
        (7, 2, "accepted", None),
        (8, 3, "invalid", None),
    ]


def test_resent_shipment_is_deduplicated_even_if_now_valid(landing):
    products = [{"product_id": 1, "stock": 3}, {"product_id": 2, "stock": None}]
    stream = landing(stock.restock, ["shipments"], products=products)
    stream.deliver([(1, 1, -5), (2, 1, 10), (2, 1, 10)])
    warehouse = stream.deliver([(1, 1, -5), (3, 1, -1), (4, None, 1)])
    assert_rows_equal(
        stock.restock_summary(warehouse), [(1, 2, 1, 12), (2, 0, 0, None)]
    )


def test_streamed_stock_can_exceed_int_range(landing):
    distant_id = 7 * Partitioning("id").span
    products = [{"product_id": 1, "stock": 3}, {"product_id": distant_id, "stock": 5}]
    stream = landing(stock.restock, ["shipments"], products=products)
    warehouse = stream.deliver([(1, 1, 2_000_000_000), (2, 1, 2_000_000_000)])
    assert_rows_equal(
        stock.restock_summary(warehouse),
        [(1, 2, 0, 4_000_000_003), (distant_id, 0, 0, 5)],
    )


def test_daily_revenue_includes_late_orders_after_far_future_date(landing):
    stream = landing(revenue.track_daily_revenue, ["store_orders"], stores=[(1,)])
    stream.deliver([(1, None, 1, JUNE, Decimal(5)), (2, None, 1, date(2052, 6, 1))])
    stream.crash_before_saving_progress()
    stream.deliver()
    warehouse = stream.deliver(
        [(3, None, 1, JUNE, Decimal(-1)), (4, None, 9, JUNE, Decimal(1))]
    )
    assert_rows_equal(
        warehouse[revenue.DAILY_REVENUE_TABLE],
        [(1, JUNE, 2, 4), (1, date(2052, 6, 1), 1, 0)],
    )


def test_monthly_revenue_includes_late_items_and_groups_by_store_name(landing):
    tables = {
        "stores": [(1, "Mall"), (2, "Mall")],
        "store_orders": [(1, None, 1, JUNE), (2, None, 2, JUNE), (3, None, 1, JULY)],
    }
    stream = landing(revenue.track_monthly_revenue, ["order_items"], **tables)
    stream.deliver([(1, 2, 1, 2, Decimal(5)), (2, 3, 1, None, Decimal(5))])
    warehouse = stream.deliver([(3, 1, 1, 1, Decimal(7)), (4, None, 1, 1, Decimal(7))])
    assert_rows_equal(
        warehouse[revenue.MONTHLY_REVENUE_TABLE],
        [("Mall", 2025, 6, 17), ("Mall", 2025, 7, None)],
    )


def test_payment_deduplication_is_independent_of_arrival_order(landing):
    stream = landing(payments.load_payments, ["payments"], store_orders=[(1,)])
    early = (1, None, None, "", JUNE)
    late = (2, 1, Decimal(9), "Card", JUNE)
    stream.deliver(
        [early, (2, None, Decimal(1), "Card", JUNE), (3, 7, None, "Cash", JUNE)]
    )
    warehouse = stream.deliver([(1, 1, Decimal(0), "Card", JULY), late, late, (None,)])
    assert_rows_equal(warehouse["payments"], [early, late])
    reasons = warehouse[payments.REJECTED_PAYMENTS_TABLE].select("reason")
    assert_rows_equal(reasons, [("order_id is unknown",), ("payment_id is missing",)])


def test_payments_join_to_orders_regardless_of_arrival_order(landing):
    def build_order(order_id, total):
        return (order_id, None, None, JUNE, total and Decimal(total))

    stream = landing(payments.track_open_orders, ["store_orders", "payments"])
    prepayment = (1, 2, Decimal(4), None, None)
    warehouse = stream.deliver(
        [build_order(1, 10), build_order(3, None), build_order(4, 5)], [prepayment]
    )
    assert_rows_equal(
        warehouse[payments.OPEN_ORDERS_TABLE], [(1, 10, 0, 10), (4, 5, 0, 5)]
    )
    warehouse = stream.deliver(
        [build_order(2, 10)], [prepayment, (1, 1, Decimal(10)), (2, 4, Decimal(6))]
    )
    assert_rows_equal(warehouse[payments.OPEN_ORDERS_TABLE], [(2, 10, 4, 6)])
    warehouse = stream.deliver([], [(3, 1, Decimal(-1))])
    assert_rows_equal(
        warehouse[payments.OPEN_ORDERS_TABLE], [(1, 10, 9, 1), (2, 10, 4, 6)]
    )


def test_each_deleted_employee_is_logged_once(landing):
    employees = [(1, "Al", "Chief"), (2, "Bo", "Clerk", None, None, 1)]
    stream = landing(people.audit_deletions, ["change_requests"], employees=employees)
    recent_ts = datetime(2025, 6, 9, 12)
    old_ts = datetime(2001, 1, 1)
    first_request = request(5, "delete_employee", 1, recent_ts)
    stream.deliver([first_request, request(6, "set_hire_date", 2, JUNE)])
    later_requests = [request(n, "delete_employee", n - 6, old_ts) for n in (7, 8, 9)]
    audit_log = stream.deliver([first_request, *later_requests])["employee_audit"]
    assert_rows_equal(
        audit_log.select("audit_id", "employee_id", "manager_id", "deleted_at"),
        [(5, 1, None, recent_ts), (8, 2, 1, old_ts)],
    )


def test_contacts_stay_reserved_across_batches_and_updates_are_idempotent(
    spark, landing
):
    existing = [(1, "Al", "a", "1", "X"), (2, "Bo", "b", "2", "X")]
    stream = landing(people.update_customers, ["change_requests"], customers=existing)

    def build_update(request_id, customer_id, email, phone):
        return request(
            request_id, "update_customer", customer_id, "New", email, phone, "Y"
        )

    stream.deliver(
        [
            build_update(1, 1, "c", "3"),
            build_update(2, 1, "d", "4"),
            build_update(3, 1, "b", "5"),
        ]
    )
    conflicting = [
        build_update(4, 2, "a", "2"),
        build_update(5, 2, "c", "2"),
        build_update(6, 2, "e", "5"),
    ]
    warehouse = stream.deliver([build_update(1, 1, "c", "3"), *conflicting])
    assert_rows_equal(
        people.customers_with_last_update(warehouse),
        [(1, "New", "d", "4", "Y", 2), (*existing[1], None)],
    )
    assert_rows_equal(
        warehouse[customers.QUARANTINE_TABLE].select("request_id"), zip([3, 4, 5, 6])
    )

    warehouse.commit(
        append={"customers": create_df(spark, "customers", [(3, "Cy", "z", "9", "X")])}
    )
    update_log = stream.deliver(
        [build_update(7, 2, "z", "2"), build_update(8, 3, "y", "9")]
    )[people.UPDATE_LOG]
    assert_rows_equal(
        update_log.filter("request_id > 6"), [(7, 2, "duplicate"), (8, 3, "applied")]
    )


def test_each_landed_workbook_is_loaded_once(spark, tmp_path):
    location = create_populated_warehouse(
        spark, customers=[(1, "Al", "a", "1", "X")]
    ).location
    batches = [
        {"1.xlsx": [[2, "Bo", "b", "2", "X"]], "2.xlsx": [[3, "Cy", "c", "1", "X"]]},
        {"3.xlsx": [[3, "Cy", "c", "3", "X"]], "4.xlsx": [[4, "Di", "b", "4", "X"]]},
    ]
    for files in batches:
        for name, rows in files.items():
            (tmp_path / name).write_bytes(
                build_workbook(TABLES["customers"].columns, *rows)
            )
        warehouse = Warehouse(spark, location)
        people.load_workbook_stream(warehouse, str(tmp_path)).awaitTermination()
    assert_rows_equal(
        warehouse["customers"].select("name"), [("Al",), ("Bo",), ("Cy",)]
    )
    statuses = warehouse[uploads.LOG].orderBy("file").select("status")
    assert listed(statuses) == [("loaded",), ("duplicate",)] * 2


def test_empty_files_are_quarantined_even_if_nothing_else_arrives(spark, tmp_path):
    warehouse = create_populated_warehouse(spark, customers=[])
    valid_workbook = build_workbook(
        TABLES["customers"].columns, [1, "Al", "a", "1", "X"]
    )
    for files in ({"1 é.xlsx": b""}, {"2 é.xlsx": valid_workbook, "3.xlsx": b""}):
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        people.load_workbook_stream(warehouse, str(tmp_path)).awaitTermination()
        assert warehouse[uploads.LOG].count() == len(list(tmp_path.iterdir()))
    assert listed(warehouse[uploads.REJECTED].select("status")) == [("unreadable",)] * 2
    assert warehouse["customers"].count() == 1


def test_batches_with_late_rows_read_and_rewrite_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    span = Partitioning("id").span
    batches = range(2, 42)
    warehouse = create_populated_warehouse(
        spark, store_orders=[(n * span,) for n in range(42)]
    )
    for n in batches:
        on_time, late, invalid = (n * span, n * span), (n, 0), (None, 0)
        rows = [(*ids, Decimal(1), "Card", JUNE) for ids in (on_time, late, invalid)]
        pq.write_table(
            create_arrow_table(TABLES["payments"].struct, rows),
            tmp_path / f"{n}.parquet",
        )

    input_file_counts = []
    original_near = warehouse.near

    def spy_near(*args):
        df = original_near(*args)
        input_file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(warehouse, "near", spy_near)
    payment_stream = read_table_stream(
        spark, str(tmp_path), "payments", maxFilesPerTrigger=1
    )
    payments.load_payments(warehouse, payment_stream).awaitTermination()

    snapshots = [
        warehouse.as_of(warehouse.version - offset) for offset in range(len(batches))
    ]
    files = [set(snapshot["payments"].inputFiles()) for snapshot in snapshots]
    assert max(input_file_counts) == 2 and len(files[0]) == 41
    assert all(
        len(new - old) == 2 and len(old - new) == 1
        for new, old in zip(files, files[1:])
    )
    log_folders = {
        Path(file).parent
        for file in warehouse[payments.REJECTED_PAYMENTS_TABLE].inputFiles()
    }
    assert len(log_folders) < 2 * FOLDERS_PER_TIER
    assert (
        warehouse["payments"].count(),
        warehouse[payments.REJECTED_PAYMENTS_TABLE].count(),
    ) == (80, 40)


def test_stream_keeps_running_with_processing_time_trigger(spark, tmp_path):
    warehouse = create_populated_warehouse(spark, stores=[(1,)])
    orders = read_table_stream(spark, str(tmp_path), "store_orders")
    query = revenue.track_daily_revenue(warehouse, orders, every="100 milliseconds")
    try:
        for order_id in range(2):
            batch = create_arrow_table(
                TABLES["store_orders"].struct, [(order_id, None, 1, JUNE, Decimal(2))]
            )
            pq.write_table(batch, tmp_path / "_arriving")
            (tmp_path / "_arriving").rename(tmp_path / f"{order_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(warehouse[revenue.DAILY_REVENUE_TABLE], [(1, JUNE, 2, 4)])
