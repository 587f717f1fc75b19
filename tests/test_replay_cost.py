"""Test the read and write cost of a single replay period."""

from datetime import date, datetime

from pyspark.sql.functions import spark_partition_id

from tests.support.frames import assert_rows_equal, write_data_dir
from tests.support.workbooks import build_workbook
from tillbook.jobs import uploads
from tillbook.plans.replay import replay_all
from tillbook.queries import REPORTING_DATE, read, create_scratch_warehouse
from tillbook.schema import RETAIL_TABLES


def test_replay_period_parallelizes_uploads_and_does_not_rewrite_unchanged_tables(
    spark, tmp_path, monkeypatch
):
    now = datetime(2025, 6, 2)
    tables = {
        "store_orders": [(100, None, None, date(2025, 1, 1))],
        "order_items": [(1, 100)],
        "payments": [(1, 100)],
        "change_requests": [(1, now, "delete_order", None, 999)],
        "workbooks": [
            (n, "a.xlsx", "store_orders", now, build_workbook(["order_id"], [n]))
            for n in range(20)
        ],
    }
    data_dir = write_data_dir(tmp_path, tables)
    partition_counts = []
    original_load = uploads.load_workbooks

    def record_partition_count(warehouse, workbooks_df, **options):
        partition_counts.append(
            workbooks_df.select(spark_partition_id()).distinct().count()
        )
        return original_load(warehouse, workbooks_df, **options)

    monkeypatch.setattr(uploads, "load_workbooks", record_partition_count)
    warehouse = create_scratch_warehouse(spark, data_dir, *RETAIL_TABLES)
    initial_version = warehouse.version
    feeds = read(spark, data_dir, "change_requests", "workbooks")
    status_df = replay_all(warehouse, *feeds, REPORTING_DATE)
    assert_rows_equal(status_df.select("status"), [("unknown",)] + [("loaded",)] * 20)
    assert (
        warehouse.changed_at("order_items")
        == warehouse.changed_at("payments")
        == initial_version
    )
    assert min(partition_counts) >= min(2, spark.sparkContext.defaultParallelism)
