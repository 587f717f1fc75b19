"""Test multi-job runs: upfront validation, interruption, resumption and the CLI."""

import inspect
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support.frames import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    listed,
    create_populated_warehouse,
)
from tillbook.__main__ import main, parse_job_args
from tillbook.jobs import deletes, stock
from tillbook.plans import maintenance
from tillbook.plans.catalog import JOBS
from tillbook.plans.runner import run_jobs
from tillbook.queries import REPORTING_DATE, read, create_scratch_warehouse
from tillbook.queries.changes import MAINTENANCE_UPDATES_SQL
from tillbook.queries.sales import MONTHLY_SALES_PIVOT_SQL
from tillbook.sources.warehouse import Warehouse

TV_PRODUCT_ROW = (1, "TV", "Electronics", Decimal(100))


def stop(*arguments, **options):
    raise InterruptedError


def read_stored_price(warehouse: Warehouse) -> Decimal:
    return Warehouse(warehouse.spark, warehouse.location)["products"].first().price


def test_interrupted_updates_resume_without_reapplying_increases(
    spark, odd_data, monkeypatch
):
    warehouse = create_scratch_warehouse(spark, odd_data, "products", "employees")
    feeds = read(spark, odd_data, "change_requests", "shipments")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stock, "restock", stop)
        maintenance.run_updates(warehouse, *feeds, REPORTING_DATE)
    for _ in range(2):
        reopened_warehouse = Warehouse(spark, warehouse.location)
        report_df = maintenance.run_updates(reopened_warehouse, *feeds, REPORTING_DATE)
        assert_matches_sql(report_df, odd_data, MAINTENANCE_UPDATES_SQL)


def freeze_date(monkeypatch, frozen_date: date) -> None:
    monkeypatch.setattr(
        maintenance, "date", type("Clock", (date,), {"today": lambda: frozen_date})
    )


@pytest.mark.parametrize("as_job", [False, True])
def test_run_resumed_next_day_uses_original_run_date(spark, monkeypatch, as_job):
    empty_tables = {"employees": [], "change_requests": [], "shipments": []}
    location = create_populated_warehouse(
        spark, products=[TV_PRODUCT_ROW], **empty_tables
    ).location

    def run_maintenance() -> Warehouse:
        warehouse = Warehouse(spark, location)
        if as_job:
            run_jobs(warehouse, "June", ["maintenance_updates"])
        else:
            maintenance.run_updates(
                warehouse, warehouse["change_requests"], warehouse["shipments"]
            )
        return warehouse

    freeze_date(monkeypatch, REPORTING_DATE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stock, "restock", stop)
        run_maintenance()
    freeze_date(monkeypatch, REPORTING_DATE + timedelta(days=1))
    assert read_stored_price(run_maintenance()) == 110


def test_rerunning_completed_job_with_different_options_raises(spark):
    warehouse = create_populated_warehouse(spark, products=[TV_PRODUCT_ROW])
    run_jobs(warehouse, "June", [("raise_prices", {"category": "Garden"})])
    with pytest.raises(ValueError, match="already run with the options .*Garden"):
        run_jobs(warehouse, "June", [("raise_prices", {"category": "Electronics"})])
    assert read_stored_price(warehouse) == 100


def test_interrupted_deletes_resume_and_report_counts_for_all_steps(spark, monkeypatch):
    recent_date = REPORTING_DATE
    old_date = REPORTING_DATE.replace(year=2020)
    warehouse = create_populated_warehouse(
        spark,
        customers=[(1,), (2,)],
        store_orders=[
            (1, 1, None, recent_date),
            (2, 1, None, old_date),
            (3, 2, None, old_date),
        ],
        order_items=[(1, 2), (2, 3), (3, 3), (4, None)],
        payments=[(1, 2), (1, 2)],
        employee_audit=[(1,)],
    )
    requests = [
        {"request_id": n, "request_type": "delete_order", "order_id": n} for n in (2, 3)
    ]
    requests = create_df(spark, "change_requests", requests)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deletes, "delete_orders", stop)
        maintenance.run_deletes(warehouse, requests, REPORTING_DATE)
    assert_rows_equal(
        maintenance.run_deletes(
            Warehouse(spark, warehouse.location), requests, REPORTING_DATE
        ),
        [
            (1, "customers", 2, 1, 1),
            (1, "store_orders", 3, 1, 2),
            (1, "order_items", 4, 2, 2),
            (1, "payments", 2, 0, 2),
            (2, "store_orders", 2, 1, 1),
            (2, "order_items", 2, 1, 1),
            (2, "payments", 2, 2, 0),
            (3, "employee_audit", 1, 1, 0),
        ],
    )


@pytest.mark.parametrize(
    "bad_call, message",
    [
        ("lower_prices", "unknown job"),
        (("raise_prices", {"percent": 5}), "unexpected keyword"),
        (("raise_prices", {"factor": "a lot"}), "is no Decimal"),
        ("export_monthly_revenue", "missing a required argument"),
    ],
)
def test_invalid_job_call_is_rejected_before_any_commit(spark, bad_call, message):
    warehouse = create_populated_warehouse(spark, products=[TV_PRODUCT_ROW])
    with pytest.raises(ValueError, match=message):
        run_jobs(warehouse, "run", ["raise_prices", bad_call])
    assert warehouse.version == 1


def test_failed_job_aborts_run_and_restart_skips_completed_jobs(spark):
    warehouse = create_populated_warehouse(spark, products=[TV_PRODUCT_ROW])
    double_prices_job = ("raise_prices", {"factor": "2"})
    with pytest.raises(PySparkException, match="does not fit"):
        run_jobs(
            warehouse,
            "run",
            ["raise_prices", ("raise_prices", {"factor": 10**7}), double_prices_job],
        )
    assert read_stored_price(warehouse) == 110

    reopened_warehouse = Warehouse(spark, warehouse.location)
    reports = run_jobs(
        reopened_warehouse,
        "run",
        ["raise_prices", double_prices_job, double_prices_job],
    )
    assert read_stored_price(warehouse) == 440
    assert listed(reports["raise_prices"]) == [(1, "TV", 220, 440)]


def test_job_interrupted_before_report_is_not_rerun_and_returns_no_stale_report(
    spark, monkeypatch
):
    warehouse = create_populated_warehouse(spark, products=[TV_PRODUCT_ROW])
    run_jobs(warehouse, "May", ["raise_prices"])
    original_commit = warehouse.commit
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            warehouse, "commit", lambda **changes: stop(original_commit(**changes))
        )
        run_jobs(warehouse, "June", ["raise_prices"])
    assert run_jobs(warehouse, "June", ["raise_prices"]) == {}
    assert read_stored_price(warehouse) == 121


def test_cli_runs_jobs_with_typed_options(spark, odd_data, tmp_path, capsys):
    main(
        [
            *("--warehouse", str(tmp_path), "attach", f"source={odd_data}"),
            *(
                "monthly_sales_pivot",
                "months=Jan,Feb,Mar",
                "customer_orders",
                "customer_ids=-2",
            ),
            *("inactive_customer_counts", "today=2025-06-30", "years=2"),
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_matches_sql(
        warehouse["report_monthly_sales_pivot"], odd_data, MONTHLY_SALES_PIVOT_SQL
    )
    expected_df = warehouse["store_orders"].filter("customer_id = -2")
    assert_rows_equal(warehouse["report_customer_orders"], expected_df)
    assert "inactive_strict" in capsys.readouterr().out


def test_cli_lists_all_jobs(capsys):
    main(["--list"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines[::2]] == list(JOBS)
    assert "export_monthly_revenue path=... [file_format=...]" in output_lines
    with pytest.raises(ValueError, match="must follow a job name"):
        parse_job_args(["year=2024"])


def test_cli_reports_unknown_job(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--warehouse", str(tmp_path), "lower_prices"])
    assert "unknown job 'lower_prices'" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_job_input_tables_match_parameter_order():
    table_by_parameter = {
        "orders": "store_orders",
        "items": "order_items",
        "feed": "change_requests",
        "figures": "monthly_sales",
    }
    for job in JOBS.values():
        for parameter, source in zip(
            inspect.signature(job.function).parameters, job.inputs
        ):
            assert callable(source) or source == table_by_parameter.get(
                parameter, parameter
            )
