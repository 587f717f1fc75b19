"""Tests for conflict resolution when contended demands exceed one task, as they do at full scale."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.support import serial
from tests.support.frames import assert_rows_equal, configured, create_df, read_data_dir
from tillbook.jobs import calls
from tillbook.operators import allocation
from tillbook.queries import read
from tillbook.session import TASK_ROWS_SETTING
from tillbook.sources.scratch import scratch_path, scratch_scope
from tillbook.sources.tables import read_requests, select_requests

DEMANDS_SCHEMA = "seq long, resource string, amount long, capacity long, lifts boolean"


def test_conflict_chain_accepts_every_second_request(spark):
    rows = [(n, f"left {n // 2}", f"right {(n + 1) // 2}") for n in range(60)]
    requests = create_df(spark, "seq long, email string, phone string", rows)
    existing = create_df(
        spark, "email string, phone string", [(None, "right 0"), (None, "left 1")]
    )
    demands = allocation.build_unique_demands(
        requests, "seq", ["email", "phone"], existing
    )
    with configured(spark, {TASK_ROWS_SETTING: 70}):
        assert_rows_equal(
            allocation.find_rejected_requests(demands), zip(range(0, 60, 2))
        )


def test_work_scales_linearly_with_conflict_chain_length(spark):
    def count_materialized_rows(length: int) -> int:
        """Count materialized rows as a proxy for work, since every shuffle reads a stored table."""
        demands = [
            (n, f"link {n + offset}", 1, 1, False)
            for n in range(length)
            for offset in (0, 1)
        ]
        with scratch_scope(spark), configured(spark, {TASK_ROWS_SETTING: 100}):
            rejected = allocation.find_rejected_requests(
                create_df(spark, DEMANDS_SCHEMA, demands)
            )
            assert_rows_equal(rejected, zip(range(1, length, 2)))
            scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
            return sum(
                pq.read_metadata(file).num_rows
                for file in scratch_dir.rglob("part-*.parquet")
            )

    assert 1.8 < count_materialized_rows(600) / count_materialized_rows(300) < 2.2


def test_allocation_is_atomic_per_request(spark):
    rng = random.Random(4)
    capacities = {f"part {n}": rng.choice([-1, 0, 5, 20, 60, None]) for n in range(30)}
    remaining = dict(capacities)
    demands = []
    unmet = []
    for seq in range(150):
        resources = rng.sample(list(capacities), rng.randint(1, 3))
        requested = [
            (name, rng.choice([None, 1, 1, 2, 5, 9]), rng.random() < 0.03)
            for name in resources
        ]
        demands += [
            (seq, name, units, capacities[name], removes_limit)
            for name, units, removes_limit in requested
        ]
        shortages = [
            (seq, name, units, remaining[name], removes_limit)
            for name, units, removes_limit in requested
            if None not in (units, remaining[name]) and remaining[name] < units
        ]
        unmet += shortages
        for name, units, removes_limit in [] if shortages else requested:
            remaining[name] = (
                None
                if removes_limit or remaining[name] is None
                else remaining[name] - (units or 0)
            )

    with configured(spark, {TASK_ROWS_SETTING: 40}):
        assert_rows_equal(
            allocation.find_unmet_demands(create_df(spark, DEMANDS_SCHEMA, demands)),
            unmet,
        )


def assert_serial_statuses(requests, customers, orders, tables):
    database = serial.ReferenceDatabase(tables)
    ordered_requests = serial.get_ordered_requests(
        tables["change_requests"], *calls.CUSTOMER_REQUEST_TYPES
    )
    decisions = calls.resolve_call_statuses(
        calls.flag_invalid_customer_calls(requests), customers, orders
    )
    expected = [
        (request["request_id"], database.run(request)) for request in ordered_requests
    ]
    assert_rows_equal(decisions.select("request_id", "status"), expected)
    return decisions


def test_conflicting_requests_resolve_over_multiple_passes(spark, odd_data):
    requests = read_requests(spark, odd_data, *calls.CUSTOMER_REQUEST_TYPES)
    existing = read(spark, odd_data, "customers", "store_orders")
    with configured(spark, {TASK_ROWS_SETTING: 150}):
        assert_serial_statuses(requests, *existing, read_data_dir(odd_data))


def test_update_can_reuse_email_released_by_previous_update(spark):
    def build_customer(customer_id, email_id):
        contacts = {"email": f"{email_id}@example.com", "phone": str(customer_id)}
        return {"customer_id": customer_id, "name": "Bo", **contacts, "city": "Here"}

    tables = {
        "customers": [build_customer(n, n) for n in range(40)],
        "change_requests": [
            {
                "request_id": n,
                "request_type": "update_customer",
                **build_customer(n, n - 1),
            }
            for n in range(40)
            if n != 30
        ],
    }
    requests = select_requests(
        create_df(spark, "change_requests", tables["change_requests"]),
        *calls.CUSTOMER_REQUEST_TYPES,
    )
    existing = create_df(spark, "customers", tables["customers"]), create_df(
        spark, "store_orders", []
    )
    with configured(spark, {TASK_ROWS_SETTING: 45}):
        decisions = assert_serial_statuses(requests, *existing, tables)
    assert decisions.filter(col("status") == "applied").count() == 30
