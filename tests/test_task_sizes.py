"""Order item reports scale task count with input size, regardless of session shuffle partitions."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support.frames import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    get_executed_plan,
    write_data_dir,
)
from tillbook.models import forecasts
from tillbook.queries import estimates, quality, sales, stock
from tillbook.session import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING

NUM_ITEMS = 12_000
ROWS_PER_TASK = 800


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory) -> str:
    """Skewed data: one order and one product each have 10% of items. Some ids are null or orphaned."""
    rng = random.Random(5)

    def sample_foreign_key(num_ids: int) -> int | None:
        return rng.choices([1, None, rng.randrange(num_ids)], [10, 1, 89])[0]

    def sample_date() -> date:
        return date(rng.choice([2023, 2024]), rng.randint(1, 12), 9)

    tables = {
        "stores": [(n, "Shop", "Here") for n in range(20)],
        "products": [(n, "Pen", "Office", None, n) for n in range(1400)],
        "store_orders": [(n, None, n % 21, sample_date()) for n in range(2000)],
        "order_items": [
            (n, sample_foreign_key(3000), sample_foreign_key(1500), rng.randint(-1, 9))
            for n in range(NUM_ITEMS)
        ],
        "shipments": [
            (n, sample_foreign_key(1500), rng.randint(-5, 50), sample_date())
            for n in range(300)
        ],
    }
    return write_data_dir(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture(autouse=True)
def too_few_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, {**settings, TASK_ROWS_SETTING: ROWS_PER_TASK}):
        yield


def get_max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_foreign_key_check_limits_partition_size(spark, busy_data):
    orphans = quality.check_foreign_keys(spark, busy_data)
    assert_matches_sql(orphans, busy_data, quality.CHECK_FOREIGN_KEYS_SQL)
    assert get_max_partition_size(orphans) <= ROWS_PER_TASK


def test_stock_balance_limits_partition_size(spark, busy_data):
    balances = stock.monthly_stock_balance(spark, busy_data)
    assert_matches_sql(balances, busy_data, stock.MONTHLY_STOCK_BALANCE_SQL)
    assert get_max_partition_size(balances) <= ROWS_PER_TASK


def test_demand_aggregation_limits_partition_size(spark, busy_data, monkeypatch):
    with configured(spark, {TASK_ROWS_SETTING: DEFAULT_TASK_ROWS}):
        expected = estimates.forecast_product_demand(spark, busy_data).collect()
    partition_sizes = []
    original_materialize = forecasts.materialize

    def spy_materialize(df):
        partition_sizes.append(get_max_partition_size(df))
        return original_materialize(df)

    monkeypatch.setattr(forecasts, "materialize", spy_materialize)
    assert_rows_equal(estimates.forecast_product_demand(spark, busy_data), expected)
    assert max(partition_sizes) <= ROWS_PER_TASK


def test_store_rankings_scale_join_and_aggregation_partitions(spark, busy_data):
    ranked = sales.top_products_per_store(spark, busy_data)
    assert_matches_sql(ranked, busy_data, sales.TOP_PRODUCTS_PER_STORE_SQL)
    plan = get_executed_plan(ranked)
    for key in ("order_id", "product_id"):
        partition_counts = re.findall(rf"hashpartitioning\({key}#\w+, (\d+)\)", plan)
        assert max(map(int, partition_counts)) >= NUM_ITEMS / ROWS_PER_TASK
