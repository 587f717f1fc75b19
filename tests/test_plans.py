"""Test physical plan properties that only matter at scale."""

import random
import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support.frames import (
    assert_rows_equal,
    configured,
    get_executed_plan,
    create_df,
)
from tillbook.operators.cascade import CascadeDelete
from tillbook.quality import checks
from tillbook.queries import estimates, lookups, read, sales
from tillbook.reports import baskets, inventory
from tillbook.reports.customers import JOIN_TYPES, customers_with_orders
from tillbook.reports.lookups import customer_orders

# Simulate large inputs: disable automatic broadcast joins and let partitions of a few KB count as skewed.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


@pytest.fixture(scope="module")
def hot_tables(spark):
    """Return skewed tables: one customer has a third of the orders, and a third of customers share a phone."""
    id_col = col("id")
    is_hot_key = col("id") % 3 == 0
    id_str = id_col.cast("string")
    customers_df = spark.range(6_000, numPartitions=4).select(
        id_col, id_str, id_str, when(is_hot_key, "0").otherwise(id_str)
    )
    orders_df = spark.range(30_000, numPartitions=4).select(
        id_col, when(is_hot_key, 1).otherwise(id_col % 5_000), lit(date(2025, 1, 1))
    )
    return {
        "customers": customers_df.toDF("customer_id", "name", "email", "phone"),
        "store_orders": orders_df.toDF("order_id", "customer_id", "order_date"),
    }


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_all_join_types_split_skewed_partitions(spark, hot_tables, how):
    with configured(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_executed_plan(
            customers_with_orders(*hot_tables.values(), how)
        )


def test_joins_against_aggregates_split_skewed_partitions(spark, hot_tables):
    customers_df, orders_df = hot_tables.values()
    cascade = CascadeDelete(
        hot_tables, "customers", customers_df.select("customer_id").distinct()
    )
    with configured(spark, LARGE_INPUT_CONF):
        assert "skew=true" in get_executed_plan(
            customer_orders(orders_df, customers_df)
        )
        assert "skew=true" in get_executed_plan(
            checks.unique_violations({"customers": customers_df})
        )
        assert "skew=true" in get_executed_plan(cascade.new_tables()["store_orders"])


@pytest.mark.parametrize(
    "query, pushed",
    [
        (sales.monthly_sales_report, "GreaterThanOrEqual(order_date,2024-12-01)"),
        (sales.sales_report_function, "GreaterThanOrEqual(order_date,2024-12-01)"),
        (lookups.orders_recent_and_older, "LessThanOrEqual(order_date,2025-12-31)"),
        (lookups.inactive_customers, "GreaterThanOrEqual(order_date,2023-06-30)"),
        (lookups.products_in_category, "EqualTo(category,Electronics)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, small_data, query, pushed):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(query(spark, small_data))
    assert pushed in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_revenue_query_prunes_unused_item_columns(spark, small_data):
    plan = get_executed_plan(sales.monthly_store_revenue(spark, small_data))
    assert (
        "ReadSchema: struct<order_id:bigint,quantity:int,price:decimal(10,2)>" in plan
    )


def test_store_rankings_apply_window_group_limit_before_shuffle(spark, small_data):
    plan = get_executed_plan(sales.top_products_per_store(spark, small_data))
    assert "row_number(), 10, Partial" in plan


def test_very_large_orders_are_counted_without_pair_expansion(spark):
    # Four orders of 100,000 products each would generate 20 billion pairs.
    large_orders_df = spark.range(400_000).selectExpr("id % 4", "id DIV 4", "1")
    small_order_df = create_df(
        spark, "order_id long, product_id long, quantity int", [(9, 5, 1), (9, 7, 1)]
    )
    assert_rows_equal(
        baskets.products_bought_together(small_order_df.union(large_orders_df)),
        [(5, 7, 5, 1.0)],
    )


def test_pairs_from_overlapping_large_orders_are_distributed_and_pruned(
    spark, monkeypatch
):
    rng = random.Random(7)
    orders = [sorted(rng.sample(range(2500), 300)) for _ in range(49)] + [
        list(range(2500))
    ]
    pair_counts = Counter(
        pair for products in orders[:-1] for pair in combinations(products, 2)
    )
    items = [
        (0, n, product, 1) for n, products in enumerate(orders) for product in products
    ]
    partition_sizes = []
    original_fn = baskets._meetings

    def record_partition_sizes(*args):
        df = original_fn(*args)
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(baskets, "_meetings", record_partition_sizes)
    result_df = baskets.products_bought_together(
        create_df(spark, "order_items", items)
    ).drop("lift")
    expected = [(*pair, count + 1) for pair, count in pair_counts.items() if count >= 4]
    assert_rows_equal(result_df, expected)
    assert (
        sum(partition_sizes) < pair_counts.total() / 3
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_first_shortfalls_and_approx_top_products_use_no_python_udfs(spark, small_data):
    shortfalls_df = inventory.first_shortfalls(
        *read(spark, small_data, "order_items", "products")
    )
    for df in (shortfalls_df, estimates.approx_top_products(spark, small_data)):
        assert not re.findall("Python|Pandas|Arrow", get_executed_plan(df))
