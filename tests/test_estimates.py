"""Tests for estimate error bounds and forecast accuracy against naive baselines on held-out months."""

import math
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support.frames import assert_rows_equal, create_df, listed, run_sql
from tillbook.models import forecasts, inactivity
from tillbook.queries import estimates, read
from tillbook.queries.estimates import FORECAST_START, INACTIVITY_CUTOFF

SALES_JOIN_SQL = "order_items JOIN store_orders USING (order_id)"


def collect_by_key(rows) -> dict:
    return {tuple(key): value for *key, value in listed(rows)}


def total_absolute_error(forecast: dict, actual: dict, keys) -> float:
    return sum(
        abs(float(forecast.get(key) or 0) - float(actual.get(key) or 0)) for key in keys
    )


def test_approx_active_customers_are_within_error_bounds(spark, data_dir):
    sql = """
    SELECT store_id, year(order_date), count(DISTINCT customer_id)
    FROM store_orders SEMI JOIN stores USING (store_id) WHERE customer_id IS NOT NULL
    GROUP BY GROUPING SETS ((1, 2), (2))
    """
    exact = collect_by_key(run_sql(data_dir, sql))
    estimated = collect_by_key(estimates.approx_active_customers(spark, data_dir))
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = """
    SELECT store_id, list(total_amount ORDER BY total_amount)
    FROM store_orders SEMI JOIN stores USING (store_id) WHERE total_amount IS NOT NULL GROUP BY 1
    """
    totals = dict(listed(run_sql(data_dir, sql)))
    result = listed(estimates.approx_order_value_quantiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (store, len(totals[store])) for store in totals
    }
    for store, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, total in enumerate(totals[store], start=1)
                if total == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_approx_top_products_match_exact_results(spark, data_dir):
    sql = """
    SELECT product_id, sum(quantity) FROM order_items WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 50
    """
    expected = listed(run_sql(data_dir, sql))
    assert listed(estimates.approx_top_products(spark, data_dir)) == expected


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, sample_data):
    def get_monthly_revenue(year_offset: int) -> dict:
        month_expr = (
            f"(date_trunc('month', order_date) + INTERVAL {year_offset} YEAR)::DATE"
        )
        sql = f"SELECT store_id, {month_expr}, sum(price * quantity) FROM {SALES_JOIN_SQL} GROUP BY 1, 2"
        return collect_by_key(run_sql(sample_data, sql))

    forecast = collect_by_key(estimates.forecast_store_revenue(spark, sample_data))
    stores = [
        store
        for (store,) in listed(run_sql(sample_data, "SELECT store_id FROM stores"))
    ]
    assert forecast.keys() == {
        (s, date(2025, month, 1)) for s in stores for month in range(1, 7)
    }
    assert all(0 <= value < math.inf for value in forecast.values())
    actual = get_monthly_revenue(0)
    baseline = get_monthly_revenue(1)
    assert total_absolute_error(forecast, actual, forecast) < total_absolute_error(
        baseline, actual, forecast
    )


def test_demand_forecast_beats_seasonal_naive_baseline_by_15_percent(
    spark, sample_data
):
    def get_first_half_demand(year: int) -> dict:
        predicate = (
            f"year(order_date) = {year} AND month(order_date) <= 6 AND quantity > 0"
        )
        sql = f"SELECT product_id, sum(quantity) FROM {SALES_JOIN_SQL} WHERE {predicate} GROUP BY 1"
        return collect_by_key(run_sql(sample_data, sql))

    forecast = collect_by_key(estimates.forecast_product_demand(spark, sample_data))
    assert forecast.keys() == set(
        listed(run_sql(sample_data, "SELECT product_id FROM products"))
    )
    assert all(0 <= value < math.inf for value in forecast.values())
    actual = get_first_half_demand(2025)
    baseline = get_first_half_demand(2024)
    assert total_absolute_error(
        forecast, actual, forecast
    ) <= 0.85 * total_absolute_error(baseline, actual, forecast)


@pytest.mark.parametrize(
    "cutoff, years, end",
    [(INACTIVITY_CUTOFF, 2, date.max), (date(2022, 6, 30), 1, INACTIVITY_CUTOFF)],
)
def test_inactivity_scores_meet_auc_and_brier_thresholds(
    spark, sample_data, cutoff, years, end
):
    sql = f"""
    SELECT customer_id, max(order_date) < '{cutoff}'
    FROM store_orders SEMI JOIN customers USING (customer_id) WHERE order_date < '{end}'
    GROUP BY 1 HAVING min(order_date) < '{cutoff}'
    """
    is_inactive = pd.Series(dict(listed(run_sql(sample_data, sql))))
    tables = read(spark, sample_data, "customers", "store_orders")
    scores = pd.Series(
        dict(listed(inactivity.predict_inactivity(*tables, cutoff, years)))
    )
    assert set(scores.index) == set(is_inactive.index) and scores.between(0, 1).all()
    inactive_count = is_inactive.sum()
    active_count = (~is_inactive).sum()
    roc_auc = (
        scores.rank()[is_inactive].mean() - (inactive_count + 1) / 2
    ) / active_count
    assert roc_auc >= 0.78
    assert ((scores - is_inactive) ** 2).mean() <= 0.85 * is_inactive.var(ddof=0)


@pytest.mark.parametrize(
    "model, tables, cutoff",
    [
        (forecasts.forecast_store_revenue, ["stores", "order_items"], FORECAST_START),
        (
            forecasts.forecast_product_demand,
            ["products", "order_items"],
            FORECAST_START,
        ),
        (inactivity.predict_inactivity, ["customers"], INACTIVITY_CUTOFF),
    ],
)
def test_models_are_invariant_to_future_orders_and_partitioning(
    spark, small_data, model, tables, cutoff
):
    orders_df, entities_df, *item_dfs = read(spark, small_data, "store_orders", *tables)
    history_df = orders_df.where(col("order_date") < cutoff).repartition(5)
    with_future = model(entities_df, orders_df, *item_dfs, cutoff).collect()
    without_future = model(
        entities_df, history_df, *(df.repartition(3) for df in item_dfs), cutoff
    ).collect()
    assert sorted(with_future) == sorted(without_future)


def test_forecast_extrapolates_trend_and_seasonality_and_is_zero_without_history(spark):
    def compute_revenue(month: int) -> int:
        return (100 + month) * (3 if month % 12 == 1 else 1)

    order_dates = [date(2021 + month // 12, month % 12 + 1, 9) for month in range(48)]
    orders_df = create_df(
        spark, "store_orders", [(n, None, 1, day) for n, day in enumerate(order_dates)]
    )
    items_df = create_df(
        spark,
        "order_items",
        [(n, n, 1, 1, Decimal(compute_revenue(n))) for n in range(48)],
    )
    stores_df = create_df(spark, "stores", [(1,), (2,)])
    forecast_df = forecasts.forecast_store_revenue(
        stores_df, orders_df, items_df, FORECAST_START, months=2
    )
    values = [value for *_, value in sorted(listed(forecast_df))]
    assert values == pytest.approx(
        [compute_revenue(48), compute_revenue(49), 0, 0], rel=1e-3
    )


def test_seasonal_effect_increases_smoothly_with_history_length():
    def forecast_next_month(history_months: int) -> float:
        totals = {
            month: 300.0 if month % 12 == 0 else 100.0
            for month in range(-history_months, 0)
        }
        return forecasts._fit_seasonal_trend(totals)(0)

    peaks = [forecast_next_month(history_months) for history_months in range(12, 49)]
    assert 150 < peaks[0] < 280 and peaks[-1] == pytest.approx(300, rel=1e-3)
    deltas = [current - previous for previous, current in pairwise(peaks)]
    assert min(deltas) > 0 and max(deltas) == deltas[0]


def test_models_return_valid_predictions_for_all_entities_on_edge_case_data(
    spark, odd_data
):
    eligible_customers_sql = f"""
    SELECT customer_id FROM customers
    SEMI JOIN (FROM store_orders WHERE order_date < '{INACTIVITY_CUTOFF}') USING (customer_id)
    """
    cases = [
        (
            estimates.forecast_store_revenue,
            "SELECT store_id FROM stores, range(6)",
            math.inf,
        ),
        (
            estimates.forecast_product_demand,
            "SELECT product_id FROM products",
            math.inf,
        ),
        (estimates.predict_customer_inactivity, eligible_customers_sql, 1),
    ]
    for model, expected_ids_sql, upper_bound in cases:
        rows = model(spark, odd_data).collect()
        assert_rows_equal(
            [row[:1] for row in rows], run_sql(odd_data, expected_ids_sql)
        )
        assert all(
            0 <= row[-1] <= upper_bound and math.isfinite(row[-1]) for row in rows
        )
