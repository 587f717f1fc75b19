"""Top-down forecasts of store revenue and product demand.

Sales of individual stores and products are too noisy to estimate trend or seasonality. Both are
therefore fitted to the chain's monthly totals, and each store or product is forecast as its recent
share of that curve. All sums over rows use exact decimals, so the forecasts are independent of
partitioning. Only the chain's monthly totals are collected to the driver.
"""

from collections.abc import Callable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    when,
    year,
)

from tillbook.functions.money import line_revenue
from tillbook.operators.bounded import repartition_for_aggregation, join_parents
from tillbook.sources.scratch import materialize

# Exponential decay half-lives in months, for the chain's curve and the store and product shares.
CURVE_HALF_LIFE = 36
STORE_HALF_LIFE = 12
PRODUCT_HALF_LIFE = 36

# Weight of the no-trend, no-seasonality prior, in years of data, given one year of history.
PRIOR_YEARS = 0.5


def forecast_store_revenue(
    stores: DataFrame, orders: DataFrame, items: DataFrame, start: date, months: int = 6
) -> DataFrame:
    """Return forecast_revenue per store and month_start, beginning with the month of `start`."""
    sales = _sales_before(start, orders, items).withColumn("amount", line_revenue())
    shares, chain_forecast = _fit_top_down_forecast(
        sales, "store_id", months, STORE_HALF_LIFE, from_first_sale=True
    )
    start_month = lit(start.replace(day=1))
    store_months = stores.join(shares, "store_id", "left").select(
        "store_id", "share", posexplode(lit(chain_forecast)).alias("ahead", "chain")
    )
    return store_months.select(
        "store_id",
        add_months(start_month, "ahead").alias("month_start"),
        greatest(col("share") * col("chain"), lit(0.0)).alias("forecast_revenue"),
    )


def forecast_product_demand(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    start: date,
    months: int = 6,
) -> DataFrame:
    """Return total forecast_units per product over `months` months from the month of `start`."""
    sales = _sales_before(start, orders, items.filter(col("quantity") > 0))
    keys = ["product_id", "month"]
    sales = repartition_for_aggregation(
        sales.select(*keys, col("quantity").alias("amount")), keys, items
    )
    shares, chain_forecast = _fit_top_down_forecast(
        sales, "product_id", months, PRODUCT_HALF_LIFE
    )
    units = greatest(col("share") * sum(chain_forecast), lit(0.0)).alias(
        "forecast_units"
    )
    return products.join(shares, "product_id", "left").select("product_id", units)


def _sales_before(start: date, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join items to past orders, with `month` as an offset from `start` (-1 is the prior month)."""
    month_offset = (
        (year("order_date") - start.year) * 12 + F.month("order_date") - start.month
    )
    past_orders = orders.filter(col("order_date") < start.replace(day=1)).withColumn(
        "month", month_offset
    )
    return join_parents(items, past_orders, "order_id")


def _fit_top_down_forecast(
    sales: DataFrame,
    key: str,
    months: int,
    half_life: int,
    from_first_sale: bool = False,
) -> tuple[DataFrame, list[float]]:
    """Return each key's `share` of chain sales, and the chain's forecast for each future month.

    With `from_first_sale`, months before a key's first sale are excluded from its denominator.
    """
    amount = F.sum("amount").cast("decimal(26,2)").alias("amount")
    monthly = materialize(
        sales.groupBy(key, "month").agg(amount).dropna(subset="amount")
    )
    totals = {
        month: float(total)
        for month, total in monthly.groupBy("month").agg(amount).collect()
    }
    predict = _fit_seasonal_trend(totals)

    # The weighted chain total from each month onward, used as the denominator of a key's share.
    chain_total_since, running_total = {}, 0.0
    for month in sorted(totals, reverse=True):
        chain_total_since[month] = running_total = (
            running_total + 0.5 ** (-month / half_life) * totals[month]
        )
    chain_total = (
        _map_lookup(chain_total_since, F.min("month"))
        if from_first_sale
        else lit(running_total)
    )

    weight = F.pow(lit(0.5), -col("month") / half_life).cast("decimal(10,9)")
    key_total = F.sum(weight * col("amount")).cast("double")
    shares = monthly.groupBy(key).agg(
        when(chain_total > 0, key_total / chain_total).alias("share")
    )
    return shares, [predict(month) for month in range(months)]


def _map_lookup(mapping: Mapping[int, float], key: Column) -> Column:
    if not mapping:
        return lit(0.0)
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def _fit_seasonal_trend(totals: Mapping[int, float]) -> Callable[[int], float]:
    """Fit a linear trend with multiplicative monthly seasonality by alternating least squares.

    Trend and seasonality are confounded in a short history, so the slope is shrunk toward 0 and the
    seasonal factors toward 1. The regularization decays smoothly, tenfold per extra year of data.
    """
    if not totals:
        return lambda month: 0.0
    months, sales = (np.array(values) for values in zip(*sorted(totals.items())))
    weights = 0.5 ** ((months.max() - months) / CURVE_HALF_LIFE)
    prior_strength = PRIOR_YEARS * 0.1 ** (len(totals) / 12 - 1)
    seasonal_penalty = prior_strength * np.average(sales, weights=weights) ** 2
    slope_penalty_row = [np.sqrt(prior_strength * 12 * np.var(range(12))), 0.0]
    sqrt_weights, seasonality = np.sqrt(weights), np.ones(12)
    for _ in range(20):
        design = (
            np.column_stack([months, np.ones(len(months))])
            * seasonality[months % 12, None]
        )
        augmented_design = np.vstack(
            [design * sqrt_weights[:, None], slope_penalty_row]
        )
        coefs = np.linalg.lstsq(augmented_design, np.append(sales * sqrt_weights, 0.0))[
            0
        ]
        trend = np.polyval(coefs, months)
        numerator = (
            np.bincount(months % 12, weights * trend * sales, minlength=12)
            + seasonal_penalty
        )
        denominator = (
            np.bincount(months % 12, weights * trend * trend, minlength=12)
            + seasonal_penalty
        )
        seasonality = np.divide(
            numerator, denominator, out=np.ones(12), where=denominator > 0
        )
    return lambda month: max(
        float(np.polyval(coefs, month) * seasonality[month % 12]), 0.0
    )
