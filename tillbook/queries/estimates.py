"""Approximate reports and forecasts, tested against error bounds rather than reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import forecasts, inactivity
from tillbook.queries import read
from tillbook.reports import estimates

FORECAST_START = date(2025, 1, 1)
INACTIVITY_CUTOFF = date(2023, 6, 30)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per store and year, and across all stores."""
    return estimates.active_customers(*read(spark, data_dir, "store_orders", "stores"))


def approx_top_products(
    spark: SparkSession, data_dir: str, top_n: int = 50
) -> DataFrame:
    """Return the best-selling products with their estimated units sold."""
    return estimates.top_products(*read(spark, data_dir, "order_items"), top_n)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store."""
    return estimates.order_value_quantiles(
        *read(spark, data_dir, "store_orders", "stores")
    )


def forecast_store_revenue(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each store's revenue for the six months from `start`, based on earlier orders."""
    tables = read(spark, data_dir, "stores", "store_orders", "order_items")
    return forecasts.forecast_store_revenue(*tables, start)


def forecast_product_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each product's demand in units for the six months from `start`."""
    tables = read(spark, data_dir, "products", "store_orders", "order_items")
    return forecasts.forecast_product_demand(*tables, start)


def predict_customer_inactivity(
    spark: SparkSession, data_dir: str, cutoff: date = INACTIVITY_CUTOFF
) -> DataFrame:
    """Predict the churn probability of each customer who ordered before `cutoff`."""
    tables = read(spark, data_dir, "customers", "store_orders")
    return inactivity.predict_inactivity(*tables, cutoff)
