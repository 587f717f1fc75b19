"""Read the retail tables and feeds, each stored as `<table>.parquet` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.schema import RETAIL_TABLES, TABLES

CUSTOMER_DETAIL_COLUMNS = ("name", "email", "phone", "city")

# Change feed columns used by each request type.
REQUEST_ARGUMENTS = {
    "add_customer": CUSTOMER_DETAIL_COLUMNS,
    "insert_customer": ("customer_id", *CUSTOMER_DETAIL_COLUMNS),
    "update_customer": ("customer_id", *CUSTOMER_DETAIL_COLUMNS),
    "insert_order": ("order_id", "customer_id", "store_id", "date_text", "amount_text"),
    "add_stock": ("product_id", "quantity"),
    "set_hire_date": ("employee_id", "hire_date"),
    "get_customer_orders": ("customer_id",),
    "delete_customer": ("customer_id",),
    "delete_order": ("order_id",),
    "delete_employee": ("employee_id", "requested_at"),
    "delete_store": ("store_id",),
    "delete_supplier": ("supplier_id",),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name].struct).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str] = tuple(RETAIL_TABLES),
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to all ten retail tables."""
    return {name: read_table(spark, data_dir, name) for name in table_names}


def select_requests(feed_df: DataFrame, *request_types: str) -> DataFrame:
    """Select requests of the given types with their arguments, deduplicating redeliveries."""
    arg_cols = dict.fromkeys(
        name for type_ in request_types for name in REQUEST_ARGUMENTS[type_]
    )
    requests_df = feed_df.filter(col("request_type").isin(*request_types))
    return requests_df.select("request_id", "request_type", *arg_cols).distinct()


def read_requests(spark: SparkSession, data_dir: str, *request_types: str) -> DataFrame:
    """Read requests of the given types from the change feed in `data_dir`."""
    return select_requests(
        read_table(spark, data_dir, "change_requests"), *request_types
    )
