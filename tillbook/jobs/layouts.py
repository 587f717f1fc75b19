"""Cluster and bucket Parquet tables so that lookups use data skipping in place of an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillbook.sources.stored import Stored
from tillbook.sources.warehouse import Warehouse

# A bucket of this many orders fills roughly one Parquet row group.
ORDERS_PER_BUCKET = 8_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 2**16


def cluster_products_by_name(
    warehouse: Warehouse, files: int | None = None
) -> DataFrame:
    """Rewrite products sorted by name so that queries can skip files using min/max statistics.

    The id is a tiebreaker, which lets a very common name span adjacent files. Spark chooses the
    number of files based on their size unless `files` is given.
    """
    sort_columns = ("name", "product_id")
    partitioned = warehouse["products"].repartitionByRange(
        *([files] if files else []), *sort_columns
    )
    warehouse.commit(
        replace={"products": partitioned.sortWithinPartitions(*sort_columns)}
    )
    return warehouse["products"]


def cluster_orders_by_customer(
    warehouse: Warehouse,
    table_name: str = "orders_by_customer",
    buckets: int | None = None,
) -> DataFrame:
    """Rewrite the orders bucketed by customer and sorted by date, as a named catalog table.

    A single-customer lookup reads one bucket, and a join on customer needs no shuffle. By default,
    `buckets` is derived from the order count. Rows are range-partitioned in bucket order instead of
    one bucket per task, so a heavily skewed customer's orders are written by many tasks.
    """
    spark = warehouse.spark
    orders = warehouse["store_orders"]
    buckets = buckets or bucket_count(orders.count())
    bucket_id = pmod(F.hash("customer_id"), lit(buckets))
    path = warehouse.new_path("store_orders")
    if spark.catalog.tableExists(table_name):
        # Replacing an external table drops only its catalog entry; a managed one would lose files.
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is no external table")
    (
        orders.repartitionByRange(bucket_id, "customer_id", "order_date", "order_id")
        .write.bucketBy(buckets, "customer_id")
        .sortBy("customer_id", "order_date")
        .saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
    )
    warehouse.commit(replace={"store_orders": Stored.of(orders.schema, path)})
    return spark.table(table_name)


def bucket_count(orders: int) -> int:
    """Return a power-of-two bucket count, so buckets of different-sized tables align in a join."""
    required_buckets = 1 << (max(orders - 1, 0) // ORDERS_PER_BUCKET).bit_length()
    return min(max(required_buckets, MIN_BUCKETS), MAX_BUCKETS)
