"""Streaming file sources for landing directories and an exactly-once micro-batch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import distinct_ids, force_reshuffle
from tillbook.schema import TABLES
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.warehouse import Warehouse
from tillbook.sources.xlsx_reader import WORKBOOK_READ_OPTIONS, file_uri

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_table_stream(
    spark: SparkSession, path: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files recursively from `path` using the table's schema."""
    reader = spark.readStream.schema(TABLES[table].struct)
    return reader.options(recursiveFileLookup=True, **options).parquet(path)


def read_workbook_stream(
    spark: SparkSession, path: str, **options: object
) -> DataFrame:
    """Stream non-empty XLSX files recursively from `path` as file_id (the URI) and content."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.options(**WORKBOOK_READ_OPTIONS, **options)
        .load(path)
        .select(file_uri(), "content")
    )


def read_matching_rows(
    warehouse: Warehouse, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Return the table's rows that match the batch on `key`, or no rows if the table is missing.

    The scan is pruned to the batch's partitions, and only matching rows are passed downstream.
    """
    if table not in warehouse:
        return batch.limit(0)
    candidates = warehouse.near(table, batch, key)
    return force_reshuffle(candidates.join(distinct_ids(batch, key), key, "semi"))


def filter_new_rows(
    warehouse: Warehouse, log_table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Return batch rows whose `key` is absent from the corresponding partitions of `log_table`."""
    if log_table not in warehouse:
        return batch
    return batch.join(warehouse.near(log_table, batch, key), key, "anti").select(
        batch.columns
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch`, which must commit once, on each micro-batch.

    Progress is checkpointed in the warehouse under `name`. The commit records the batch ID, so a
    batch that Spark replays after a crash is skipped. The batch is materialized in the warehouse's
    session, so `process_batch` can read it more than once and Spark can split skewed join keys.
    """
    spark = warehouse.spark

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            materialized = materialize(batch, spark)
            warehouse.once(
                f"stream {name}", lambda: process_batch(materialized), serial=batch_id
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.location}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
