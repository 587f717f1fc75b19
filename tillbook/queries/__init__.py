"""Entry points that run each report and job on a data directory as `function(spark, data_dir)`.

The directory contains `<table>.parquet` for each table and is never modified. Jobs write to a
scratch warehouse on top of it, so each function is a dry run that returns the job's report.

Most functions have a matching `..._SQL` constant: the equivalent DuckDB query over views named
after the tables. It documents the expected result, and the tests compare the two.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import read_table
from tillbook.sources.warehouse import Warehouse

# Default value for `today`, fixed so that results are reproducible.
REPORTING_DATE = date(2025, 6, 30)


def read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in table_names]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the named tables from `data_dir`."""
    return Warehouse.scratch(spark).attach(data_dir, table_names)
