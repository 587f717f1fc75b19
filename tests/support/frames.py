"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schema import FEED_TABLES, RETAIL_TABLES, TABLES
from tillbook.session import TASK_ROWS_SETTING
from tillbook.sources.warehouse import Warehouse

INPUT_TABLES = (*RETAIL_TABLES, *FEED_TABLES)


def create_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted trailing values or keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame, where `schema` is either a declared table name or a DDL string."""
    struct = TABLES[schema].struct if schema in TABLES else StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct, rows), struct)


def create_populated_warehouse(
    spark: SparkSession, **tables: Iterable[tuple | dict]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.commit(
        replace={name: create_df(spark, name, rows) for name, rows in tables.items()}
    )
    return warehouse


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_TABLES:
        table = create_arrow_table(TABLES[name].struct, tables.get(name, ()))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_data_dir(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def listed(rows: DataFrame | pa.Table | Iterable[tuple | dict]) -> list[tuple]:
    """Convert rows to a list of tuples, preserving order and rounding floats to 9 places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    ]


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(listed(actual))
    expected_counts = Counter(listed(expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, in_order: bool = False
) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)
    assert not in_order or listed(actual) == listed(expected)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_small_tasks(spark: SparkSession, rows_per_task: int):
    """Exercise large-input code paths on small data, with many partitions and few rows per task."""
    settings = {
        TASK_ROWS_SETTING: rows_per_task,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return configured(spark, settings)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
