"""Create and load tables without enforcing integrity constraints."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.operators.rows import (
    align_to_schema,
    first_per_key,
    count_table_rows,
    union_all,
)
from tillbook.quality.rules import with_defaults
from tillbook.schema import AUDIT_TABLES, RETAIL_TABLES, TABLES
from tillbook.session import run_in_parallel
from tillbook.sources.stored import Partitioning, Stored
from tillbook.sources.warehouse import Warehouse

BASE_TABLES = (
    "stores",
    "employees",
    "suppliers",
    "customers",
    "products",
    "store_orders",
)


def create_tables(
    warehouse: Warehouse, tables: Sequence[str] = (*RETAIL_TABLES, *AUDIT_TABLES)
) -> None:
    """Create any missing tables from their schemas; defaults to the retail and audit tables."""
    warehouse.create({name: TABLES[name].struct for name in tables})


def append_rows(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], today: date | None = None
) -> None:
    """Append rows to their tables by column name. Omitted columns take their default or null."""
    warehouse.commit(
        append={
            name: _conform_to_schema(name, df, today) for name, df in tables.items()
        }
    )


def replace_rows(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], today: date | None = None
) -> None:
    """Overwrite each table with the given rows, creating it if it does not exist."""
    warehouse.commit(
        replace={
            name: _conform_to_schema(name, df, today) for name, df in tables.items()
        }
    )


def truncate(warehouse: Warehouse, table: str) -> None:
    """Remove all rows from a table, preserving its schema and id counter."""
    warehouse.commit(replace={table: Stored.of(warehouse[table].schema)})


def compact(warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Compact the small files left by repeated appends into evenly sized files."""
    warehouse.commit(
        replace={name: warehouse[name].hint("rebalance") for name in tables}
    )


def partition(
    warehouse: Warehouse, table: str, key: str, span: int, partitions: int
) -> None:
    """Repartition a table into ranges of `span` keys to size partitions for streaming jobs."""
    if min(span, partitions) < 1:
        raise ValueError("span and partitions must be at least 1")
    partitioning = Partitioning(key, span, partitions)
    warehouse.commit(
        replace={table: warehouse.write(table, warehouse[table], partitioning)}
    )


def load_if_absent(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    order_column: str | None = None,
) -> DataFrame:
    """Insert rows with new keys. Returns table_name, inserted, skipped and rows_after.

    Each table is committed separately, parent tables first, so an interrupted load is safe to
    rerun. If the input may contain duplicate keys, pass `order_column` to keep the row with its
    lowest value per key; the other rows count as skipped.
    """

    def write_new_rows(name: str) -> Stored:
        table, df = RETAIL_TABLES[name], tables[name]
        if not table.key:
            raise ValueError(f"{name} has no key by which to tell stored rows")
        if order_column:
            df = first_per_key(df, [table.key], order_column)
            df = df if order_column in table.columns else df.drop(order_column)
        return warehouse.write(
            name, _conform_to_schema(name, warehouse.new_rows(name, df, table.key))
        )

    load_order = sorted(tables, key=list(RETAIL_TABLES).index)
    load_stats = []
    for name, staged in run_in_parallel(warehouse.spark, write_new_rows, load_order):
        warehouse.commit(append={name: staged}, final=name == load_order[-1])
        inserted = staged.read(warehouse.spark)
        counts = count_table_rows(
            offered=tables[name], inserted=inserted, rows_after=warehouse[name]
        )
        load_stats.append(counts.withColumn("table_name", lit(name)))
    skipped = (col("offered") - col("inserted")).alias("skipped")
    return union_all(load_stats).select("table_name", "inserted", skipped, "rows_after")


def _conform_to_schema(
    name: str, df: DataFrame, today: date | None = None
) -> DataFrame:
    return align_to_schema(with_defaults(df, TABLES[name], today), TABLES[name].struct)
