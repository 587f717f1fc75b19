"""Helpers for aligning, unioning and deduplicating DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, max_by, min_by, struct
from pyspark.sql.types import DataType, StructType

from tillbook.functions.conversion import cast_or_fail


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    first, *rest = dfs
    if not rest:
        return first
    # Spark re-analyses the plan at each union, so a balanced tree keeps the cost near linear.
    mid = len(rest) // 2
    return union_all([first, *rest[:mid]]).unionByName(union_all(rest[mid:]))


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    tagged_df = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return tagged_df.agg(
        *(count_if(col("name") == name).alias(name) for name in tables)
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`, comparing names case-insensitively.

    Missing columns are filled with nulls. Unknown columns and failed casts raise an error.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    unknown_columns = sorted(
        source_types.keys() - {name.lower() for name in schema.names}
    )
    if unknown_columns:
        raise ValueError(f"unknown columns: {', '.join(unknown_columns)}")

    def align_column(name: str, data_type: DataType) -> Column | str:
        if name.lower() not in source_types:
            return lit(None).cast(data_type).alias(name)
        if source_types[name.lower()] != data_type:
            return cast_or_fail(col(name), data_type, name).alias(name)
        return name

    return df.select([align_column(field.name, field.dataType) for field in schema])


def add_column_if_missing(
    df: DataFrame, name: str, data_type: DataType | str
) -> DataFrame:
    """Add a null column unless one with that name already exists (case-insensitive)."""
    if name.lower() in map(str.lower, df.columns):
        return df
    return df.withColumn(name, lit(None).cast(data_type))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key.

    Unlike a window function, this partially aggregates hot keys before the shuffle.
    """
    return _deduplicate_by_key(df, keys, min_by(_non_key_struct(df, keys), order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key."""
    return _deduplicate_by_key(df, keys, max_by(_non_key_struct(df, keys), order_by))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct([name for name in df.columns if name not in keys])


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    deduplicated_df = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return deduplicated_df.select(*keys, "_row.*").select(df.columns)
