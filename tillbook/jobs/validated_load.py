"""Load raw tables into the warehouse, enforcing all declared constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillbook.operators import forest
from tillbook.operators.joins import force_reshuffle, with_match_flag
from tillbook.operators.rows import union_all
from tillbook.quality.checks import find_invalid_keys
from tillbook.quality.rules import bad_value
from tillbook.schema import RETAIL_TABLES, Table, iter_load_stages
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize, materialize_with_count
from tillbook.sources.stored import Stored
from tillbook.sources.warehouse import Warehouse


def validated_load(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the ten retail tables with valid rows; return counts by table_name and outcome.

    Each row is assigned the first matching outcome:

    repeat             an extra copy of an identical row, in a table with a primary key
    bad_value          a null key or required value, or a range or length violation
    duplicate_key      another valid row has the same key; all such rows are rejected
    duplicate_contact  a valid row with a lower key has the same email or phone
    orphan             directly or transitively references a row that was not loaded
    loaded             passed all checks

    Rejected rows are written to `rejected_<table>` with their outcome. Extra copies of a row are
    collapsed into one record with a row_count. All twenty tables are published in a single commit.
    """
    spark = warehouse.spark
    staged: dict[str, Stored] = {}

    def validate_and_split(name: str) -> tuple[Stored, Stored]:
        table = RETAIL_TABLES[name]
        df = _validate_values_and_keys(table, tables[name].select(table.columns))
        df = _validate_unique_columns(table, df)
        parents = {parent: staged[parent].read(spark) for parent in table.parents}
        return warehouse.split(
            name, _validate_foreign_keys(table, df, parents), isnull("outcome")
        )

    for load_stage in iter_load_stages(RETAIL_TABLES):
        for name, (valid, rejected) in run_in_parallel(
            spark, validate_and_split, load_stage
        ):
            staged[name] = valid.only(RETAIL_TABLES[name].columns)
            staged[f"rejected_{name}"] = rejected
    warehouse.commit(replace=staged)

    outcomes = []
    for name in RETAIL_TABLES:
        outcomes.append(warehouse[name].select(lit(name), lit("loaded"), lit(1)))
        outcomes.append(
            warehouse[f"rejected_{name}"].select(lit(name), "outcome", "row_count")
        )
    all_outcomes = union_all(
        df.toDF("table_name", "outcome", "row_count") for df in outcomes
    )
    return all_outcomes.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )


def _flag_failed_rows(df: DataFrame, condition: Column, outcome: str) -> DataFrame:
    """Set `outcome` on rows matching `condition`, preserving any existing outcome."""
    return df.withColumn("outcome", coalesce("outcome", when(condition, outcome)))


def _validate_values_and_keys(table: Table, df: DataFrame) -> DataFrame:
    """Flag invalid values, exact duplicates and duplicate keys.

    Only rows with a null or duplicate key are shuffled for comparison.
    """
    result_columns = {
        "outcome": when(bad_value(table).isNotNull(), "bad_value"),
        "row_count": lit(1).cast("long"),
    }
    if not table.key:
        return df.withColumns(result_columns)
    invalid_keys, invalid_count = materialize_with_count(
        find_invalid_keys(df, table.key).toDF("suspect", "rows")
    )
    if not invalid_count:
        return df.withColumns(result_columns)

    has_invalid_key = col(table.key).eqNullSafe(col("suspect"))
    unique_key_rows = df.join(invalid_keys, has_invalid_key, "anti").withColumns(
        result_columns
    )
    invalid_key_rows = force_reshuffle(df.join(invalid_keys, has_invalid_key, "semi"))
    row_counts = materialize(invalid_key_rows.groupBy(table.columns).count())
    duplicates = row_counts.filter(col("count") > 1).withColumns(
        {"outcome": lit("repeat"), "row_count": col("count") - 1}
    )
    deduplicated = row_counts.withColumns(result_columns)
    conflicting_keys = find_invalid_keys(
        deduplicated.filter(isnull("outcome")), table.key
    ).select(table.key)
    deduplicated = with_match_flag(
        deduplicated, table.key, force_reshuffle(conflicting_keys), "contested"
    )
    deduplicated = _flag_failed_rows(deduplicated, col("contested"), "duplicate_key")
    return union_all(
        part.select(unique_key_rows.columns)
        for part in (unique_key_rows, deduplicated, duplicates)
    )


def _validate_unique_columns(table: Table, df: DataFrame) -> DataFrame:
    valid_rows = df.filter(isnull("outcome"))
    for column in table.unique_columns:
        value_counts = valid_rows.groupBy(column).agg(
            F.min(table.key).alias("first_holder"), count("*").alias("holders")
        )
        joined = df.join(
            force_reshuffle(value_counts.filter(col("holders") > 1)), column, "left"
        )
        is_duplicate = col(table.key) > col("first_holder")
        df = _flag_failed_rows(joined, is_duplicate, "duplicate_contact").select(
            df.columns
        )
    return df


def _validate_foreign_keys(
    table: Table, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag orphaned rows.

    Self-referencing keys are checked last because they depend on which rows fail the other checks.
    """
    for field in sorted(
        table.foreign_keys, key=lambda field: field.parent == table.name
    ):
        if field.parent == table.name:
            edges = df.filter(isnull("outcome")).select(table.key, field.name)
            roots = forest.find_roots(materialize(edges.toDF("node", "parent")))
            orphan_keys = roots.filter(col("ending") == forest.MISSING).select("node")
            df = with_match_flag(df, table.key, orphan_keys, "matched")
            is_orphan = col("matched")
        else:
            parent_keys = parents[field.parent].select(RETAIL_TABLES[field.parent].key)
            df = with_match_flag(df, field.name, parent_keys, "matched")
            is_orphan = isnotnull(field.name) & ~col("matched")
        df = _flag_failed_rows(df, is_orphan, "orphan").drop("matched")
    return df
