"""Data quality checks that report rows violating the declared constraints.

Each check takes a mapping of table name to DataFrame, validates the tables that declare that type
of constraint, and returns no rows for valid data. Duplicate input rows are each reported.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators.bounded import join_parents
from tillbook.operators.joins import force_reshuffle
from tillbook.operators.rows import union_all
from tillbook.quality.rules import (
    any_of,
    missing_values,
    texts_too_long,
    values_out_of_range,
)
from tillbook.schema import AUDIT_TABLES, RETAIL_TABLES, Field, Table

Tables = Mapping[str, DataFrame]

RULE_KINDS = ("primary_key", "unique", "not_null", "range", "length", "foreign_key")


def primary_key_violations(tables: Tables) -> DataFrame:
    """Return one row per duplicate primary key, and one per table with null keys.

    Columns: table_name, row_key, rule, row_count, and version_count (the number of distinct rows
    with that key). Only rows with an invalid key are compared across all columns.
    """
    reports = []
    for table, df in _tables_with_schemas(tables):
        if not table.key:
            continue
        invalid_keys = force_reshuffle(
            find_invalid_keys(df, table.key).select(col(table.key).alias("row_key"))
        )
        invalid_rows = df.join(
            invalid_keys, col(table.key).eqNullSafe(col("row_key")), "semi"
        )
        versions = force_reshuffle(invalid_rows).groupBy(df.columns).count()
        versions = versions.groupBy(col(table.key).alias("row_key"))
        counts = versions.agg(
            F.sum("count").alias("row_count"), count("*").alias("versions")
        )
        reports.append(
            counts.select(
                lit(table.name).alias("table_name"),
                "row_key",
                when(isnull("row_key"), "null_key")
                .otherwise("duplicate_key")
                .alias("rule"),
                "row_count",
                col("versions").alias("version_count"),
            )
        )
    return union_all(reports)


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate key values, each with its row `count`."""
    return df.groupBy(key).count().filter(isnull(key) | (col("count") > 1))


def unique_violations(tables: Tables) -> DataFrame:
    """Report every row that violates a unique constraint.

    Columns: table_name, column_name, row_key, shared_value, holder_count.
    """
    return union_all(
        df.join(_find_duplicate_values(df, column), column).select(
            *_location(table, column),
            col(column).alias("shared_value"),
            col("count").alias("holder_count"),
        )
        for table, df in _tables_with_schemas(tables)
        for column in table.unique_columns
    )


def required_violations(tables: Tables) -> DataFrame:
    """Report nulls in required columns: table_name, column_name, row_key."""
    return _cell_violations(tables, missing_values, lambda field: [])


def range_violations(tables: Tables) -> DataFrame:
    """Report values below their column's minimum: table_name, column_name, row_key, bad_value."""
    return _cell_violations(
        tables,
        values_out_of_range,
        lambda field: [col(field.name).cast(TOTAL_TYPE).alias("bad_value")],
    )


def length_violations(tables: Tables) -> DataFrame:
    """Report overlong strings: table_name, column_name, row_key, text_length, max_length."""
    return _cell_violations(
        tables,
        texts_too_long,
        lambda field: [
            length(field.name).alias("text_length"),
            lit(field.max_length).alias("max_length"),
        ],
    )


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Report foreign keys with no parent row: table_name, column_name, row_key, missing_id."""
    return union_all(
        find_orphans(df, field, tables).select(
            *_location(table, field.name), col(field.name).alias("missing_id")
        )
        for table, df in _tables_with_schemas(tables)
        for field in table.foreign_keys
    )


def find_orphans(df: DataFrame, field: Field, tables: Tables) -> DataFrame:
    """Return the rows whose non-null foreign key `field` has no match in the parent table."""
    parent_keys = tables[field.parent].select(
        col(RETAIL_TABLES[field.parent].key).alias(field.name)
    )
    return join_parents(df, parent_keys, field.name, "anti")


def integrity_scorecard(tables: Tables) -> DataFrame:
    """Return rows_checked and rows_failing per table and rule type, counting each row once."""
    counts = union_all(
        partial_counts.withColumn("table_name", lit(table.name))
        for table, df in _tables_with_schemas(tables)
        for partial_counts in _failure_counts(table, df, tables)
    )
    return counts.groupBy("table_name", "rule").agg(
        F.sum("rows_checked").alias("rows_checked"),
        F.sum("rows_failing").alias("rows_failing"),
    )


def _failure_counts(table: Table, df: DataFrame, tables: Tables) -> Iterator[DataFrame]:
    """Yield partial counts (rule, rows_checked, rows_failing) for the caller to sum."""

    def to_failure_counts(rule: str, groups: DataFrame) -> DataFrame:
        counts = groups.select(lit(rule), lit(0), "count")
        return counts.toDF("rule", "rows_checked", "rows_failing")

    def merge_group_counts(
        columns: list[str], violations: list[DataFrame]
    ) -> DataFrame:
        """Count rows per group, deduplicating groups reported by multiple checks.

        Rows with equal values fail the same checks, so a repeated group covers the same rows.
        """
        groups = (
            force_reshuffle(failed_df).groupBy(columns).count()
            for failed_df in violations
        )
        return union_all(groups).distinct()

    row_rules = {
        "not_null": missing_values,
        "range": values_out_of_range,
        "length": texts_too_long,
    }
    conditions = {
        rule: check(table.fields).values() for rule, check in row_rules.items()
    }
    yield df.agg(
        count("*").alias("rows_checked"),
        *(
            count_if(any_of(conditions.get(rule, ()))).alias(rule)
            for rule in RULE_KINDS
        ),
    ).unpivot("rows_checked", None, "rule", "rows_failing")

    if table.key:
        yield to_failure_counts("primary_key", find_invalid_keys(df, table.key))
    if columns := table.unique_columns:
        duplicates = [
            df.join(_find_duplicate_values(df, column), column, "semi")
            for column in columns
        ]
        yield to_failure_counts("unique", merge_group_counts(columns, duplicates))
    if columns := [field.name for field in table.foreign_keys]:
        orphans = [find_orphans(df, field, tables) for field in table.foreign_keys]
        yield to_failure_counts("foreign_key", merge_group_counts(columns, orphans))


def _tables_with_schemas(tables: Tables) -> list[tuple[Table, DataFrame]]:
    schemas = RETAIL_TABLES | AUDIT_TABLES
    return [(table, tables[name]) for name, table in schemas.items() if name in tables]


def _location(table: Table, column: str) -> list[Column]:
    row_key = col(table.key) if table.key else lit(None).cast("long")
    return [
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        row_key.alias("row_key"),
    ]


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    value_counts = df.filter(isnotnull(column)).groupBy(column).count()
    return force_reshuffle(value_counts.filter(col("count") > 1))


def _cell_violations(
    tables: Tables,
    rule: Callable[[Iterable[Field]], dict[Field, Column]],
    get_detail_columns: Callable[[Field], list[Column]],
) -> DataFrame:
    """Report the cells that violate `rule`, checking all columns in a single scan per table."""
    reports = []
    for table, df in _tables_with_schemas(tables):
        if conditions := rule(table.fields):
            violations = [
                when(
                    condition,
                    struct(*_location(table, field.name), *get_detail_columns(field)),
                )
                for field, condition in conditions.items()
            ]
            invalid_rows = df.filter(any_of(conditions.values()))
            reports.append(
                invalid_rows.select(inline(array_compact(array(*violations))))
            )
    return union_all(reports)
