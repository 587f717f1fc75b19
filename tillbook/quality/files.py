"""File-level validation of spreadsheets, each of which is loaded in full or rejected.

Files are evaluated in file_id order; a file_id may be a number or a path. Each file gets the first
status that applies:

unreadable    the file is not a complete XLSX workbook
bad_header    its table is not a load target, or a column is unknown or duplicated
bad_type      a cell cannot be converted to its column's type
bad_value     a key or required value is missing, or a range or length constraint is violated
orphan        a foreign key has no matching parent row
duplicate     a key or unique value repeats in the file, or is in the table or an earlier loaded file
out_of_stock  the stock check is enabled and an item's quantity exceeds the available stock
loaded        none of the above

A verdict has the columns file_id, status, reason, short_product_id and rows_loaded.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tillbook.operators import allocation
from tillbook.operators.joins import apply_patch, force_reshuffle
from tillbook.operators.rows import add_column_if_missing, union_all
from tillbook.quality.sheets import fault
from tillbook.schema import RETAIL_TABLES, Table
from tillbook.sources.scratch import materialize
from tillbook.sources.xlsx_reader import HEADER_ROW

_DUPLICATE_VALUE_MESSAGE = "a key or unique value is taken"


def validate_files(
    df: DataFrame,
    table: Table,
    tables: Mapping[str, DataFrame],
    guard_stock: bool = False,
) -> DataFrame:
    """Return a verdict for each file targeting `table`, given `sheets.parse_sheet_rows` output.

    `tables` must contain that table and its parents. A parent row with a file_id is visible only
    to later files.
    """
    errors = union_all(
        [df.select("file_id", "fault"), *_find_orphans(df, table, tables)]
    )
    verdicts = materialize(_build_file_verdicts(errors))
    if not table.key:
        return verdicts

    valid_rows = select_accepted_rows(df, verdicts)
    unique_columns = [table.key, *table.unique_columns]
    demands = allocation.build_unique_demands(
        valid_rows, "file_id", unique_columns, tables[table.name]
    )
    if guard_stock and table.name == "order_items":
        rejections = _find_key_or_stock_rejections(
            valid_rows, demands, tables["products"]
        )
    else:
        rejections = allocation.find_rejected_requests(demands).toDF("file_id")
        rejections = rejections.withColumns(
            {"status": lit("duplicate"), "reason": lit(_DUPLICATE_VALUE_MESSAGE)}
        )
    return materialize(
        apply_patch(verdicts, "file_id", rejections.withColumn("rows_loaded", lit(0)))
    )


def reject_unknown_target_files(sheet_rows: DataFrame) -> DataFrame:
    """Return verdicts for files with no valid target, from `xlsx_reader.read_sheet_rows` output."""
    target_error = fault("bad_header", lit("its table cannot be loaded"))
    first_error = coalesce(fault("unreadable", col("error")), target_error)
    return _build_file_verdicts(
        sheet_rows.filter(col("row_no") == HEADER_ROW).withColumn("fault", first_error)
    )


def select_accepted_rows(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the data rows of accepted files, with the table's columns, file_id and row_no."""
    accepted_files = verdicts.filter(col("status") == "loaded")
    data_rows = df.filter(col("row_no") > HEADER_ROW).join(
        accepted_files, "file_id", "semi"
    )
    return data_rows.select(
        *df.drop("file_id", "row_no", "fault").columns, "file_id", "row_no"
    )


def _build_file_verdicts(errors: DataFrame) -> DataFrame:
    """Build one verdict per file: 'loaded' if it has no errors. rows_loaded excludes the header."""
    first_error = F.min("fault")
    return errors.groupBy("file_id").agg(
        coalesce(first_error["status"], lit("loaded")).alias("status"),
        first_error["reason"].alias("reason"),
        lit(None).cast("long").alias("short_product_id"),
        when(first_error.isNull(), count("*") - 1).otherwise(0).alias("rows_loaded"),
    )


def _find_orphans(
    df: DataFrame, table: Table, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    id_type = df.schema["file_id"].dataType
    is_parent_visible = isnull("brought_by") | (col("brought_by") < col("file_id"))
    for field in table.foreign_keys:
        parents = add_column_if_missing(tables[field.parent], "file_id", id_type)
        parents = parents.select(RETAIL_TABLES[field.parent].key, "file_id")
        orphans = df.filter(isnotnull(field.name)).join(
            parents.toDF("parent_id", "brought_by"),
            (col(field.name) == col("parent_id")) & is_parent_visible,
            "anti",
        )
        if field.parent == table.name:
            same_file_keys = df.select("file_id", col(table.key).alias(field.name))
            orphans = force_reshuffle(orphans).join(
                same_file_keys, same_file_keys.columns, "anti"
            )
        reason = lit(f"{field.name} is unknown")
        yield orphans.select("file_id", fault("orphan", reason).alias("fault"))


def _find_key_or_stock_rejections(
    items: DataFrame, key_demands: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the files rejected for duplicate keys or insufficient stock.

    Keys and stock are allocated together because a file rejected for one consumes neither.
    """
    line_items = _with_cumulative_units(items)
    unmet = allocation.find_unmet_demands(
        key_demands.unionByName(_stock_demands(line_items, products))
    )
    unmet = unmet.withColumnRenamed("seq", "file_id").join(
        line_items, ["file_id", "resource"], "left"
    )

    no_key_conflict = bool_and(isnotnull("product_id"))
    shortage_row_no = when(col("units_so_far") > col("capacity"), col("row_no"))
    short_product_id = when(no_key_conflict, min_by("product_id", shortage_row_no))
    shortage_reason = concat(
        lit("not enough stock of product "), short_product_id.cast("string")
    )
    return unmet.groupBy("file_id").agg(
        when(no_key_conflict, "out_of_stock").otherwise("duplicate").alias("status"),
        coalesce(shortage_reason, lit(_DUPLICATE_VALUE_MESSAGE)).alias("reason"),
        short_product_id.alias("short_product_id"),
    )


def _with_cumulative_units(items: DataFrame) -> DataFrame:
    """Add a running quantity total per file and product, null from the first null quantity on."""
    running_window = Window.partitionBy("file_id", "product_id").orderBy("row_no")
    is_total_known = bool_and(isnotnull("quantity")).over(running_window)
    running_total = when(is_total_known, F.sum("quantity").over(running_window))
    new_columns = {
        "units_so_far": running_total,
        "resource": allocation.resource("product_id", "stock"),
    }
    return items.filter(isnotnull("product_id")).withColumns(new_columns)


def _stock_demands(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each file's demand for products whose total demand across files exceeds stock."""
    total_demand = line_items.groupBy("product_id").agg(
        F.sum("quantity").alias("wanted")
    )
    understocked = products.join(total_demand, "product_id").filter(
        col("stock") < col("wanted")
    )
    capacities = force_reshuffle(
        understocked.select("product_id", col("stock").alias("capacity"))
    )
    file_demands = line_items.groupBy(
        col("file_id").alias("seq"), "product_id", "resource"
    ).agg(
        F.max("units_so_far").alias("amount"),
        bool_or(isnull("quantity")).alias("lifts"),
    )
    return file_demands.join(capacities, "product_id").drop("product_id")
