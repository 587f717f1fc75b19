"""Parse raw sheet rows into a table's schema and flag validation errors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType

from tillbook.functions.conversion import parse_date, parse_number, round_to
from tillbook.quality.rules import bad_value, default_value
from tillbook.schema import Field, Table
from tillbook.sources.xlsx_reader import HEADER_ROW, cell_date, find_cell

# Errors a file can have on its own, in priority order. The first that applies becomes its status.
ERROR_TYPES = ("unreadable", "bad_header", "bad_type", "bad_value", "orphan")


def fault(status: str, reason: Column) -> Column:
    """Build a row's error struct, or null if `reason` is null.

    The structs sort by priority, so the minimum within a file is the error to report.
    """
    row_label = when(col("row_no") > HEADER_ROW, format_string("row %d", "row_no"))
    error = struct(
        lit(ERROR_TYPES.index(status)).alias("rank"),
        "row_no",
        lit(status).alias("status"),
        concat_ws(": ", row_label, reason).alias("reason"),
    )
    return when(reason.isNotNull(), error)


def parse_sheet_rows(
    sheet_rows: DataFrame, table: Table, today: date | None = None
) -> DataFrame:
    """Parse sheet rows into file_id, row_no, the table's columns and `fault`.

    The header row is retained to carry file-level errors. Blank cells become null, while columns
    missing from the header get their default value.
    """
    cells = {field: col(f"cell_{field.name}") for field in table.fields}
    cells_df = sheet_rows.withColumns(
        {f"cell_{field.name}": find_cell("label", field.name) for field in table.fields}
    )
    typed_df = cells_df.withColumns(
        {field.name: _parse_cell(field, cell, today) for field, cell in cells.items()}
    )
    conversion_errors = [
        when(cell.isNotNull() & isnull(field.name), f"{field.name} does not convert")
        for field, cell in cells.items()
    ]
    is_data_row = col("row_no") > HEADER_ROW
    first_error = coalesce(
        fault("unreadable", col("error")),
        fault("bad_header", col("header_fault")),
        fault("bad_type", col("type_fault")),
        fault("bad_value", col("value_fault")),
    )
    reasons = {
        "header_fault": _header_error(table),
        "type_fault": when(is_data_row, coalesce(*conversion_errors)),
        "value_fault": when(is_data_row, bad_value(table)),
    }
    validated_df = typed_df.withColumns(reasons)
    return validated_df.select(
        "file_id", "row_no", *table.columns, first_error.alias("fault")
    )


def _parse_cell(field: Field, cell: Column, today: date | None) -> Column:
    if isinstance(field.type, StringType):
        return coalesce(cell["text"], cell_date(cell).cast("string"), cell["number"])
    if isinstance(field.type, DateType):
        is_column_missing = ~array_contains("header", field.name)
        parsed_date = coalesce(cell_date(cell), parse_date(cell["text"]))
        return when(is_column_missing, default_value(field, today)).otherwise(
            parsed_date
        )
    stored_number = when(cell["day"].isNull(), round_to(cell["number"], field.type))
    return coalesce(stored_number, parse_number(cell["text"], field.type))


def _header_error(table: Table) -> Column:
    labels = col("cells.label")
    unknown_labels = array_except(labels, lit(table.columns))
    names = array_join(unknown_labels, ", ", "(no header)")
    return when(size(unknown_labels) > 0, concat(lit("unknown column "), names)).when(
        size(array_distinct(labels)) < size(labels), "a column is repeated"
    )
