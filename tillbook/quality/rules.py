"""Row-level validation rules. Every condition evaluates to true or false, never null."""

import operator
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, lit, when

from tillbook.functions.conversion import is_plain_decimal, parse_date, parse_number
from tillbook.schema import MONEY, Field, Table


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def missing_values(fields: Iterable[Field]) -> dict[Field, Column]:
    """Map each required field to its null check. Primary keys are not included."""
    return {field: isnull(field.name) for field in fields if field.required}


def values_out_of_range(fields: Iterable[Field]) -> dict[Field, Column]:
    return {
        field: (col(field.name) < field.minimum) & isnotnull(field.name)
        for field in fields
        if field.minimum is not None
    }


def texts_too_long(fields: Iterable[Field]) -> dict[Field, Column]:
    """Map each field with a length limit to a check for exceeding it, measured in code points."""
    return {
        field: (length(field.name) > field.max_length) & isnotnull(field.name)
        for field in fields
        if field.max_length is not None
    }


def bad_value(table: Table, columns: Iterable[str] | None = None) -> Column:
    """Return a message for the first row-level rule violated, or null if the row is valid."""
    columns = set(table.columns if columns is None else columns)
    fields = [field for field in table.fields if field.name in columns]
    null_keys = {field: isnull(field.name) for field in fields if field.key}
    checks = {
        "is missing": null_keys | missing_values(fields),
        "is out of range": values_out_of_range(fields),
        "is too long": texts_too_long(fields),
    }
    reasons = [
        when(condition, f"{field.name} {message}")
        for message, conditions in checks.items()
        for field, condition in conditions.items()
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def default_value(field: Field, now: date | datetime | None = None) -> Column:
    """Return the default for a column omitted from an insert.

    This is `now` (the current time if not given) for `defaults_to_now` fields, otherwise null.
    """
    value = (now or datetime.now()).isoformat() if field.defaults_to_now else None
    return lit(value).cast(field.type)


def with_defaults(
    df: DataFrame, table: Table, now: date | datetime | None = None
) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    existing_columns = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in table.fields if field.name not in existing_columns
    ]
    return df.select(
        "*", *(default_value(field, now).alias(field.name) for field in missing_fields)
    )


def parse_order_values(requests: DataFrame) -> DataFrame:
    """Parse `date_text` and `amount_text`, recording a parse status for each.

    Adds order_date with date_status and total_amount with amount_status. A status is 'ok',
    'missing' or 'malformed', and for amounts also 'overflow'. Invalid input never fails the job.
    """
    date_text = col("date_text")
    amount_text = col("amount_text")
    order_date = parse_date(date_text)
    amount = parse_number(amount_text, MONEY)

    def get_status(text: Column, parsed: Column) -> Column:
        return when(text.isNull(), "missing").when(parsed.isNotNull(), "ok")

    amount_status = get_status(amount_text, amount).when(
        is_plain_decimal(amount_text), "overflow"
    )
    return requests.withColumns(
        {
            "order_date": order_date,
            "date_status": get_status(date_text, order_date).otherwise("malformed"),
            "total_amount": amount,
            "amount_status": amount_status.otherwise("malformed"),
        }
    )
