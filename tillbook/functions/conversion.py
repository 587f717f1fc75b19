"""Strict conversion of user-entered text to declared column types.

Spark's built-in casts are lenient: they accept '2025' as a date and '1e3' as a number, and truncate
fractions when casting to an integer. The parsers here return null for such formats and round
fractions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, trim, when
from pyspark.sql.types import DataType, DecimalType

_PLAIN_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def is_plain_decimal(text: Column) -> Column:
    """Check whether text is digits with an optional sign and fraction, ignoring surrounding spaces."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def round_to(value: Column, data_type: DataType) -> Column:
    """Round half away from zero to a decimal or integer type, returning null on overflow."""
    if isinstance(data_type, DecimalType):
        return value.try_cast(data_type)
    return value.try_cast(DecimalType(19, 0)).try_cast(data_type)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal and round it to `data_type`. Return null if invalid or on overflow."""
    return when(is_plain_decimal(text), round_to(trim(text), data_type))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces. Return null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), trim(text).try_cast("date"))


def cast_or_fail(value: Column, data_type: DataType, label: str) -> Column:
    """Cast a value, failing the job on overflow or invalid input regardless of ANSI mode."""
    converted = value.try_cast(data_type)
    message = concat(
        lit(f"{label} does not fit {data_type.simpleString()}: "), value.cast("string")
    )
    cast_failed = value.isNotNull() & converted.isNull()
    return when(cast_failed, raise_error(message)).otherwise(converted)
