"""Exact decimal arithmetic for monetary amounts, which are never converted to floats."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

from tillbook.functions.conversion import cast_or_fail
from tillbook.schema import MONEY

TOTAL_TYPE = DecimalType(38, 2)


def line_revenue() -> Column:
    """Return the order item's price times its quantity, or null if either is null."""
    return col("price") * col("quantity")


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def scale_amount(column: str, factor: Decimal) -> Column:
    """Multiply by `factor` and round half away from zero to cents. Overflow fails the job."""
    return cast_or_fail(col(column) * lit(Decimal(str(factor))), MONEY, column)
