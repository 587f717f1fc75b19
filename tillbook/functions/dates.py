"""Calendar helpers. Filters are date ranges, which Spark pushes down to Parquet."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, lit

# Locale-independent month labels used in reports.
MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def years_before(base_date: date | None, years: int) -> date:
    """Subtract `years` from `base_date` (today if None). Feb 29 becomes Feb 28 in non-leap years."""
    base_date = base_date or date.today()
    year = base_date.year - years
    return date(
        year,
        base_date.month,
        min(base_date.day, calendar.monthrange(year, base_date.month)[1]),
    )


def month_label(month: Column | str) -> Column:
    """Return the label for a month number from 1 to 12."""
    month_col = col(month) if isinstance(month, str) else month
    return element_at(lit(list(MONTH_LABELS)), month_col)


def is_in_month(column: str, year: int, month: int) -> Column:
    """Check whether a date falls in the given calendar month."""
    last_day = calendar.monthrange(year, month)[1]
    return col(column).between(date(year, month, 1), date(year, month, last_day))
