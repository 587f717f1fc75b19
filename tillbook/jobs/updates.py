"""Jobs that raise prices and salaries and backfill hire dates.

Amounts are multiplied exactly and rounded half away from zero to cents. An amount that overflows
its column fails the job before anything is committed. Raises are not idempotent: reruns compound.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, min_by, when

from tillbook.functions.money import scale_amount
from tillbook.operators.rows import add_column_if_missing
from tillbook.reports.staff import has_tenure
from tillbook.sources.warehouse import Warehouse


def raise_category_prices(
    warehouse: Warehouse,
    category: str = "Electronics",
    factor: Decimal = Decimal("1.10"),
) -> DataFrame:
    """Multiply prices in `category` (exact match) by `factor`.

    Returns product_id, name, old_price and new_price.
    """
    in_category = col("category") == category
    return _scale_column(
        warehouse, "products", "price", factor, in_category, ["product_id", "name"]
    )


def raise_tenure_salaries(
    warehouse: Warehouse,
    today: date | None = None,
    years: int = 5,
    factor: Decimal = Decimal("1.05"),
) -> DataFrame:
    """Multiply salaries by `factor` where tenure exceeds `years`; return old and new salaries."""
    report_columns = ["employee_id", "name", "hire_date"]
    return _scale_column(
        warehouse,
        "employees",
        "salary",
        factor,
        has_tenure(years, today),
        report_columns,
    )


def backfill_hire_dates(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Backfill missing hire dates. Returns every employee_id with its hire_date and was_filled."""
    filled = fill_missing_hire_dates(warehouse["employees"], requests)
    staged = warehouse.write("employees", filled)
    warehouse.commit(
        replace={"employees": staged.only(filled.drop("filled_by").columns)}
    )
    was_filled = isnotnull("filled_by").alias("was_filled")
    return staged.read(warehouse.spark).select("employee_id", "hire_date", was_filled)


def fill_missing_hire_dates(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Fill each null hire_date from the employee's first request with a non-null date.

    `filled_by` records the request_id used. The hire_date column is added if it is missing.
    Existing dates are never overwritten.
    """
    employees = add_column_if_missing(employees, "hire_date", "date")
    patches = requests.filter(isnotnull("hire_date")).groupBy("employee_id")
    patches = patches.agg(
        F.min("request_id").alias("patch_id"),
        min_by("hire_date", "request_id").alias("patch"),
    )
    fill_columns = {
        "filled_by": when(isnull("hire_date"), col("patch_id")),
        "hire_date": coalesce("hire_date", "patch"),
    }
    patched = employees.join(patches, "employee_id", "left").withColumns(fill_columns)
    return patched.select(*employees.columns, "filled_by")


def _scale_column(
    warehouse: Warehouse,
    table: str,
    column: str,
    factor: Decimal,
    condition: Column,
    report_columns: list[str],
) -> DataFrame:
    df = warehouse[table]
    old = col(column)
    new = scale_amount(column, factor)
    warehouse.commit(
        replace={table: df.withColumn(column, when(condition, new).otherwise(old))}
    )
    return df.filter(condition).select(
        *report_columns, old.alias(f"old_{column}"), new.alias(f"new_{column}")
    )
