"""Routine maintenance pipelines for updates and deletes.

A run is identified by its own name, its parent run's name, or else its date. Reruns are idempotent:
they skip completed steps and return the same report, so no increase is applied twice. The run date
is persisted before the first step and reused if the run is resumed on a later day.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.jobs import deletes, employees, stock, updates
from tillbook.operators.diff import diff_cells
from tillbook.operators.rows import add_column_if_missing, count_table_rows, union_all
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.tables import select_requests
from tillbook.sources.warehouse import Warehouse


def run_updates(
    warehouse: Warehouse,
    feed: DataFrame,
    shipments: DataFrame,
    today: date | None = None,
    name: str | None = None,
) -> DataFrame:
    """Raise prices, backfill hire dates, raise salaries by tenure and restock, in that order.

    Returns one row per changed cell: table_name, row_key, column_name, old_value, new_value.
    """
    name, today = _resume_or_start_run(
        warehouse, "updates", name, today, last_step="restock"
    )
    hire_dates = select_requests(feed, "set_hire_date")
    steps = {
        "prices": lambda: updates.raise_category_prices(warehouse),
        "hire dates": lambda: updates.backfill_hire_dates(warehouse, hire_dates),
        "salaries": lambda: updates.raise_tenure_salaries(warehouse, today),
        "restock": lambda: stock.restock(warehouse, shipments),
    }
    snapshots = _run_steps(warehouse, name, steps)
    before, after = snapshots[0][0], snapshots[-1][1]

    changes = []
    for table in ("products", "employees"):
        old_df = before[table]
        new_df = after[table]
        key = RETAIL_TABLES[table].key
        for field in new_df.schema:
            old_df = add_column_if_missing(old_df, field.name, field.dataType)
        diff_df = (
            diff_cells(old_df, new_df, key)
            .withColumnRenamed(key, "row_key")
            .drop("change_type")
        )
        changes.append(diff_df.select(lit(table).alias("table_name"), "*"))
    return union_all(changes)


def run_deletes(
    warehouse: Warehouse,
    feed: DataFrame,
    today: date | None = None,
    ignore_anonymous_orders: bool = False,
    name: str | None = None,
) -> DataFrame:
    """Delete inactive customers, then the requested orders, then truncate the audit log.

    Returns rows_before, rows_deleted and rows_after for each step_no and affected table_name.
    """
    name, today = _resume_or_start_run(
        warehouse, "deletes", name, today, last_step="audit log"
    )
    steps = {
        "inactive customers": lambda: deletes.delete_inactive_customers(
            warehouse, today, ignore_anonymous_orders=ignore_anonymous_orders
        ),
        "orders": lambda: deletes.delete_orders(
            warehouse, select_requests(feed, "delete_order")
        ),
        "audit log": lambda: employees.reset_audit(warehouse),
    }
    order_tables = ("store_orders", "order_items", "payments")
    tables_per_step = [("customers", *order_tables), order_tables, ("employee_audit",)]
    snapshots = _run_steps(warehouse, name, steps)

    counts = []
    for step_no, (tables, (before, after)) in enumerate(
        zip(tables_per_step, snapshots), start=1
    ):
        for table in tables:
            old_df = before.get(table, after[table].limit(0))
            new_df = after[table]
            step_columns = {"step_no": lit(step_no), "table_name": lit(table)}
            counts.append(
                count_table_rows(rows_before=old_df, rows_after=new_df).withColumns(
                    step_columns
                )
            )
    rows_deleted = (col("rows_before") - col("rows_after")).alias("rows_deleted")
    return union_all(counts).select(
        "step_no", "table_name", "rows_before", rows_deleted, "rows_after"
    )


def _resume_or_start_run(
    warehouse: Warehouse,
    kind: str,
    name: str | None,
    today: date | None,
    last_step: str,
) -> tuple[str, date]:
    """Return the name and date of the run to resume, starting a new run if there is none."""
    base_name = name or kind
    date_counter = warehouse.step_name(f"date of {base_name}")
    is_named = name is not None or warehouse.step_name(base_name) != base_name

    def format_run_name(run_date: date) -> str:
        return base_name if is_named else f"{base_name} of {run_date}"

    if ordinal := warehouse.counter(date_counter):
        start_date = date.fromordinal(ordinal)
        if is_named or not warehouse.has_finished(
            f"{format_run_name(start_date)}/{last_step}"
        ):
            if today not in (None, start_date):
                raise ValueError(
                    f"the run {format_run_name(start_date)!r} was started for {start_date}"
                )
            return format_run_name(start_date), start_date
    today = today or date.today()
    warehouse.commit(counters={date_counter: today.toordinal()}, final=False)
    return format_run_name(today), today


def _run_steps(
    warehouse: Warehouse, name: str, steps: dict[str, Callable[[], object]]
) -> list[tuple[Warehouse, Warehouse]]:
    """Run the pending steps and return warehouse snapshots from before and after every step."""
    versions = [warehouse.once(f"{name}/{step}", job) for step, job in steps.items()]
    return [
        (warehouse.as_of(version - 1), warehouse.as_of(version)) for version in versions
    ]
