"""Delete employees and record a snapshot of each in the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by

from tillbook.operators.cascade import CascadeDelete
from tillbook.operators.ordered import assign_row_numbers
from tillbook.schema import AUDIT_TABLES
from tillbook.sources.stored import Stored
from tillbook.sources.warehouse import Warehouse

AUDIT_TABLE = AUDIT_TABLES["employee_audit"]
AUDIT_COUNTER = "audit_id"


def delete_employees(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete and log the requested employees, setting manager_id to null for their direct reports.

    Returns employee_id, manager_id and lost_manager for the remaining employees. Deletions are
    logged to `employee_audit`. The job is idempotent: a rerun deletes and logs nothing.
    """
    original_employees = warehouse["employees"]
    entries, last_id = build_audit_entries(
        warehouse, get_employees_to_delete(original_employees, requests)
    )
    warehouse.commit(
        replace=CascadeDelete(
            warehouse, "employees", entries.select("employee_id")
        ).new_tables(),
        append={AUDIT_TABLE.name: entries},
        counters={AUDIT_COUNTER: last_id},
    )
    had_manager = original_employees.select(
        "employee_id", isnotnull("manager_id").alias("had_manager")
    )
    lost_manager = (col("had_manager") & isnull("manager_id")).alias("lost_manager")
    remaining = warehouse["employees"].join(had_manager, "employee_id")
    return remaining.select("employee_id", "manager_id", lost_manager)


def log_deleted_employees(warehouse: Warehouse, deleted_employees: DataFrame) -> None:
    """Append rows from `get_employees_to_delete` to the audit log, creating it if needed."""
    entries, last_id = build_audit_entries(warehouse, deleted_employees)
    warehouse.commit(
        append={AUDIT_TABLE.name: entries}, counters={AUDIT_COUNTER: last_id}
    )


def reset_audit(warehouse: Warehouse) -> None:
    """Truncate the audit log, preserving its schema and id counter."""
    warehouse.commit(replace={AUDIT_TABLE.name: Stored.of(AUDIT_TABLE.struct)})


def get_employees_to_delete(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested employees with the id and time (deleted_at) of their first request."""
    first_requests = requests.groupBy("employee_id").agg(
        F.min("request_id").alias("request_id"),
        min_by("requested_at", "request_id").alias("deleted_at"),
    )
    return employees.join(first_requests, "employee_id")


def build_audit_entries(
    warehouse: Warehouse, deleted_employees: DataFrame
) -> tuple[DataFrame, int]:
    """Return audit rows with new ids assigned in request order, and the last id for the counter."""
    entries, last_id = assign_row_numbers(
        deleted_employees, "request_id", "audit_id", warehouse.counter(AUDIT_COUNTER)
    )
    return entries.select(AUDIT_TABLE.columns), last_id
