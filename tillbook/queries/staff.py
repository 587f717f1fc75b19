"""Queries for the employee hierarchy, salary raises and audited employee deletions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.jobs import employees, updates
from tillbook.queries import REPORTING_DATE, create_scratch_warehouse
from tillbook.reports import staff
from tillbook.sources.tables import read_requests, read_table

# Transitive closure of the manager relation: each employee paired with every ancestor ID.
_CHAINS = """
chains(employee_id, above) AS (
    SELECT employee_id, manager_id FROM employees
    UNION
    SELECT chains.employee_id, boss.manager_id
    FROM chains JOIN employees boss ON boss.employee_id = above
)
"""
_LEVELS = """
levels(employee_id, level, path) AS (
    SELECT employee_id, 0, []::BIGINT[] FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT employees.employee_id, level + 1, list_append(path, manager_id)
    FROM levels JOIN employees ON manager_id = levels.employee_id
)
"""
LEAVERS_SQL = """
SELECT request_id, employee_id, name, role, store_id, salary, manager_id, deleted_at
FROM employees JOIN (
    SELECT DISTINCT ON (employee_id) employee_id, request_id, requested_at AS deleted_at
    FROM change_requests
    WHERE request_type = 'delete_employee'
    ORDER BY request_id
) USING (employee_id)
"""


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting hierarchy from the top down, with each employee's level."""
    return staff.hierarchy(read_table(spark, data_dir, "employees"))


EMPLOYEE_HIERARCHY_SQL = f"""
WITH RECURSIVE {_LEVELS}
SELECT employee_id, name, role, manager_id, level
FROM levels JOIN employees USING (employee_id)
ORDER BY level, employee_id
"""


def hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roots of the hierarchy: employees with no manager."""
    return staff.top_managers(read_table(spark, data_dir, "employees"))


HIERARCHY_ROOTS_SQL = "SELECT * FROM employees WHERE manager_id IS NULL"


def employee_manager_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each employee to their direct manager."""
    return staff.manager_pairs(read_table(spark, data_dir, "employees"))


EMPLOYEE_MANAGER_PAIRS_SQL = """
SELECT staff.employee_id AS employee, staff.name AS employeename,
    boss.employee_id AS manager, boss.name AS managername
FROM employees staff, employees boss
WHERE staff.manager_id = boss.employee_id
"""


def hierarchy_unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees unreachable from any root, with the reason (missing manager or cycle)."""
    return staff.unreachable(read_table(spark, data_dir, "employees"))


HIERARCHY_UNREACHABLE_SQL = f"""
WITH RECURSIVE {_CHAINS},
rings AS (SELECT above FROM chains WHERE employee_id = above)
SELECT employee_id, 'missing_manager' AS reason, above AS cause_id
FROM chains
WHERE above NOT IN (SELECT employee_id FROM employees)
UNION ALL
SELECT employee_id, if(bool_or(employee_id = above), 'in_ring', 'below_ring'), min(above)
FROM chains SEMI JOIN rings USING (above)
GROUP BY employee_id
"""


def manager_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll over each employee's direct and indirect reports."""
    return staff.team_rollup(read_table(spark, data_dir, "employees"))


MANAGER_TEAM_ROLLUP_SQL = f"""
WITH RECURSIVE {_LEVELS},
below AS (
    SELECT unnest(path) AS boss_id, level, salary FROM levels JOIN employees USING (employee_id)
)
SELECT employee_id, coalesce(path[1], employee_id) AS top_id,
    count(*) FILTER (below.level = levels.level + 1) AS direct_reports,
    count(boss_id) AS team_size,
    coalesce(sum(salary), 0) AS team_salary,
    coalesce(max(below.level - levels.level), 0) AS team_depth
FROM levels LEFT JOIN below ON boss_id = employee_id
GROUP BY 1, 2
"""


def employees_by_tenure(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE, years: int = 5
) -> DataFrame:
    """Return employees whose tenure exceeds `years`."""
    return staff.long_serving(read_table(spark, data_dir, "employees"), years, today)


EMPLOYEES_BY_TENURE_SQL = """
SELECT employee_id, name, salary, hire_date FROM employees WHERE hire_date < '2020-06-30'
"""


def update_tenure_salary(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DATE,
    years: int = 5,
    factor: Decimal = Decimal("1.05"),
) -> DataFrame:
    """Apply a tenure-based raise and return the old and new salaries."""
    warehouse = create_scratch_warehouse(spark, data_dir, "employees")
    return updates.raise_tenure_salaries(warehouse, today, years, factor)


UPDATE_TENURE_SALARY_SQL = f"""
SELECT employee_id, name, hire_date, salary AS old_salary,
    round(salary * 1.05, 2)::DECIMAL(10, 2) AS new_salary
FROM ({EMPLOYEES_BY_TENURE_SQL})
"""


def backfill_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null hire dates from the change feed without overwriting existing values."""
    warehouse = create_scratch_warehouse(spark, data_dir, "employees")
    return updates.backfill_hire_dates(
        warehouse, read_requests(spark, data_dir, "set_hire_date")
    )


BACKFILL_HIRE_DATES_SQL = """
SELECT employee_id, coalesce(employees.hire_date, patch) AS hire_date,
    employees.hire_date IS NULL AND patch IS NOT NULL AS was_filled
FROM employees LEFT JOIN (
    SELECT employee_id, arg_min(hire_date, request_id) AS patch
    FROM change_requests
    WHERE request_type = 'set_hire_date' AND hire_date IS NOT NULL
    GROUP BY employee_id
) USING (employee_id)
"""


def delete_employees_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested employees and return the rest, flagging any with a deleted manager."""
    warehouse = create_scratch_warehouse(spark, data_dir, "employees")
    return employees.delete_employees(
        warehouse, read_requests(spark, data_dir, "delete_employee")
    )


DELETE_EMPLOYEES_SET_NULL_SQL = f"""
WITH gone AS (SELECT employee_id AS gone_id FROM ({LEAVERS_SQL}))
SELECT employee_id, if(gone_id IS NULL, manager_id, NULL) AS manager_id,
    gone_id IS NOT NULL AS lost_manager
FROM employees LEFT JOIN gone ON manager_id = gone_id
WHERE employee_id NOT IN (FROM gone)
"""


def employee_delete_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested employees and return the audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir, "employees")
    employees.delete_employees(
        warehouse, read_requests(spark, data_dir, "delete_employee")
    )
    return warehouse["employee_audit"]


EMPLOYEE_DELETE_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY request_id) AS audit_id, * EXCLUDE (request_id)
FROM ({LEAVERS_SQL})
"""


def reset_employee_audit(
    spark: SparkSession, data_dir: str, reset_at: datetime = datetime(2025, 6, 16)
) -> DataFrame:
    """Return the audit log after truncating it at `reset_at` and logging subsequent deletions."""
    warehouse = create_scratch_warehouse(spark, data_dir, "employees")
    requests = read_requests(spark, data_dir, "delete_employee")
    to_delete = employees.get_employees_to_delete(warehouse["employees"], requests)
    before_reset = col("deleted_at") < lit(reset_at.isoformat()).cast("timestamp_ntz")
    employees.log_deleted_employees(warehouse, to_delete.filter(before_reset))
    employees.reset_audit(warehouse)
    employees.log_deleted_employees(warehouse, to_delete.filter(~before_reset))
    return warehouse["employee_audit"].select("audit_id", "employee_id", "deleted_at")


RESET_EMPLOYEE_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY deleted_at >= '2025-06-16', request_id) AS audit_id,
    employee_id, deleted_at
FROM ({LEAVERS_SQL})
QUALIFY deleted_at >= '2025-06-16'
"""
