"""Reports on employees and their reporting structure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tillbook.functions.dates import years_before
from tillbook.functions.money import TOTAL_TYPE
from tillbook.operators import forest
from tillbook.sources.scratch import materialize, materialize_with_count


def top_managers(employees: DataFrame) -> DataFrame:
    """Return employees who have no manager."""
    return employees.filter(isnull("manager_id"))


def has_tenure(years: int, today: date | None = None) -> Column:
    """Check whether hire_date is strictly more than `years` years ago; null if it is missing."""
    return col("hire_date") < years_before(today, years)


def long_serving(
    employees: DataFrame, years: int, today: date | None = None
) -> DataFrame:
    """Return employees whose tenure exceeds `years`, with their salary and hire date."""
    tenured = employees.filter(has_tenure(years, today))
    return tenured.select("employee_id", "name", "salary", "hire_date")


def manager_pairs(employees: DataFrame) -> DataFrame:
    """Return employee, employeename, manager and managername for employees with a known manager."""
    staff = employees.select("employee_id", "name", "manager_id")
    managers = employees.select("employee_id", "name").toDF("manager", "managername")
    pairs = staff.toDF("employee", "employeename", "manager").join(managers, "manager")
    return pairs.select("employee", "employeename", "manager", "managername")


def hierarchy(employees: DataFrame) -> DataFrame:
    """Return top managers and all their descendants, ordered by `level` (0 at the root) and id."""
    levels = _employees_with_root(employees).select(
        "employee_id", col("depth").cast("int").alias("level")
    )
    details = employees.select("employee_id", "name", "role", "manager_id")
    return details.join(levels, "employee_id").orderBy("level", "employee_id")


def unreachable(employees: DataFrame) -> DataFrame:
    """Return employees excluded from `hierarchy`, with a reason and a cause_id.

    For 'missing_manager', cause_id is the manager id that matches no employee. For 'in_ring' (part
    of a reporting cycle) and 'below_ring' (descended from one), it is the lowest id in the cycle.
    """
    edges = _links(employees)
    roots = forest.find_roots(edges)
    orphans = roots.filter(col("ending") == forest.MISSING)
    orphans = orphans.select("node", lit("missing_manager"), "above")

    cycle_candidates = roots.filter(col("ending") == forest.CYCLE)
    cycles = forest.find_cycles(
        *materialize_with_count(edges.join(cycle_candidates, "node", "semi"))
    )
    reason = when(col("on_ring"), "in_ring").otherwise("below_ring")
    unreachable_nodes = orphans.union(cycles.select("node", reason, "ring"))
    return unreachable_nodes.toDF("employee_id", "reason", "cause_id")


def team_rollup(employees: DataFrame) -> DataFrame:
    """Return each hierarchy member's top manager and the headcount and payroll below the member."""
    # Enough precision for any payroll, with headroom so that sums keep a scale of 2.
    salary = coalesce("salary", lit(0)).cast("decimal(27,2)")
    nodes = materialize(
        employees.join(_employees_with_root(employees), "employee_id").select(
            col("employee_id").alias("node"),
            col("manager_id").alias("parent"),
            salary.alias("weight"),
            "top_id",
        )
    )
    direct_reports = nodes.groupBy(col("parent").alias("node")).count()
    salaries = nodes.select("node", "top_id", col("weight").alias("own_salary"))
    teams = (
        forest.subtree_totals(nodes)
        .join(salaries, "node")
        .join(direct_reports, "node", "left")
    )
    return teams.select(
        col("node").alias("employee_id"),
        "top_id",
        coalesce("count", lit(0)).alias("direct_reports"),
        (col("size") - 1).alias("team_size"),
        (col("weight") - col("own_salary")).cast(TOTAL_TYPE).alias("team_salary"),
        col("height").alias("team_depth"),
    )


def _links(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "manager_id").toDF("node", "parent")


def _employees_with_root(employees: DataFrame) -> DataFrame:
    rooted_nodes = forest.find_roots(_links(employees)).filter(
        col("ending") == forest.ROOT
    )
    return rooted_nodes.select("node", "above", "depth").toDF(
        "employee_id", "top_id", "depth"
    )
