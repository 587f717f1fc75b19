"""Registry of the jobs and reports that can be run by name against a warehouse."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillbook.jobs import (
    calls,
    customers,
    deletes,
    employees,
    exports,
    layouts,
    loading,
    orders,
    revenue_table,
    stock,
    updates,
    uploads,
)
from tillbook.jobs.validated_load import validated_load
from tillbook.models import forecasts, inactivity
from tillbook.plans import maintenance, replay
from tillbook.quality import checks, duplicates
from tillbook.reports import baskets, estimates, inventory, lookups, sales, staff
from tillbook.reports import customers as customer_reports
from tillbook.schema import FEED_TABLES, RETAIL_TABLES
from tillbook.sources.tables import read_table, read_tables, select_requests
from tillbook.sources.warehouse import Warehouse

# Source of a job argument: a warehouse table name, or a callable that takes the warehouse.
JobInput = str | Callable[[Warehouse], object]


@dataclass(frozen=True)
class Job:
    """A function whose leading arguments are resolved from the warehouse; the rest are options."""

    function: Callable[..., DataFrame | None]
    inputs: tuple[JobInput, ...]

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.function).partition("\n")[0]

    @property
    def options(self) -> inspect.Signature:
        parameters = inspect.signature(self.function).parameters.values()
        return inspect.Signature(list(parameters)[len(self.inputs) :])

    def run(self, warehouse: Warehouse, **options: object) -> DataFrame | None:
        arguments = (
            warehouse[source] if isinstance(source, str) else source(warehouse)
            for source in self.inputs
        )
        return self.function(*arguments, **options)


def _warehouse_input(warehouse: Warehouse) -> Warehouse:
    return warehouse


def _requests_input(*request_types: str) -> JobInput:
    return lambda warehouse: select_requests(
        warehouse["change_requests"], *request_types
    )


def _change(function: Callable, *inputs: JobInput) -> Job:
    return Job(function, (_warehouse_input, *inputs))


def _report_job(function: Callable, *inputs: JobInput) -> Job:
    return Job(function, inputs)


def _attach(
    warehouse: Warehouse,
    source: str,
    tables: Sequence[str] = (*RETAIL_TABLES, *FEED_TABLES),
) -> None:
    """Register missing tables from a directory of `<table>.parquet` without copying the data."""
    warehouse.attach(source, tables)


def _append(
    warehouse: Warehouse, source: str, tables: Sequence[str], today: date | None = None
) -> None:
    """Append tables from a directory to the warehouse tables without validation."""
    loading.append_rows(warehouse, read_tables(warehouse.spark, source, tables), today)


def _refresh(warehouse: Warehouse, source: str, tables: Sequence[str]) -> None:
    """Overwrite warehouse tables with the tables in a directory."""
    loading.replace_rows(warehouse, read_tables(warehouse.spark, source, tables))


def _initial_load(
    warehouse: Warehouse, source: str, tables: Sequence[str] = loading.BASE_TABLES
) -> DataFrame:
    """Load tables from a directory, parent tables first, skipping existing keys."""
    return loading.load_if_absent(
        warehouse, read_tables(warehouse.spark, source, tables)
    )


def _validated_load(warehouse: Warehouse, source: str) -> DataFrame:
    """Load the ten retail tables from a directory, quarantining rows that fail validation."""
    return validated_load(warehouse, read_tables(warehouse.spark, source))


def _load_items(warehouse: Warehouse, source: str, together: bool = False) -> DataFrame:
    """Load order items from a directory, checking stock per item, or as a batch if `together`."""
    loader = stock.load_items_together if together else stock.load_items_each
    return loader(warehouse, read_table(warehouse.spark, source, "order_items"))


def _load_workbooks(
    warehouse: Warehouse, today: date | None = None, retry_refused: bool = False
) -> DataFrame:
    """Load the uploads in `workbooks` with stock checks, applying each on top of earlier files."""
    options = {"guard_stock": True, "chained": True, "retry_refused": retry_refused}
    return uploads.load_workbooks(
        warehouse, warehouse["workbooks"], today=today, **options
    ).files


def _report_delete_blockers(warehouse: Warehouse) -> DataFrame:
    """Report which rows block the requested store and supplier deletes."""
    request_inputs = {
        "stores": _requests_input("delete_store"),
        "suppliers": _requests_input("delete_supplier"),
    }
    return deletes.delete_blockers(
        warehouse, {name: request_inputs[name](warehouse) for name in request_inputs}
    )


_SALES_TABLES = ("store_orders", "order_items")
_CUSTOMER_REQUESTS = _requests_input(
    "add_customer", "update_customer", "delete_customer"
)

JOBS = {
    # Loading
    "create_tables": _change(loading.create_tables),
    "attach": _change(_attach),
    "append": _change(_append),
    "refresh": _change(_refresh),
    "truncate": _change(loading.truncate),
    "compact": _change(loading.compact),
    "partition": _change(loading.partition),
    "initial_load": _change(_initial_load),
    "validated_load": _change(_validated_load),
    "load_items": _change(_load_items),
    "inspect_xlsx": _change(uploads.inspect_workbooks, "workbooks"),
    "load_xlsx": _change(uploads.load_folder),
    "load_workbooks": _change(_load_workbooks),
    "cluster_products": _change(layouts.cluster_products_by_name),
    "cluster_orders": _change(layouts.cluster_orders_by_customer),
    # Inserts, updates and deletes; requests are read from the change_requests table
    "insert_customers": _change(
        customers.insert_customers, _requests_input("insert_customer")
    ),
    "add_customers": _change(customers.add_customers, _requests_input("add_customer")),
    "update_customers": _change(
        customers.update_customers, _requests_input("update_customer")
    ),
    "replay_customer_calls": _change(calls.replay_customer_calls, _CUSTOMER_REQUESTS),
    "insert_orders": _change(orders.insert_orders, _requests_input("insert_order")),
    "raise_prices": _change(updates.raise_category_prices),
    "backfill_hire_dates": _change(
        updates.backfill_hire_dates, _requests_input("set_hire_date")
    ),
    "raise_salaries": _change(updates.raise_tenure_salaries),
    "correct_stock": _change(stock.correct_stock, _requests_input("add_stock")),
    "restock": _change(stock.restock, "shipments"),
    "decrement_stock": _change(stock.decrement_stock, "order_items"),
    "delete_customers": _change(
        customers.delete_customers_without_orders, _requests_input("delete_customer")
    ),
    "delete_inactive_customers": _change(deletes.delete_inactive_customers),
    "delete_orders": _change(deletes.delete_orders, _requests_input("delete_order")),
    "delete_suppliers": _change(
        deletes.delete_suppliers, _requests_input("delete_supplier")
    ),
    "delete_stores": _change(deletes.delete_stores, _requests_input("delete_store")),
    "delete_employees": _change(
        employees.delete_employees, _requests_input("delete_employee")
    ),
    "reset_audit": _change(employees.reset_audit),
    "add_to_monthly_revenue": _change(revenue_table.backfill, *_SALES_TABLES),
    "remove_from_monthly_revenue": _change(
        revenue_table.remove_orders, _requests_input("delete_order")
    ),
    "maintenance_updates": _change(
        maintenance.run_updates, "change_requests", "shipments"
    ),
    "maintenance_deletes": _change(maintenance.run_deletes, "change_requests"),
    "replay_all": _change(replay.replay_all, "change_requests", "workbooks"),
    # Exports
    "export_monthly_revenue": _change(exports.export_monthly_revenue),
    "export_customer_spending": _change(exports.export_customer_spending),
    # Reports
    "row_counts": _report_job(lookups.row_counts, _warehouse_input),
    "top_selling_products": _report_job(
        sales.top_selling_products, "order_items", "products"
    ),
    "store_revenue": _report_job(sales.store_revenue, "stores", "store_orders"),
    "monthly_sales_report": _report_job(
        sales.monthly_sales_report, "stores", *_SALES_TABLES
    ),
    "monthly_store_revenue": _report_job(
        sales.monthly_store_revenue, "stores", *_SALES_TABLES
    ),
    "customer_spending": _report_job(
        sales.customer_spending, "customers", *_SALES_TABLES
    ),
    "monthly_sales_pivot": _report_job(sales.monthly_sales_pivot, "monthly_sales"),
    "store_revenue_year_pivot": _report_job(
        sales.store_revenue_year_pivot, "stores", *_SALES_TABLES
    ),
    "top_products_per_store": _report_job(
        sales.top_products_per_store, "stores", *_SALES_TABLES, "products"
    ),
    "category_revenue_rollup": _report_job(
        sales.category_revenue_rollup, *_SALES_TABLES, "products"
    ),
    "order_reconciliation": _report_job(
        sales.order_reconciliation, *_SALES_TABLES, "payments"
    ),
    "order_line_facts": _report_job(
        sales.order_line_facts, "order_items", "store_orders", "stores", "customers"
    ),
    "products_bought_together": _report_job(
        baskets.products_bought_together, "order_items"
    ),
    "customers_with_orders": _report_job(
        customer_reports.customers_with_orders, "customers", "store_orders"
    ),
    "inactive_customer_counts": _report_job(
        customer_reports.inactive_customer_counts, "customers", "store_orders"
    ),
    "all_people": _report_job(customer_reports.all_people, "customers", "employees"),
    "customer_orders": _report_job(lookups.customer_orders, "store_orders"),
    "orders_recent_and_older": _report_job(
        lookups.orders_recent_and_older, "store_orders"
    ),
    "employee_hierarchy": _report_job(staff.hierarchy, "employees"),
    "manager_pairs": _report_job(staff.manager_pairs, "employees"),
    "unreachable_employees": _report_job(staff.unreachable, "employees"),
    "team_rollup": _report_job(staff.team_rollup, "employees"),
    "refused_demand": _report_job(
        inventory.refused_demand_by_supplier, "order_items", "products", "suppliers"
    ),
    "monthly_stock_balance": _report_job(
        inventory.monthly_stock_balance,
        "products",
        "shipments",
        "order_items",
        "store_orders",
    ),
    "delete_blockers": _report_job(_report_delete_blockers, _warehouse_input),
    # Data quality
    "integrity_scorecard": _report_job(checks.integrity_scorecard, _warehouse_input),
    "check_primary_keys": _report_job(checks.primary_key_violations, _warehouse_input),
    "check_unique_contacts": _report_job(checks.unique_violations, _warehouse_input),
    "check_required_columns": _report_job(checks.required_violations, _warehouse_input),
    "check_value_ranges": _report_job(checks.range_violations, _warehouse_input),
    "check_text_lengths": _report_job(checks.length_violations, _warehouse_input),
    "check_foreign_keys": _report_job(checks.foreign_key_violations, _warehouse_input),
    "contact_clusters": _report_job(duplicates.contact_clusters, "customers"),
    # Estimates and forecasts
    "approx_active_customers": _report_job(
        estimates.active_customers, "store_orders", "stores"
    ),
    "approx_order_quantiles": _report_job(
        estimates.order_value_quantiles, "store_orders", "stores"
    ),
    "approx_top_products": _report_job(estimates.top_products, "order_items"),
    "forecast_store_revenue": _report_job(
        forecasts.forecast_store_revenue, "stores", *_SALES_TABLES
    ),
    "forecast_product_demand": _report_job(
        forecasts.forecast_product_demand, "products", *_SALES_TABLES
    ),
    "predict_inactivity": _report_job(
        inactivity.predict_inactivity, "customers", "store_orders"
    ),
}
