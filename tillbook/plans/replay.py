"""Replay the change feed and uploads to bring the whole warehouse up to date.

Both feeds are split into periods by timestamp. Each period's result is equivalent to applying its
requests sequentially in request_id order and then its uploads in file_id order, including all
rules, cascades, stock changes and audit entries. The actual processing is done in bulk. Whether a
store, supplier or employee can be deleted does not depend on other requests, so the request_id
that deletes each one is computed first, and the other requests are compared against it.
"""

from collections import ChainMap
from collections.abc import Mapping
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    to_date,
    unix_date,
    when,
)

from tillbook.jobs import (
    calls,
    customers,
    deletes,
    employees,
    orders,
    stock,
    updates,
    uploads,
)
from tillbook.operators.bounded import task_count
from tillbook.operators.cascade import CascadeDelete
from tillbook.operators.joins import with_match_flag
from tillbook.operators.rows import union_all
from tillbook.schema import RETAIL_TABLES
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize, materialize_with_count
from tillbook.sources.tables import REQUEST_ARGUMENTS, select_requests
from tillbook.sources.warehouse import Warehouse

REQUEST_LOG = "request_log"

_DELETE_REQUESTS = {
    "stores": "delete_store",
    "suppliers": "delete_supplier",
    "employees": "delete_employee",
}


def replay_all(
    warehouse: Warehouse,
    feed: DataFrame,
    workbooks: DataFrame,
    today: date | None = None,
    period_days: int = 7,
) -> DataFrame:
    """Replay requests and uploads idempotently, skipping those already logged.

    The two feeds are interleaved in periods of `period_days`, each of which costs one pass over
    the tables. Sender clocks may lag, so a row is never ordered before a row with a lower id.

    Returns the outcome of everything replayed so far: source ('request' or 'upload'), source_id,
    kind (the request type or target table) and status. A request's status is 'applied', 'answered'
    for a lookup, or the reason it had no effect: 'unknown', 'invalid', 'orphan', 'skipped',
    'duplicate', 'has_orders', 'blocked' or 'refused'. See `jobs.uploads` for upload statuses.
    """
    if period_days < 1:
        raise ValueError("a period must have at least one day")
    feed = materialize(warehouse.new_rows(REQUEST_LOG, feed, "request_id"))
    files = workbooks.withColumn("file", col("file_id").cast("string"))
    files = warehouse.new_rows(uploads.LOG, files, "file")
    min_ids_by_feed = {
        "request_id": _min_ids_by_day(feed, "request_id", "requested_at"),
        "file_id": _min_ids_by_day(files, "file_id", "uploaded_at"),
    }
    _reserve_customer_ids(warehouse, feed, workbooks)
    for period_filters in _period_id_ranges(min_ids_by_feed, period_days):
        if "request_id" in period_filters or REQUEST_LOG not in warehouse:
            batch_df = _repartition_and_materialize(
                feed.filter(period_filters.get("request_id", lit(False))), "request_id"
            )
            _replay_requests(warehouse, batch_df)
        if "file_id" in period_filters or uploads.LOG not in warehouse:
            batch_df = _repartition_and_materialize(
                workbooks.filter(period_filters.get("file_id", lit(False))), "file_id"
            )
            options = {
                "today": today,
                "guard_stock": True,
                "chained": True,
                "final": False,
            }
            uploads.load_workbooks(warehouse, batch_df, **options)
    status_dfs = [
        warehouse[REQUEST_LOG].select(
            lit("request"), col("request_id").cast("string"), "request_type", "status"
        ),
        warehouse[uploads.LOG].select(lit("upload"), "file", "target_table", "status"),
    ]
    return union_all(
        df.toDF("source", "source_id", "kind", "status") for df in status_dfs
    )


def _min_ids_by_day(df: DataFrame, key: str, timestamp_col: str) -> dict[int, int]:
    """Return the minimum id for each day, keyed by days since the Unix epoch."""
    return dict(df.groupBy(unix_date(to_date(timestamp_col))).agg(F.min(key)).collect())


def _period_id_ranges(
    min_ids_by_feed: Mapping[str, Mapping[int, int]], period_days: int
) -> list[dict[str, Column]]:
    """Return, for each period in order, an id range filter for every feed with rows in it.

    A feed's range starts at the minimum id dated in or after that period.
    """
    first_day = min(
        (day for min_ids in min_ids_by_feed.values() for day in min_ids), default=0
    )
    periods: dict[int, dict[str, Column]] = {}
    for key, min_ids in min_ids_by_feed.items():
        days_desc = sorted(min_ids, reverse=True)
        running_min = accumulate(map(min_ids.get, days_desc), min)
        start_ids = {
            (day - first_day) // period_days: min_id
            for day, min_id in zip(days_desc, running_min)
        }
        for (period_no, start), (_, stop) in pairwise(
            [*sorted(start_ids.items()), (None, None)]
        ):
            if start != stop:
                below_upper_bound = lit(True) if stop is None else col(key) < stop
                periods.setdefault(period_no, {})[key] = (
                    col(key) >= start
                ) & below_upper_bound
    return [
        periods[period_no] for period_no in sorted(periods) if periods[period_no]
    ] or [{}]


def _repartition_and_materialize(df: DataFrame, key: str) -> DataFrame:
    """Repartition and materialize a period's rows so that all cores can process them.

    Ids increase with arrival time, so a period's rows are concentrated in a few input files.
    """
    return materialize(df.repartition(task_count(df.sparkSession, df.count()), key))


def _reserve_customer_ids(
    warehouse: Warehouse, feed: DataFrame, workbooks: DataFrame
) -> None:
    """Advance the id counter so generated ids cannot collide with ids supplied in later periods."""
    supplied_ids = feed.select("customer_id").union(
        uploads.extract_upload_keys(workbooks, "customers")
    )
    max_id = supplied_ids.agg(F.max("customer_id")).first()[0] or 0
    if max_id > warehouse.counter(customers.ID_COUNTER):
        warehouse.commit(counters={customers.ID_COUNTER: max_id}, final=False)


def _replay_requests(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply requests in a single commit and append their statuses to `request_log`."""
    lifetimes = dict(
        run_in_parallel(
            warehouse.spark,
            lambda name: _key_lifetimes(warehouse, name, feed),
            _DELETE_REQUESTS,
        )
    )
    evaluators = {"calls": _evaluate_calls, "stock": _evaluate_stock_corrections}
    decisions = dict(
        run_in_parallel(
            warehouse.spark,
            lambda name: evaluators[name](warehouse, feed, lifetimes),
            evaluators,
        )
    )
    backfilled_employees = updates.fill_missing_hire_dates(
        warehouse["employees"], select_requests(feed, "set_hire_date")
    )
    audit_entries, last_audit_id = employees.build_audit_entries(
        warehouse, _deleted_employees(warehouse, feed, lifetimes)
    )

    updated_tables = _apply_order_decisions(warehouse, decisions["calls"])
    updated_tables["customers"], last_customer_id = calls.apply_customer_calls(
        warehouse, decisions["calls"]
    )
    updated_tables["employees"] = backfilled_employees.drop("filled_by")
    new_stock = stock.get_final_stock(decisions["stock"], "request_id")
    updated_tables["products"] = stock.with_updated_stock(
        warehouse["products"], new_stock
    )
    for name, df in lifetimes.items():
        deleted_ids = df.filter(isnotnull("gone_at")).select(RETAIL_TABLES[name].key)
        updated_tables |= _tables_after_delete(
            ChainMap(updated_tables, warehouse), name, deleted_ids
        )

    status_dfs = [
        *decisions.values(),
        *_other_statuses(feed, lifetimes, backfilled_employees),
    ]
    log_entries = union_all(
        df.select("request_id", "request_type", "status") for df in status_dfs
    )
    warehouse.commit(
        replace=updated_tables,
        append={employees.AUDIT_TABLE.name: audit_entries, REQUEST_LOG: log_entries},
        counters={
            customers.ID_COUNTER: last_customer_id,
            employees.AUDIT_COUNTER: last_audit_id,
        },
        final=False,
    )


def _key_lifetimes(warehouse: Warehouse, table: str, feed: DataFrame) -> DataFrame:
    """Return a table's keys with a `listed` flag and `gone_at`, the deleting request_id or null."""
    key = RETAIL_TABLES[table].key
    requests = select_requests(feed, _DELETE_REQUESTS[table])
    allowed_deletes = deletes.validate_deletes(warehouse, table, requests).filter(
        col("status") == "deleted"
    )
    first_deletes = requests.groupBy(key).agg(F.min("request_id").alias("gone_at"))
    existing_keys = warehouse[table].select(key, lit(True).alias("listed"))
    return materialize(
        existing_keys.join(
            first_deletes.join(allowed_deletes, key, "semi"), key, "left"
        )
    )


def _exists_at_request() -> Column:
    """Check that the referenced row exists as of a request. Requires a join to `_key_lifetimes`."""
    return isnotnull("listed") & coalesce(
        col("request_id") <= col("gone_at"), lit(True)
    )


def _evaluate_calls(
    warehouse: Warehouse, feed: DataFrame, lives: Mapping[str, DataFrame]
) -> DataFrame:
    customer_calls = calls.flag_invalid_customer_calls(
        select_requests(feed, *calls.CUSTOMER_REQUEST_TYPES)
    )
    order_calls = orders.parse_order_requests(
        select_requests(feed, *calls.ORDER_REQUEST_TYPES)
    )
    rejection_reason = when(isnotnull("reason"), "invalid").when(
        isnotnull("store_id") & ~_exists_at_request(), "orphan"
    )
    order_calls = order_calls.join(lives["stores"], "store_id", "left").select(
        *order_calls.columns,
        when(col("request_type") == "insert_order", rejection_reason).alias("fault")
    )
    all_calls = materialize(
        customer_calls.unionByName(order_calls, allowMissingColumns=True)
    )
    return calls.resolve_call_statuses(
        all_calls, warehouse["customers"], warehouse["store_orders"]
    )


def _evaluate_stock_corrections(
    warehouse: Warehouse, feed: DataFrame, lives: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate stock corrections, treating a product as unknown once its supplier is deleted."""
    products = warehouse["products"]
    deleted_products = products.join(
        lives["suppliers"].filter(isnotnull("gone_at")), "supplier_id"
    )
    requests = select_requests(feed, "add_stock")
    corrections = requests.join(
        deleted_products.select("product_id", "gone_at"), "product_id", "left"
    )
    corrections = corrections.withColumn(
        "product_id", _null_if_deleted("product_id")
    ).select(requests.columns)
    return materialize(
        stock.evaluate_stock_changes(corrections, products, "request_id")
    )


def _deleted_employees(
    warehouse: Warehouse, feed: DataFrame, lives: Mapping[str, DataFrame]
) -> DataFrame:
    """Return employees as of their deletion, nulling any store or manager deleted before them."""
    deleted_df = employees.get_employees_to_delete(
        warehouse["employees"], select_requests(feed, "delete_employee")
    )
    for field in RETAIL_TABLES["employees"].foreign_keys:
        parent_lifetimes = (
            lives[field.parent].drop("listed").toDF(field.name, "gone_at")
        )
        deleted_df = deleted_df.join(
            parent_lifetimes.filter(isnotnull("gone_at")), field.name, "left"
        )
        deleted_df = deleted_df.withColumn(
            field.name, _null_if_deleted(field.name)
        ).drop("gone_at")
    return deleted_df


def _null_if_deleted(column: str) -> Column:
    return when(col("gone_at") < col("request_id"), None).otherwise(col(column))


def _apply_order_decisions(
    warehouse: Warehouse, decisions: DataFrame
) -> dict[str, DataFrame]:
    """Apply accepted order calls. Deletes cascade to items and payments even if an id is reused."""
    request_type = col("request_type")
    applied_calls = decisions.filter(
        (col("status") == "applied") & request_type.isin(*calls.ORDER_REQUEST_TYPES)
    )
    deleted_ids = (
        applied_calls.filter(request_type == "delete_order")
        .select("order_id")
        .distinct()
    )
    tables = _tables_after_delete(warehouse, "store_orders", deleted_ids)
    tables["store_orders"] = calls.rows_after(
        warehouse["store_orders"], "order_id", applied_calls
    )
    return tables


def _tables_after_delete(
    tables: Mapping[str, DataFrame], table: str, ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables to overwrite after a cascading delete, or none if `ids` is empty.

    The ids are materialized first so Spark knows how few there are and avoids shuffling the tables.
    """
    ids, num_ids = materialize_with_count(ids)
    return (
        CascadeDelete(tables, table, ids, reused=True).new_tables() if num_ids else {}
    )


def _other_statuses(
    feed: DataFrame, lives: Mapping[str, DataFrame], backfilled_employees: DataFrame
) -> list[DataFrame]:
    """Return the statuses of hire date requests, the deletes in `lives` and no-op requests."""
    unknown_status = when(~_exists_at_request(), "unknown")
    delete_status = unknown_status.when(
        col("request_id") == col("gone_at"), "applied"
    ).otherwise("blocked")
    delete_status_dfs = [
        select_requests(feed, request_type)
        .join(lives[table], RETAIL_TABLES[table].key, "left")
        .withColumn("status", delete_status)
        for table, request_type in _DELETE_REQUESTS.items()
    ]

    hire_dates = select_requests(feed, "set_hire_date").join(
        lives["employees"], "employee_id", "left"
    )
    hire_dates = with_match_flag(
        hire_dates, "request_id", backfilled_employees.select("filled_by"), "used"
    )
    hire_date_status = unknown_status.when(col("used"), "applied").otherwise("skipped")

    request_type = col("request_type")
    is_lookup = request_type == "get_customer_orders"
    noop_requests = feed.filter(is_lookup | ~request_type.isin(*REQUEST_ARGUMENTS))
    noop_status = when(is_lookup, "answered").otherwise("invalid").alias("status")
    noop_requests = noop_requests.select(
        "request_id", "request_type", noop_status
    ).distinct()
    return [
        *delete_status_dfs,
        hire_dates.withColumn("status", hire_date_status),
        noop_requests,
    ]
