"""Streaming jobs that update customers and the employee audit log from requests and files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.jobs import customers as customer_jobs
from tillbook.jobs.customers import CONTACT_COLUMNS, CUSTOMERS_TABLE
from tillbook.jobs.employees import AUDIT_TABLE, get_employees_to_delete
from tillbook.jobs.uploads import load_workbooks
from tillbook.operators.allocation import explode_resources
from tillbook.sources.scratch import materialize
from tillbook.sources.stored import Partitioning
from tillbook.sources.tables import select_requests
from tillbook.sources.warehouse import Upsert, Warehouse
from tillbook.sources.xlsx_reader import find_empty_workbook_files
from tillbook.streaming.runtime import read_workbook_stream, start, filter_new_rows

UPDATE_LOG = "customer_update_log"
CONTACT_INDEX_TABLE = "customer_contact_holders"

_CONTACT_HASH = "xxhash64(resource)"


def audit_deletions(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write one audit entry per employee with a delete request, using the first request's ID."""

    def process_batch(batch: DataFrame) -> None:
        employees = warehouse.near("employees", batch, "employee_id")
        to_delete = get_employees_to_delete(
            employees,
            filter_new_rows(warehouse, AUDIT_TABLE.name, batch, "employee_id"),
        )
        entries = to_delete.withColumnRenamed("request_id", "audit_id")
        warehouse.commit(append={AUDIT_TABLE.name: entries.select(AUDIT_TABLE.columns)})

    warehouse.create({AUDIT_TABLE.name: AUDIT_TABLE.struct})
    requests = feed.filter(col("request_type") == "delete_employee")
    requests = requests.select("request_id", "employee_id", "requested_at")
    return start(warehouse, "delete_audit", requests, process_batch, every)


def update_customers(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge incoming update requests into `customers` using the same rules as the batch job.

    Contacts that a customer previously owned or requested stay reserved for them in
    `customer_contact_holders`, so the result is independent of batch boundaries. Every request's
    status is appended to `customer_update_log`, which is also used to skip redelivered requests.
    """

    def process_batch(batch: DataFrame) -> None:
        new_requests = filter_new_rows(warehouse, UPDATE_LOG, batch, "request_id")
        customers = warehouse.near("customers", batch, "customer_id")
        contact_owners = materialize(
            _lookup_contact_owners(warehouse, explode_resources(batch, CONTACT_COLUMNS))
        )
        requests = select_requests(new_requests, "update_customer")
        decisions = customer_jobs.validate_updates(requests, customers, contact_owners)

        applied = decisions.filter(col("status") == "applied").select(
            CUSTOMERS_TABLE.columns
        )
        valid_requests = decisions.filter(~col("status").isin("unknown", "invalid"))
        warehouse.commit(
            upsert={"customers": Upsert(applied, ["customer_id"])},
            append={
                UPDATE_LOG: decisions.select("request_id", "customer_id", "status"),
                CONTACT_INDEX_TABLE: explode_resources(
                    valid_requests, CONTACT_COLUMNS, "customer_id"
                ).subtract(contact_owners),
                customer_jobs.QUARANTINE_TABLE: customer_jobs.get_rejected_requests(
                    decisions, "unknown"
                ),
            },
            counters={CONTACT_INDEX_TABLE: warehouse.version + 1},
        )

    requests = feed.filter(col("request_type") == "update_customer")
    return start(warehouse, "customer_updates", requests, process_batch, every)


def customers_with_last_update(warehouse: Warehouse) -> DataFrame:
    """Return all customers with last_request_id, their latest applied streaming update, if any."""
    customers = warehouse["customers"]
    if UPDATE_LOG not in warehouse:
        return customers.withColumn("last_request_id", lit(None).cast("long"))
    applied = warehouse[UPDATE_LOG].filter(col("status") == "applied")
    latest_updates = applied.groupBy("customer_id").agg(
        F.max("request_id").alias("last_request_id")
    )
    return customers.join(latest_updates, "customer_id", "left")


def load_workbook_stream(
    warehouse: Warehouse,
    path: str,
    table: str = "customers",
    every: str | None = None,
    **options: object,
) -> StreamingQuery:
    """Load XLSX files arriving at or below `path` using the batch loader in `jobs.uploads`.

    A zero-byte file triggers a batch but produces no row, so each batch also scans the directory
    for empty files and quarantines the new ones. `options` are passed to Spark's file source.
    """

    def process_batch(batch: DataFrame) -> None:
        files = batch.unionByName(find_empty_workbook_files(warehouse.spark, path))
        load_workbooks(
            warehouse, files.withColumn("target_table", lit(table)), targets=[table]
        )

    workbook_stream = read_workbook_stream(warehouse.spark, path, **options)
    return start(warehouse, f"{table}_workbooks", workbook_stream, process_batch, every)


def _lookup_contact_owners(warehouse: Warehouse, contacts: DataFrame) -> DataFrame:
    """Look up current and former owners of `contacts` in an index partitioned by contact hash.

    `customers` is fully scanned only if another job has changed it since the last index update.
    """
    if warehouse.changed_at("customers") != warehouse.counter(CONTACT_INDEX_TABLE):
        current_owners = explode_resources(
            warehouse["customers"], CONTACT_COLUMNS, "customer_id"
        )
        all_owners = current_owners.unionByName(
            warehouse.get(CONTACT_INDEX_TABLE, current_owners.limit(0))
        ).distinct()
        _, span, max_partitions = Partitioning(_CONTACT_HASH)
        required_partitions = math.ceil(
            len(CONTACT_COLUMNS) * (warehouse["customers"].count() + 1) / span
        )
        partitioning = Partitioning(
            _CONTACT_HASH, 1, min(required_partitions, max_partitions)
        )
        index = warehouse.write(CONTACT_INDEX_TABLE, all_owners, partitioning)
        warehouse.commit(replace={CONTACT_INDEX_TABLE: index}, final=False)
    candidates = warehouse.near(CONTACT_INDEX_TABLE, contacts, _CONTACT_HASH)
    return candidates.join(contacts, "resource", "semi").select(
        "customer_id", "resource"
    )
