"""Add, update and delete customers in batches, keeping emails and phones unique.

Requests have one row per request_id and are evaluated in request_id order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, row_number, when

from tillbook.operators.allocation import (
    find_rejected_requests,
    resource,
    explode_resources,
    build_unique_demands,
)
from tillbook.operators.joins import (
    distinct_ids,
    apply_patch,
    force_reshuffle,
    with_match_flag,
)
from tillbook.operators.ordered import assign_row_numbers
from tillbook.operators.rows import union_all
from tillbook.quality.rules import bad_value
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import CUSTOMER_DETAIL_COLUMNS
from tillbook.sources.warehouse import Warehouse

CUSTOMERS_TABLE = RETAIL_TABLES["customers"]
CONTACT_COLUMNS = CUSTOMERS_TABLE.unique_columns
ID_COUNTER = "customer_id"
QUARANTINE_TABLE = "rejected_customer_requests"


def insert_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Insert customers with caller-supplied ids. Returns request_id, customer_id and status.

    The status is 'invalid' for a missing or overlong value, 'skipped' if the id exists at that
    point in the batch, 'duplicate' if the email or phone does, and 'inserted' otherwise. The job
    is idempotent: a rerun inserts nothing.
    """
    customers = warehouse["customers"]
    validated = _validate_in_request_order(requests, customers, CUSTOMERS_TABLE.columns)
    inserted = validated.filter("passed")
    used_ids = inserted.select(
        "customer_id", col("request_id").alias("inserted_by")
    ).unionByName(
        customers.select("customer_id", lit(True).alias("stored")),
        allowMissingColumns=True,
    )
    status = (
        when(isnotnull("reason"), "invalid")
        .when(col("passed"), "inserted")
        .when(col("stored") | (col("inserted_by") < col("request_id")), "skipped")
        .otherwise("duplicate")
    )
    results = validated.join(used_ids, "customer_id", "left").withColumn(
        "status", status
    )
    new_customers = {"customers": inserted.select(CUSTOMERS_TABLE.columns)}
    warehouse.commit(
        append=new_customers | build_quarantine_appends(warehouse, results)
    )
    return results.select("request_id", "customer_id", "status")


def add_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Add customers with generated ids. Returns request_id, status and the new customer_id.

    The status is 'invalid' for a missing or overlong value, 'duplicate' if the email or phone is
    in use at that point in the batch, and 'added' otherwise.
    """
    validated = _validate_in_request_order(
        requests.drop("customer_id"), warehouse["customers"], CUSTOMER_DETAIL_COLUMNS
    )
    added, last_id = assign_customer_ids(warehouse, validated.filter("passed"))
    status = when(isnotnull("reason"), "invalid").when(col("passed"), "added")
    results = added.unionByName(
        validated.filter(~col("passed")), allowMissingColumns=True
    )
    results = results.withColumn("status", status.otherwise("duplicate"))
    warehouse.commit(
        append={"customers": added.select(CUSTOMERS_TABLE.columns)}
        | build_quarantine_appends(warehouse, results),
        counters={ID_COUNTER: last_id},
    )
    return results.select("request_id", "status", "customer_id")


def update_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Overwrite customer details.

    Returns request_id, customer_id and the status from `validate_updates`.
    """
    customers = warehouse["customers"]
    contact_owners = union_all(
        customers.join(distinct_ids(requests, name), name, "semi").select(
            "customer_id", resource(name).alias("resource")
        )
        for name in CONTACT_COLUMNS
    )
    results = validate_updates(requests, customers, contact_owners)
    applied = results.filter(col("status") == "applied").select(CUSTOMERS_TABLE.columns)
    warehouse.commit(
        replace={"customers": apply_patch(customers, "customer_id", applied)},
        append=build_quarantine_appends(warehouse, results),
    )
    return results.select("request_id", "customer_id", "status")


def delete_customers_without_orders(
    warehouse: Warehouse, requests: DataFrame
) -> DataFrame:
    """Delete the requested customers unless they have orders.

    Returns one row per customer_id, with the status 'has_orders', 'deleted' or 'unknown'.
    """
    customers = warehouse["customers"]
    key = "customer_id"
    requested_keys = with_match_flag(
        distinct_ids(requests, key), key, customers.select(key), "known"
    )
    requested_keys = with_match_flag(
        requested_keys, key, warehouse["store_orders"].select(key).distinct(), "ordered"
    )
    status = when(col("ordered"), "has_orders").when(col("known"), "deleted")
    results = materialize(
        requested_keys.select(key, status.otherwise("unknown").alias("status"))
    )
    deleted = results.filter(col("status") == "deleted")
    warehouse.commit(replace={"customers": customers.join(deleted, key, "anti")})
    return results


def validate_updates(
    requests: DataFrame, customers: DataFrame, contact_owners: DataFrame
) -> DataFrame:
    """Add a `status` to each update request, and a `reason` if it is invalid.

    unknown     the customer does not exist
    invalid     a value is missing or too long
    duplicate   another customer owns the email or phone, or requested it earlier
    superseded  a later request for the same customer also passed the checks above
    applied     none of the above

    `contact_owners` has the customer_id and `resource` of each current owner of a requested
    contact. Contacts released by an update cannot be reused within the batch, so uniqueness holds
    regardless of which requests are applied.
    """
    requests = with_match_flag(
        requests, "customer_id", customers.select("customer_id"), "known"
    )
    requests = materialize(
        requests.withColumn(
            "reason", bad_value(CUSTOMERS_TABLE, CUSTOMER_DETAIL_COLUMNS)
        )
    )
    is_valid = col("known") & isnull("reason")

    requested_contacts = explode_resources(
        requests.filter(is_valid), CONTACT_COLUMNS, "customer_id", "request_id"
    )
    contact_owners = contact_owners.withColumn("request_id", lit(-(2**63)))
    # A contact is in conflict once a second customer claims it. Spark keeps only the first two
    # rows per contact in each task before shuffling them for the window.
    conflicts = (
        requested_contacts.unionByName(contact_owners)
        .groupBy("resource", "customer_id")
        .agg(F.min("request_id").alias("since"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("resource").orderBy("since"))
        )
        .filter(col("rank") == 2)
        .select("resource", "since")
    )
    conflicting_requests = requested_contacts.join(
        force_reshuffle(conflicts), "resource"
    ).filter("request_id >= since")
    validated = with_match_flag(
        requests,
        "request_id",
        distinct_ids(conflicting_requests, "request_id"),
        "clashes",
    )
    validated = materialize(validated)

    accepted = validated.filter(is_valid & ~col("clashes"))
    latest_request_ids = accepted.groupBy("customer_id").agg(
        F.max("request_id").alias("latest")
    )
    status = (
        when(~col("known"), "unknown")
        .when(isnotnull("reason"), "invalid")
        .when(col("clashes"), "duplicate")
        .when(col("request_id") < col("latest"), "superseded")
        .otherwise("applied")
    )
    results = validated.join(
        force_reshuffle(latest_request_ids), "customer_id", "left"
    ).withColumn("status", status)
    return results.drop("known", "clashes", "latest")


def assign_customer_ids(
    warehouse: Warehouse, new_customers: DataFrame, *reserved: DataFrame
) -> tuple[DataFrame, int]:
    """Assign increasing customer ids in request order; also return the last id for the counter.

    New ids are greater than any previously generated id and any id used by a customer, an order
    or a `reserved` DataFrame, so a new customer is never linked to another customer's orders.
    """
    existing_tables = [
        warehouse[name] for name in ("customers", "store_orders") if name in warehouse
    ]
    used_ids = union_all(
        df.select("customer_id") for df in (*existing_tables, *reserved)
    )
    max_used_id = used_ids.agg(F.max("customer_id")).first()[0] or 0
    id_offset = max(max_used_id, warehouse.counter(ID_COUNTER))
    return assign_row_numbers(new_customers, "request_id", "customer_id", id_offset)


def get_rejected_requests(results: DataFrame, *extra_statuses: str) -> DataFrame:
    """Return the details of requests with status 'invalid', 'duplicate' or in `extra_statuses`."""
    rejected = results.filter(
        col("status").isin("invalid", "duplicate", *extra_statuses)
    )
    return rejected.select("request_id", *CUSTOMERS_TABLE.columns, "status", "reason")


def build_quarantine_appends(
    warehouse: Warehouse, results: DataFrame, *extra_statuses: str
) -> dict[str, DataFrame]:
    """Build a commit's `append` mapping for rejected requests that are not yet quarantined."""
    rejected = get_rejected_requests(results, *extra_statuses)
    return {
        QUARANTINE_TABLE: warehouse.new_rows(QUARANTINE_TABLE, rejected, "request_id")
    }


def _validate_in_request_order(
    requests: DataFrame, customers: DataFrame, columns: list[str]
) -> DataFrame:
    """Add `reason` (validation error in `columns`) and `passed` (valid, no uniqueness conflict)."""
    requests = materialize(
        requests.withColumn("reason", bad_value(CUSTOMERS_TABLE, columns))
    )
    unique_columns = [
        name for name in (CUSTOMERS_TABLE.key, *CONTACT_COLUMNS) if name in columns
    ]
    demands = build_unique_demands(
        requests.filter(isnull("reason")), "request_id", unique_columns, customers
    )
    validated = with_match_flag(
        requests, "request_id", find_rejected_requests(demands), "too_late"
    )
    return validated.withColumn("passed", isnull("reason") & ~col("too_late")).drop(
        "too_late"
    )
