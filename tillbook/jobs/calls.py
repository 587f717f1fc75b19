"""Apply mixed customer and order requests as if they were executed sequentially.

Requests depend on each other: an update releases an email that a later request may use, and
deleting a customer's last order lets a later request delete the customer. Each request is
expressed as claims on ids and contacts, which `operators.holdings` resolves in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when

from tillbook.jobs import customers as customer_jobs
from tillbook.jobs.customers import CONTACT_COLUMNS, CUSTOMERS_TABLE
from tillbook.operators.allocation import resource, explode_resources
from tillbook.operators.holdings import (
    ABSENT,
    FREE,
    PRESENT,
    UNTIL_CHANGED,
    UNTIL_REMOVED,
    claim,
    find_rejections,
)
from tillbook.operators.joins import distinct_ids, force_reshuffle
from tillbook.operators.rows import add_column_if_missing, last_per_key, union_all
from tillbook.quality.rules import bad_value
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import CUSTOMER_DETAIL_COLUMNS
from tillbook.sources.warehouse import Warehouse

CUSTOMER_REQUEST_TYPES = (
    "add_customer",
    "insert_customer",
    "update_customer",
    "delete_customer",
)
ORDER_REQUEST_TYPES = ("insert_order", "delete_order")


def replay_customer_calls(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply customer add, update and delete requests. Returns request_id, request_type and status.

    The status is the first match among 'has_orders', 'unknown', 'invalid', 'duplicate' and
    'applied'.
    """
    validated = materialize(flag_invalid_customer_calls(requests))
    results = resolve_call_statuses(
        validated, warehouse["customers"], warehouse["store_orders"]
    )
    customers, last_id = apply_customer_calls(warehouse, results)
    warehouse.commit(
        replace={"customers": customers},
        append=customer_jobs.build_quarantine_appends(
            warehouse, results, "unknown", "has_orders"
        ),
        counters={customer_jobs.ID_COUNTER: last_id},
    )
    return results.select("request_id", "request_type", "status")


def flag_invalid_customer_calls(requests: DataFrame) -> DataFrame:
    """Set `fault` to 'invalid' and add a `reason` for customer requests that fail validation."""
    request_type = col("request_type")
    reason = when(request_type == "insert_customer", bad_value(CUSTOMERS_TABLE)).when(
        request_type != "delete_customer",
        bad_value(CUSTOMERS_TABLE, CUSTOMER_DETAIL_COLUMNS),
    )
    validated = requests.withColumn("reason", reason)
    return validated.withColumn("fault", when(isnotnull("reason"), "invalid"))


def resolve_call_statuses(
    requests: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add a `status` to each request: 'applied' or the reason it was rejected.

    The input `fault` column holds any rejection status that is independent of other requests, or
    null if there is none.
    """
    requests = add_column_if_missing(requests, "order_id", "long")
    request_type = col("request_type")
    owner = when(request_type.isin(*ORDER_REQUEST_TYPES), resource("order_id")).when(
        request_type != "add_customer", resource("customer_id")
    )
    claims = [
        when(request_type == name, array(*type_claims))
        for name, type_claims in _build_resource_claims().items()
    ]
    claim_requests = requests.select(
        col("request_id").alias("seq"),
        coalesce(owner, resource("request_id")).alias("owner"),
        _is_delete().alias("removes"),
        coalesce(*claims).alias("claims"),
    )
    rejected = find_rejections(
        claim_requests, _get_initial_allocations(requests, customers, orders)
    ).toDF("request_id", "status")
    return materialize(
        requests.join(rejected, "request_id", "left").fillna({"status": "applied"})
    )


def apply_customer_calls(
    warehouse: Warehouse, results: DataFrame
) -> tuple[DataFrame, int]:
    """Return the customers updated with the applied requests, and the last generated id."""
    request_type = col("request_type")
    applied = results.filter(
        (col("status") == "applied") & request_type.isin(*CUSTOMER_REQUEST_TYPES)
    )
    add_requests = applied.filter(request_type == "add_customer").select(
        "request_id", *CUSTOMER_DETAIL_COLUMNS
    )
    added, last_id = customer_jobs.assign_customer_ids(warehouse, add_requests, results)
    keyed_requests = applied.filter(request_type != "add_customer")
    merged = rows_after(warehouse["customers"], "customer_id", keyed_requests)
    return merged.unionByName(added.select(CUSTOMERS_TABLE.columns)), last_id


def rows_after(target: DataFrame, key: str, applied: DataFrame) -> DataFrame:
    """Merge the latest applied request per key into `target` as an upsert or a delete."""
    changes = applied.select("request_id", "request_type", *target.columns)
    latest_changes = last_per_key(changes, [key], "request_id")
    upserts = latest_changes.filter(~_is_delete()).select(target.columns)
    changed_keys = materialize(distinct_ids(changes, key))
    return target.join(changed_keys, key, "anti").unionByName(upserts)


def _is_delete() -> Column:
    return col("request_type").isin("delete_customer", "delete_order")


def _customer_orders_resource() -> Column:
    """Return the resource shared by all of a customer's orders."""
    return resource("customer_id", "buyer")


def _build_resource_claims() -> dict[str, list[Column]]:
    """Return the resource claims for each request type, in order of rejection precedence."""
    # A resource keyed by request_id is never held, so a PRESENT claim on it always fails.
    customer = coalesce(resource("customer_id"), resource("request_id", "no id"))
    order = coalesce(resource("order_id"), resource("request_id", "no id"))
    fault_resource = when(isnotnull("fault"), resource("request_id", "fault"))
    validity_claim = claim(fault_resource, PRESENT, col("fault"))
    contact_claims = [
        claim(resource(name), FREE, "duplicate", UNTIL_CHANGED)
        for name in CONTACT_COLUMNS
    ]
    customer_exists_claim = claim(customer, PRESENT, "unknown")
    return {
        "add_customer": [validity_claim, *contact_claims],
        "insert_customer": [
            validity_claim,
            claim(customer, ABSENT, "skipped", UNTIL_REMOVED),
            *contact_claims,
        ],
        "update_customer": [customer_exists_claim, validity_claim, *contact_claims],
        "delete_customer": [
            claim(_customer_orders_resource(), ABSENT, "has_orders"),
            customer_exists_claim,
        ],
        "insert_order": [
            validity_claim,
            claim(resource("customer_id"), PRESENT, "orphan"),
            claim(order, ABSENT, "skipped", UNTIL_REMOVED),
            claim(_customer_orders_resource(), keeps=UNTIL_REMOVED),
        ],
        "delete_order": [claim(order, PRESENT, "unknown")],
    }


def _get_initial_allocations(
    requests: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the resources held before the batch is applied.

    Orders that no request references are deduplicated to one allocation per customer.
    """
    customer = resource("customer_id")
    order = resource("order_id")
    until_removed = lit(UNTIL_REMOVED)
    until_changed = lit(UNTIL_CHANGED)
    requested_order_ids = distinct_ids(requests, "order_id")
    customer_ids_to_delete = distinct_ids(
        requests.filter(col("request_type") == "delete_customer"), "customer_id"
    )
    blocking_orders = force_reshuffle(
        orders.join(customer_ids_to_delete, "customer_id", "semi")
    )
    blocking_orders = blocking_orders.join(requested_order_ids, "order_id", "anti")
    allocations = [
        customers.select(customer, until_removed, customer),
        explode_resources(customers, CONTACT_COLUMNS, customer, until_changed),
        blocking_orders.select("customer_id")
        .distinct()
        .select(
            _customer_orders_resource(), until_removed, _customer_orders_resource()
        ),
        orders.join(requested_order_ids, "order_id").select(
            order, until_removed, explode(array(order, _customer_orders_resource()))
        ),
    ]
    return union_all(df.toDF("owner", "keeps", "resource") for df in allocations)
