"""Reports on customers and their orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from tillbook.functions.dates import years_before
from tillbook.operators.rows import union_all

JOIN_TYPES = ("inner", "left", "right", "full")


def customers_with_orders(
    customers: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join customers to orders, returning customer_id, name, order_id and order_date.

    'left' also keeps customers without orders, 'right' keeps orders without a known customer, and
    'full' keeps both. customer_id comes from `customers`, so it is null for an unmatched order.

    Unmatched customers are added by a separate anti join. This keeps orders on the side of the
    join where Spark can split skewed partitions.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join {how!r}; choose from {', '.join(JOIN_TYPES)}")
    customer_names = customers.select("customer_id", "name")
    order_headers = orders.select(
        col("customer_id").alias("buyer_id"), "order_id", "order_date"
    )
    join_type = "left" if how in ("right", "full") else "inner"
    joined = order_headers.join(
        customer_names, col("buyer_id") == col("customer_id"), join_type
    )
    joined = joined.select("customer_id", "name", "order_id", "order_date")
    if how in ("left", "full"):
        return joined.unionByName(
            customers_without_orders(customer_names, orders), allowMissingColumns=True
        )
    return joined


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no matching order."""
    return customers.join(
        orders.select("customer_id").distinct(), "customer_id", "anti"
    )


def inactive_customers(
    customers: DataFrame,
    orders: DataFrame,
    today: date | None = None,
    years: int = 2,
    ignore_anonymous_orders: bool = False,
) -> DataFrame:
    """Return customers with no order in the last `years` years, including those who never ordered.

    A recent order with a null customer_id could belong to any customer. Because the result feeds
    a purge, it is empty if such an order exists, unless `ignore_anonymous_orders` is set.
    """
    recent_orders = orders.filter(col("order_date") >= years_before(today, years))
    inactive = customers_without_orders(customers, recent_orders)
    if ignore_anonymous_orders:
        return inactive
    return inactive.filter(~recent_orders.filter(isnull("customer_id")).exists())


def inactive_customer_counts(
    customers: DataFrame, orders: DataFrame, today: date | None = None, years: int = 2
) -> DataFrame:
    """Return one row of counts for sizing a purge, with and without ignoring anonymous orders."""
    is_recent = col("order_date") >= years_before(today, years)
    customer_flags = orders.select(
        "customer_id", is_recent.alias("recent")
    ).unionByName(
        customers.select("customer_id", lit(True).alias("listed")),
        allowMissingColumns=True,
    )
    per_customer = customer_flags.groupBy("customer_id").agg(
        (count("listed") > 0).alias("listed"),
        count("recent").alias("orders"),
        count_if("recent").alias("recent_orders"),
    )
    customer_exists = col("listed")
    recent_order_count = col("recent_orders")
    is_anonymous = isnull("customer_id")
    anonymous_order_count = coalesce(
        F.sum(when(is_anonymous, recent_order_count)), lit(0)
    )
    inactive_count = count_if(customer_exists & (recent_order_count == 0))
    return per_customer.agg(
        count_if(customer_exists).alias("customer_count"),
        count_if(customer_exists & (col("orders") == 0)).alias("never_ordered"),
        count_if(~is_anonymous & (recent_order_count > 0)).alias("recent_buyers"),
        anonymous_order_count.alias("anonymous_recent_orders"),
        inactive_count.alias("inactive_ignoring_nulls"),
        when(anonymous_order_count > 0, 0)
        .otherwise(inactive_count)
        .alias("inactive_strict"),
    )


def all_people(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the distinct names for each person_type, 'Customer' or 'Employee'."""
    sources = {"Customer": customers, "Employee": employees}
    tagged = (
        df.select("name", lit(label).alias("person_type"))
        for label, df in sources.items()
    )
    return union_all(tagged).distinct()
