"""Cluster duplicate customer accounts so that unique constraint violations can be resolved."""

from pyspark.sql import DataFrame

from tillbook.operators.allocation import explode_resources
from tillbook.operators.components import components_by_shared_value
from tillbook.operators.joins import force_reshuffle
from tillbook.schema import RETAIL_TABLES


def contact_clusters(customers: DataFrame) -> DataFrame:
    """Group customers into connected components by shared email or phone.

    Columns: customer_id, cluster_id (the cluster's lowest id) and cluster_size. Customers with no
    shared email or phone are excluded.
    """
    contacts = explode_resources(
        customers, RETAIL_TABLES["customers"].unique_columns, "customer_id"
    )
    members = components_by_shared_value(contacts, "customer_id", "resource").toDF(
        "customer_id", "cluster_id"
    )
    sizes = (
        members.groupBy("cluster_id").count().withColumnRenamed("count", "cluster_size")
    )
    return members.join(force_reshuffle(sizes), "cluster_id").select(
        *members.columns, "cluster_size"
    )
