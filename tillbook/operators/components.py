"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tillbook.operators.forest import find_roots
from tillbook.operators.joins import force_reshuffle
from tillbook.sources.scratch import materialize, materialize_with_count


def components_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Return `node` and `component` (its minimum node id) for nodes that share a value.

    Nodes with the same value are linked to the smallest of them rather than pairwise, so a value
    shared by n nodes produces n - 1 edges.
    """
    bounds = df.groupBy(value_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_last")
    )
    shared = force_reshuffle(bounds.filter(col("low") < col("_last")))
    return connected_components(df.join(shared, value_col).select("low", node_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` (its minimum node id) for a two-column edge list.

    Each pass contracts every node into its smallest neighbour, until no edges remain. Any two
    passes at least halve the nodes that still have an edge. Self-loops and edges with a null
    endpoint are ignored.
    """
    roots_by_pass = []
    edges, edge_count = _distinct_edges(edges)
    while edge_count:
        endpoints = edges.select("high", "low").union(edges.select("low", lit(None)))
        links = endpoints.groupBy("high").agg(F.min("low")).toDF("node", "parent")
        roots = find_roots(materialize(links)).select("node", "above")
        roots_by_pass.append(roots)
        contracted = edges.join(roots.toDF("low", "one"), "low").join(
            roots.toDF("high", "other"), "high"
        )
        edges, edge_count = _distinct_edges(contracted.select("one", "other"))

    labels = roots_by_pass.pop() if roots_by_pass else edges
    for roots in reversed(roots_by_pass):
        joined = roots.join(labels.toDF("above", "further"), "above", "left")
        labels = materialize(
            joined.select("node", coalesce("further", "above").alias("above"))
        )
    return labels.toDF("node", "component")


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = ("one", "other")
    normalized = (
        edges.toDF(*endpoints)
        .select(least(*endpoints), greatest(*endpoints))
        .toDF("low", "high")
    )
    return materialize_with_count(
        normalized.filter(col("low") < col("high")).distinct()
    )
