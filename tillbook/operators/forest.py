"""Trees stored as parent links: depths, roots, cycles and subtree totals.

All operations use pointer jumping. Every node points to some ancestor, and each pass follows
JUMPS_PER_PASS consecutive pointers and stores the result. The distance covered thus grows fivefold
per pass: two passes cover 25 levels and nine cover a million. No node ever holds a list of all its
ancestors or descendants. The input has one row per `node`, with its `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from tillbook.sources.scratch import materialize, materialize_with_metrics

ROOT = "top"
MISSING = "missing"
CYCLE = "ring"

JUMPS_PER_PASS = 5


def find_roots(links: DataFrame) -> DataFrame:
    """Follow each node's parent links to its root. Returns node, above, depth and ending.

    `ending` is ROOT if the path ends at a node without a parent, which is then `above`, `depth`
    levels up. It is MISSING if the path ends at a nonexistent id `above`, and CYCLE otherwise.
    """
    has_parent = isnotnull("parent")
    state = links.select(
        "node",
        coalesce("parent", "node").alias("above"),
        has_parent.cast("long").alias("depth"),
        when(~has_parent, ROOT).alias("ending"),
    )
    is_unresolved = isnull("ending")
    # A root points to itself, so only a missing node ends a sequence of jumps early.
    next_columns = [
        coalesce(*reversed(_hop_column_names("above"))),
        expr(
            " + ".join(f"coalesce({depth}, 0)" for depth in _hop_column_names("depth"))
        ),
        when(isnull(_hop_column_names("above")[-1]), MISSING).otherwise(
            col(_hop_column_names("ending")[-1])
        ),
    ]
    distance = 1
    while True:
        updated = _join_ancestors(state.filter(is_unresolved), state).select(
            "node", *next_columns
        )
        state, metrics = materialize_with_metrics(
            state.filter(~is_unresolved).union(updated),
            left=count_if(is_unresolved),
            deepest=F.max(when(~is_unresolved, col("depth"))),
        )
        distance *= JUMPS_PER_PASS
        # Any longer acyclic path would have a node resolved at the maximum depth covered so far.
        if not metrics["left"] or (metrics["deepest"] or 0) < distance - 1:
            return state.fillna({"ending": CYCLE})


def find_cycles(links: DataFrame, node_count: int) -> DataFrame:
    """Return node, `ring` (the cycle's minimum id) and `on_ring` for nodes that lead to a cycle.

    After `node_count` steps, every path has entered its cycle and traversed it fully.
    The nodes pointed to at that stage are exactly the members of the cycles.
    """
    state = links.select(
        "node", col("parent").alias("above"), col("node").alias("lowest")
    )
    next_columns = [_hop_column_names("above")[-1], least(*_hop_column_names("lowest"))]
    distance = 1
    while distance < node_count:
        state = materialize(
            _join_ancestors(state, state)
            .select("node", *next_columns)
            .toDF(*state.columns)
        )
        distance *= JUMPS_PER_PASS
    cycles = state.join(state.toDF("above", "_next", "ring"), "above")
    members = state.select("above", lit(True)).distinct().toDF("node", "on_ring")
    result = cycles.select("node", "ring").join(members, "node", "left")
    return result.fillna({"on_ring": False})


def subtree_totals(links: DataFrame) -> DataFrame:
    """Compute the `size`, total `weight` and `height` of each subtree. The input must be acyclic.

    `links` also carries each node's non-null `weight`. Size and weight include the node itself.
    A node that has aggregated `distance` levels from itself down propagates its totals to the
    ancestors one to four times that far above it, so that each level is counted exactly once.
    """
    state = links.select(
        "node",
        col("parent").alias("above"),
        lit(1).alias("size"),
        "weight",
        lit(0).alias("height"),
    )
    *ancestor_cols, last_hop = _hop_column_names("above")
    targets = posexplode(array("node", *ancestor_cols)).alias("jumps", "node")
    distance = 1
    while True:
        contributions = _join_ancestors(state, state.select("node", "above"))
        contributions = contributions.select(
            "size_0", "weight_0", "height_0", last_hop, targets
        )
        totals = contributions.filter(isnotnull("node")).groupBy("node")
        totals = totals.agg(
            F.max(when(col("jumps") == 0, col(last_hop))).alias("above"),
            F.sum("size_0").alias("size"),
            F.sum("weight_0").cast(links.schema["weight"].dataType).alias("weight"),
            F.max(col("height_0") + col("jumps") * distance).alias("height"),
        )
        state, metrics = materialize_with_metrics(totals, left=count("above"))
        if not metrics["left"]:
            return state.drop("above")
        distance *= JUMPS_PER_PASS


def _hop_column_names(column: str) -> list[str]:
    """Return a column's suffixed name for each hop of a pass, starting with the node itself."""
    return [f"{column}_{hop}" for hop in range(JUMPS_PER_PASS)]


def _join_ancestors(df: DataFrame, state: DataFrame) -> DataFrame:
    """Left-join each row to the `state` of the ancestor reached at each successive hop."""

    def with_hop_suffix(table: DataFrame, node_col: str, hop: int) -> DataFrame:
        return table.toDF(node_col, *(f"{name}_{hop}" for name in table.columns[1:]))

    df = with_hop_suffix(df, "node", 0)
    for hop, pointer in enumerate(_hop_column_names("above")[:-1], start=1):
        df = df.join(with_hop_suffix(state, pointer, hop), pointer, "left")
    return df
