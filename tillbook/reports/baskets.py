"""Market basket analysis: products that are frequently bought together."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillbook.operators.bounded import (
    preaggregate_hot_keys,
    repartition_for_aggregation,
    join_parents,
    task_count,
)
from tillbook.session import task_rows
from tillbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Orders with more products than this use the large-order optimizations. Affects performance only.
LARGE_ORDER = 32
# Approximate number of an order's products per block in the self-join. Affects performance only.
BLOCK_PRODUCTS = 128

_MARK_WORDS = 4
# `spare` is an upper bound on the number of orders excluded for both products in a pair.
_PAIR = ("product_a", "product_b", "spare")


def products_bought_together(items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return pairs in at least `min_orders` orders: product_a, product_b, orders_together, lift.

    The result is exact for orders of any size. Small orders generate few pairs per line, so their
    pairs are counted directly. Three optimizations bound the work on large orders:

    - Prefix filtering: each product's `min_orders` - 1 largest orders are excluded. A frequent pair
      cannot occur only in those, so it still co-occurs in an order retained for at least one of its
      products. Orders excluded for both are added back by intersecting the two short lists.
    - Block partitioning: the rest of each order is split into blocks, which spreads pair generation
      across tasks.
    - Bitmap pruning: each product's orders are hashed into a small bitmap. Pairs whose bitmaps rule
      out `min_orders` shared orders are dropped as they are generated, before being shuffled.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    lines = materialize(_lines_with_order_size(items))
    size_histogram = lines.groupBy("size").agg(
        expr("count(*) DIV size").alias("orders")
    )
    small_pair_count = when(
        col("size") <= LARGE_ORDER, expr("orders * size * (size - 1) DIV 2")
    )
    order_count, small_pair_count = size_histogram.agg(
        F.sum("orders"), F.sum(small_pair_count)
    ).first()
    products = materialize(_frequent_products(lines, min_orders))
    num_partitions = task_count(items.sparkSession, small_pair_count or 0)
    pairs = _candidate_pairs(lines, products, min_orders, num_partitions)

    products = products.drop("marks")
    support_count = col("count") + size(array_intersect("aside_a", "aside_b"))
    lift = (
        support_count.cast("double") * order_count / col("orders_a") / col("orders_b")
    )
    return (
        pairs.join(products.toDF("product_a", "orders_a", "aside_a"), "product_a")
        .join(products.toDF("product_b", "orders_b", "aside_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            support_count.alias("orders_together"),
            lift.alias("lift"),
        )
        .filter(col("orders_together") >= min_orders)
    )


def _lines_with_order_size(items: DataFrame) -> DataFrame:
    """Return distinct (order_id, product_id) rows with the order's product count as `size`."""
    lines = items.filter(col("quantity") > 0).select("order_id", "product_id").dropna()
    repartitioned = repartition_for_aggregation(
        lines.withColumn("copies", lit(1)), lines.columns, items
    )
    order_size = count("*").over(Window.partitionBy("order_id"))
    return repartitioned.select(lines.columns).distinct().withColumn("size", order_size)


def _candidate_pairs(
    lines: DataFrame, products: DataFrame, min_orders: int, num_partitions: int
) -> DataFrame:
    """Return candidate frequent pairs; `count` omits orders excluded for both products."""
    is_large = col("size") > LARGE_ORDER
    large_order_pairs = (
        _meetings(lines.filter(is_large), products, min_orders).groupBy(*_PAIR).count()
    )
    large_order_pairs, large_pair_count = materialize_with_count(large_order_pairs)
    small_order_pairs = _all_pairs(
        lines.filter(~is_large & (col("size") > 1)), products, num_partitions
    )
    pairs = preaggregate_hot_keys(
        small_order_pairs.withColumn("count", lit(1)),
        _PAIR,
        _hot_pair_condition(products),
    ).union(large_order_pairs)
    repartitioned = pairs.repartition(
        num_partitions + large_pair_count // task_rows(lines.sparkSession), *_PAIR
    )
    pair_counts = repartitioned.groupBy(*_PAIR).agg(F.sum("count").alias("count"))
    return pair_counts.filter(col("count") + col("spare") >= min_orders)


def _all_pairs(lines: DataFrame, products: DataFrame, num_partitions: int) -> DataFrame:
    """Self-join order lines to produce one row per order and pair of frequent products."""
    frequent_lines = join_parents(
        lines, products.select("product_id", _excluded_order_count()), "product_id"
    )
    frequent_lines = frequent_lines.select(
        "order_id", "product_id", "spare"
    ).repartition(num_partitions, "order_id")
    left, right = (
        frequent_lines.toDF("order_id", f"product_{suffix}", f"spare_{suffix}")
        for suffix in "ab"
    )
    pairs = left.join(right.hint("shuffle_hash"), "order_id").filter(
        "product_a < product_b"
    )
    return pairs.withColumn("spare", least("spare_a", "spare_b")).select(*_PAIR)


def _hot_pair_condition(products: DataFrame) -> Column | None:
    """Return a predicate for potential hot keys (pairs of two hot products), or None if none."""
    hot_products = products.filter(col("count") > task_rows(products.sparkSession))
    hot_ids = [
        product_id for (product_id,) in hot_products.select("product_id").collect()
    ]
    return (
        col("product_a").isin(hot_ids) & col("product_b").isin(hot_ids)
        if len(hot_ids) > 1
        else None
    )


def _excluded_order_count() -> Column:
    return size("set_aside").alias("spare")


def _frequent_products(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return products in at least `min_orders` orders: product_id, count, marks, set_aside."""
    largest_first = Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    excluded_orders = (
        lines.filter(col("size") > LARGE_ORDER)
        .withColumn("position", row_number().over(largest_first))
        .filter(col("position") < min_orders)
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("set_aside"))
    )
    product_stats = lines.groupBy("product_id").agg(
        count("*").alias("count"), _order_bitmap()
    )
    frequent_products = product_stats.filter(col("count") >= min_orders).join(
        excluded_orders, "product_id", "left"
    )
    return frequent_products.withColumn("set_aside", coalesce("set_aside", array()))


def _order_bitmap() -> Column:
    """Aggregate hashed order IDs into an array of bitmap words followed by the collision count."""
    bit_index = f"pmod(hash(order_id), {64 * _MARK_WORDS})"
    words = [
        expr(
            f"bit_or(if({bit_index} DIV 64 = {word_index}, 1L << ({bit_index} % 64), 0L))"
        )
        for word_index in range(_MARK_WORDS)
    ]
    return array(*words, count("*") - sum(map(bit_count, words))).alias("marks")


def _overlap_upper_bound(bitmap: Column, other: Column) -> Column:
    shared_bits = sum(
        bit_count(bitmap[i].bitwiseAND(other[i])) for i in range(_MARK_WORDS)
    )
    return shared_bits + least(bitmap[_MARK_WORDS], other[_MARK_WORDS])


def _meetings(lines: DataFrame, products: DataFrame, min_orders: int) -> DataFrame:
    """Return one row per co-occurrence of a candidate pair in a large order."""
    spark = lines.sparkSession
    is_retained = ~array_contains("set_aside", col("order_id"))
    frequent_lines = lines.join(products, "product_id").withColumn("kept", is_retained)
    frequent_lines = materialize(
        frequent_lines.select(
            "order_id", "product_id", "kept", "marks", _excluded_order_count()
        )
    )
    order_stats = frequent_lines.groupBy("order_id").agg(
        ceil(count_if("kept") / BLOCK_PRODUCTS).alias("keeper_blocks"),
        ceil(count("*") / BLOCK_PRODUCTS).alias("other_blocks"),
        (count_if("kept") * count("*")).alias("pairs"),
    )
    order_stats, metrics = materialize_with_metrics(
        order_stats.filter("pairs > 1"), pairs=F.sum("pairs")
    )
    # Spark would size these partitions by input, which is a poor estimate of the join's output.
    required_partitions = math.ceil(
        (metrics["pairs"] or 0) / (BLOCK_PRODUCTS * task_rows(spark))
    )
    num_partitions = max(
        required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    join_keys = ["order_id", "keeper_block", "other_block"]

    def replicate_across_blocks(
        df: DataFrame, side: str, opposite_side: str
    ) -> DataFrame:
        block_id = pmod(xxhash64("product_id"), f"{side}_blocks") + 1
        opposite_block_ids = explode(
            sequence(lit(1).cast("long"), f"{opposite_side}_blocks")
        )
        with_block = df.join(order_stats, "order_id").withColumn(
            f"{side}_block", block_id
        )
        replicated = with_block.withColumn(f"{opposite_side}_block", opposite_block_ids)
        prefixed_cols = (
            col(name).alias(f"{side}_{name}") for name in ("kept", "marks", "spare")
        )
        projected = replicated.select(
            *join_keys, col("product_id").alias(side), *prefixed_cols
        )
        return projected.repartition(num_partitions, *join_keys)

    dedup_condition = ~col("other_kept") | (col("keeper") < col("other"))
    is_candidate = (
        _overlap_upper_bound(col("keeper_marks"), col("other_marks")) >= min_orders
    )
    retained_lines = replicate_across_blocks(
        frequent_lines.filter("kept"), "keeper", "other"
    )
    pairs = retained_lines.join(
        replicate_across_blocks(frequent_lines, "other", "keeper").hint("merge"),
        join_keys,
    ).filter(dedup_condition & is_candidate)
    product_cols = ("keeper", "other")
    max_shared_exclusions = least("keeper_spare", "other_spare")
    return pairs.select(
        least(*product_cols), greatest(*product_cols), max_shared_exclusions
    ).toDF(*_PAIR)
