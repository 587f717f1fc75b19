"""Exact, join-free URL filtering by host and path allow/block rules, in pure Spark SQL.

Each URL has a few lookup keys, one for each way a rule could match it. A first pass gathers all
keys in the corpus, so a Bloom filter cascade can identify rule keys with no false positives. A
second cascade separates block rules from allow rules. Pages are then classified without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    left,
    length,
    lit,
    size,
    split,
    transform,
    when,
)

from tillbook.llm.bloom_cascade import MAX_BYTES, BloomCascade
from tillbook.llm.frames import ascii_lower, bind_once, parse_host_and_path
from tillbook.sources.scratch import materialize, scratch_scope

ALLOW = "allow"
BLOCK = "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add `host`, `path`, the best-matching `rule` and the `verdict` for each page's `url`.

    The host follows the first "://" up to / ? or #, with A-Z lower-cased, and the path follows it
    up to ? or #. Both are empty for a null URL or one without "://".

    `rules` has host, path and verdict. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match wins, with ties going to the more specific host, and
    a rule listed with both verdicts blocks. If no rule matches, `rule` is null and the verdict is
    `default`. A null rule path is treated as empty. Rules are ignored if the host is null, empty or
    contains a slash, a non-empty path has no leading slash, or the verdict is not allow or block.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    empty output. URLs may have any length. Input columns with the four output names are replaced,
    and all others pass through. `pages` is read twice and must return the same rows each time.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = parse_host_and_path(col("url"))
    pages = pages.withColumns({"host": host, "path": path})

    with scratch_scope(pages.sparkSession):
        rules = _normalize_rules(rules)
        rule_shapes = (
            rules.select(size(_host_labels()), length("path")).distinct().collect()
        )
        keys = _keys(sorted(rule_shapes, reverse=True))
        page_keys = pages.select(explode(keys).alias("key"), lit(None).alias("blocks"))
        rule_keys = rules.select(concat("host", "path"), col("verdict") == BLOCK)
        all_keys = (
            page_keys.union(rule_keys)
            .groupBy("key")
            .agg(F.max("blocks").alias("blocks"))
        )
        all_keys = materialize(all_keys)
        rule_filter, block_filter = (
            BloomCascade.separating(
                all_keys.filter(predicate), all_keys.filter(~predicate), max_bytes
            )
            for predicate in (isnotnull("blocks"), col("blocks"))
        )

    longest_match = aggregate(
        F.filter(keys, lambda key: rule_filter.contains(key)),
        lit(None).cast("string"),
        lambda best, key: when(length(best) >= length(key), best).otherwise(key),
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_filter.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    return pages.withColumn("rule", longest_match).withColumn("verdict", verdict)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_well_formed = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    valid_rules = rules.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(host.alias("host"), path.alias("path"), "verdict")


def _host_labels() -> Column:
    return split("host", r"\.")


def _keys(rule_shapes: list[tuple[int, int]]) -> Column:
    """Build a page's lookup keys, one per applicable (host label count, path length) shape."""

    def build_key(labels: Column, shape: Column) -> Column:
        n_labels, path_length = shape[0], shape[1]
        host_suffix = array_join(F.slice(labels, -n_labels, n_labels), ".")
        is_applicable = (size(labels) >= n_labels) & (length("path") >= path_length)
        return when(is_applicable, concat(host_suffix, left(col("path"), path_length)))

    shapes_array = lit([list(shape) for shape in rule_shapes]).cast("array<array<int>>")
    keys = bind_once(
        _host_labels(),
        lambda labels: transform(shapes_array, lambda shape: build_key(labels, shape)),
    )
    return array_compact(keys)
