"""Test that the source mix meets its targets and the training order follows the schedules."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.llm.corpus import create_dirty_df
from tests.support.frames import assert_rows_equal, configured, create_df, listed
from tillbook.llm import queries
from tillbook.llm.curriculum import (
    assign_schedules_round_robin,
    expand_in_training_order,
    plan_curriculum,
)

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def allocate_capped_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = {
            name: max_epochs * sizes[name]
            for name in targets
            if targets[name] > max_epochs * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def assert_meets_targets(plan, sources):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = allocate_capped_budget(
        sizes, dict(zip(sources, [5, 2, 1] * len(sources))), 1.5, 2
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == len(row.positions) * row.size <= 2 * row.size
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )
        assert (
            not row.size or abs(len(row.positions) - row.target / row.source_size) < 1
        )


def test_allocates_capped_budget_to_sources_in_code_point_order(spark, no_python):
    rng = random.Random(5)
    sources = ["", "B", "a", "only blanks", "é", "\uffee", "\U0001f600", None]
    source_weights = dict(zip(sources, [1, 8, 40, 0, 15, 9, 7, 20]))
    sampled_sources = rng.choices(sources, source_weights.values(), k=600)
    rows = [
        (n, "x\ty\xa0z\n" * rng.randint(1, 30), source)
        for n, source in enumerate(sampled_sources)
    ]
    rows += [(-1, None, "only blanks"), (-2, " ", "only blanks"), (-3, "", "a")]
    rows += [(-4, "long " * 20_000, "a")]
    docs = create_dirty_df(spark, SOURCE_DOCS_SCHEMA, rows)
    schedules = assign_schedules_round_robin(docs, queries.SOURCE_SCHEDULES)
    plan = sorted(plan_curriculum(docs, schedules).collect())
    sizes = {n: len((text or "").replace("\xa0", "").split()) for n, text, _ in rows}
    assert [(row.doc_id, row.size) for row in plan] == sorted(sizes.items())
    assert_meets_targets(plan, sources)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted(plan_curriculum(docs.repartition(2), schedules).collect()) == plan


def test_training_order_follows_each_schedule_cdf(spark):
    names = ["rising", "steady", "paused"]
    source = lit(names)[(col("id") % 3).cast("int")]
    docs = (
        spark.range(1200)
        .select("id", lit("word"), source)
        .toDF("doc_id", "text", "source")
    )
    weights = [[0.0, 2.0], [1.0], [3.0, 0.0, 0.0, 3.0]]
    plan = plan_curriculum(
        docs, create_df(spark, SCHEDULES_SCHEMA, zip(names, weights)), budget=2
    )
    schedule_cdfs = {
        "rising": lambda t: t * t,
        "steady": lambda t: t,
        "paused": lambda t: (1 - max(1 - 3 * t, 0) ** 2 + max(3 * t - 2, 0) ** 2) / 2,
    }
    samples = sorted(plan.select(explode("positions"), "doc_id", "source").collect())
    cdf_values = defaultdict(list)
    for position, _, name in samples:
        cdf_values[name].append(schedule_cdfs[name](position))
    for name in names:
        assert cdf_values[name] == pytest.approx(
            [(rank + 0.5) / 800 for rank in range(800)]
        )

    ordered = expand_in_training_order(docs.withColumn("position", lit("mine")), plan)
    assert listed(ordered) == [
        (doc_id, "word", name, "mine") for _, doc_id, name in samples
    ]
    assert (
        "rangepartitioning" in ordered._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_malformed_schedules_and_infeasible_budget(spark):
    docs = create_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, "a b", source) for n, source in enumerate("abcde")],
    )
    schedules = [
        ("a", [None, 2.0]),
        ("a", [-1.0, 1.0]),
        ("b", [0.0]),
        ("c", None),
        ("d", []),
    ]
    plan = plan_curriculum(
        docs, create_df(spark, SCHEDULES_SCHEMA, [*schedules, ("unused", [9.0])])
    )
    assert_rows_equal(
        plan.select("source", "target", "taken"),
        [("a", 4, 4), *((name, 0, 0) for name in "bcde")],
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, [])
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
    assert plan.isEmpty() and expand_in_training_order(docs, plan).isEmpty()


def test_query_meets_source_targets(spark, sample_data):
    result = queries.curriculum_mix(spark, sample_data)
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    )
    plan = result.collect()
    assert len(plan) == queries.read_corpus(spark, sample_data).count()
    assert_meets_targets(plan, sorted({row.source for row in plan}))
