"""Test trees, cycles and connected components with paths too long to traverse in one iteration."""

import random

import pytest

from tests.support.frames import assert_rows_equal, create_df, listed, force_small_tasks
from tillbook.operators import forest
from tillbook.operators.components import components_by_shared_value

EDGES_SCHEMA = "node long, parent long"


def chain(nodes, first_parent):
    return list(zip(nodes, [first_parent, *nodes]))


@pytest.mark.parametrize("length", [5, 6, 26, 700])
def test_find_roots_detects_roots_missing_parents_and_cycles(spark, length):
    rooted_nodes = range(length)
    orphaned_nodes = range(1000, 1000 + length)
    cyclic_edges = [(2000, 2000), (2001, 2002), (2002, 2001), (2003, 2002)]
    edges_df = create_df(
        spark,
        EDGES_SCHEMA,
        [*chain(rooted_nodes, None), *chain(orphaned_nodes, -1), *cyclic_edges],
    )
    actual = listed(forest.find_roots(edges_df))
    assert_rows_equal(
        [row for row in actual if row[-1] != forest.CYCLE],
        [(node, 0, node, forest.ROOT) for node in rooted_nodes]
        + [(node, -1, node - 999, forest.MISSING) for node in orphaned_nodes],
    )
    assert {row[0] for row in actual if row[-1] == forest.CYCLE} == dict(
        cyclic_edges
    ).keys()


def test_cycle_id_is_smallest_member_excluding_descendants(spark):
    cycle_nodes = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *chain(cycle_nodes, cycle_nodes[-1]),
        *chain(range(60), cycle_nodes[7]),
        (500, 500),
    ]
    assert_rows_equal(
        forest.find_cycles(create_df(spark, EDGES_SCHEMA, edges), len(edges)),
        [(node, 500 if node == 500 else 100, node >= 100) for node, _ in edges],
    )


def test_subtree_totals_on_deep_unbalanced_forest(spark):
    rng = random.Random(2)
    parents = dict(chain(range(140), None)) | {140: None}
    parents |= {node: rng.choice([3, rng.randrange(node)]) for node in range(141, 400)}
    weights = {node: rng.randint(-5, 50) for node in parents}
    expected = {node: [0, 0, 0] for node in parents}
    for node in parents:
        ancestor, distance = node, 0
        while ancestor is not None:
            size, weight, height = expected[ancestor]
            expected[ancestor] = [
                size + 1,
                weight + weights[node],
                max(height, distance),
            ]
            ancestor = parents[ancestor]
            distance = distance + 1

    edges_df = create_df(
        spark,
        f"{EDGES_SCHEMA}, weight long",
        zip(parents, parents.values(), weights.values()),
    )
    assert_rows_equal(
        forest.subtree_totals(edges_df), [(node, *expected[node]) for node in parents]
    )


@pytest.mark.parametrize("task_rows", [10_000, 40])
def test_connected_components_handle_long_paths_and_skewed_values(spark, task_rows):
    path = random.Random(3).sample(range(300), 300)
    node_values = [
        (node, f"link {n + offset}") for n, node in enumerate(path) for offset in (0, 1)
    ]
    node_values += [(node, "placeholder") for node in range(1000, 1200)] + [
        (5000, "alone")
    ]
    with force_small_tasks(spark, task_rows):
        result_df = components_by_shared_value(
            create_df(spark, "id long, value string", node_values), "id", "value"
        )
    assert_rows_equal(
        result_df,
        [(node, 0) for node in path] + [(node, 1000) for node in range(1000, 1200)],
    )
