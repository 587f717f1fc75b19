"""Test lattice hashing against a brute-force comparison of all vector pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import find_connected_components, create_dirty_df
from tests.support.frames import assert_rows_equal, create_df
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors
from tillbook.llm.lattice_hash import LatticeHash, quantize_to_e8, generate_e8_roots

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_quantization_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    quantized = quantize_to_e8(points)
    roots = generate_e8_roots()
    assert len(np.unique(roots, axis=0)) == 240 and ((roots**2).sum(axis=1) == 2).all()
    assert (quantized.sum(axis=1) % 2 == 0).all() and (
        np.ptp(quantized % 1, axis=1) == 0
    ).all()
    errors = points - quantized
    assert (
        ((errors[:, None] - roots) ** 2).sum(axis=2).min(axis=1) >= (errors**2).sum(1)
    ).all()


@pytest.mark.parametrize("count, cosine", [(10**4, 0.98), (10**9, 0.98), (10**3, 0.95)])
def test_pairs_at_threshold_collide_with_target_recall(count, cosine):
    vectors, orthogonal = np.random.default_rng(1).normal(size=(2, 1000, 64))
    vectors = unit(vectors)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    hasher = LatticeHash.tuned(count, cosine, recall=0.99, seed=0)
    probes, neighbor_cells = map(
        hasher.cells,
        (vectors, cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal),
    )
    assert (probes == neighbor_cells[:, :, :1]).any(axis=(1, 2)).mean() > 0.975
    assert (probes == np.roll(neighbor_cells, 1, axis=0)[:, :, :1]).any(
        axis=(1, 2)
    ).mean() < 0.5


def test_hashing_tables_in_batches_matches_single_pass():
    vectors = np.random.default_rng(2).normal(size=(500, 24))
    hasher = LatticeHash(scale=2.0, blocks=3, tables=5, seed=0)
    batches = [hasher.cells(vectors, slice(start, start + 2)) for start in (0, 2, 4)]
    assert (np.concatenate(batches, axis=1) == hasher.cells(vectors)).all()


@pytest.mark.parametrize("block_rows", [512, 16])
def test_clusters_near_threshold_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    centroids = unit(rng.normal(size=(60, 32)))[
        np.append(rng.integers(0, 60, 300), [0] * 150)
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0, 0.035, (450, 1)
    )
    vectors = np.vstack([vectors, vectors[:30], vectors[[449] * 20]])
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    component_ids = find_connected_components(range(len(vectors)), edges)
    degrees = Counter(np.ravel(edges).tolist())

    df = create_df(
        spark, VECTORS_SCHEMA, zip(component_ids, vectors.tolist(), labels.tolist())
    )
    result = find_near_duplicate_vectors(df, recall=1 - 1e-7, block_rows=block_rows)
    assert_rows_equal(
        result,
        [(n, degrees[n], min_id, n == min_id) for n, min_id in component_ids.items()],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(5, [3.0, 4.0], 1), (-7, [3e-200, 4e-200], 1), (6, [3e200, 4.1e200], 1)]
    rows += [
        (7, [3.0, 4.0], 1),
        (8, [3.0, 4.0], 2),
        (9, [-3.0, -4.0], 1),
        (10, [3.0, 4.0, 0.0], 1),
    ]
    rows += [(11, [3.0, 4.0], None), (12, [3.0, 4.0], None), (13, [4.0, 3.0], 1)]
    rows += [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(n, 3, -7, n == -7) if n <= 7 else (n, 0, n, True) for n, *_ in rows]
    assert_rows_equal(
        find_near_duplicate_vectors(create_dirty_df(spark, VECTORS_SCHEMA, rows)),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicate_vectors(create_df(spark, VECTORS_SCHEMA, []))
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert result.isEmpty()
