"""Test the grouped prefix join against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    random_words,
    create_dirty_df,
)
from tests.support.frames import assert_rows_equal, create_df
from tillbook.llm import jaccard_join, queries
from tillbook.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs


def generate_mixed_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Generate near-threshold clusters, a transitive chain, common-word variants and edge cases."""
    rng = random.Random(seed)
    word_lists = []
    for length, cluster_size in ((12, 10), (60, 70), (200, 25)):
        original = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 20))
            for _ in range(cluster_size)
        ]
    chain, body, footer = (random_words(rng, length, 10**6) for length in (200, 30, 14))
    word_lists += [chain[start : start + 80] for start in range(0, 120, 5)]
    word_lists += [body + footer[start : start + 7] for start in range(7)]
    word_lists += [body[-4:] + footer[start:] for start in range(7) for _ in range(9)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one\ttwo",
        "One  two\n",
        "É",
        "é",
        "a a a a a a a",
    ]
    texts = [*map(" ".join, word_lists), *edge_cases]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def find_pairs_brute_force(rows, width, threshold):
    shingle_sets = {
        doc_id: corpus.shingles(text, width) for doc_id, text in sorted(rows)
    }
    pairs = combinations(shingle_sets, 2)
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if corpus.is_similar(shingle_sets[a], shingle_sets[b], threshold)
    ]


@pytest.mark.parametrize("width, threshold, block_rows", [(4, 0.85, 512), (5, 0.8, 3)])
def test_clusters_match_brute_force_connected_components(
    spark, width, threshold, block_rows
):
    long_text = " ".join(f"n{number}" for number in range(30_000))
    rows = [*generate_mixed_corpus(width), (1, long_text), (2, f"{long_text} and more")]
    shingle_sets, edges = find_pairs_brute_force(rows, width, threshold)
    component_ids = corpus.find_connected_components(shingle_sets, edges)
    result = cluster_near_duplicates(
        create_dirty_df(spark, DOCS_SCHEMA, rows), width, threshold, block_rows
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert_rows_equal(result.drop("variant"), expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_mixed_corpus(1)
    shingle_sets, edges = find_pairs_brute_force(rows, 3, 0.7)
    variants = corpus.find_connected_components(
        shingle_sets, [(a, b) for a, b in edges if shingle_sets[a] == shingle_sets[b]]
    )
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if variants[a] == a and variants[b] in (a, b)
    ]
    assert_rows_equal(
        find_similar_pairs(
            create_dirty_df(spark, DOCS_SCHEMA, rows), 3, 0.7, block_rows=3
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(n, " ".join(map(str, range(start, 20)))) for n, start in ((1, 0), (2, 3))]
    rows += [
        (n, " ".join(map(str, range(start, 120)))) for n, start in ((3, 100), (4, 104))
    ]
    result = cluster_near_duplicates(
        create_df(spark, DOCS_SCHEMA, rows), width=1, threshold=0.85
    )
    assert_rows_equal(
        result.drop("variant"), [(1, 20, 1), (2, 17, 1), (3, 20, 3), (4, 16, 4)]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._GroupedJoin.verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._GroupedJoin, "verified", count_and_verify)
    original = " ".join(f"w{number:02}" for number in range(70))
    # Each near duplicate matches the original, which has the highest id, but few of the others.
    rows = [(n, original.replace(f"w{n % 70:02}", f"x{n}")) for n in range(2000)]
    clusters = cluster_near_duplicates(
        create_df(spark, DOCS_SCHEMA, [*rows, (2000, original)])
    )
    assert_rows_equal(clusters.groupBy("component_id").count(), [(0, 2001)])
    assert sum(pair_counts) < 2 * 2001


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_duplicates(spark, rows):
    clusters = cluster_near_duplicates(create_df(spark, DOCS_SCHEMA, rows))
    assert_rows_equal(clusters, [(doc_id, 0, doc_id, doc_id) for doc_id, _ in rows])


def test_query_matches_reference_sql(spark, sample_data):
    expected = corpus.run_corpus_sql(sample_data, queries.SHINGLE_CLASSES_SQL)
    result = queries.shingle_classes(spark, sample_data).toArrow()
    assert result.schema.equals(expected.schema)
    assert_rows_equal(result, expected)
