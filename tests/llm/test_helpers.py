"""Test word hashing, tiling, lossless candidate filters and deduplication by id."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, is_similar, words
from tests.support.frames import assert_rows_equal, configured, create_df, listed
from tillbook.llm import prefix_filter
from tillbook.llm.arrays import mix64, split_words, split_text_batches
from tillbook.llm.frames import deduplicate_by_id, workspace
from tillbook.llm.tiles import iter_index_pair_batches, map_tiles, assign_tiles
from tillbook.sources.folder import Folder
from tillbook.sources.scratch import materialize

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB\x00é漢 \t\n\r\xa0", max_size=60), min_size=1
)


@given(TEXTS_STRATEGY, st.booleans())
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts, fold_case):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:], fold_case)
    expected = [words(text, fold_case) for text in texts]
    assert np.diff(tokenized.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), tokenized.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(tokenized.hashes.tolist()))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes.tolist())) == 100


def test_splitting_batches_by_size_preserves_rows():
    texts = ["x" * 40, None, "", "y" * 500, "z" * 40, "z" * 40]
    batches = list(split_text_batches([pa.record_batch({"text": texts})], size=100))
    assert len(batches) > 1
    assert pa.concat_batches(batches)["text"].to_pylist() == texts


def test_index_pair_batches_have_bounded_size():
    batches = list(iter_index_pair_batches(np.arange(1000) + 1, np.full(1000, 1000)))
    assert max(len(left) for left, _ in batches) < 40_000
    pairs = np.concatenate([np.column_stack(batch) for batch in batches])
    assert (pairs == np.column_stack(np.triu_indices(1000, 1))).all()


@given(
    st.sets(st.integers(0, 300), min_size=1, max_size=150),
    st.lists(st.sets(st.integers(0, 300), max_size=12), min_size=2, max_size=8),
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
)
@settings(deadline=None, max_examples=200)
def test_candidate_filters_have_no_false_negatives(base, changes, threshold):
    sets = [base ^ change for change in changes]
    ratio = prefix_filter.threshold_to_fraction(threshold)
    hashes = mix64(np.array([token for tokens in sets for token in tokens], np.uint64))
    counts = np.array(list(map(len, sets)))
    frequencies = np.arange(7, dtype=np.uint16)
    summary = prefix_filter.summarize_sets(hashes, counts, frequencies, ratio, 2)
    postings = [
        {"tile": token, "position": position, "owner": set_id, **row}
        for set_id, row in enumerate(pa.record_batch(summary).to_pylist())
        for position, token in enumerate(row["prefix"])
    ]
    postings.sort(key=lambda posting: posting["tile"])
    candidates = set()
    if postings:
        batch = prefix_filter.sort_by_tile_and_size(
            pa.RecordBatch.from_pylist(postings)
        )
        set_ids = batch["owner"].to_numpy()
        for left, right, _ in prefix_filter.generate_candidate_pairs(
            batch, ratio, np.not_equal
        ):
            candidates |= set(map(frozenset, zip(set_ids[left], set_ids[right])))
    for left, right in combinations(range(len(sets)), 2):
        assert {left, right} in candidates or not is_similar(
            sets[left], sets[right], threshold
        )


@pytest.mark.parametrize("threshold", [0, -0.5, 1.01])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        prefix_filter.threshold_to_fraction(threshold)


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id < 1000, -1, id DIV 2) AS bucket",
        "id % 2 = 0 AS asks",
        "true AS answers",
    )

    def count_rows_per_side(batch):
        side_counts = Counter(zip(batch["tile"].to_pylist(), batch["asks"].to_pylist()))
        tiles = {tile for tile, _ in side_counts}
        counts = [
            [side_counts[tile, is_probe] for tile in tiles]
            for is_probe in (True, False)
        ]
        yield pa.record_batch(counts, ["a", "b"])

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        sizes = listed(
            map_tiles(
                assign_tiles(df, "bucket", ["id"], 50),
                count_rows_per_side,
                "a long, b long",
            )
        )
    assert sum(n_probe * n_build for n_probe, n_build in sizes) == 500 * 1000 + 1000 * 2
    assert max(map(max, sizes)) < 100


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
    )
    assert_rows_equal(deduplicate_by_id(docs), [(1, "b"), (2, None)])


def test_workspace_keeps_result_and_deletes_intermediate_files(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(cleanup_key)
    with workspace(spark) as save_result:
        intermediate = materialize(spark.range(5))
        [file, *_], result = intermediate.inputFiles(), save_result(
            intermediate.repartition(2)
        )
    assert (result.count(), Folder(spark, file).exists()) == (5, False)
    assert spark.conf.get(cleanup_key) == original_value
