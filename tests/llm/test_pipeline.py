"""Test that each pipeline stage is applied to the full output of the previous stage."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.corpus import random_words, create_dirty_df
from tests.support.frames import assert_rows_equal, create_df, listed
from tillbook.llm.pieces import decode
from tillbook.llm.queries import read_corpus
from tillbook.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_filters_mixes_and_encodes(spark, small_data, vocabulary, monkeypatch):
    snapshots = [read_corpus(spark, small_data)]

    def capture_output(stage):
        def wrapper(*args):
            snapshots.append(materialize(stage(*args)))
            return (
                snapshots[-1].coalesce(1)
                if stage is corpus_pipeline.mix_sources
                else snapshots[-1]
            )

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, capture_output(f)) for name, f in STAGES]
    )
    encoded_df = corpus_pipeline.run(spark, small_data)
    assert all(df.dtypes == snapshots[0].dtypes for df in snapshots[:-1])
    raw, filtered, line_deduped, near_deduped, mixed = (
        df.collect() for df in snapshots[:-1]
    )

    retained_ids = {row.doc_id for row in filtered}
    labels = read_corpus(spark, small_data, "labels").collect()
    assert all(
        (label.doc_id in retained_ids) == bool(label.quality) for label in labels
    )
    assert (
        set(filtered) < set(raw)
        and set(near_deduped) <= set(line_deduped)
        and set(mixed) <= set(near_deduped)
    )

    line_counts = Counter(line for row in line_deduped for line in row.text.split("\n"))
    assert max(line_counts.values()) == 1 and len(line_deduped) < len(filtered)
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    word_count, mixed_word_count = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert mixed_word_count == pytest.approx(1.5 * word_count, rel=0.05)
    assert max(Counter(mixed).values()) == 2

    decoded_df = (
        decode(encoded_df, vocabulary)
        .orderBy("position")
        .select("position", "doc_id", "text")
    )
    assert listed(decoded_df) == [
        (position, row.doc_id, row.text) for position, row in enumerate(mixed)
    ]


def test_positions_are_contiguous_across_files(spark, small_data):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [(i, "x" * i) for i in range(100)])
    partitioned_df = materialize(
        docs_df.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
    )
    encoded_df = corpus_pipeline.encode_pieces(spark, partitioned_df, small_data)
    assert_rows_equal(
        encoded_df.select("position", "doc_id"), [(i, i) for i in range(100)]
    )


@pytest.mark.parametrize(
    "stage, remaining",
    [
        (corpus_pipeline.keep_good_documents, {1, 2, 3}),
        (corpus_pipeline.drop_repeated_lines, {1, 3, 4, 5, 6}),
        (corpus_pipeline.drop_near_copies, {1, 4, 5, 6}),
        (corpus_pipeline.mix_sources, {1, 2, 3, 6}),
        (corpus_pipeline.encode_pieces, {None, 1, 2, 3, 4, 5, 6}),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, stage, remaining):
    rng = random.Random(0)
    prose = ". ".join(" ".join(random_words(rng, 9)) for _ in range(40))
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = "### ".join(random_words(rng, 30_000)).upper()
    texts = [prose, prose, f"{prose}\nOne more line.", None, "", corrupted_text]
    docs_df = create_dirty_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts, start=1)))
    pq.write_table(
        pa.table({"doc_id": [1, 6], "quality": [1, 0]}), tmp_path / "labels.parquet"
    )

    result_df = stage(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in result_df.collect()} == remaining
    assert result_df.columns == DOCUMENT_COLUMNS or stage is STAGES[-1][1]
    assert stage(spark, materialize(docs_df.limit(0)), str(tmp_path)).isEmpty()
