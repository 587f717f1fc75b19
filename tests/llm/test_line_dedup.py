"""Test line deduplication against a serial reference that compares each line with all earlier lines."""

import random

import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    is_similar,
    random_words,
    create_dirty_df,
    words,
)
from tests.support.frames import assert_rows_equal, create_df, listed
from tillbook.llm.line_dedup import deduplicate_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def deduplicate_lines_serially(rows, threshold):
    seen_token_sets = []
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            tokens = set(words(line))
            if not any(
                is_similar(tokens, seen_tokens, threshold)
                for seen_tokens in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"n{number}" for number in range(30_000))
    rows = [
        (5, "a b c d e\n\nA  B\tc d\nonly here"),
        (-(2**62), "first\n \nfirst\n"),
        (6, "e d c b a a\na b c d e f\nb c d e f g\na b c d e f g"),
        (7, "É\né\nFIRST\r\n"),
        (8, None),
        (9, ""),
        (10, long_line),
        (11, f"{long_line} more\nthe end"),
        (12, "only here"),
    ]
    docs = create_dirty_df(spark, DOCS_SCHEMA, rows).withColumnRenamed(
        "start", "N_LINES"
    )
    result = deduplicate_lines(docs)
    assert result.columns == [*map(str.lower, docs.columns), "n_removed"]
    assert_rows_equal(
        result.select(*RESULT_COLUMNS, "kept", "row"),
        [
            (*expected, "my kept", "my row")
            for expected in [
                (5, "a b c d e\n\nonly here", 4, 1),
                (-(2**62), "first\n \n", 4, 1),
                (6, "b c d e f g", 4, 3),
                (7, "É\né\n", 4, 1),
                (8, None, 0, 0),
                (9, "", 0, 0),
                (10, long_line, 1, 0),
                (11, "the end", 2, 1),
                (12, "", 1, 1),
            ]
        ],
    )


@pytest.mark.parametrize("threshold, block_rows", [(0.8, 512), (0.8, 4), (0.5, 16)])
def test_variants_near_threshold_match_serial_reference(spark, threshold, block_rows):
    rng = random.Random(block_rows)
    originals = [random_words(rng, length) for length in (6, 9, 12, 20, 33, 70, 140)]

    def generate_line():
        original = rng.choice(
            [*originals, originals[3], originals[3], random_words(rng, 8, 40)]
        )
        return " ".join(
            apply_random_edits(rng, original, rng.randrange(len(original) // 2))
        )

    ids = rng.sample(range(10**6), 150)
    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in ids
    ]
    expected = list(deduplicate_lines_serially(rows, threshold))
    assert (
        100
        < sum(n_removed for *_, n_removed in expected)
        < sum(row[2] for row in expected) - 30
    )
    result = deduplicate_lines(
        create_df(spark, DOCS_SCHEMA, rows), threshold, block_rows, counters=1
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    result = deduplicate_lines(create_df(spark, DOCS_SCHEMA, rows))
    assert sorted(listed(result.select("doc_id", "text"))) == rows
