"""Test sentence- and word-level span deduplication against a brute-force serial reference."""

import random
import re

import pytest

from tests.llm.corpus import DOCS_SCHEMA, random_words, create_dirty_df, words
from tests.support.frames import assert_rows_equal, create_df, listed
from tillbook.llm.span_dedup import SpanRule, deduplicate_spans


def split_sentences(text: str) -> list[tuple[str, ...]]:
    delimited_text = re.sub(r"""([.!?]["')\]]?) """, "\\1\n", text)
    return [
        tuple(words(line, False)) for line in delimited_text.split("\n") if words(line)
    ]


def deduplicate_spans_serially(rows, rule: SpanRule):
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, duplicate_indices = split_sentences(text), set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                n_words = sum(map(len, span))
                has_min_sentences = len(span) >= rule.sentences
                if n_words >= rule.long_words or (
                    has_min_sentences and n_words >= rule.min_words
                ):
                    duplicate_indices |= (
                        set(range(start, stop)) if span in seen else set()
                    )
                    seen.add(span)
        doc_words, width = words(text, False), rule.passage_words
        duplicate_mask = [
            i in duplicate_indices
            for i, sentence in enumerate(sentences)
            for _ in sentence
        ]
        for start in range(len(doc_words) - width + 1):
            passage = tuple(doc_words[start : start + width])
            if passage in seen:
                duplicate_mask[start : start + width] = [True] * width
            seen.add(passage)
        yield doc_id, [
            word
            for word, is_duplicate in zip(doc_words, duplicate_mask)
            if not is_duplicate
        ]


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000)])
def test_random_sentence_spans_match_reference(spark, rule):
    rng = random.Random(3)

    def generate_sentence():
        return " ".join(
            random_words(rng, rng.choice([1, 1, 3, 6, 12, 27]))
        ) + rng.choice(".!?")

    sentence_pool = [generate_sentence() for _ in range(40)]

    def generate_text():
        starts = rng.sample(range(40), 3)
        parts = [
            s
            for start in starts
            for s in (
                *sentence_pool[start : start + rng.randrange(7)],
                generate_sentence(),
            )
        ]
        return "".join(
            part + rng.choice([" ", " ", "  ", "\n", " \n\n"]) for part in parts
        )

    rows = [(doc_id, generate_text()) for doc_id in rng.sample(range(-1000, 1000), 120)]
    result = sorted(
        listed(deduplicate_spans(create_df(spark, DOCS_SCHEMA, rows), rule))
    )
    assert [(row[0], words(row[1], False)) for row in result] == list(
        deduplicate_spans_serially(rows, rule)
    )
    for (_, text), (_, deduped_text, cuts, n_removed) in zip(sorted(rows), result):
        for cut in reversed(cuts):
            text = text[: cut["start"]] + text[cut["stop"] :]
        assert (text, n_removed) == (
            deduped_text,
            sum(cut["stop"] - cut["start"] for cut in cuts),
        )
    assert sum(bool(cuts) for _, _, cuts, _ in result) > 60


@pytest.mark.parametrize(
    "lengths", [(15, 6, 16, 16), (20, 11, 20), (25, 26), (51,), (25, 25)]
)
def test_removes_mid_sentence_duplicates_over_fifty_words(spark, lengths):
    passage = ". ".join(
        " ".join(f"é{part}x{i}" for i in range(length))
        for part, length in enumerate(lengths)
    )
    rows = [
        (1, f"First comes {passage} and no more."),
        (2, f"Then it {passage} goes on."),
    ]
    expected = [rows[0], (2, "Then it goes on.") if sum(lengths) > 50 else rows[1]]
    assert_rows_equal(
        deduplicate_spans(create_df(spark, DOCS_SCHEMA, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(51, 5000), (51, 3), (9, 4), (1, 5000)]
)
def test_random_word_spans_match_reference(spark, width, vocabulary):
    rng = random.Random(width)
    rule = SpanRule(passage_words=width)
    word_pool = [
        word + "." * (rng.random() < 0.05)
        for word in random_words(rng, 1500, vocabulary)
    ]

    def generate_passage():
        start = rng.randrange(len(word_pool))
        repeated_words = word_pool[start : start + rng.randrange(1, 5)] * rng.choice(
            [0, 0, 0, 30, 60]
        )
        return (
            word_pool[start : start + rng.randrange(120)]
            + repeated_words
            + random_words(rng, rng.randrange(4))
        )

    def generate_text():
        doc_words = [
            word for _ in range(rng.randrange(4)) for word in generate_passage()
        ]
        return "".join(
            word + rng.choice([*" " * 30, "  ", "\n"]) for word in doc_words
        ).strip(" ")

    rows = [(doc_id, generate_text()) for doc_id in rng.sample(range(-1000, 1000), 120)]
    result = sorted(
        listed(deduplicate_spans(create_df(spark, DOCS_SCHEMA, rows), rule))
    )
    assert [(row[0], words(row[1], False)) for row in result] == list(
        deduplicate_spans_serially(rows, rule)
    )


def test_handles_edge_case_documents(spark):
    passage = 'Één twee drie. "Vier vijf!" Zes 漢字?'
    long_text = "".join(f"Sentence number {number}. " for number in range(20_000))
    rows = [
        (1, f"Start. {passage} End."),
        (2, f"Before it. {passage}\nNext line."),
        (3, f"Line.\n{passage.replace(' ', '  ')}\nNext line too."),
        (4, f"Not a sentence start {passage}"),
        (5, passage),
        (6, "No. No. No. No."),
        (7, "Over and over. " * 5),
        (8, None),
        (9, ""),
        (10, long_text),
        (11, f"{long_text}New."),
    ]
    expected_changes = {
        2: "Before it. \nNext line.",
        3: "Line.\nNext line too.",
        5: "",
        7: "Over and over. ",
        11: "New.",
    }
    result_df = deduplicate_spans(
        create_dirty_df(spark, DOCS_SCHEMA, rows), SpanRule(3, 6, 25)
    )
    expected = [(n, expected_changes.get(n, text), text or "") for n, text in rows]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_removed_chars", "cuts"),
        [
            (n, deduped_text, len(text) - len(deduped_text or ""), "my cuts")
            for n, deduped_text, text in expected
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " \n")]])
def test_empty_or_blank_corpus_is_unchanged(spark, rows):
    assert_rows_equal(
        deduplicate_spans(create_df(spark, DOCS_SCHEMA, rows)).select("doc_id", "text"),
        rows,
    )


def test_span_rule_rejects_zero_sentences():
    with pytest.raises(ValueError, match="at least one"):
        SpanRule(sentences=0)
