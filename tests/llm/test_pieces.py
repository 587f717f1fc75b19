"""Test that n-best segmentations match an exhaustive search and decode to the original text."""

import os
import random
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns
from tests.support.frames import assert_rows_equal, create_df, listed
from tillbook.llm import queries
from tillbook.llm.piece_lattice import SCORE_UNIT
from tillbook.llm.pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    explode_segmentations,
    decode,
    encode,
)

EDGE_CASE_TEXTS = [
    " leading and  double   spaces ",
    "tabs\tand\r\nbreaks\n\n\x00",
    "ﬁ é e\u0301 ß Привет мир 漢字 🜁🙂 1234",
    "<s> </s> <unk> <0x41>",
    " ",
    "a",
    "\U0010ffff",
]


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


def compute_reference_scores(text: str, model, scores, n_best: int) -> list[int]:
    """Compute the n-best segmentation scores by dynamic programming over every prefix of the text."""
    normalized = "▁" + text.replace(" ", "▁")
    prefix_scores = [[0]]
    for stop in range(1, len(normalized) + 1):
        candidates = []
        for start in range(max(0, stop - 16), stop):
            piece_id = model.piece_to_id(normalized[start:stop])
            if not (
                model.is_unknown(piece_id)
                or model.is_control(piece_id)
                or model.is_byte(piece_id)
            ):
                candidates += [
                    prefix_score + scores[piece_id]
                    for prefix_score in prefix_scores[start]
                ]
            elif start == stop - 1:
                byte_fallback_score = (
                    len(normalized[start].encode())
                    * scores[model.piece_to_id("<0x00>")]
                )
                candidates += [
                    prefix_score + byte_fallback_score
                    for prefix_score in prefix_scores[start]
                ]
        prefix_scores.append(sorted(candidates, reverse=True)[:n_best])
    return prefix_scores[-1]


def test_n_best_segmentations_match_exhaustive_search(spark, vocabulary, model):
    rng = random.Random(2)
    parts = [
        "the",
        "in",
        "ing",
        "tion",
        "er",
        "ß",
        "é",
        " ",
        " ",
        "  ",
        ".",
        "\n",
        "Un",
        "aaa",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)
    ]
    encoded = encode(
        create_df(spark, DOCS_SCHEMA, enumerate(texts)), vocabulary, n_best=6
    )
    segmentations = defaultdict(list)
    scores = vocabulary.index.scores
    for doc_id, _, score, ids in sorted(listed(explode_segmentations(encoded))):
        segmentations[doc_id].append((round(score * SCORE_UNIT), tuple(ids)))
        assert scores[ids].sum() == round(score * SCORE_UNIT)
        assert model.decode(ids) == texts[doc_id]
    for doc_id, text in enumerate(texts):
        assert [
            score for score, _ in segmentations[doc_id]
        ] == compute_reference_scores(text, model, scores, 6)
        assert len(set(segmentations[doc_id])) == len(segmentations[doc_id])


def test_unigram_n_best_matches_sentencepiece_library(spark, model, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    rng = random.Random(4)
    unigram = model_pb2.ModelProto.FromString(model.serialized_model_proto())
    unigram.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in unigram.pieces:
        piece.score = -rng.uniform(4, 12)
    path = tmp_path / "made-up-scores.model"
    path.write_bytes(unigram.SerializeToString())

    texts = [
        "International segmentation of words.",
        "Straße 漢字 🜁\nthe  end",
        "unbelievable",
    ]
    encoded = encode(
        create_df(spark, DOCS_SCHEMA, enumerate(texts)),
        Vocabulary.load(str(path)),
        n_best=5,
    )
    processor = SentencePieceProcessor(model_file=str(path))
    expected = [
        ids for text in texts for ids in processor.nbest_encode(text, nbest_size=5)
    ]
    assert [
        row[-1] for row in sorted(listed(explode_segmentations(encoded)))
    ] == expected


def test_edge_case_rows_round_trip_exactly(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a literal ▁ mark",
        "",
        None,
        "many words here. " * 30_000,
        "ab" * 5_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    encoded = encode(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows)), vocabulary
    ).cache()
    assert_rows_equal(decode(encoded, vocabulary).select("doc_id", "text"), rows)
    assert_rows_equal(encoded.select("round_trip").distinct(), [(True,)])
    empty_docs = encoded.filter("n_tokens = 0").orderBy("doc_id")
    assert listed(empty_docs.select("ids", "score", "alternatives")) == [
        ([], 0, []),
        (None, 0, []),
    ]
    encoded.unpersist()


def test_encoding_is_independent_of_other_rows_in_batch(spark, vocabulary):
    ambiguous_text = "aaaa aaaa aaaa aaaa aaaa aaaaaaaaa"
    [expected] = encode(
        create_df(spark, DOCS_SCHEMA, [(1, ambiguous_text)]), vocabulary
    ).collect()
    batched_docs = create_df(
        spark, DOCS_SCHEMA, [(0, "other aaaa words"), (1, ambiguous_text)]
    ).coalesce(1)
    assert encode(batched_docs, vocabulary).collect()[1] == expected


def test_n_best_of_one_has_no_alternatives_and_zero_is_rejected(spark, vocabulary):
    docs = create_df(spark, DOCS_SCHEMA, [(1, "segmentation"), (2, None)])
    assert listed(encode(docs, vocabulary, n_best=1).select("alternatives")) == [
        ([],),
        ([],),
    ]
    with pytest.raises(ValueError, match="n_best"):
        encode(docs, vocabulary, n_best=0)


def test_decode_accepts_any_segmentation_and_replaces_invalid_tokens(
    spark, vocabulary, model
):
    word_id = model.piece_to_id("▁word")
    # Deliberately corrupted: a null, out-of-vocabulary ids and a truncated UTF-8 sequence.
    corrupt_ids = [
        model.bos_id(),
        word_id,
        None,
        -5,
        10**6,
        model.unk_id(),
        model.piece_to_id("<0xC3>"),
    ]
    cases = [(model.encode(text), text) for text in EDGE_CASE_TEXTS]
    cases += [(corrupt_ids, "word" + "\ufffd" * 5), ([], ""), (None, None)]
    decoded = decode(
        create_df(spark, "ids array<int>, expected string", cases), vocabulary
    )
    assert listed(decoded.select("text")) == [(text,) for _, text in cases]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(
        encode(create_df(spark, DOCS_SCHEMA, []), vocabulary), vocabulary
    ).isEmpty()


def test_query_is_lossless_with_token_count_close_to_greedy_bpe(
    spark, small_data, model
):
    texts = [row.text for row in queries.read_corpus(spark, small_data).collect()]
    result = queries.piece_segmentations(spark, small_data)
    rows = result.select("n_tokens", "round_trip").collect()
    assert [row.round_trip for row in rows] == [True] * len(texts)
    greedy_token_count = sum(map(len, model.encode(texts)))
    assert sum(row.n_tokens for row in rows) == pytest.approx(
        greedy_token_count, rel=0.05
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
