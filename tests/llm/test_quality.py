"""Test quality classifier accuracy on held-out labels and the shrinkage of site priors."""

import random

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import random_words, create_dirty_df
from tests.support.frames import assert_rows_equal, create_df
from tillbook.llm.quality import classify_quality, extract_site_levels
from tillbook.llm.queries import SITE_COLUMNS, read_corpus

SITE_DOCS_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_data):
    labels_df = read_corpus(spark, sample_data, "labels")
    docs_df = read_corpus(spark, sample_data)
    is_training = col("doc_id") % 2 == 0
    result_df = classify_quality(docs_df, labels_df.filter(is_training), SITE_COLUMNS)
    held_out_df = labels_df.filter(~is_training).join(
        result_df.select("doc_id", "keep"), "doc_id"
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [
        "https://Blog.example.org/en/2024/a.html?x=/y/",
        "http://example.org/a.html",
        None,
    ]
    sites_df = create_df(spark, "url string", zip(urls)).select(
        extract_site_levels(col("url"))
    )
    assert_rows_equal(
        sites_df, [("blog.example.org", "/en/"), ("example.org", ""), ("", "")]
    )


def classify_doc_per_site(spark, label_counts: dict[tuple, tuple[int, int]]) -> dict:
    """Classify one unlabelled document per site, given its (positive, negative) label counts.

    All documents have identical text, so the site is the only distinguishing feature.
    """
    site_labels = [
        (site, quality)
        for site, (n_positive, n_negative) in label_counts.items()
        for quality in [None] + [1] * n_positive + [0] * n_negative
    ]
    docs_df = create_df(
        spark,
        SITE_DOCS_SCHEMA,
        [(n, "the same text", *site) for n, (site, _) in enumerate(site_labels)],
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, quality) for n, (_, quality) in enumerate(site_labels)],
    )
    rows = classify_quality(docs_df, labels_df).collect()
    return {
        site_labels[row.doc_id][0]: row
        for row in rows
        if site_labels[row.doc_id][1] is None
    }


def test_large_sites_use_observed_rate_and_sparse_sites_shrink_to_prior(spark):
    label_counts = {
        ("good", "/a"): (190, 10),
        ("good", "/b"): (185, 15),
        ("good", "/forum"): (10, 50),
        ("good", "/new"): (0, 0),
        ("spam", "/a"): (5, 95),
        ("spam", None): (10, 90),
        ("spam", "/new"): (0, 0),
        ("sparse", "/a"): (0, 1),
        (None, None): (0, 0),
    }
    predictions = classify_doc_per_site(spark, label_counts)
    quality = {site: row.quality for site, row in predictions.items()}
    global_prior = 400 / 661
    assert quality["good", "/a"] == pytest.approx(0.95, abs=0.02)
    assert quality["good", "/forum"] == pytest.approx(1 / 6, abs=0.05)
    assert quality["good", "/new"] == pytest.approx(385 / 460, abs=0.02)
    assert quality["spam", "/new"] == pytest.approx(15 / 200, abs=0.02)
    assert quality[None, None] == pytest.approx(global_prior, abs=0.01)
    assert global_prior / 3 < quality["sparse", "/a"] < global_prior
    assert [row.keep for row in predictions.values()] == [
        row.quality >= 0.5 for row in predictions.values()
    ]


def test_uses_global_prior_when_site_differences_are_sampling_noise(spark):
    label_counts = {
        (f"host {n}", "/"): (16 + n % 3 - 1, 4 - n % 3 + 1) for n in range(30)
    }
    for row in classify_doc_per_site(spark, label_counts).values():
        assert row.site_priors == pytest.approx([0.8, 0.8], abs=0.005)


def test_handles_edge_case_documents_and_labels(spark):
    rng = random.Random(1)
    prose = [" ".join(random_words(rng, rng.randint(20, 200))) + "." for _ in range(60)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [text.replace(" ", "### ") for text in prose[:30]]
    texts = [
        *prose,
        *corrupted_texts,
        " ".join(prose[:3]),
        "$$$ ### " * 100_000,
        None,
        "",
        " \n",
    ]
    docs_df = create_dirty_df(
        spark, SITE_DOCS_SCHEMA, [(n, text, None, "/") for n, text in enumerate(texts)]
    )
    labels = [(n, int(n < 60)) for n in range(90)]
    labels += [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    result_df = classify_quality(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_training_rows=70
    )
    expected = [(n, n < 60 or n == 90, n > 91) for n in range(len(texts))]
    is_blank_with_zero_quality = (col("quality") == 0) & (col("doc_id") > 91)
    assert_rows_equal(
        result_df.select("doc_id", "keep", is_blank_with_zero_quality), expected
    )


@pytest.mark.parametrize("labels, quality", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_ignores_text_features_when_a_label_class_is_missing(spark, labels, quality):
    docs_df = create_df(
        spark, SITE_DOCS_SCHEMA, [(1, "some words", "a", "/"), (2, "### ###", "b", "/")]
    )
    result_df = classify_quality(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert_rows_equal(result_df.select("quality", "keep"), [(quality, True)] * 2)


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(
        create_df(spark, SITE_DOCS_SCHEMA, []),
        create_df(spark, LABELS_SCHEMA, [(1, 1)]),
    ).isEmpty()
