"""Test that the Bloom cascade is exact and that the longest matching URL rule sets the verdict."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support.frames import assert_rows_equal, get_executed_plan, create_df
from tillbook.llm import queries
from tillbook.llm.bloom_cascade import BloomCascade
from tillbook.llm.url_filter import ALLOW, BLOCK, apply_url_rules

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_multilevel_cascade_is_exact_and_compact(spark):
    keys_df = spark.range(50_000).select("id", col("id").cast("string").alias("key"))
    is_member = col("id") % 10 == 0
    cascade = BloomCascade.separating(
        keys_df.filter(is_member), keys_df.filter(~is_member)
    )
    assert len(cascade.levels) >= 4
    assert 8 * sum(len(level.words) for level in cascade.levels) < 2 * 5_000
    assert keys_df.filter(cascade.contains(col("key")) != is_member).isEmpty()
    with pytest.raises(ValueError, match="over 1000 bytes"):
        BloomCascade.separating(
            keys_df.filter(is_member), keys_df.filter(~is_member), max_bytes=1000
        )


def test_handles_edge_case_urls(spark, no_python):
    long_host = "a." * 50_000 + "net"
    expected = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://example.com?x=/de/", "example.com", "", None, ALLOW),
        ("a?b://É.example.com/de/\n://x.net/", "É.example.com", "/de/\n://x.net/")
        + ("example.com/de/", BLOCK),
        ("file:///net/", "", "/net/", None, ALLOW),
        (f"http://{long_host}/", long_host, "/", "net/", BLOCK),
        *[(url, "", "", None, ALLOW) for url in ("example.net/", "", None, None)],
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, [(None, url) for url, *_ in expected])
    )
    pages_df = pages_df.withColumns({"host": lit(1), "rule": lit(2), "verdict": lit(3)})
    result_df = apply_url_rules(
        pages_df, create_df(spark, RULES_SCHEMA, queries.URL_RULES)
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS, "key"), [(*row, "my key") for row in expected]
    )


def test_overlapping_rules_match_brute_force(spark):
    rng = random.Random(6)

    def generate_host_and_path(n_labels, path_length):
        host = ".".join(rng.choices(["a", "b", "ab", "c", "d"], k=n_labels))
        return host, "".join(["/", *rng.choices("xy/", k=path_length)][:path_length])

    verdicts = rng.choices([ALLOW, BLOCK], k=400)
    rules = [
        (*generate_host_and_path(rng.randint(2, 4), rng.randrange(5)), verdict)
        for verdict in verdicts
    ]
    expected = []
    for host, path in (
        generate_host_and_path(rng.randint(1, 5), rng.randrange(7)) for _ in range(3000)
    ):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, rule, verdict = max(matching_rules, default=(None, BLOCK))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, row[0]) for page_id, row in enumerate(expected)]
    )
    invalid_rules = [
        (None, "/", BLOCK),
        ("", "", ALLOW),
        ("a/", "", ALLOW),
        ("a", "b", ALLOW),
        ("a", ""),
    ]
    result_df = apply_url_rules(
        pages_df, create_df(spark, RULES_SCHEMA, rules + invalid_rules), default=BLOCK
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        create_df(spark, PAGES_SCHEMA, []),
        create_df(spark, RULES_SCHEMA, queries.URL_RULES),
    ).isEmpty()
    result_df = apply_url_rules(
        create_df(spark, PAGES_SCHEMA, [(1, "x://a/")]),
        create_df(spark, RULES_SCHEMA, []),
    )
    assert_rows_equal(result_df, [(1, "x://a/", "a", "/", None, ALLOW)])


def test_url_verdicts_matches_sql_without_join(spark, sample_data):
    result_df = queries.url_verdicts(spark, sample_data)
    expected = run_corpus_sql(sample_data, queries.URL_VERDICTS_SQL)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)
    assert not re.findall("Join|Exchange|Python|html", get_executed_plan(result_df))
