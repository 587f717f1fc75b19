"""Corpus operators with production settings, each exposed as `function(spark, data_dir)`.

`data_dir` holds documents, labels, embeddings and pages as `<table>.parquet`. Queries that can be
expressed in DuckDB have reference SQL next to the function, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from tillbook.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors
from tillbook.llm.frames import create_literal_df
from tillbook.llm.jaccard_join import cluster_near_duplicates
from tillbook.llm.license_templates import create_templates_df
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_dedup import deduplicate_lines
from tillbook.llm.pieces import Vocabulary, encode
from tillbook.llm.quality import classify_quality
from tillbook.llm.span_dedup import deduplicate_spans
from tillbook.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillbook.sources.tables import table_path

# Source weights at the start and end of training: all start equal, and average 5, 2 and 1.
SOURCE_SCHEDULES = ((1.5, 8.5), (1.5, 2.5), (1.5, 0.5))

# Documents have no URL, so source and language serve as proxies for host and path.
SITE_COLUMNS = ("source", "lang")

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how often and when each document is used in training, ordered by first position."""
    docs = read_corpus(spark, data_dir)
    plan = plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label, at a cosine similarity of 0.98."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    return encode(read_corpus(spark, data_dir), Vocabulary.load(), n_best=4)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses that each document cites."""
    return scan_licenses(read_corpus(spark, data_dir), create_templates_df(spark))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, at a similarity of 0.8."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return deduplicate_lines(docs, threshold=0.8)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text and site."""
    labels = read_corpus(spark, data_dir, "labels")
    return classify_quality(read_corpus(spark, data_dir), labels, SITE_COLUMNS)


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply URL_RULES to each page. Pages that match no rule are allowed."""
    rules = create_literal_df(spark, ("host", "path", "verdict"), URL_RULES)
    verdicts = apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


SHINGLE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 on four-word shingles."""
    clusters = cluster_near_duplicates(
        read_corpus(spark, data_dir), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def deduplicated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier sentence spans and of earlier passages of over 50 words."""
    return deduplicate_spans(read_corpus(spark, data_dir).select("doc_id", "text"))
