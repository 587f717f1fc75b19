"""Convert raw documents to token ids in training order using the `tillbook.llm` operators.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return DOCUMENT_COLUMNS, ignore extra columns, drop rows with a null doc_id and deduplicate
by doc_id (keeping the maximum text). A null language or source is treated as a regular value,
texts may have any length, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from tillbook.llm.curriculum import (
    assign_schedules_round_robin,
    expand_in_training_order,
    plan_curriculum,
)
from tillbook.llm.frames import WORD_PATTERN, deduplicate_by_id
from tillbook.llm.jaccard_join import cluster_near_duplicates
from tillbook.llm.line_dedup import deduplicate_lines
from tillbook.llm.pieces import Vocabulary, encode
from tillbook.llm.quality import classify_quality
from tillbook.llm.queries import SITE_COLUMNS, SOURCE_SCHEDULES, read_corpus
from tillbook.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    predictions = classify_quality(
        docs, read_corpus(spark, sf_dir, "labels"), SITE_COLUMNS
    )
    return _exclude_documents(docs, predictions.filter(~col("keep")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents this leaves without words.

    `n_chars` is recomputed. Null and empty texts have no lines removed, so they are retained.
    """
    deduplicated = deduplicate_lines(docs.select(DOCUMENT_COLUMNS), threshold=0.8)
    remaining = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Null and empty texts never match."""
    clusters = cluster_near_duplicates(docs, width=5, threshold=0.8)
    return _exclude_documents(
        docs, clusters.filter(col("doc_id") != col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, repeat and order documents according to the curriculum, excluding those without words."""
    plan = plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        budget=1.5,
        max_epochs=2,
    )
    return expand_in_training_order(docs.select(DOCUMENT_COLUMNS), plan)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and null doc_ids. A null text gets null token ids.

    Spark does not guarantee file read order, so `position` records each row's zero-based index in
    the stored table. It is null if `docs` is not read directly from files.
    """
    passthrough_columns = ["position", "doc_id", "lang", "source"]
    return encode(
        _with_global_position(docs),
        Vocabulary.load(),
        n_best=4,
        carry=passthrough_columns,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    return deduplicate_by_id(docs.select(DOCUMENT_COLUMNS)).join(
        excluded_ids, "doc_id", "anti"
    )


def _with_global_position(docs: DataFrame) -> DataFrame:
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return docs.select(*DOCUMENT_COLUMNS, lit(None).cast("long").alias("position"))
    location_columns = [
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("position"),
    ]
    indexed = docs.select(*DOCUMENT_COLUMNS, *location_columns)
    row_counts = indexed.groupBy("file").agg((F.max("position") + 1).alias("rows"))
    file_offset = F.sum("rows").over(Window.orderBy("file")) - col("rows")
    indexed = indexed.join(
        materialize(row_counts.select("file", file_offset.alias("before"))), "file"
    )
    return indexed.withColumn("position", col("before") + col("position"))
