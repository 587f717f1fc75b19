"""Shared DataFrame helpers for the corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    translate,
)

from tillbook.sources.scratch import materialize, scratch_path, scratch_scope

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the JVM and Python hold several off-heap copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark may otherwise inline the expression into a lambda or filter and recompute it on each use.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host follows the first "://" and ends before /, ? or #. The path follows the host and ends
    before ? or #. Both are empty if the URL is null or has no "://".
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an ordered array of words. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def build_shingles(words: Column, width: int) -> Column:
    """Build space-joined shingles of `width` words, in order. Shorter input yields one shingle."""

    def to_shingles(tokens: Column) -> Column:
        start_tokens = F.slice(tokens, 1, greatest(size(tokens) - (width - 1), lit(1)))
        return transform(
            start_tokens,
            lambda token, idx: concat_ws(
                " ", token, *(get(tokens, idx + offset) for offset in range(1, width))
            ),
        )

    return bind_once(words, to_shingles)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan."""
    records = (
        struct(*(lit(v).alias(name) for name, v in zip(columns, row))) for row in rows
    )
    return spark.range(0, 1, 1, 1).select(inline(array(*records)))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `order_col` for each ID.

    Only the IDs are shuffled unless duplicates exist.
    """
    df = df.filter(isnotnull(id_col))
    id_counts = df.groupBy(id_col).agg(count("*").alias("rows"))
    duplicate_ids = id_counts.filter(col("rows") > 1).select(id_col)
    if not duplicate_ids.count():
        return df
    duplicate_ids = materialize(duplicate_ids)
    packed = df.select(id_col, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_col], to_json("row")))
    deduplicated = (
        packed.join(duplicate_ids, id_col, "semi").groupBy(id_col).agg(max_row)
    )
    return (
        packed.join(duplicate_ids, id_col, "anti").union(deduplicated).select("row.*")
    )


def with_document_results(
    docs: DataFrame, results: DataFrame, build_columns: Callable[[Column], Column]
) -> DataFrame:
    """Add or replace columns in `docs` using `results`, which has at most one row per doc_id.

    `build_columns` takes the text column and returns a struct of output columns. It may reference
    columns of `results`, which are null for unmatched documents. Other columns of `docs` pass
    through regardless of their names.
    """
    packed = docs.select("doc_id", struct("*").alias("row"))
    # Never broadcast: results grow with the corpus, and file sizes understate their array columns.
    joined = packed.join(results.hint("merge"), "doc_id", "left")
    df = joined.select("row", build_columns(col("row.text")).alias("new"))
    new_cols = {
        name: col("new")[name].alias(name) for name in df.schema["new"].dataType.names
    }
    doc_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in docs.columns
    ]
    return df.select(*doc_cols, *new_cols.values())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up shuffle files eagerly and deletes scratch tables on exit.

    Every step is materialized to shared storage, so its shuffle files are not needed to recover
    from executor loss. Yields a function that may be called once to save a result that outlives
    the scope.
    """
    result_path = scratch_path(spark, "result")

    def save_result(df: DataFrame) -> DataFrame:
        df.write.parquet(result_path)
        return spark.read.schema(df.schema).parquet(result_path)

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    apply_settings(_WORKSPACE_SETTINGS)
    try:
        with scratch_scope(spark):
            yield save_result
    finally:
        apply_settings(original_settings)
