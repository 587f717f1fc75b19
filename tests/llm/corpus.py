"""Synthetic text generators and pure Python reference implementations for the corpus operators."""

import random
import re
import string
from collections.abc import Iterable
from fractions import Fraction

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_df

DOCS_SCHEMA = "doc_id long, text string"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row new size line kept cuts tile token key position variant head node start window"
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in _CONFLICTING_COLUMNS.split()}
    )


def create_dirty_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` plus dirty data that every operator must ignore.

    Adds three copies of the first row (an exact duplicate, one with a null id and one with null
    content) and extra columns with conflicting names.
    """
    key, content, *rest = rows[0]
    dirty_rows = [rows[0], (None, content, *rest), (key, None, *rest)]
    return with_conflicting_columns(
        create_df(spark, schema, [*rows, *dirty_rows]).repartition(3)
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, deletions and insertions."""
    result = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return result


def words(text: str | None, fold_case: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0d]+", text.translate(_ASCII_LOWER) if fold_case else text
    )


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def is_similar(left: set, right: set, threshold: float) -> bool:
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node id in its connected component."""
    component_ids = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(component_ids[endpoint] for endpoint in edge)
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
