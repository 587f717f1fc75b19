"""Read and write spreadsheet-compatible CSV files, preserving strings exactly.

Spark's defaults trim whitespace, escape quotes with a backslash and read empty strings as null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.folder import Folder

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, prefix: str = "part") -> None:
    """Write `df` as `<prefix>-<number>.csv` files, each with a header row.

    Nulls are written as empty fields, and empty strings as a pair of quotes.
    """
    writer = df.write.options(**_CSV_OPTIONS, **_KEEP_WHITESPACE_OPTIONS)
    Folder(df.sparkSession, path).add_parts(writer.csv, prefix, "csv")


def read_csv(
    spark: SparkSession, path: str, struct: StructType, prefix: str = "part"
) -> DataFrame:
    """Read `write_csv` output, matching columns by position. A malformed row fails the job."""
    # Spark reads a quoted empty field as null unless nullValue is set to a different string.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    reader = spark.read.schema(struct).options(
        **_CSV_OPTIONS, **_KEEP_WHITESPACE_OPTIONS, **options
    )
    return reader.csv(path, pathGlobFilter=f"{prefix}-*.csv")
