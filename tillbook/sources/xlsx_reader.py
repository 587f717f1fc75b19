"""Read the first sheet of many XLSX workbooks in parallel on the executors.

Python only parses each file into raw cells; casting, validation and joins are left to Spark.
Workbooks are not splittable, so the unit of parallelism is the file, which the format limits to
1,048,576 rows per sheet.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    date_add,
    explode,
    floor,
    get,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.rows import align_to_schema
from tillbook.sources.scratch import materialize

HEADER_ROW = 1
WORKBOOK_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
}

# Epoch for Excel serial dates, and the offset for workbooks that use the 1904 date system.
_EXCEL_EPOCH = date(1899, 12, 30)
_DAYS_TO_1904 = 1462
# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 37), *range(50, 59)}

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CELL_TYPE = pa.struct(
    {
        "column_no": pa.int32(),
        "label": pa.string(),
        "text": pa.string(),
        "number": pa.string(),
        "day": pa.float64(),
    }
)
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "row_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(_CELL_TYPE),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
# Spark assigns even a tiny file a 4 MB open cost, so an input split holds only a few dozen files.
_SPLITS_PER_TASK = 64


def file_uri() -> Column:
    """Return the source file URI as `file_id`, normalized to match Spark's file listing.

    Filters on this column prune files from the scan.
    """
    return regexp_replace("_metadata.file_path", "^([^/]+):/(?!/)", "$1:///").alias(
        "file_id"
    )


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the XLSX files at `path` as `file_id` (URI) and `content` (null if empty).

    Each source file is opened once. Later passes read a few compacted files, with large and small
    workbooks evenly distributed, and see the same snapshot even if the directory changes.
    """
    files_df = (
        spark.read.format("binaryFile").options(**WORKBOOK_READ_OPTIONS).load(path)
    )
    num_partitions = files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK
    coalesced_df = files_df.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )
    compacted_df = materialize(
        coalesced_df.select(file_uri(), "content").repartition("file_id")
    )
    return compacted_df.unionByName(_find_empty_files(files_df, compacted_df))


def find_empty_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Return only the zero-byte files among those `read_workbook_files` would return."""
    files_df = (
        spark.read.format("binaryFile").options(**WORKBOOK_READ_OPTIONS).load(path)
    )
    return _find_empty_files(files_df, files_df.select(file_uri()))


def _find_empty_files(files_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Find empty files by anti-joining the file listing with the scanned files.

    Spark lists empty files but produces no rows for them. The listing is sent from Spark's file
    index to the executors without passing through Python.
    """
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    index = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    paths = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(index)
    ).rdd()
    listing = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listing = DataFrame(listing.toDF(), spark).toDF("file_id")
    empty_files_df = listing.join(scanned_df, "file_id", "anti")
    return materialize(empty_files_df).withColumn("content", lit(None).cast("binary"))


def repartition_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Repartition workbooks across all cores if Spark's size-based splits would leave some idle.

    Parsing is far more expensive than the file sizes suggest. Large inputs are not shuffled.
    """
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if workbooks_df.rdd.getNumPartitions() >= parallelism:
        return workbooks_df
    return workbooks_df.repartition(parallelism, "file_id")


def read_sheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Replace `content` with the first sheet's parsed rows: row_no, header, cells and error.

    Every file yields a header row, even if it is blank; an unreadable file yields only that row,
    with `error` set. Blank cells and other blank rows are skipped. Each cell has a `column_no`, a
    `label` (its trimmed, lowercase column header), and either `text` or `number` (the raw numeric
    string). Date-formatted numbers also have the serial date `day`, used by `cell_date`.
    """
    extra_cols = [name for name in workbooks_df.columns if name != "content"]

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, rows = [], []
            for position, content in enumerate(batch["content"], start=1):
                try:
                    sheet_rows = _parse_first_sheet(content.as_py() or b"")
                except _CORRUPT_FILE_ERRORS as error:
                    sheet_rows = [
                        (HEADER_ROW, [], [], f"{type(error).__name__}: {error}")
                    ]
                rows += sheet_rows
                file_indices += [position - 1] * len(sheet_rows)
                if len(rows) >= _ROWS_PER_BATCH or position == len(batch):
                    cols = pa.array(rows, pa.struct(_SHEET_ROW_SCHEMA)).flatten()
                    meta = batch.select(extra_cols).take(file_indices)
                    yield pa.record_batch(
                        meta.columns + cols, extra_cols + _SHEET_ROW_SCHEMA.names
                    )
                    file_indices, rows = [], []

    fields = [
        *workbooks_df.select(extra_cols).schema,
        *from_arrow_schema(_SHEET_ROW_SCHEMA),
    ]
    return workbooks_df.mapInArrow(parse_workbooks, StructType(fields))


def find_cell(field: str, value: str | int) -> Column:
    """Return the cell whose `field` (`label` or `column_no`) equals `value`, or null if blank."""
    position = array_position(col("cells")[field], value)
    return get("cells", position.cast("int") - 1)


def cell_date(cell: Column) -> Column:
    """Convert a date-formatted cell to a date, dropping the time. Return null for other cells."""
    min_day = (date.min - _EXCEL_EPOCH).days
    max_day = (date.max - _EXCEL_EPOCH).days
    in_range = (cell["day"] >= min_day) & (cell["day"] < max_day + 1)
    return when(in_range, date_add(lit(_EXCEL_EPOCH), floor(cell["day"]).cast("int")))


def explode_typed_cells(rows_df: DataFrame) -> DataFrame:
    """Explode to one row per cell, with column_no and text_value, number_value or date_value."""
    cell = col("cell")
    typed_cols = {
        "column_no": cell["column_no"],
        "text_value": cell["text"],
        "number_value": when(
            cell_date(cell).isNull(), cell["number"].try_cast("double")
        ),
        "date_value": cell_date(cell),
    }
    cells_df = rows_df.withColumn("cell", explode("cells")).withColumns(typed_cols)
    return cells_df.drop("header", "cells", "error", "cell")


def read_xlsx(
    spark: SparkSession, path: str, struct: StructType, prefix: str = "part"
) -> DataFrame:
    """Read the data rows of the `<prefix>-*` workbooks at `path`, matching columns by position.

    Intended for files with a known layout, such as exports: an unreadable file fails the job.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{prefix}-*.xlsx")
        .load(path)
    )
    rows_df = read_sheet_rows(df.select("path", "content"))
    failure = raise_error(concat_ws(": ", "path", "error"))
    is_data_row = when(col("error").isNull(), col("row_no") > HEADER_ROW).otherwise(
        failure
    )
    cells = (
        find_cell("column_no", column_no) for column_no in range(1, len(struct) + 1)
    )
    values = [coalesce(cell["text"], cell["number"]) for cell in cells]
    return align_to_schema(
        rows_df.where(is_data_row).select(values).toDF(*struct.names), struct
    )


def _parse_first_sheet(content: bytes) -> list[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _related_parts(package, "")["officeDocument"]
        parts = _related_parts(package, workbook_part)
        workbook = ElementTree.fromstring(package.read(workbook_part))
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        sheet_part = [
            parts[value] for name, value in sheet.items() if name.endswith("}id")
        ][0]
        date1904_flags = [
            props.get("date1904") for props in workbook.findall("{*}workbookPr")
        ]
        day_offset = _DAYS_TO_1904 if {"1", "true"} & set(date1904_flags) else 0
        shared_strings, date_styles = [], set()
        if "sharedStrings" in parts:
            sst_root = ElementTree.fromstring(package.read(parts["sharedStrings"]))
            shared_strings = [
                _join_text_runs(el) for el in sst_root if el.tag.endswith("}si")
            ]
        if "styles" in parts:
            date_styles = _date_styles(
                ElementTree.fromstring(package.read(parts["styles"]))
            )

        rows, labels, row_no = {HEADER_ROW: []}, {}, 0
        for _, element in ElementTree.iterparse(package.open(sheet_part)):
            if not element.tag.endswith("}row"):
                continue
            row_no = int(element.get("r", row_no + 1))
            for column_no, text, number, style in _iter_non_empty_cells(
                element, shared_strings
            ):
                if row_no == HEADER_ROW:
                    labels[column_no] = (number or text).strip(" ").lower()
                day = (
                    float(number) + day_offset
                    if number and style in date_styles
                    else None
                )
                cell = (column_no, labels.get(column_no), text, number, day)
                rows.setdefault(row_no, []).append(cell)
            element.clear()
    if not 0 < min(rows) <= max(rows) < 2**31:
        raise ValueError("row number out of range")
    header = list(labels.values())
    return [(row_no, header, cells, None) for row_no, cells in rows.items()]


def _iter_non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple]:
    """Yield (column number, text, number, style) for each non-empty cell."""
    namespace = row.tag.removesuffix("row")
    column_no = 0
    for cell in row.findall(namespace + "c"):
        column_no = (
            _column_number(cell.get("r")) if "r" in cell.attrib else column_no + 1
        )
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            for inline_string in cell.findall(namespace + "is"):
                yield column_no, _join_text_runs(inline_string), None, None
        elif cell_type == "n" and raw_value:
            yield column_no, None, raw_value, cell.get("s", "0")
        elif cell_type == "s" and raw_value:
            yield column_no, shared_strings[int(raw_value)], None, None
        elif cell_type == "b" and raw_value:
            yield column_no, "TRUE" if raw_value == "1" else "FALSE", None, None
        elif cell_type == "d" and raw_value:
            yield column_no, raw_value.partition("T")[0], None, None
        elif cell_type in ("str", "e") and raw_value is not None:
            yield column_no, _unescape(raw_value), None, None


def _column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"bad cell address {address}")
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + int(letter, 36) - 9
    return column_no


def _join_text_runs(element: ElementTree.Element) -> str:
    namespace = element.tag[:-2]
    text_nodes = element.findall(namespace + "t") or element.findall(
        f"{namespace}r/{namespace}t"
    )
    return "".join(_unescape(node.text or "") for node in text_nodes)


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _related_parts(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    parts = {}
    for rel in rels:
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        codes = set(
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        )
        has_month = "m" in codes and not codes & {"h", "s"}
        is_date[int(custom_format.attrib["numFmtId"])] = (
            bool(codes & {"d", "y"}) or has_month
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }
