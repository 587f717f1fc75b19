"""Write a DataFrame as a directory of XLSX workbooks, built on the executors."""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from tillbook.sources.folder import Folder

MAX_SHEET_ROWS = 1_048_576
DEFAULT_ROWS_PER_FILE = 250_000

# Boilerplate for a single-sheet Office Open XML package.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_CONTENT_TYPES = (
    f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
    f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml"'
    f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml"'
    f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)

# Characters that XML cannot round-trip, and literal text that would be read as an escape sequence.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9a-fA-F]{4})")


def write_xlsx(
    df: DataFrame,
    path: str,
    sheet_name: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    prefix: str = "part",
) -> None:
    """Write single-sheet workbooks named `<prefix>-<number>.xlsx`, each with a header row.

    Row order is preserved across files sorted by name. Numeric columns are written as number
    cells, all other columns as text cells, and nulls as blank cells.

    Spark has no binary file writer, so each workbook goes through the text writer as a single
    line. This ensures that retried tasks are committed exactly once on any file system.
    """
    if not 0 < rows_per_file < MAX_SHEET_ROWS:
        raise ValueError(
            f"a sheet holds between 1 and {MAX_SHEET_ROWS - 1} rows below its header"
        )
    headers = df.columns
    numeric_flags = [isinstance(field.dataType, NumericType) for field in df.schema]

    def serialize_workbooks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for first_row in records:
            sheet_rows = chain([first_row], islice(records, rows_per_file - 1))
            content = _build_workbook(
                sheet_name, _sheet_xml(headers, numeric_flags, sheet_rows)
            )
            yield pa.record_batch({"line": [content.removesuffix(b"\n")]})

    lines = df.select([df[i].cast("string") for i in range(len(headers))]).toDF(
        *headers
    )
    lines = lines.mapInArrow(serialize_workbooks, "line binary").select(
        col("line").cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", 1)
    write_fn = partial(writer.text, compression="none", lineSep="\n")
    Folder(df.sparkSession, path).add_parts(write_fn, prefix, "xlsx")


def _build_workbook(sheet_name: str, sheet_xml: Iterable[str]) -> bytes:
    def build_rels_xml(type_: str, target: str) -> str:
        return (
            f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{_RELATIONSHIP_NAMESPACE}/{type_}" Target="{target}"/>'
            "</Relationships>"
        )

    parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": build_rels_xml("officeDocument", "xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}"><sheets>'
            f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/worksheets/sheet1.xml": "".join(sheet_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        # Use the ZIP comment to make the text writer's trailing newline part of the archive.
        package.comment = b"\n"
        for name, xml in parts.items():
            package.writestr(name, _XML_DECLARATION + xml)
    return buffer.getvalue()


def _sheet_xml(
    headers: Sequence[str],
    numeric_flags: Sequence[bool],
    rows: Iterable[Sequence[str | None]],
) -> Iterator[str]:
    columns = [_column_letters(column_no) for column_no in range(1, len(headers) + 1)]
    yield f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>'
    for row_no, values in enumerate(chain([headers], rows), start=1):
        cells = (
            _cell_xml(f"{column}{row_no}", value, is_numeric and row_no > 1)
            for column, value, is_numeric in zip(columns, values, numeric_flags)
            if value is not None
        )
        yield f'<row r="{row_no}">{"".join(cells)}</row>'
    yield "</sheetData></worksheet>"


def _cell_xml(address: str, value: str, is_numeric: bool) -> str:
    if is_numeric and value[-1].isdigit():
        return f'<c r="{address}"><v>{value}</v></c>'
    text = escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", value))
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)
