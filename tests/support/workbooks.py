"""Test helpers that build and read XLSX workbooks without the library's reader and writer."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
EXCEL_EPOCH = date(1899, 12, 30)

# Style 1 is a built-in date, 2 a custom date, and 3 a number whose literal text contains d and y.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def build_xlsx_package(
    sheet_data: str, shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX package with the given row XML in its first sheet, stored as sheet2.xml."""

    def build_relationships_xml(targets: Mapping[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (target, rel_type) in enumerate(targets.items())
        )
        return f"<Relationships>{entries}</Relationships>"

    def build_sheet_xml(rows_xml: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            {
                "worksheets/sheet1.xml": "worksheet",
                "/xl/worksheets/sheet2.xml": "worksheet",
                "styles.xml": "styles",
                "sharedStrings.xml": "sharedStrings",
            }
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row r="1"><c r="A1"><v>404</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(sheet_data),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook(*rows: Sequence) -> bytes:
    """Build a workbook of up to 26 columns from strings, numbers, dates and None (blank cell)."""

    def build_cell_xml(address: str, value: object) -> str:
        if value is None:
            return f'<c r="{address}" s="3"/>'
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    xml_rows = []
    for row_num, values in enumerate(rows, start=1):
        cells = (
            build_cell_xml(f"{chr(65 + column)}{row_num}", value)
            for column, value in enumerate(values)
        )
        xml_rows.append(f'<row r="{row_num}">{"".join(cells)}</row>')
    return build_xlsx_package("".join(xml_rows))


def read_cell_values(
    content: bytes | None,
) -> dict[tuple[int, int], str | Decimal | date] | None:
    """Return the first sheet's values keyed by (row, column), or None if the file is unreadable."""

    def extract_text(element, tag: str) -> str:
        nodes = element.getElementsByTagName(tag)
        return "".join(child.data for node in nodes for child in node.childNodes)

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        [target] = [
            rel.getAttribute("Target").removeprefix("/xl/")
            for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
            if rel.getAttribute("Id") == sheet_rel_id
        ]
        cells = find_elements(f"xl/{target}", "c")
    except (zipfile.BadZipFile, ExpatError, IndexError):
        return None
    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    styles = [
        style
        for group in find_elements("xl/styles.xml", "cellXfs")
        for style in group.childNodes
    ]
    is_date_style = [
        style.getAttribute("numFmtId") in ("14", "164") for style in styles
    ] or [False]

    values = {}
    for cell in cells:
        column_letter, row = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        position = (int(row), ord(column_letter) - 64)
        raw_value = extract_text(cell, "v")
        if cell.getAttribute("t") == "inlineStr":
            values[position] = extract_text(cell, "t")
        elif cell.getAttribute("t") == "s":
            values[position] = shared_strings[int(raw_value)]
        elif raw_value and is_date_style[int(cell.getAttribute("s") or 0)]:
            values[position] = EXCEL_EPOCH + timedelta(int(Decimal(raw_value)))
        elif raw_value:
            values[position] = Decimal(raw_value)
    return values
