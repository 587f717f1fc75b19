"""Tests for workbook parsing and for CSV and XLSX export round trips."""

import csv
import zipfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.support.frames import assert_rows_equal, create_df, listed, force_small_tasks
from tests.support.odd_chain import NAMES
from tests.support.workbooks import read_cell_values, build_xlsx_package, build_workbook
from tillbook.jobs.exports import (
    ARCHIVE_DIR,
    CUSTOMER_SPENDING_EXPORT,
    read_export,
    write_export,
)
from tillbook.jobs.uploads import UNREADABLE, inspect_workbooks
from tillbook.sources.warehouse import Warehouse
from tillbook.sources.xlsx_reader import read_sheet_rows, explode_typed_cells
from tillbook.sources.xlsx_writer import MAX_SHEET_ROWS, write_xlsx

EDGE_CASE_STRINGS = [
    *NAMES,
    "\\",
    '"',
    '""',
    "\r",
    "a\rb",
    "\t",
    "\x00\x1f",
    "﻿",
    "\xa0",
    "Customer Name",
]
SPENDING_ROWS = [
    (name, Decimal(10**20 - index) / 100)
    for index, name in enumerate(EDGE_CASE_STRINGS)
]
SPENDING_ROWS = [("no total", None), *SPENDING_ROWS, ("refund", Decimal("-0.50"))]


def spending(spark):
    df = create_df(spark, CUSTOMER_SPENDING_EXPORT.columns, SPENDING_ROWS)
    return df.orderBy(df.total_spending.desc_nulls_first())


def create_files_df(spark, *contents):
    return create_df(spark, "file_id int, content binary", enumerate(contents))


def test_parses_all_cell_types(spark):
    shared_strings = (
        "<si><r><t>Ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows_xml = """
    <row r="2">
        <c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"/>
        <c r="AB2" t="inlineStr"><is><t> 007_x000D_</t></is></c>
    </row>
    <row>
        <c s="1"><v>45838.9</v></c><c s="2"><v>45838</v></c><c s="3"><v>45838</v></c>
        <c><f>1+1</f><v>2E0</v></c><c t="str"><f>A2</f><v>x</v></c><c><f>B1</f></c>
        <c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c s="1"><v>1E9</v></c>
    </row>"""
    workbook_1904 = build_xlsx_package(
        '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert_rows_equal(
        explode_typed_cells(
            read_sheet_rows(
                create_files_df(
                    spark, build_xlsx_package(rows_xml, shared_strings), workbook_1904
                )
            )
        ),
        [
            (0, 2, 1, "Rich ", None, None),
            (0, 2, 2, "", None, None),
            (0, 2, 28, " 007\r", None, None),
            (0, 3, 1, None, None, date(2025, 6, 30)),
            (0, 3, 2, None, None, date(2025, 6, 30)),
            (0, 3, 3, None, 45838.0, None),
            (0, 3, 4, None, 2.0, None),
            (0, 3, 5, "x", None, None),
            (0, 3, 7, "TRUE", None, None),
            (0, 3, 8, "#N/A", None, None),
            (0, 3, 9, None, 1e9, None),
            (1, 1, 1, None, None, date(1904, 1, 2)),
        ],
    )


def test_corrupt_files_are_recorded_as_unreadable_and_yield_no_cells(spark):
    # The corrupt files below are deliberately malformed test inputs.
    valid_file = build_workbook(["id"], [1])
    row_xml = "<row><c><v>1</v></c></row>"
    corrupt_files = [
        None,
        b"",
        b"id\n1\n",
        valid_file[:-30],
        valid_file[:300] + bytes(len(valid_file) - 900) + valid_file[-600:],
    ]
    corrupt_files += [
        build_xlsx_package(row_xml + "<row>"),
        build_xlsx_package(row_xml + '<row><c t="s"><v>5</v></c></row>'),
    ]
    warehouse = Warehouse.scratch(spark)
    cells_df = inspect_workbooks(
        warehouse, create_files_df(spark, valid_file, *corrupt_files)
    )
    assert {row[0] for row in listed(cells_df)} == {0}
    assert {row[0] for row in listed(warehouse[UNREADABLE])} == set(
        range(1, len(corrupt_files) + 1)
    )


def test_csv_export_preserves_text_and_row_order_for_external_readers(spark, tmp_path):
    with force_small_tasks(spark, 5):
        write_export(spending(spark), CUSTOMER_SPENDING_EXPORT, str(tmp_path))
    part_files = sorted((tmp_path / "customer_total_spending").glob("*.csv"))
    all_rows = []
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["Customer Name", "Total Spending"]
        all_rows += rows
    assert len(part_files) > 1
    assert all_rows == [
        [name, "" if total is None else f"{total:.2f}"] for name, total in SPENDING_ROWS
    ]
    assert_rows_equal(
        read_export(spark, CUSTOMER_SPENDING_EXPORT, str(tmp_path)), SPENDING_ROWS
    )


def test_xlsx_export_preserves_text_and_decimal_precision(spark, tmp_path):
    write_export(spending(spark), CUSTOMER_SPENDING_EXPORT, str(tmp_path), " xLsX")
    assert_rows_equal(
        read_export(spark, CUSTOMER_SPENDING_EXPORT, str(tmp_path), "xlsx"),
        SPENDING_ROWS,
    )
    [part_file] = (tmp_path / "customer_total_spending").glob("*.xlsx")
    with zipfile.ZipFile(part_file) as archive:
        assert archive.testzip() is None
        assert b'name="Customer Spending"' in archive.read("xl/workbook.xml")
    cells = read_cell_values(part_file.read_bytes())
    assert (cells[1, 1], cells[1, 2], cells[3, 2]) == (
        *CUSTOMER_SPENDING_EXPORT.headers,
        SPENDING_ROWS[1][1],
    )
    assert (2, 2) not in cells
    assert {"007", "=1+1"} <= set(cells.values())


def test_write_xlsx_splits_rows_across_files_in_order(spark, tmp_path):
    df = spark.range(0, 60, numPartitions=4).filter("id >= 15")
    write_xlsx(df, str(tmp_path / "ids"), "Ids", rows_per_file=4)
    sheets = [
        read_cell_values(part_file.read_bytes())
        for part_file in sorted((tmp_path / "ids").glob("part-*"))
    ]
    assert all(sheet[1, 1] == "id" and len(sheet) <= 5 for sheet in sheets)
    assert [value for sheet in sheets for value in list(sheet.values())[1:]] == list(
        range(15, 60)
    )
    with pytest.raises(ValueError, match="a sheet holds"):
        write_xlsx(df, str(tmp_path / "more"), "Ids", rows_per_file=MAX_SHEET_ROWS)


def test_empty_report_or_unknown_format_writes_nothing(spark, tmp_path):
    write_export(
        spending(spark).filter("false"), CUSTOMER_SPENDING_EXPORT, str(tmp_path)
    )
    with pytest.raises(ValueError, match="unknown file format"):
        write_export(spending(spark), CUSTOMER_SPENDING_EXPORT, str(tmp_path), "pdf")
    assert list(tmp_path.iterdir()) == []
    assert listed(read_export(spark, CUSTOMER_SPENDING_EXPORT, str(tmp_path))) == []


def test_export_overwrites_only_previous_export_of_same_format(spark, tmp_path):
    base_path = str(tmp_path)
    export_dir = tmp_path / CUSTOMER_SPENDING_EXPORT.folder
    with force_small_tasks(spark, 5):
        for file_format in ("csv", "xlsx"):
            write_export(
                spending(spark), CUSTOMER_SPENDING_EXPORT, base_path, file_format
            )
    (export_dir / "part-00000.csv").write_text("someone else's file")
    write_export(spending(spark).limit(1), CUSTOMER_SPENDING_EXPORT, base_path)

    assert len(list(tmp_path.rglob("*.csv"))) == 2
    assert (export_dir / "part-00000.csv").read_text() == "someone else's file"
    assert_rows_equal(
        read_export(spark, CUSTOMER_SPENDING_EXPORT, base_path), SPENDING_ROWS[:1]
    )
    assert_rows_equal(
        read_export(spark, CUSTOMER_SPENDING_EXPORT, base_path, "xlsx"), SPENDING_ROWS
    )


def test_empty_or_failing_report_preserves_previous_export(spark, tmp_path):
    report_df = spending(spark)
    write_export(report_df, CUSTOMER_SPENDING_EXPORT, str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    write_export(report_df.limit(0), CUSTOMER_SPENDING_EXPORT, str(tmp_path))
    with pytest.raises(PySparkException, match="no good"):
        failing_df = report_df.filter(raise_error(lit("no good")).isNull())
        write_export(failing_df, CUSTOMER_SPENDING_EXPORT, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_uncommitted_files_from_another_run_are_archived_not_deleted(spark, tmp_path):
    export_dir = tmp_path / CUSTOMER_SPENDING_EXPORT.folder
    export_dir.mkdir()
    uncommitted_file = export_dir / f"{export_dir.name}-000007-0000000.csv"
    uncommitted_file.write_text("left by a run that stopped")
    assert read_export(spark, CUSTOMER_SPENDING_EXPORT, str(tmp_path)).isEmpty()
    write_export(spending(spark), CUSTOMER_SPENDING_EXPORT, str(tmp_path))

    [archived_file] = (tmp_path / ARCHIVE_DIR).rglob("*.csv")
    assert (archived_file.read_text(), uncommitted_file.exists()) == (
        "left by a run that stopped",
        False,
    )
    assert_rows_equal(
        read_export(spark, CUSTOMER_SPENDING_EXPORT, str(tmp_path)), SPENDING_ROWS
    )
