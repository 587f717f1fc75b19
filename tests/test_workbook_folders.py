"""Tests for reading a directory of many small workbooks."""

from tests.support.frames import assert_rows_equal, configured
from tests.support.workbooks import build_workbook
from tillbook.sources.xlsx_reader import read_workbook_files


def test_small_files_are_read_once_and_compacted_into_few_partitions(spark, tmp_path):
    contents = {
        tmp_path / f"{n}.xlsx": build_workbook(["order_id"], [n]) for n in range(120)
    }
    contents[tmp_path / "empty.xlsx"] = None
    for path, content in contents.items():
        path.write_bytes(content or b"")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        files = read_workbook_files(spark, str(tmp_path))
        assert files.filter("content IS NOT NULL").rdd.getNumPartitions() <= 8
    for path in contents:
        path.write_bytes(build_workbook(["changed"]))
    assert_rows_equal(
        files, [(path.as_uri(), content) for path, content in contents.items()]
    )
