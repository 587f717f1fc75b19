"""Export reports as folders of CSV or XLSX files, written by the executors.

Each export of a report and format creates a new version, `<folder>-<version>-<number>.<format>`.
Files from previous versions are removed only after a marker file marks the new one as complete.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.rows import empty_dataframe
from tillbook.reports import sales
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.folder import Folder
from tillbook.sources.scratch import checkpoint
from tillbook.sources.warehouse import Warehouse
from tillbook.sources.xlsx_reader import read_xlsx
from tillbook.sources.xlsx_writer import write_xlsx

FILE_FORMATS = ("csv", "xlsx")
ARCHIVE_DIR = "_replaced_exports"


@dataclass(frozen=True)
class ExportSpec:
    """Export settings for a report: folder, sheet name, DDL schema and column headers."""

    folder: str
    sheet: str
    columns: str
    headers: tuple[str, ...]


# Downstream consumers identify the two exports by these names.
MONTHLY_REVENUE_EXPORT = ExportSpec(
    folder="monthly_store_revenue",
    sheet="Monthly Revenue",
    columns="store_name string, month string, year int, monthly_revenue decimal(38,2)",
    headers=("Store Name", "Month", "Year", "Monthly Revenue"),
)
CUSTOMER_SPENDING_EXPORT = ExportSpec(
    folder="customer_total_spending",
    sheet="Customer Spending",
    columns="customer_name string, total_spending decimal(38,2)",
    headers=("Customer Name", "Total Spending"),
)


def export_monthly_revenue(
    warehouse: Warehouse, path: str, file_format: str = "CSV"
) -> None:
    """Write revenue per store name and month to the folder `monthly_store_revenue` in `path`."""
    report = sales.monthly_store_revenue(
        warehouse["stores"], warehouse["store_orders"], warehouse["order_items"]
    )
    write_export(report, MONTHLY_REVENUE_EXPORT, path, file_format)


def export_customer_spending(
    warehouse: Warehouse, path: str, file_format: str = "CSV"
) -> None:
    """Write spending per customer name to the folder `customer_total_spending` in `path`."""
    report = sales.customer_spending(
        warehouse["customers"], warehouse["store_orders"], warehouse["order_items"]
    )
    write_export(report, CUSTOMER_SPENDING_EXPORT, path, file_format)


def write_export(
    report: DataFrame, spec: ExportSpec, path: str, file_format: str = "CSV"
) -> None:
    """Write a sorted report so that reading the files in name order preserves the row order.

    The files replace the previous export of this report and format, unless the report is empty or
    fails. Other files are unaffected. Replaced files from an earlier run are never deleted: they
    are archived in the folder `_replaced_exports` in `path`.
    """
    spark = report.sparkSession
    file_format = _normalize_file_format(file_format)
    df = checkpoint(report.toDF(*spec.headers))
    if df.isEmpty():
        return
    folder = Folder(spark, f"{path}/{spec.folder}")
    previous_versions = _list_file_versions(folder, spec, file_format)
    prefix = _build_file_prefix(spec, max(previous_versions.values(), default=0) + 1)
    if file_format == "csv":
        write_csv(df, folder.path, prefix)
    else:
        write_xlsx(df, folder.path, spec.sheet, prefix=prefix)
    folder.add_marker(f"_{prefix}-{file_format}.complete")
    archive = Folder(spark, f"{path}/{ARCHIVE_DIR}/{uuid.uuid4().hex}")
    for name in previous_versions:
        folder.withdraw(name, archive)


def read_export(
    spark: SparkSession, spec: ExportSpec, path: str, file_format: str = "CSV"
) -> DataFrame:
    """Read the latest complete export using the report's original column names.

    Returns an empty DataFrame if there is no complete export.
    """
    file_format = _normalize_file_format(file_format)
    schema = StructType.fromDDL(spec.columns)
    folder = Folder(spark, f"{path}/{spec.folder}")
    versions = _list_file_versions(folder, spec, file_format)
    complete_versions = [
        version for name, version in versions.items() if name.endswith(".complete")
    ]
    if not complete_versions:
        return empty_dataframe(spark, schema)
    reader = read_csv if file_format == "csv" else read_xlsx
    return reader(
        spark, folder.path, schema, _build_file_prefix(spec, max(complete_versions))
    )


def _build_file_prefix(spec: ExportSpec, version: int) -> str:
    return f"{spec.folder}-{version:06d}"


def _list_file_versions(
    folder: Folder, spec: ExportSpec, file_format: str
) -> dict[str, int]:
    """Map each data and marker file name for this report and format to its version."""
    suffix_pattern = rf"(\d+\.{file_format}|{file_format}\.complete)"
    pattern = re.compile(rf"_?{re.escape(spec.folder)}-(\d{{6,}})-{suffix_pattern}")
    return {
        match[0]: int(match[1])
        for match in map(pattern.fullmatch, folder.names())
        if match
    }


def _normalize_file_format(file_format: str) -> str:
    if file_format.strip().lower() not in FILE_FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; choose CSV or XLSX")
    return file_format.strip().lower()
