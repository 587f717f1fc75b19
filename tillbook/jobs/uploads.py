"""Load spreadsheets into the retail tables. See `quality.files` for the file rejection rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    isnotnull,
    isnull,
    lit,
    sha2,
    split,
    when,
)
from pyspark.sql.types import StructType

from tillbook.jobs.stock import with_updated_stock
from tillbook.operators.rows import empty_dataframe, union_all
from tillbook.quality.files import (
    validate_files,
    reject_unknown_target_files,
    select_accepted_rows,
)
from tillbook.quality.sheets import parse_sheet_rows
from tillbook.schema import RETAIL_TABLES, iter_load_stages
from tillbook.session import run_in_parallel
from tillbook.sources import xlsx_reader
from tillbook.sources.scratch import materialize, materialize_with_metrics
from tillbook.sources.warehouse import Warehouse

LOG = "upload_log"
ORIGINS = "upload_origins"
REJECTED = "rejected_workbooks"
UNREADABLE = "unreadable_workbooks"

_ORIGIN = (
    StructType()
    .add("target_table", "string")
    .add("row_key", "long")
    .add("file", "string")
)
_IDENTITY = ["file", "digest", "target_table"]
_VERDICT = ["status", "reason", "short_product_id", "rows_loaded"]
_LOG_COLUMNS = (
    "file string, digest string, target_table string, status string, reason string,"
    " short_product_id long, rows_loaded long, attempts int"
)


@dataclass(frozen=True)
class UploadResult:
    """The result of a workbook load.

    files: one row per file_id with status, reason, short_product_id, rows_loaded, cumulative
           `attempts`, and `judged_now`, which is false if the result was read from the log.
    rows:  the rows loaded in this run, with their file_id, for each table with files to validate.
    """

    files: DataFrame
    rows: Mapping[str, DataFrame]


def inspect_workbooks(warehouse: Warehouse, workbooks: DataFrame) -> DataFrame:
    """Return the typed cells of each file's first sheet, regardless of schema, without loading it.

    Unreadable files produce no cells and are recorded in the `unreadable_workbooks` table.
    """
    rows = xlsx_reader.read_sheet_rows(
        xlsx_reader.repartition_workbooks(workbooks.select("file_id", "content"))
    )
    readable, unreadable = warehouse.split(UNREADABLE, rows, isnull("error"))
    warehouse.commit(replace={UNREADABLE: unreadable.only(["file_id", "error"])})
    return xlsx_reader.explode_typed_cells(readable.read(warehouse.spark))


def load_folder(
    warehouse: Warehouse,
    path: str,
    table: str | None = None,
    targets: Sequence[str] = tuple(RETAIL_TABLES),
    today: date | None = None,
    guard_stock: bool = False,
    retry_refused: bool = False,
) -> DataFrame:
    """Recursively load the XLSX files at `path`, in path order, and return each file's status.

    The target table is `table` if given, otherwise the name of each file's parent folder.
    """
    files = xlsx_reader.read_workbook_files(warehouse.spark, path)
    target = lit(table) if table else element_at(split("file_id", "/"), -2)
    workbooks = files.withColumn("target_table", target)
    targets = [table] if table else targets
    return load_workbooks(
        warehouse, workbooks, targets, today, guard_stock, retry_refused=retry_refused
    ).files


def load_workbooks(
    warehouse: Warehouse,
    workbooks: DataFrame,
    targets: Sequence[str] = tuple(RETAIL_TABLES),
    today: date | None = None,
    guard_stock: bool = False,
    chained: bool = False,
    retry_refused: bool = False,
    final: bool = True,
) -> UploadResult:
    """Load workbooks (file_id, target_table, content) in a single commit.

    With `guard_stock`, order items require sufficient stock and decrement it. With `chained`,
    foreign keys may reference rows that earlier files in this load added to other tables;
    otherwise they may only reference existing rows.

    Each file's result is logged to `upload_log`. A file already logged with the same id and content
    is reported but not reloaded, so reruns are idempotent. With `retry_refused`, rejected files are
    revalidated against the current tables. `upload_origins` records the source file of each key,
    and `rejected_workbooks` quarantines the files that remain rejected, with their latest reason.
    """
    if unknown := sorted(set(targets) - RETAIL_TABLES.keys()):
        raise ValueError(f"no retail table: {', '.join(unknown)}")
    has_valid_target = col("target_table").isin(list(targets)).eqNullSafe(True)
    is_pending = col("judged_now")
    manifest, metrics = materialize_with_metrics(
        _with_logged_status(warehouse, workbooks, retry_refused),
        tables=collect_set(when(is_pending & has_valid_target, col("target_table"))),
        misdirected=count_if(is_pending & ~has_valid_target),
        settled=count_if(~is_pending),
        retried=count_if(is_pending & (col("attempts") > 1)),
    )

    def read_pending_sheets(condition: Column) -> DataFrame:
        files = xlsx_reader.repartition_workbooks(
            workbooks.filter(condition).select("file_id", "content")
        )
        if metrics["settled"]:
            files = files.join(manifest.filter(is_pending), "file_id", "semi")
        return xlsx_reader.read_sheet_rows(files)

    unknown_target_results = empty_dataframe(
        warehouse.spark, manifest.select("file_id", *_VERDICT).schema
    )
    if metrics["misdirected"]:
        unknown_target_results = materialize(
            reject_unknown_target_files(read_pending_sheets(~has_valid_target))
        )
    parsed = {
        name: parse_sheet_rows(
            read_pending_sheets(col("target_table") == name), RETAIL_TABLES[name], today
        )
        for name in metrics["tables"]
    }
    file_results, loaded = _validate_files(warehouse, parsed, guard_stock, chained)
    processed = manifest.filter(is_pending).drop(*_VERDICT)
    processed = processed.join(
        union_all([unknown_target_results, *file_results]), "file_id"
    )

    append = {name: rows.drop("file_id") for name, rows in loaded.items()}
    append |= _build_audit_records(processed, workbooks, loaded)
    replace = {}
    for name in (LOG, REJECTED) if metrics["retried"] else ():
        unchanged = warehouse[name].join(manifest.filter(is_pending), _IDENTITY, "anti")
        replace[name] = unchanged.unionByName(append.pop(name))
    if guard_stock and "order_items" in append:
        empty_products = empty_dataframe(
            warehouse.spark, RETAIL_TABLES["products"].struct
        )
        products = warehouse.get("products", empty_products).unionByName(
            append.pop("products", empty_products)
        )
        replace["products"] = _deduct_sold_stock(products, append["order_items"])
    warehouse.commit(replace=replace, append=append, final=final)
    report = processed.unionByName(manifest.filter(~is_pending))
    return UploadResult(
        report.select("file_id", *_VERDICT, "attempts", "judged_now"), loaded
    )


def extract_upload_keys(workbooks: DataFrame, table: str) -> DataFrame:
    """Return the primary keys in the files targeting `table`, even if they would be rejected."""
    files = workbooks.filter(col("target_table") == table).select("file_id", "content")
    sheets = xlsx_reader.read_sheet_rows(xlsx_reader.repartition_workbooks(files))
    return parse_sheet_rows(sheets, RETAIL_TABLES[table]).select(
        RETAIL_TABLES[table].key
    )


def _with_logged_status(
    warehouse: Warehouse, workbooks: DataFrame, retry_refused: bool
) -> DataFrame:
    """Return each file's log key, logged result, attempts and `judged_now`, without its content."""
    file = col("file_id").cast("string")
    digest = sha2(coalesce("content", lit(b"")), 256)
    target = coalesce("target_table", lit(""))
    files = workbooks.select("file_id", file, digest, target).toDF(
        "file_id", *_IDENTITY
    )
    log = warehouse.get(
        LOG, empty_dataframe(warehouse.spark, StructType.fromDDL(_LOG_COLUMNS))
    )
    is_pending = (
        ~col("status").eqNullSafe("loaded") if retry_refused else isnull("status")
    )
    attempts = coalesce("attempts", lit(0)) + is_pending.cast("int")
    joined = files.join(log, _IDENTITY, "left")
    return joined.withColumns({"attempts": attempts, "judged_now": is_pending})


def _validate_files(
    warehouse: Warehouse,
    parsed: Mapping[str, DataFrame],
    guard_stock: bool,
    chained: bool,
) -> tuple[list[DataFrame], dict[str, DataFrame]]:
    """Validate each table's parsed rows and return the per-file results and accepted rows."""
    tables = {
        name: (
            warehouse[name]
            if name in warehouse
            else empty_dataframe(warehouse.spark, table.struct)
        )
        for name, table in RETAIL_TABLES.items()
        if any(name in (target, *RETAIL_TABLES[target].parents) for target in parsed)
    }

    def validate_table(name: str) -> tuple[DataFrame, DataFrame]:
        rows = materialize(parsed[name])
        files = validate_files(rows, RETAIL_TABLES[name], tables, guard_stock)
        return files, select_accepted_rows(rows, files).drop("row_no")

    file_results, loaded = [], {}
    for stage in iter_load_stages(list(parsed)) if chained else [parsed]:
        for name, (files, rows) in run_in_parallel(
            warehouse.spark, validate_table, stage
        ):
            file_results.append(files)
            loaded[name] = rows
            if chained:
                tables[name] = tables[name].unionByName(rows, allowMissingColumns=True)
    return file_results, loaded


def _build_audit_records(
    processed: DataFrame, workbooks: DataFrame, loaded: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the new rows for the upload log, quarantine and lineage tables."""
    rejected = processed.filter(col("status") != "loaded")
    rejected = workbooks.select("file_id", "content").join(rejected, "file_id")
    file = col("file_id").cast("string")
    origins = [
        rows.select(lit(name), RETAIL_TABLES[name].key, file).toDF(*_ORIGIN.names)
        for name, rows in loaded.items()
        if RETAIL_TABLES[name].key
    ]
    return {
        LOG: processed.select(*_IDENTITY, *_VERDICT, "attempts"),
        REJECTED: rejected.select(*_IDENTITY, "status", "reason", "content"),
        ORIGINS: union_all(
            [empty_dataframe(processed.sparkSession, _ORIGIN), *origins]
        ),
    }


def _deduct_sold_stock(products: DataFrame, items: DataFrame) -> DataFrame:
    has_all_quantities = bool_and(isnotnull("quantity"))
    sold = items.groupBy("product_id").agg(
        when(has_all_quantities, F.sum("quantity")).alias("units")
    )
    remaining_stock = (col("stock") - col("units")).alias("stock")
    stock = products.join(sold, "product_id").select("product_id", remaining_stock)
    return with_updated_stock(products, stock)
