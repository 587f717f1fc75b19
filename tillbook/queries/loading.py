"""Table creation, loading and storage layout, and spreadsheet ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillbook.jobs import layouts, loading, uploads
from tillbook.jobs.validated_load import validated_load
from tillbook.operators.rows import empty_dataframe, union_all
from tillbook.queries import REPORTING_DATE, create_scratch_warehouse
from tillbook.queries.lookups import ROW_COUNTS_SQL
from tillbook.reports import lookups
from tillbook.schema import RETAIL_TABLES
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.warehouse import Warehouse

_LOAD_RUNS = (loading.BASE_TABLES[:3], loading.BASE_TABLES, loading.BASE_TABLES)


def create_retail_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and populate the eleven tables at `location`. Table creation is idempotent."""
    warehouse = Warehouse(spark, location) if location else Warehouse.scratch(spark)
    loading.create_tables(warehouse)
    loading.append_rows(warehouse, read_tables(spark, data_dir))
    loading.create_tables(warehouse)
    return lookups.row_counts(warehouse)


CREATE_RETAIL_TABLES_SQL = f"""
{ROW_COUNTS_SQL}
UNION ALL
SELECT 'employee_audit', 'audit_id,employee_id,name,role,store_id,salary,manager_id,deleted_at', 0
"""


def initial_load_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six base tables in three runs: a partial load, a restart and a no-op rerun."""
    location = Warehouse.scratch(spark).location
    reports = []
    for run_no, table_names in enumerate(_LOAD_RUNS, start=1):
        source_tables = read_tables(spark, data_dir, table_names)
        report = loading.load_if_absent(Warehouse(spark, location), source_tables)
        reports.append(report.select(lit(run_no).alias("run_no"), "*"))
    return union_all(reports)


INITIAL_LOAD_IF_ABSENT_SQL = f"""
SELECT run_no::INT AS run_no, table_name,
    if(run_no = first_run, row_count, 0) AS inserted,
    if(run_no = first_run, 0, row_count) AS skipped,
    row_count AS rows_after
FROM (
    SELECT *, unnest(range(first_run, 4)) AS run_no
    FROM (
        VALUES ('stores', 1), ('employees', 1), ('suppliers', 1),
            ('customers', 2), ('products', 2), ('store_orders', 2)
    ) offered(table_name, first_run)
) JOIN ({ROW_COUNTS_SQL}) USING (table_name)
"""


def validated_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten raw tables, enforcing every constraint, and return outcome counts per table."""
    return validated_load(Warehouse.scratch(spark), read_tables(spark, data_dir))


def layout_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products clustered by name, and read them back."""
    return layouts.cluster_products_by_name(
        create_scratch_warehouse(spark, data_dir, "products")
    )


LAYOUT_PRODUCTS_BY_NAME_SQL = "SELECT * FROM products"


def layout_orders_by_customer_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to a named table clustered by customer and date, and read them back."""
    return layouts.cluster_orders_by_customer(
        create_scratch_warehouse(spark, data_dir, "store_orders")
    )


LAYOUT_ORDERS_BY_CUSTOMER_DATE_SQL = "SELECT * FROM store_orders"


def xlsx_read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed cells of each upload's first sheet, for inspection before loading."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return uploads.inspect_workbooks(Warehouse.scratch(spark), workbooks)


def xlsx_unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that are not complete workbooks, each with its error."""
    warehouse = Warehouse.scratch(spark)
    uploads.inspect_workbooks(warehouse, read_table(spark, data_dir, "workbooks"))
    return warehouse[uploads.UNREADABLE]


def xlsx_load_orders(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Load the order spreadsheets, and return the loaded orders with their file_id."""
    result = _load_uploads(spark, data_dir, "store_orders", today=today)
    empty_df = empty_dataframe(
        spark, RETAIL_TABLES["store_orders"].struct.add("file_id", "long")
    )
    return result.rows.get("store_orders", empty_df)


def xlsx_load_items_with_stock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load item spreadsheets with the stock check: each is loaded, out_of_stock or invalid."""
    files = _load_uploads(spark, data_dir, "order_items", guard_stock=True).files
    status = col("status")
    status = when(status.isin("loaded", "out_of_stock"), status).otherwise("invalid")
    return files.select(
        "file_id", status.alias("status"), "short_product_id", "rows_loaded"
    )


def _load_uploads(
    spark: SparkSession, data_dir: str, table: str, **options
) -> uploads.UploadResult:
    parent_tables = [field.parent for field in RETAIL_TABLES[table].foreign_keys]
    warehouse = create_scratch_warehouse(spark, data_dir, table, *parent_tables)
    workbooks = read_table(spark, data_dir, "workbooks").filter(
        col("target_table") == table
    )
    return uploads.load_workbooks(warehouse, workbooks, [table], **options)
