"""Data-quality checks over the raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.quality import checks, duplicates, rules
from tillbook.schema import RETAIL_TABLES, Field, Table
from tillbook.sources.tables import read_requests, read_table, read_tables


def rule_violation_sql(table: Table, field: Field) -> dict[str, str]:
    """Map each rule type defined on a field to a SQL predicate that matches violating rows."""
    name = field.name
    parent = RETAIL_TABLES.get(field.parent)
    is_duplicate = (
        f"{name} IN (SELECT {name} FROM {table.name} GROUP BY 1 HAVING count(*) > 1)"
    )
    conditions = {
        "primary_key": field.key and f"({name} IS NULL OR {is_duplicate})",
        "unique": field.unique and is_duplicate,
        "not_null": field.required and f"{name} IS NULL",
        "range": field.minimum is not None and f"{name} < {field.minimum}",
        "length": field.max_length and f"length({name}) > {field.max_length}",
        "foreign_key": parent
        and f"({name} IS NOT NULL AND {name} NOT IN (SELECT {parent.key} FROM {parent.name}))",
    }
    return {rule: condition for rule, condition in conditions.items() if condition}


def any_violation_sql(table: Table, rule_kinds: Iterable[str]) -> str:
    """Build a SQL predicate that matches rows violating any of the given rule types."""
    conditions = [
        rule_violation_sql(table, field).get(kind)
        for kind in rule_kinds
        for field in table.fields
    ]
    return " OR ".join(filter(None, conditions)) or "false"


def _violations_sql(rule: str, extra_columns: str = "") -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
            {table.key or "NULL"}::BIGINT AS row_key, {extra_columns.format(field=field)}
        FROM {table.name} WHERE {rule_violation_sql(table, field)[rule]}
        """
        for table in RETAIL_TABLES.values()
        for field in table.fields
        if rule in rule_violation_sql(table, field)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in every table with a primary key."""
    return checks.primary_key_violations(read_tables(spark, data_dir))


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.key} AS row_key,
        if({table.key} IS NULL, 'null_key', 'duplicate_key') AS rule,
        count(*) AS row_count, count(DISTINCT ({", ".join(table.columns)})) AS version_count
    FROM {table.name} GROUP BY {table.key} HAVING count(*) > 1 OR {table.key} IS NULL
    """ for table in RETAIL_TABLES.values() if table.key)


def check_unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and suppliers with a duplicate email or phone."""
    return checks.unique_violations(
        read_tables(spark, data_dir, ["customers", "suppliers"])
    )


CHECK_UNIQUE_CONTACTS_SQL = _violations_sql(
    "unique",
    "{field.name} AS shared_value, count(*) OVER (PARTITION BY {field.name}) AS holder_count",
)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns."""
    return checks.required_violations(read_tables(spark, data_dir))


CHECK_REQUIRED_COLUMNS_SQL = _violations_sql("not_null")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative monetary amounts, negative stock and non-positive item quantities."""
    return checks.range_violations(read_tables(spark, data_dir))


CHECK_VALUE_RANGES_SQL = _violations_sql(
    "range", "{field.name}::DECIMAL(38, 2) AS bad_value"
)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length."""
    return checks.length_violations(read_tables(spark, data_dir))


CHECK_TEXT_LENGTHS_SQL = _violations_sql(
    "length",
    "length({field.name})::INT AS text_length, {field.max_length} AS max_length",
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows whose foreign key has no match in the parent table."""
    return checks.foreign_key_violations(read_tables(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = _violations_sql("foreign_key", "{field.name} AS missing_id")


def integrity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate constraints, per table and rule type."""
    return checks.integrity_scorecard(read_tables(spark, data_dir))


INTEGRITY_SCORECARD_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{rule}' AS rule, count(*) AS rows_checked,
        count(*) FILTER ({any_violation_sql(table, [rule])}) AS rows_failing
    FROM {table.name}
    """ for table in RETAIL_TABLES.values() for rule in checks.RULE_KINDS)


def conform_order_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw order date and amount strings to their schema types, flagging parse failures."""
    parsed = rules.parse_order_values(read_requests(spark, data_dir, "insert_order"))
    return parsed.select(
        "request_id", "order_date", "date_status", "total_amount", "amount_status"
    )


CONFORM_ORDER_TYPES_SQL = r"""
WITH trimmed AS (
    SELECT DISTINCT request_id, trim(date_text, ' ') AS day, trim(amount_text, ' ') AS amount,
        regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001' AS is_date,
        regexp_full_match(amount, '[+-]?\d+(\.\d+)?') AS is_number
    FROM change_requests WHERE request_type = 'insert_order'
)
SELECT request_id,
    if(is_date, try_cast(day AS DATE), NULL) AS order_date,
    if(day IS NULL, 'missing', if(order_date IS NULL, 'malformed', 'ok')) AS date_status,
    if(is_number, try_cast(amount AS DECIMAL(10, 2)), NULL) AS total_amount,
    CASE WHEN amount IS NULL THEN 'missing' WHEN NOT is_number THEN 'malformed'
        WHEN total_amount IS NULL THEN 'overflow' ELSE 'ok' END AS amount_status
FROM trimmed
"""


def customer_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that are linked by a shared email or phone."""
    return duplicates.contact_clusters(read_table(spark, data_dir, "customers"))


CUSTOMER_CONTACT_CLUSTERS_SQL = """
WITH RECURSIVE links(one, other) AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM customers a JOIN customers b USING (phone)
),
reach(customer_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reach JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY customer_id
QUALIFY cluster_size > 1
"""
