"""Retail table schemas: columns, types and integrity constraints.

Parquet enforces none of these constraints. They are declared once here and drive all validation,
loads and deletes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    BLOCK = "block"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls satisfy every constraint except `key` and `required`."""

    name: str
    type: DataType
    key: bool = False
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    minimum: int | None = None
    parent: str | None = None
    on_delete: OnDelete | None = None
    defaults_to_now: bool = False


@dataclass(frozen=True)
class Table:
    """A table's name and its fields in declared order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def key(self) -> str | None:
        return next((field.name for field in self.fields if field.key), None)

    @property
    def unique_columns(self) -> list[str]:
        """The columns with a unique constraint, excluding the primary key."""
        return [field.name for field in self.fields if field.unique]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> set[str]:
        """The tables referenced by this table's foreign keys, excluding itself."""
        return {field.parent for field in self.foreign_keys} - {self.name}


def _key(name: str) -> Field:
    return Field(name, LongType(), key=True)


def _text(name: str, max_length: int = 255, unique: bool = False) -> Field:
    return Field(
        name, StringType(), required=True, unique=unique, max_length=max_length
    )


def _money_field(name: str) -> Field:
    return Field(name, MONEY, minimum=0)


def _foreign_key_field(name: str, parent: str, on_delete: OnDelete) -> Field:
    return Field(name, LongType(), parent=parent, on_delete=on_delete)


def _tables(**fields_by_table: list[Field]) -> dict[str, Table]:
    return {
        name: Table(name, tuple(fields)) for name, fields in fields_by_table.items()
    }


# Tables are listed in dependency order (parents first), as used for loads and cascading deletes.
RETAIL_TABLES = _tables(
    stores=[
        _key("store_id"),
        _text("name"),
        _text("location"),
        Field("manager_id", LongType()),
    ],
    employees=[
        _key("employee_id"),
        _text("name"),
        _text("role", 100),
        _foreign_key_field("store_id", "stores", OnDelete.SET_NULL),
        _money_field("salary"),
        _foreign_key_field("manager_id", "employees", OnDelete.SET_NULL),
        Field("hire_date", DateType()),
    ],
    suppliers=[
        _key("supplier_id"),
        _text("name"),
        _text("contact_person"),
        _text("phone", 20, unique=True),
        _text("city"),
    ],
    customers=[
        _key("customer_id"),
        _text("name"),
        _text("email", unique=True),
        _text("phone", 20, unique=True),
        _text("city"),
    ],
    products=[
        _key("product_id"),
        _text("name"),
        _text("category", 100),
        _money_field("price"),
        Field("stock", IntegerType(), minimum=0),
        _foreign_key_field("supplier_id", "suppliers", OnDelete.CASCADE),
    ],
    store_orders=[
        _key("order_id"),
        _foreign_key_field("customer_id", "customers", OnDelete.CASCADE),
        _foreign_key_field("store_id", "stores", OnDelete.SET_NULL),
        Field("order_date", DateType(), required=True, defaults_to_now=True),
        _money_field("total_amount"),
    ],
    order_items=[
        _key("order_item_id"),
        _foreign_key_field("order_id", "store_orders", OnDelete.CASCADE),
        _foreign_key_field("product_id", "products", OnDelete.CASCADE),
        Field("quantity", IntegerType(), minimum=1),
        _money_field("price"),
    ],
    payments=[
        _key("payment_id"),
        _foreign_key_field("order_id", "store_orders", OnDelete.CASCADE),
        _money_field("amount"),
        _text("payment_method", 50),
        Field("payment_date", DateType(), required=True, defaults_to_now=True),
    ],
    shipments=[
        _key("shipment_id"),
        _foreign_key_field("product_id", "products", OnDelete.BLOCK),
        Field("quantity", IntegerType(), required=True),
        Field("shipment_date", DateType(), defaults_to_now=True),
    ],
    monthly_sales=[
        _foreign_key_field("store_id", "stores", OnDelete.BLOCK),
        Field("month", StringType()),
        Field("total_sales", MONEY),
    ],
)

AUDIT_TABLES = _tables(
    employee_audit=[
        _key("audit_id"),
        Field("employee_id", LongType()),
        Field("name", StringType(), max_length=255),
        Field("role", StringType(), max_length=255),
        Field("store_id", LongType()),
        Field("salary", MONEY),
        Field("manager_id", LongType()),
        Field("deleted_at", TimestampNTZType(), defaults_to_now=True),
    ],
)

# The two input feeds that deliver changes to the retail tables.
FEED_TABLES = _tables(
    change_requests=[
        Field("request_id", LongType()),
        Field("requested_at", TimestampNTZType()),
        Field("request_type", StringType()),
        Field("customer_id", LongType()),
        Field("order_id", LongType()),
        Field("product_id", LongType()),
        Field("employee_id", LongType()),
        Field("store_id", LongType()),
        Field("supplier_id", LongType()),
        Field("quantity", IntegerType()),
        Field("hire_date", DateType()),
        Field("name", StringType()),
        Field("email", StringType()),
        Field("phone", StringType()),
        Field("city", StringType()),
        Field("date_text", StringType()),
        Field("amount_text", StringType()),
    ],
    workbooks=[
        _key("file_id"),
        Field("file_name", StringType()),
        Field("target_table", StringType()),
        Field("uploaded_at", TimestampNTZType()),
        Field("content", BinaryType()),
    ],
)

TABLES = RETAIL_TABLES | AUDIT_TABLES | FEED_TABLES


def get_child_references(parent: str, on_delete: OnDelete) -> list[tuple[Table, str]]:
    """Return the (table, column) pairs that reference `parent` with the given delete action."""
    return [
        (table, field.name)
        for table in RETAIL_TABLES.values()
        for field in table.foreign_keys
        if field.parent == parent and field.on_delete is on_delete
    ]


def iter_load_stages(table_names: Iterable[str]) -> Iterator[list[str]]:
    """Yield groups of tables to load in parallel: parents in dependency order, then leaf tables."""
    table_names = set(table_names)
    pending = {
        parent for name in table_names for parent in RETAIL_TABLES[name].parents
    } & table_names
    leaf_tables = table_names - pending
    while pending:
        ready = {name for name in pending if not RETAIL_TABLES[name].parents & pending}
        yield sorted(ready)
        pending -= ready
    yield sorted(leaf_tables)
