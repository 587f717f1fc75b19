"""Generate a small random retail dataset, using low-cardinality values to force collisions.

All names, contact details and corrupt files are synthetic. The first seven tables have valid
primary keys, and repeated shipments and requests are exact duplicates. Other values may be null,
orphaned, negative, too long or duplicated.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.frames import write_data_dir
from tests.support.workbooks import build_workbook
from tillbook.schema import RETAIL_TABLES, Field
from tillbook.sources.tables import REQUEST_ARGUMENTS

ROW_COUNTS = {
    "stores": 8,
    "employees": 40,
    "suppliers": 8,
    "customers": 30,
    "products": 15,
    "store_orders": 60,
    "order_items": 300,
    "payments": 70,
    "shipments": 20,
    "monthly_sales": 6,
}
NON_NULL_COLUMNS = {"name", "location", "role", "category", "order_date"}
XLSX_ESCAPED_STRINGS = ("return\r\nfeed\r", "_x0041_")
NAMES = [
    *("Ada", "ada", " Ada ", "", "NULL", "007", "=1+1", "#1", "é", "é", "😀 <&>"),
    *('Say "hi", back\\slash', "two\nlines", *XLSX_ESCAPED_STRINGS, "x" * 256),
]
TEXT_VALUES_BY_COLUMN = {
    "category": ["Electronics", "Electronics", "electronics", "Electronics ", "Garden"],
    "month": ["Jan", "Feb", "Mar", "jan", "Feb ", ""],
    "payment_method": ["Card", "Cash", "", "c" * 50, "c" * 51],
    "email": [f"user{number}@example.com" for number in range(150)] + [""],
    "phone": [f"555-0{number:03}" for number in range(150)] + ["", "5" * 20, "5" * 21],
}
DATES = [
    *(date(2020, 2, 29), date(2020, 6, 29), date(2020, 6, 30), date(2021, 3, 1)),
    *(date(2023, 6, 29), date(2023, 6, 30), date(2024, 11, 30), date(2024, 12, 1)),
    *(date(2024, 12, 31), date(2025, 1, 1), date(2025, 12, 31), date(2026, 1, 1)),
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.15", "1.05", "9.99", "20.00", "350.10", "-0.15")
]
DATE_STRINGS = ["2025-06-01", " 2024-02-29 "] * 8 + [
    "2025-02-29",
    "2025-6-1",
    "2025-06-01\n",
    "",
]
AMOUNT_STRINGS = ["10", "+1.005", "-0.004", " 7.5 "] * 4 + [
    "-1",
    "99999999.995",
    "1e2",
    "1.",
    "",
]


def write_edge_case_dataset(
    data_dir: Path, seed: int, n_requests: int = 400, n_files: int = 150
) -> str:
    generator = _RetailDataGenerator(random.Random(seed))
    tables = {name: generator.table(name) for name in RETAIL_TABLES}
    tables["change_requests"] = generator.with_repeats(
        [generator.request(index) for index in range(n_requests)]
    )
    tables["workbooks"] = [generator.upload(index) for index in range(n_files)]
    return write_data_dir(data_dir, tables)


def _id(index: int) -> int:
    """Map an index to an ID, covering negative values and values beyond the 32-bit range."""
    return index - 3 if index % 7 else index * 2**33 + 1000


class _RetailDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def some_id(self, table: str, n_unknown_ids: int = 3) -> int:
        """Sample a skewed ID: a third of draws return one hot key, and some match no row."""
        is_hot_key = self.rng.random() < 1 / 3
        return _id(
            1 if is_hot_key else self.rng.randrange(ROW_COUNTS[table] + n_unknown_ids)
        )

    def value(self, table: str, field: Field, null_rate: float = 0.06) -> object:
        is_nullable = field.name not in NON_NULL_COLUMNS and not (
            table == "shipments" and field.required
        )
        if is_nullable and self.rng.random() < null_rate:
            return None
        if field.parent or field.key or field.name == "manager_id":
            return self.some_id(field.parent or table)
        values_by_type = {
            "string": TEXT_VALUES_BY_COLUMN.get(field.name, NAMES),
            "date": DATES,
            "decimal(10,2)": AMOUNTS,
            "int": (
                [-2, 0, 3, 10, 25, 60]
                if field.name == "stock"
                else [-9, 0, 1, 1, 2, 4, 6, 7]
            ),
        }
        return self.rng.choice(values_by_type[field.type.simpleString()])

    def row(self, name: str, null_rate: float = 0.06) -> dict:
        fields = RETAIL_TABLES[name].fields
        return {field.name: self.value(name, field, null_rate) for field in fields}

    def table(self, name: str) -> list[dict]:
        key = RETAIL_TABLES[name].key
        rows = [
            self.row(name, 0.02 if name == "order_items" else 0.08)
            for _ in range(ROW_COUNTS[name])
        ]
        if name not in ("payments", "monthly_sales"):
            rows = [row | {key: _id(index)} for index, row in enumerate(rows)]
        return rows if name in list(ROW_COUNTS)[:7] else self.with_repeats(rows)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.rng.choices(rows, k=len(rows) // 5)
        return self.rng.sample(rows, len(rows))

    def request(self, index: int) -> dict:
        common_types = [
            name for name in REQUEST_ARGUMENTS if "customer" in name or "order" in name
        ]
        request_type = self.rng.choice(
            [*REQUEST_ARGUMENTS, *common_types * 3, *["add_stock"] * 3, "reboot"]
        )
        values = self.row("customers", 0.03) | {
            "quantity": self.rng.choice([-30, -7, -1, 0, 2, 9] * 5 + [None]),
            "hire_date": self.rng.choice([*DATES, None]),
            "date_text": self.rng.choice([*DATE_STRINGS, None]),
            "amount_text": self.rng.choice([*AMOUNT_STRINGS, None]),
            "requested_at": datetime(2025, 6, 14)
            + timedelta(hours=12 * self.rng.randrange(9)),
        }
        for name in list(ROW_COUNTS)[:6]:
            is_null = self.rng.random() < 0.04
            n_unknown_ids = 20 if name in ("customers", "store_orders") else 3
            values[RETAIL_TABLES[name].key] = (
                None if is_null else self.some_id(name, n_unknown_ids)
            )
        payload_columns = ("requested_at", *REQUEST_ARGUMENTS.get(request_type, ()))
        return {"request_id": 3 * index - 50, "request_type": request_type} | {
            c: values[c] for c in payload_columns
        }

    def upload(self, index: int) -> dict:
        name = self.rng.choice(
            ["store_orders", "customers", "products"] + ["order_items"] * 3
        )
        table = RETAIL_TABLES[name]
        rows = []
        for _ in range(self.rng.randrange(4)):
            row = self.row(name, 0.03) | {
                table.key: _id(ROW_COUNTS[name] - 2 + self.rng.randrange(45))
            }
            row |= {
                c: abs(row[c]) or 1
                for c in ("quantity", "price")
                if row.get(c) is not None
            }
            if name == "order_items" and self.rng.random() < 0.7:
                row |= {
                    "order_id": None,
                    "quantity": row["quantity"] and row["quantity"] * 3,
                }
            rows.append(
                {c: "Bo" if v in XLSX_ESCAPED_STRINGS else v for c, v in row.items()}
            )
        columns = [column for column in table.columns if self.rng.random() < 0.97]
        self.rng.shuffle(columns)
        header = [
            self.rng.choice([column, column.upper(), f" {column} "])
            for column in columns
        ]
        sheet = [header, [], *([row[column] for column in columns] for row in rows)]
        if self.rng.random() < 0.25:
            sheet_row = self.rng.choice([sheet_row for sheet_row in sheet if sheet_row])
            edge_case_values = [
                "oops",
                " 2.5 ",
                "2025-06-01",
                Decimal("1.005"),
                Decimal("1E+30"),
                columns[0],
            ]
            sheet_row[self.rng.randrange(len(sheet_row))] = self.rng.choice(
                [*edge_case_values, DATES[0]]
            )
        content = build_workbook(*sheet)
        return {
            "file_id": 2 * index - 9,
            "file_name": "upload.xlsx",
            "target_table": self.rng.choice([name] * 30 + ["returns", "../x"]),
            "uploaded_at": datetime(2025, 6, 1),
            "content": self.rng.choice([content] * 30 + [None, b"", content[:200]]),
        }
