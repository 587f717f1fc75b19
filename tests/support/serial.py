"""Pure-Python reference implementations of the jobs, run one row, request or file at a time."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.support.workbooks import read_cell_values
from tillbook.schema import RETAIL_TABLES, Field

CUSTOMER_DETAIL_COLUMNS = ("name", "email", "phone", "city")
_MAX_VALUE_BY_TYPE = {
    "int": 2**31 - 1,
    "bigint": 2**63 - 1,
    "decimal(10,2)": Decimal("99999999.99"),
}


class RejectedError(Exception):
    """Raised when a request or file is rejected, with its status and an optional product ID."""


def violates_constraint(table: str, row: dict) -> bool:
    for field in RETAIL_TABLES[table].fields:
        value = row[field.name]
        if value is None:
            if field.key or field.required:
                return True
        elif field.minimum is not None and value < field.minimum:
            return True
        elif field.max_length and len(value) > field.max_length:
            return True
    return False


def convert_value(value: str | Decimal | date | None, field: Field) -> object:
    """Cast a user-entered or spreadsheet value to the field's type, or raise ValueError."""
    data_type = field.type.simpleString()
    if value is None:
        return None
    if data_type == "string":
        return str(value)
    if isinstance(value, str):
        pattern = r"\d{4}-\d\d-\d\d" if data_type == "date" else r"[+-]?\d+(\.\d+)?"
        if not re.fullmatch(pattern, value.strip(" "), re.ASCII):
            raise ValueError(value)
        value = (date.fromisoformat if data_type == "date" else Decimal)(
            value.strip(" ")
        )
    if isinstance(value, date) != (data_type == "date"):
        raise ValueError(value)
    if data_type == "date":
        return value
    step = Decimal("0.01") if data_type.startswith("decimal") else Decimal(1)
    if (
        abs(value) > 2**64
        or abs(value.quantize(step, ROUND_HALF_UP)) > _MAX_VALUE_BY_TYPE[data_type]
    ):
        raise ValueError(value)
    rounded = value.quantize(step, ROUND_HALF_UP)
    return rounded if data_type.startswith("decimal") else int(rounded)


def get_ordered_requests(feed: Iterable[dict], *request_types: str) -> list[dict]:
    """Return requests deduplicated and sorted by request_id, optionally filtered by type."""
    matching_requests = (
        row for row in feed if not request_types or row["request_type"] in request_types
    )
    return [
        row
        for _, row in sorted(
            {row["request_id"]: row for row in matching_requests}.items()
        )
    ]


def compute_guarded_balances(
    balance: int | None, deltas: Iterable[int | None]
) -> list[tuple]:
    """Return (applied, balance) after each delta, rejecting any that leave a negative balance."""
    results = []
    for delta in deltas:
        new_balance = None if None in (balance, delta) else balance + delta
        applied = new_balance is None or new_balance >= 0
        balance = new_balance if applied else balance
        results.append((applied, balance))
    return results


def compute_load_outcomes(
    tables: dict[str, list[dict]],
) -> dict[str, list[tuple[str, dict]]]:
    """Return the (outcome, row) pairs that a validated load produces for each table."""
    outcomes, loaded_keys = {}, {}
    for name, table in RETAIL_TABLES.items():
        outcomes[name], seen, pending_rows = [], set(), []

        def assign_outcome(outcome: str, predicate) -> bool:
            matches = [predicate(row) for row in pending_rows]
            outcomes[name] += [
                (outcome, row) for row, matched in zip(pending_rows, matches) if matched
            ]
            pending_rows[:] = [
                row for row, matched in zip(pending_rows, matches) if not matched
            ]
            return any(matches)

        for row in tables[name]:
            if table.key and tuple(row.values()) in seen:
                outcomes[name].append(("repeat", row))
            else:
                seen.add(tuple(row.values()))
                pending_rows.append(row)
        assign_outcome("bad_value", lambda row: violates_constraint(name, row))
        key_counts = Counter(row.get(table.key) for row in pending_rows)
        assign_outcome(
            "duplicate_key", lambda row: table.key and key_counts[row[table.key]] > 1
        )
        first_row_by_value = {}
        for row in sorted(pending_rows, key=lambda row: row.get(table.key, 0)):
            for column in table.unique_columns:
                first_row_by_value.setdefault((column, row[column]), row)
        assign_outcome(
            "duplicate_contact",
            lambda row: any(
                first_row_by_value[c, row[c]] is not row for c in table.unique_columns
            ),
        )

        def is_orphan(row: dict) -> bool:
            foreign_keys = [
                (row[field.name], field.parent) for field in table.foreign_keys
            ]
            return any(
                key is not None and key not in loaded_keys[parent]
                for key, parent in foreign_keys
            )

        while True:
            loaded_keys[name] = {row.get(table.key) for row in pending_rows}
            if not assign_outcome("orphan", is_orphan):
                break
        assign_outcome("loaded", lambda row: True)
    return outcomes


class ReferenceDatabase:
    """In-memory model of the retail tables.

    Each request handler returns a status (None means "applied") or raises RejectedError.
    """

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {}
        for name, table in RETAIL_TABLES.items():
            key = None if name in ("payments", "shipments") else table.key
            rows = map(dict, tables.get(name, []))
            self.tables[name] = {row[key] if key else object(): row for row in rows}
        self.audit: list[tuple] = []
        self._contacts = Counter()
        self._orders_of = Counter()
        self._parts_of_order = defaultdict(list)
        for name, rows in self.tables.items():
            self._index(name, rows)

    def rows(self, table: str) -> list[dict]:
        return list(self.tables[table].values())

    def run(self, request: dict) -> str:
        try:
            return (
                getattr(self, request["request_type"], self._invalid)(request)
                or "applied"
            )
        except RejectedError as error:
            return error.args[0]

    def get_customer_orders(self, request: dict) -> str:
        return "answered"

    def add_customer(self, request: dict) -> None:
        self._store_customer(request, f"added by {request['request_id']}", is_new=True)

    def insert_customer(self, request: dict) -> None:
        self._store_customer(request, request["customer_id"], is_new=True)

    def update_customer(self, request: dict) -> None:
        self._store_customer(request, self._named("customers", request)["customer_id"])

    def delete_customer(self, request: dict) -> None:
        if (
            request["customer_id"] is not None
            and self._orders_of[request["customer_id"]]
        ):
            raise RejectedError("has_orders")
        row = self._take("customers", request)
        self._contacts.subtract([("email", row["email"]), ("phone", row["phone"])])

    def insert_order(self, request: dict) -> None:
        row = {name: request[name] for name in ("order_id", "customer_id", "store_id")}
        *_, date_field, amount_field = RETAIL_TABLES["store_orders"].fields
        try:
            row["order_date"] = convert_value(request["date_text"], date_field)
            row["total_amount"] = convert_value(request["amount_text"], amount_field)
        except ValueError:
            raise RejectedError("invalid") from None
        if violates_constraint("store_orders", row):
            raise RejectedError("invalid")
        if self._is_orphan("store_orders", row, self.tables):
            raise RejectedError("orphan")
        if row["order_id"] in self.tables["store_orders"]:
            raise RejectedError("skipped")
        self.tables["store_orders"][row["order_id"]] = row
        self._orders_of[row["customer_id"]] += 1

    def delete_order(self, request: dict) -> None:
        self._orders_of[self._take("store_orders", request)["customer_id"]] -= 1
        for table, key in self._parts_of_order.pop(request["order_id"], []):
            self.tables[table].pop(key, None)

    def add_stock(self, request: dict) -> str | None:
        product = self._named("products", request)
        [(applied, product["stock"])] = compute_guarded_balances(
            product["stock"], [request["quantity"]]
        )
        return None if applied else "refused"

    def set_hire_date(self, request: dict) -> None:
        employee = self._named("employees", request)
        if employee["hire_date"] or not request["hire_date"]:
            raise RejectedError("skipped")
        employee["hire_date"] = request["hire_date"]

    def delete_employee(self, request: dict) -> None:
        *audit_values, _ = self._take("employees", request).values()
        self.audit.append((len(self.audit) + 1, *audit_values, request["requested_at"]))
        self._clear("employees", "manager_id", request["employee_id"])

    def delete_store(self, request: dict) -> None:
        store_id = self._named("stores", request)["store_id"]
        if any(row["store_id"] == store_id for row in self.rows("monthly_sales")):
            raise RejectedError("blocked")
        self._take("stores", request)
        self._clear("employees", "store_id", store_id)
        self._clear("store_orders", "store_id", store_id)

    def delete_supplier(self, request: dict) -> None:
        supplier_id = self._named("suppliers", request)["supplier_id"]
        product_ids = {
            p["product_id"]
            for p in self.rows("products")
            if p["supplier_id"] == supplier_id
        }
        if any(row["product_id"] in product_ids for row in self.rows("shipments")):
            raise RejectedError("blocked")
        self._take("suppliers", request)
        self._remove("products", "product_id", product_ids)
        self._remove("order_items", "product_id", product_ids)

    def load_files(
        self,
        workbooks: Iterable[dict],
        today: date,
        targets: Iterable[str] = tuple(RETAIL_TABLES),
        guard_stock: bool = False,
        chained: bool = False,
    ) -> dict[int, tuple[str, int | None, list[dict]]]:
        """Load workbooks and map each file_id to (status, out-of-stock product ID, loaded rows)."""
        parent_keys = (
            self.tables
            if chained
            else {name: set(t) for name, t in self.tables.items()}
        )
        outcomes = {}
        for file in sorted(workbooks, key=lambda file: file["file_id"]):
            name = file["target_table"]
            try:
                rows = self._sheet_rows(file, name in targets, today)
                self._check_file(name, rows, parent_keys)
                if guard_stock and name == "order_items":
                    self._take_stock(rows)
            except RejectedError as error:
                outcomes[file["file_id"]] = (*error.args, None)[:2] + ([],)
            else:
                key = RETAIL_TABLES[name].key
                new_rows = {row[key] if key else object(): row for row in rows}
                self.tables[name] |= new_rows
                self._index(name, new_rows)
                outcomes[file["file_id"]] = (
                    "loaded",
                    None,
                    [dict(row) for row in rows],
                )
        return outcomes

    def _index(self, name: str, rows: dict) -> None:
        for key, row in rows.items():
            if name == "customers":
                self._contacts.update(
                    [("email", row["email"]), ("phone", row["phone"])]
                )
            elif name == "store_orders":
                self._orders_of[row["customer_id"]] += 1
            elif name in ("order_items", "payments"):
                self._parts_of_order[row["order_id"]].append((name, key))

    def _sheet_rows(self, file: dict, is_target: bool, today: date) -> list[dict]:
        cells = read_cell_values(file["content"])
        if cells is None:
            raise RejectedError("unreadable")
        if not is_target:
            raise RejectedError("bad_header")
        table = RETAIL_TABLES[file["target_table"]]
        headers = {
            column: str(cells.get((1, column))).strip(" ").lower()
            for _, column in cells
        }
        column_by_header = {header: column for column, header in headers.items()}
        if len(column_by_header) < len(headers) or column_by_header.keys() - set(
            table.columns
        ):
            raise RejectedError("bad_header")

        def parse_cell(row: int, field: Field) -> object:
            if field.name in column_by_header:
                return convert_value(
                    cells.get((row, column_by_header[field.name])), field
                )
            return today if field.defaults_to_now else None

        try:
            data_row_numbers = sorted({row for row, _ in cells} - {1})
            return [
                {field.name: parse_cell(row, field) for field in table.fields}
                for row in data_row_numbers
            ]
        except ValueError:
            raise RejectedError("bad_type") from None

    def _check_file(self, name: str, rows: list[dict], parent_keys: dict) -> None:
        table = RETAIL_TABLES[name]
        if any(violates_constraint(name, row) for row in rows):
            raise RejectedError("bad_value")
        if any(self._is_orphan(name, row, parent_keys) for row in rows):
            raise RejectedError("orphan")
        existing_by_column = {
            column: {r[column] for r in self.rows(name)}
            for column in table.unique_columns
        }
        for column, existing in (
            existing_by_column | {table.key: self.tables[name]} if table.key else {}
        ).items():
            values = [row[column] for row in rows]
            if len(set(values)) < len(values) or any(
                value in existing for value in values
            ):
                raise RejectedError("duplicate")

    def _take_stock(self, items: list[dict]) -> None:
        products = self.tables["products"]
        remaining_stock = {}
        for item in items:
            if (product_id := item["product_id"]) is not None:
                stock = remaining_stock.get(product_id, products[product_id]["stock"])
                delta = item["quantity"] and -item["quantity"]
                [(applied, remaining_stock[product_id])] = compute_guarded_balances(
                    stock, [delta]
                )
                if not applied:
                    raise RejectedError("out_of_stock", product_id)
        for product_id, stock in remaining_stock.items():
            products[product_id]["stock"] = stock

    def _store_customer(
        self, request: dict, customer_id: object, is_new: bool = False
    ) -> None:
        customers = self.tables["customers"]
        row = {
            "customer_id": customer_id,
            **{name: request[name] for name in CUSTOMER_DETAIL_COLUMNS},
        }
        if violates_constraint("customers", row):
            raise RejectedError("invalid")
        if is_new and customer_id in customers:
            raise RejectedError("skipped")
        new_contacts = [("email", row["email"]), ("phone", row["phone"])]
        old_contacts = (
            []
            if is_new
            else [
                (column, customers[customer_id][column]) for column, _ in new_contacts
            ]
        )
        if any(
            self._contacts[contact] > old_contacts.count(contact)
            for contact in new_contacts
        ):
            raise RejectedError("duplicate")
        self._contacts.subtract(old_contacts)
        self._contacts.update(new_contacts)
        customers[customer_id] = row

    def _is_orphan(self, table: str, row: dict, parent_keys: dict) -> bool:
        foreign_keys = [
            (row[field.name], field.parent)
            for field in RETAIL_TABLES[table].foreign_keys
        ]
        return any(
            key is not None and key not in parent_keys[parent]
            for key, parent in foreign_keys
        )

    def _named(self, table: str, request: dict) -> dict:
        if request[RETAIL_TABLES[table].key] not in self.tables[table]:
            raise RejectedError("unknown")
        return self.tables[table][request[RETAIL_TABLES[table].key]]

    def _take(self, table: str, request: dict) -> dict:
        return self.tables[table].pop(
            self._named(table, request)[RETAIL_TABLES[table].key]
        )

    def _remove(self, table: str, column: str, ids: set) -> None:
        rows = self.tables[table]
        for key in [key for key, row in rows.items() if row[column] in ids]:
            del rows[key]

    def _clear(self, table: str, column: str, deleted_id: int) -> None:
        for row in self.rows(table):
            if row[column] == deleted_id:
                row[column] = None

    def _invalid(self, request: dict) -> str:
        return "invalid"
