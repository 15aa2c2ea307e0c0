"""Declared schema of the database: column types, keys, references and text lengths.

The twelve stored tables carry five child tables as list columns of their parent
(phone numbers, department assignments, interview panels, bills of materials and
vendors).  Everything here is metadata; no Spark job runs at import time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC = T.DecimalType(10, 2)

PART_LINE = T.StructType([
    T.StructField("part_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])
VENDOR_ENTRY = T.StructType([
    T.StructField("vendor_id", T.LongType()),
    T.StructField("vendor_name", T.StringType()),
])
ASSIGNMENT = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, I, D = T.LongType(), T.StringType(), T.IntegerType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "department": _struct(("department_id", L), ("name", S)),
    "marketing_site": _struct(("site_id", L), ("name", S), ("location", S)),
    "product": _struct(
        ("product_id", L), ("product_type", S), ("size", S), ("weight", DEC), ("style", S),
        ("list_price", DEC), ("parts", T.ArrayType(PART_LINE)),
    ),
    "component": _struct(
        ("part_id", L), ("part_type", S), ("price", DEC), ("weight", DEC),
        ("vendors", T.ArrayType(VENDOR_ENTRY)),
    ),
    "person": _struct(
        ("person_id", L), ("name", S), ("firstname", S), ("lastname", S), ("age", I), ("gender", S),
        ("address1", S), ("address2", S), ("city", S), ("state", S), ("zipcode", S), ("email", S),
        ("phone_numbers", T.ArrayType(S)),
    ),
    "employee": _struct(
        ("employee_id", L), ("person_id", L), ("start_date", D), ("end_date", D),
        ("supervised_by", L), ("departments", T.ArrayType(ASSIGNMENT)),
    ),
    "employee_salary": _struct(
        ("transaction_number", L), ("employee_id", L), ("pay_date", D), ("amount", DEC),
    ),
    "job_position": _struct(("job_id", L), ("description", S), ("posted_date", D), ("department_id", L)),
    "job_application": _struct(("application_id", L), ("job_id", L), ("person_id", L), ("description", S)),
    "interview": _struct(
        ("interview_id", L), ("application_id", L), ("grade", S), ("date_time", T.TimestampNTZType()),
        ("panel", T.ArrayType(L)),
    ),
    "sales_history": _struct(
        ("sale_id", L), ("customer_id", L), ("employee_id", L), ("sale_date", D),
        ("total_amount", DEC), ("site_id", L),
    ),
    "sale_product": _struct(("sale_id", L), ("product_id", L), ("quantity", I), ("unit_price", DEC)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Key columns of every stored table, in key order.
KEYS: dict[str, tuple[str, ...]] = {
    "department": ("department_id",),
    "marketing_site": ("site_id",),
    "product": ("product_id",),
    "component": ("part_id",),
    "person": ("person_id",),
    "employee": ("employee_id",),
    "employee_salary": ("transaction_number",),
    "job_position": ("job_id",),
    "job_application": ("application_id",),
    "interview": ("interview_id",),
    "sales_history": ("sale_id",),
    "sale_product": ("sale_id", "product_id"),
}

# Tables whose rows may be stored several times, as copies equal in every column.  In all
# others a key occurs once, which the uniqueness check verifies.
MAY_REPEAT = frozenset({"employee_salary", "interview", "sale_product"})

# List columns that hold a child table, per parent table.
LIST_COLUMNS: dict[str, str] = {
    "person": "phone_numbers",
    "employee": "departments",
    "interview": "panel",
    "product": "parts",
    "component": "vendors",
}

# Child tables and their keys; 'vendor' is derived from component.vendors as well.
CHILD_KEYS: dict[str, tuple[str, ...]] = {
    "phone": ("person_id", "phone_number"),
    "employee_department": ("employee_id", "department_id"),
    "interview_panel": ("interview_id", "employee_id"),
    "product_part": ("product_id", "part_id"),
    "vendor": ("vendor_id",),
    "vendor_part": ("vendor_id", "part_id"),
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name an existing ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def path(self) -> str:
        return f"{self.table}.{self.column}"


# Foreign keys checked by the integrity jobs; customer_id has no parent table.
REFERENCES: tuple[Reference, ...] = (
    Reference("employee", "person_id", "person", "person_id"),
    Reference("job_application", "person_id", "person", "person_id"),
    Reference("employee", "supervised_by", "employee", "employee_id"),
    Reference("employee_salary", "employee_id", "employee", "employee_id"),
    Reference("sales_history", "employee_id", "employee", "employee_id"),
    Reference("interview_panel", "employee_id", "employee", "employee_id"),
    Reference("employee_department", "department_id", "department", "department_id"),
    Reference("job_position", "department_id", "department", "department_id"),
    Reference("job_application", "job_id", "job_position", "job_id"),
    Reference("interview", "application_id", "job_application", "application_id"),
    Reference("sales_history", "site_id", "marketing_site", "site_id"),
    Reference("sale_product", "sale_id", "sales_history", "sale_id"),
    Reference("sale_product", "product_id", "product", "product_id"),
    Reference("product_part", "part_id", "component", "part_id"),
)

# Declared text lengths in characters; descriptions are unbounded.
TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "person": {
        "name": 100, "firstname": 50, "lastname": 50, "gender": 10, "address1": 255, "address2": 255,
        "city": 100, "state": 100, "zipcode": 20, "email": 100,
    },
    "phone": {"phone_number": 20},
    "interview": {"grade": 5},
    "department": {"name": 100},
    "marketing_site": {"name": 100, "location": 255},
    "product": {"product_type": 50, "size": 10, "style": 50},
    "component": {"part_type": 50},
    "vendor": {"vendor_name": 100},
}


def key_of(table: str) -> tuple[str, ...]:
    if table in KEYS:
        return KEYS[table]
    if table in CHILD_KEYS:
        return CHILD_KEYS[table]
    raise KeyError(f"unknown table {table!r}")


def scalar_schema(table: str) -> T.StructType:
    """The table's columns without its list column."""
    lst = LIST_COLUMNS.get(table)
    return T.StructType([f for f in SCHEMAS[table].fields if f.name != lst])


def canonical_name(name: str) -> str:
    """Resolve a table name ignoring case; unknown names raise ``KeyError``."""
    low = name.strip().lower()
    if low in SCHEMAS:
        return low
    raise KeyError(f"unknown table {name!r}; known tables: {', '.join(TABLE_NAMES)}")
