"""Table specifications.

One frozen :class:`TableSpec` describes a keyed source table: its business
columns, key, natural key and constraints.  Every operator in the library is
driven by a spec, so the three sales tables are just three values of it and a
new table needs no new code.

Two type views exist for each column:

* the *image* type, as a change event carries it inside its ``before`` and
  ``after`` row images (audit timestamps are epoch microseconds; ``deleted_at``
  is declared as text and decoded only when it holds digits);
* the *table* type, as the decoded current-state table stores it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

AUDIT_COLUMNS = ("created_at", "updated_at", "deleted_at")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    table_type: T.DataType
    image_type: T.DataType
    nullable: bool = False
    max_length: int | None = None


def _id(name: str) -> ColumnSpec:
    return ColumnSpec(name, T.LongType(), T.LongType())


def _text(name: str) -> ColumnSpec:
    return ColumnSpec(name, T.StringType(), T.StringType(), max_length=255)


_AUDIT = (
    ColumnSpec("created_at", T.TimestampNTZType(), T.LongType(), nullable=True),
    ColumnSpec("updated_at", T.TimestampNTZType(), T.LongType(), nullable=True),
    ColumnSpec("deleted_at", T.TimestampNTZType(), T.StringType(), nullable=True),
)


@dataclass(frozen=True)
class TableSpec:
    """A keyed source table and how its change events look."""

    name: str
    business: tuple[ColumnSpec, ...]
    natural_key: tuple[str, ...]
    key: tuple[str, ...] = ("id",)
    schema: str = "sales"
    audit: tuple[ColumnSpec, ...] = field(default=_AUDIT)

    def __post_init__(self) -> None:
        if len(self.key) != 1:
            raise ValueError(f"{self.name}: a table is keyed by one column, not {self.key}")

    @property
    def columns(self) -> tuple[ColumnSpec, ...]:
        return self.business + self.audit

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def business_names(self) -> list[str]:
        return [c.name for c in self.business]

    def table_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.table_type, True) for c in self.columns])

    def image_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.image_type, True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.table_type.simpleString().upper()}" for c in self.columns)

    def topic(self, prefix: str = "cdc") -> str:
        return topic_name(prefix, self.schema, self.name)


def topic_name(prefix: str, schema: str, table: str) -> str:
    """Topic of a table's change events: ``<prefix>.<schema>.<table>``.

    Every topic and landing folder name is derived here, so capture, landing
    and ingest always agree on it.
    """
    return f"{prefix}.{schema}.{table}"


ORDERS = TableSpec(
    name="orders",
    business=(
        _id("id"),
        _id("user_id"),
        _id("product_id"),
        ColumnSpec("quantity", T.IntegerType(), T.IntegerType()),
    ),
    natural_key=("user_id", "product_id"),
)

USERS = TableSpec(
    name="users",
    business=(_id("id"), _text("name"), _text("email"), _text("password")),
    natural_key=("name", "email", "password"),
)

PRODUCTS = TableSpec(
    name="products",
    business=(_id("id"), _text("name"), ColumnSpec("price", T.DoubleType(), T.DoubleType())),
    natural_key=("name", "price"),
)

SALES_TABLES: tuple[TableSpec, ...] = (ORDERS, USERS, PRODUCTS)


def union_image_schema(specs: tuple[TableSpec, ...]) -> T.StructType:
    """Image fields of several tables in one struct, so one parse serves them all."""
    seen: dict[str, T.DataType] = {}
    for s in specs:
        for c in s.columns:
            if c.name in seen and seen[c.name] != c.image_type:
                raise TypeError(f"column {c.name} has two image types")
            seen.setdefault(c.name, c.image_type)
    return T.StructType([T.StructField(n, t, True) for n, t in seen.items()])
