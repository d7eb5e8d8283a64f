"""Declared shape of the branch extracts and the rules each branch table obeys.

Every branch database holds the same six tables.  The warehouse receives them
as one extract per table with a ``branch_key`` column, so a local ``id`` is
only meaningful together with ``branch_key``.  The rules below are the branch
schema's constraints (NOT NULL, VARCHAR lengths, NUMERIC precision, CHECKs,
UNIQUE keys and FOREIGN KEYs) restated as data, so that Spark jobs can evaluate
them over files that enforce nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampType()
LONG = T.LongType()
STR = T.StringType()
AMOUNT = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Extract schemas: how the branch tables arrive (amounts are delivered wider
# than the branch declares, so the precision rules below can see overflow).
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "branch_registry": _schema(
        ("branch_key", LONG), ("database_name", STR), ("branch_name", STR),
        ("city", STR), ("region", STR)),
    "category_keyword": _schema(
        ("priority", LONG), ("category_name", STR), ("keyword", STR)),
    "branch_category": _schema(
        ("id", LONG), ("branch_key", LONG), ("category_name", STR),
        ("category_uid", STR), ("modified_date", TS)),
    "branch_customer": _schema(
        ("id", LONG), ("branch_key", LONG), ("customer_name", STR),
        ("customer_uid", STR), ("modified_date", TS)),
    "branch_product": _schema(
        ("id", LONG), ("branch_key", LONG), ("sku", STR), ("product_name", STR),
        ("price", AMOUNT), ("product_uid", STR), ("modified_date", TS)),
    "branch_product_category": _schema(
        ("id", LONG), ("branch_key", LONG), ("product_id", LONG),
        ("category_id", LONG), ("uid_product_category", STR), ("modified_date", TS)),
    "branch_sale": _schema(
        ("id", LONG), ("branch_key", LONG), ("customer_id", LONG), ("sale_date", TS),
        ("in_total", AMOUNT), ("sale_uid", STR), ("modified_date", TS)),
    "branch_sale_item": _schema(
        ("id", LONG), ("branch_key", LONG), ("sale_id", LONG), ("product_id", LONG),
        ("quantity", T.IntegerType()), ("unit_price", AMOUNT), ("line_total", AMOUNT),
        ("sale_item_uid", STR), ("modified_date", TS)),
}


@dataclass(frozen=True)
class ForeignKey:
    column: str          # child column holding the parent's local id
    parent: str          # parent branch table


@dataclass(frozen=True)
class TableSpec:
    """Rules of one branch table.

    ``max_length`` maps text columns to their VARCHAR length, ``precision``
    maps amount columns to their declared NUMERIC precision (scale is always
    2), ``ranges`` holds CHECK predicates as SQL text, ``unique`` lists the
    branch-local unique keys as ``(report_column, key_columns)`` and
    ``references`` the foreign keys.  ``line_total`` is generated by the branch
    and therefore never required.
    """

    name: str
    short: str
    uid: str
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    precision: dict[str, int] = field(default_factory=dict)
    ranges: tuple[tuple[str, str], ...] = ()
    unique: tuple[tuple[str, tuple[str, ...]], ...] = ()
    references: tuple[ForeignKey, ...] = ()


TEXT_LIMIT = 50

TABLES: dict[str, TableSpec] = {
    "branch_customer": TableSpec(
        "branch_customer", "customer", "customer_uid",
        required=("id", "branch_key", "customer_name", "customer_uid", "modified_date"),
        max_length={"customer_name": TEXT_LIMIT},
        unique=(("customer_uid", ("customer_uid",)),),
    ),
    "branch_category": TableSpec(
        "branch_category", "category", "category_uid",
        required=("id", "branch_key", "category_name", "category_uid", "modified_date"),
        max_length={"category_name": TEXT_LIMIT},
        unique=(("category_uid", ("category_uid",)), ("category_name", ("category_name",))),
    ),
    "branch_product": TableSpec(
        "branch_product", "product", "product_uid",
        required=("id", "branch_key", "sku", "product_name", "price", "product_uid",
                  "modified_date"),
        max_length={"product_name": TEXT_LIMIT},
        precision={"price": 12},
        ranges=(("price", "price >= 0"),),
        unique=(("product_uid", ("product_uid",)), ("sku", ("sku",))),
    ),
    "branch_product_category": TableSpec(
        "branch_product_category", "product_category", "uid_product_category",
        required=("id", "branch_key", "product_id", "category_id", "uid_product_category",
                  "modified_date"),
        unique=(("uid_product_category", ("uid_product_category",)),
                ("product_id", ("product_id", "category_id"))),
        references=(ForeignKey("product_id", "branch_product"),
                    ForeignKey("category_id", "branch_category")),
    ),
    "branch_sale": TableSpec(
        "branch_sale", "sale", "sale_uid",
        required=("id", "branch_key", "customer_id", "sale_date", "in_total", "sale_uid",
                  "modified_date"),
        precision={"in_total": 12},
        unique=(("sale_uid", ("sale_uid",)),),
        references=(ForeignKey("customer_id", "branch_customer"),),
    ),
    "branch_sale_item": TableSpec(
        "branch_sale_item", "sale_item", "sale_item_uid",
        required=("id", "branch_key", "sale_id", "product_id", "quantity", "unit_price",
                  "sale_item_uid", "modified_date"),
        precision={"unit_price": 12, "line_total": 14},
        ranges=(("quantity", "quantity > 0"), ("unit_price", "unit_price >= 0")),
        unique=(("sale_item_uid", ("sale_item_uid",)),),
        references=(ForeignKey("sale_id", "branch_sale"),
                    ForeignKey("product_id", "branch_product")),
    ),
}

# Parents before children, so a child's references can be judged against
# parents whose own validity is already known.
LOAD_ORDER = ("branch_customer", "branch_category", "branch_product",
              "branch_sale", "branch_sale_item", "branch_product_category")

BRANCH_TABLES = tuple(TABLES)

# Warehouse tables in the order a load appends them.
WAREHOUSE_TABLES = ("dim_branch", "dim_customer", "dim_category", "dim_product",
                    "dim_product_category", "dim_sale", "dim_date", "fact_sales")

# Open end of a validity interval in the warehouse dimensions.
OPEN_VALID_TO = "9999-12-31 00:00:00"


def with_parents(tables: tuple[str, ...] | list[str]) -> tuple[str, ...]:
    """The given branch tables plus every table they reference, directly or
    through other references, in load order."""
    need = set(tables)
    changed = True
    while changed:
        changed = False
        for t in list(need):
            for fk in TABLES[t].references:
                if fk.parent not in need:
                    need.add(fk.parent)
                    changed = True
    return tuple(t for t in LOAD_ORDER if t in need)
