"""Test tables, and comparison of results with DuckDB statements over them."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")

EXTRACTS = ("branch_registry", "category_keyword", "branch_category", "branch_customer",
            "branch_product", "branch_product_category", "branch_sale", "branch_sale_item")


def duck(sql: str, folder: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the extract tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in tuple(r)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None) -> None:
    """Assert the Spark result and the SQL result hold the same rows (as a multiset)."""
    df = spark_df.select(*columns) if columns else spark_df
    got = normalise(df.collect())
    want = normalise(duck(sql, folder))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
