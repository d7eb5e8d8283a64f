"""Repairs of a damaged warehouse, and rows that outlive their source."""

from __future__ import annotations

import pytest
from comparison import SMALL
from pyspark.sql import functions as F

from retailyard.model import BRANCH_TABLES, TABLES, WAREHOUSE_TABLES
from retailyard.operators.reports import SOURCES, deleted_at_source
from retailyard.plans import jobs
from retailyard.plans.load import Warehouse
from retailyard.session import fresh_dir


def store(spark, tables) -> str:
    root = fresh_dir(spark, "test-damaged")
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")
    return root


def test_rows_deleted_at_source(spark):
    wh, stored = jobs.warehouse(spark, SMALL), jobs.tables(spark, SMALL)
    tables = {t: wh.read(t) for t in WAREHOUSE_TABLES}
    assert deleted_at_source(tables, stored).count() == 0
    left = {t: stored[t].where("id % 9 <> 2") for t in BRANCH_TABLES}
    want = set()
    for name, (uid, source) in SOURCES.items():
        present = {r[0] for r in left[source].select(TABLES[source].uid).collect()}
        want |= {(name, r[0]) for r in tables[name].select(uid).collect() if r[0] not in present}
    found = deleted_at_source(tables, left)
    assert sorted(tuple(r)[:2] for r in found.collect()) == sorted(want) != []
    revenue = tables["fact_sales"].where(F.col("sale_item_uid").isin([u for t, u in want if t == "fact_sales"]))
    assert found.agg(F.sum("revenue")).first()[0] == revenue.agg(F.sum("line_total")).first()[0]
