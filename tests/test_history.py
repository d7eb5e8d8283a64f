"""Versions of dimension rows, checks of a stored warehouse, and proof of a restore."""

from __future__ import annotations

import handmade
import pytest
from comparison import ODD, SMALL, same_rows
from pyspark.sql import functions as F

from retailyard.model import WAREHOUSE_TABLES
from retailyard.operators.history_sql import DIMENSION_HISTORY_SQL
from retailyard.plans import jobs


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_history_matches_sql(spark, folder):
    got = jobs.dimension_history(spark, folder)
    same_rows(got, DIMENSION_HISTORY_SQL, folder)
    gaps = got.alias("a").join(got.alias("b"), F.expr("a.table_name = b.table_name and a.uid = b.uid and a.valid_to = b.valid_from"),
                               "left_anti").where("not is_current")
    assert gaps.count() == 0


def test_a_restored_branch_comes_back_whole(spark):
    got = {r["table_name"]: r for r in jobs.restore_roundtrip(spark, SMALL).collect()}
    assert set(got) == set(WAREHOUSE_TABLES) - {"dim_branch"}
    assert all(r["rows_missing"] == r["rows_changed"] == r["rows_added"] == 0 < r["rows_expected"] for r in got.values())
    facts = jobs.warehouse(spark, SMALL).read("fact_sales").where(
        (F.col("branch_key") == 2) & F.to_date("sale_date").between(jobs.RESTORE_START, jobs.RESTORE_END))
    assert got["fact_sales"]["rows_expected"] == facts.count()
    assert got["dim_customer"]["rows_expected"] == facts.select("customer_key").distinct().count()
