"""Warehouse loads, mart and restore: compared with SQL, and checked for their laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from comparison import ODD, SMALL, duck, normalise, same_rows
from retailyard.operators import warehouse_sql as S
from retailyard.operators.quality import validate
from retailyard.plans import jobs
from retailyard.plans import load as L
from retailyard.plans.mart import read_weeks, refresh_mart
from retailyard.session import fresh_dir
from retailyard.sources.extracts import changed_before

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


def dense(df, key):
    n = df.count()
    keys = [r[0] for r in df.select(key).collect()]
    assert sorted(keys) == list(range(1, n + 1))


@FOLDERS
@pytest.mark.parametrize("name,key,sql", [
    ("load_dim_customer", "customer_key", S.DIM_CUSTOMER_ROWS_SQL),
    ("load_dim_category", "category_key", S.DIM_CATEGORY_ROWS_SQL),
    ("load_dim_product", "product_key", S.DIM_PRODUCT_ROWS_SQL),
    ("load_dim_sale", "sale_key", S.DIM_SALE_ROWS_SQL),
])
def test_dimensions(spark, folder, name, key, sql):
    df = getattr(jobs, name)(spark, folder)
    same_rows(df, sql, folder, [c for c in df.columns if c != key])
    dense(df, key)


@FOLDERS
def test_dates_facts_bridge(spark, folder):
    same_rows(jobs.load_dim_date(spark, folder), S.DIM_DATE_SQL, folder)
    facts = jobs.load_fact_sales(spark, folder)
    same_rows(facts, S.FACT_ROWS_SQL, folder,
              ["branch_key", "sale_date_key", "sale_uid", "sale_item_uid", "quantity", "unit_price",
               "line_total", "sale_date", "source_system", "load_date"])
    dense(facts, "sale_item_key")
    wh = jobs.warehouse(spark, folder)
    resolved = (facts.join(wh.read("dim_customer"), "customer_key")
                .join(wh.read("dim_product"), "product_key")
                .join(wh.read("dim_sale").withColumnRenamed("sale_uid", "dim_sale_uid"), "sale_key"))
    assert resolved.where(F.col("sale_uid") != F.col("dim_sale_uid")).count() == 0
    got = normalise(resolved.select("sale_item_uid", "customer_uid", "product_uid").collect())
    want = normalise(duck(S.LOADED_CTES + " SELECT sale_item_uid, customer_uid, product_uid FROM facts",
                          folder))
    assert got == want
    bridge = jobs.load_product_category_bridge(spark, folder)
    same_rows(bridge, S.BRIDGE_ROWS_SQL, folder,
              ["product_uid", "category_uid", "source_uid", "load_date"])
    dense(bridge, "product_category_key")


@FOLDERS
@pytest.mark.parametrize("name,sql,cols", [
    ("weekly_branch_sales", S.WEEKLY_BRANCH_SALES_SQL, None),
    ("weekly_sales", S.WEEKLY_SALES_ROWS_SQL,
     ["week_key", "branch_key", "product_uid", "total_quantity", "total_revenue", "sales_count"]),
    ("weekly_category_sales", S.WEEKLY_CATEGORY_SALES_SQL, None),
    ("revenue_reconciliation", S.REVENUE_RECONCILIATION_SQL, None),
    ("load_statistics", S.LOAD_STATISTICS_SQL, None),
    ("branch_registry", S.BRANCH_REGISTRY_SQL, None),
    ("customer_weekly_sales", S.CUSTOMER_WEEKLY_SALES_SQL, None),
    ("dim_week", S.DIM_WEEK_SQL, None),
    ("bought_together", S.BOUGHT_TOGETHER_SQL, None),
])
def test_reports_over_the_warehouse(spark, folder, name, sql, cols):
    same_rows(getattr(jobs, name)(spark, folder), sql, folder, cols)


def test_load_report_and_rerun(spark):
    t = jobs.tables(spark, SMALL)
    root = fresh_dir(spark, "test-load")
    first = L.load_warehouse(spark, t, root, jobs.AS_OF, set_aside=True)
    same_rows(first.report(spark), S.ROWS_ADDED_SQL, SMALL)
    keys_before = normalise(spark.read.parquet(f"{root}/dim_customer")
                            .select("customer_uid", "customer_key").collect())
    again = L.load_warehouse(spark, t, root, jobs.AS_OF, set_aside=True)
    assert all(v == 0 for v in again.rows_added.values())
    keys_after = normalise(spark.read.parquet(f"{root}/dim_customer")
                           .select("customer_uid", "customer_key").collect())
    assert keys_before == keys_after


def test_load_stops_on_bad_rows_unless_set_aside(spark):
    with pytest.raises(L.DataQualityError):
        L.load_warehouse(spark, jobs.tables(spark, SMALL), fresh_dir(spark, "test-strict"),
                         jobs.AS_OF)


def test_incremental_runs_read_only_what_changed(spark):
    t = jobs.tables(spark, SMALL)
    root = fresh_dir(spark, "test-inc")
    first = L.incremental_run(spark, changed_before(t, jobs.MARK), root, jobs.MARK, set_aside=True)
    second = L.incremental_run(spark, t, root, jobs.AS_OF, set_aside=True)
    third = L.incremental_run(spark, t, root, jobs.AS_OF, set_aside=True)
    full = dict(duck(S.ROWS_ADDED_SQL, SMALL))
    for table in L.WAREHOUSE_TABLES:
        assert first.rows_added[table] + second.rows_added[table] == full[table], table
        assert third.rows_added[table] == 0, table
    # Some lines never get a sale, so these would be read again and again if the mark waited for them.
    assert third.held_back > 0
    read = spark.read.parquet(f"{root}/_changes/run={second.run_id}/branch_sale_item")
    assert read.count() > 0 and read.where("modified_date < '2025-06-01'").count() == 0
    assert spark.read.parquet(f"{root}/_changes/run={third.run_id}/branch_sale_item").count() == 0


def test_mart_refresh_replaces_only_its_weeks(spark):
    wh = jobs.warehouse(spark, SMALL)
    mart = fresh_dir(spark, "test-mart")
    wide = [202449, 202450] + jobs.MART_WEEKS
    first = {(r["week_key"], r["branch_key"], r["product_uid"]): r["weekly_sale_key"]
             for r in refresh_mart(spark, wh.root, wide, jobs.AS_OF, mart_root=mart).collect()}
    second = refresh_mart(spark, wh.root, jobs.MART_WEEKS, jobs.AS_OF, mart_root=mart)
    for r in second.collect():
        assert first[(r["week_key"], r["branch_key"], r["product_uid"])] == r["weekly_sale_key"]
    whole = read_weeks(spark, f"{mart}/fact_weekly_sales")
    # The second refresh wrote its own weeks; the others still stand where the first one wrote them.
    weeks_of = {}
    for file in whole.inputFiles():
        run, week = re.search(r"/run=(\w+)/week_key=(\d+)/", file).groups()
        weeks_of.setdefault(run, set()).add(int(week))
    assert sorted(weeks_of.values(), key=len) == [{202449, 202450}, set(jobs.MART_WEEKS)]
    assert whole.where(F.col("week_key").isin(202449, 202450)).count() == \
        len([k for k in first if k[0] in (202449, 202450)])
    keys = [r[0] for r in whole.select("weekly_sale_key").collect()]
    assert len(keys) == len(set(keys))
    want = normalise(duck(S.WEEKLY_SALES_ROWS_SQL, SMALL))
    want = [r for r in want if r[0] in jobs.MART_WEEKS]
    got = normalise(second.select("week_key", "branch_key", "product_uid", "total_quantity",
                                  "total_revenue", "sales_count").collect())
    assert got == want
    with pytest.raises(ValueError):
        refresh_mart(spark, wh.root, [209901], jobs.AS_OF, mart_root=mart)


def test_approx_sales_within_bound(spark):
    exact = {(r[0], r[1]): r[2] for r in jobs.weekly_branch_sales(spark, SMALL)
             .select("week_key", "branch_key", "sales_count").collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_weekly_sales_count(spark, SMALL).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_restore_report(spark):
    report = jobs.restore_report(spark, SMALL)
    wh = jobs.warehouse(spark, SMALL)
    facts = wh.read("fact_sales")
    sold = facts.where((F.col("branch_key") == 2) & F.to_date("sale_date").between(jobs.RESTORE_START, jobs.RESTORE_END))
    prices = report.where("finding = 'estimated_price'")
    assert prices.count() == sold.select("product_key").distinct().count() > 0
    assert prices.where("price between lowest_price and highest_price and priced_at is not null").count() == prices.count()
    with_facts = {r[0] for r in facts.select("sale_uid").distinct().collect()}
    of_branch = {r[0] for r in wh.read("dim_sale").where("source_system = 'filial_east'").select("sale_uid").collect()}
    assert {r["uid"] for r in report.where("finding = 'lost_sale'").collect()} == of_branch - with_facts


def test_writes_leave_their_results(spark):
    """What each job stores beside the rows that it returns."""
    def beside(df, name):
        return spark.read.parquet(df.inputFiles()[0].rpartition("/")[0].rpartition("/")[0] + "/" + name)

    current = jobs.current(spark, SMALL)
    sales = jobs.append_only_sink(spark, SMALL)
    assert normalise(beside(sales, "sales-added").collect()) == normalise(sales.groupBy("batch").count().collect())
    added = jobs.insert_ignore(spark, SMALL)
    assert beside(added, "batch-added").first()["rows_added"] == added.count()
    ids = jobs.insert_returning(spark, SMALL)
    old = current["branch_sale"].where("branch_key = 1").select("sale_uid", F.col("id").alias("sale_id"))
    lines = current["branch_sale_item"].where("branch_key = 1").join(old, "sale_id").select("sale_item_uid", "sale_uid")
    moved = beside(ids, "lines").join(ids, F.col("sale_id") == F.col("new_id")).select("sale_item_uid", "sale_uid")
    assert normalise(moved.collect()) == normalise(lines.collect())
    gone = jobs.delete_cascade(spark, SMALL)
    left = beside(gone, "branch_sale_item/v=1")
    assert left.count() + gone.where("table_name = 'branch_sale_item'").count() == current["branch_sale_item"].count()
