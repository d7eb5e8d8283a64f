"""Known answers on the hand-made two-branch case."""

from __future__ import annotations
from decimal import Decimal

from pyspark.sql import functions as F

import handmade
from retailyard.operators import quality as Q
from retailyard.operators import reports as R
from retailyard.operators.maintenance import blocked_deletes, cascade_delete
from retailyard.plans import load as L
from retailyard.session import fresh_dir

AS_OF = "2026-06-01 00:00:00"


def loaded(spark):
    root = fresh_dir(spark, "handmade")
    res = L.load_warehouse(spark, handmade.tables(spark), root, AS_OF)
    return res, L.Warehouse(spark, root)


def test_load(spark):
    res, wh = loaded(spark)
    assert res.rows_added == {"dim_branch": 3, "dim_customer": 3, "dim_category": 3,
                              "dim_product": 4, "dim_product_category": 4, "dim_sale": 4,
                              "dim_date": 4, "fact_sales": 5}
    boris = wh.read("dim_customer").where(F.col("customer_uid") == "cu-shared").first()
    assert (boris["customer_name"], boris["source_system"]) == ("Boris", "filial_west")
    numbers = [r[0] for r in wh.read("dim_sale").select("sale_number").collect()]
    assert sorted(numbers) == ["SALE-1", "SALE-1", "SALE-2", "SALE-3"]
    d = wh.read("dim_date").where(F.col("date_key") == 20241229).first()
    assert (d["year"], d["quarter"], d["month_name"], d["weekday"], d["weekday_name"],
            d["is_weekend"]) == (2024, 4, "December ", 7, "Sunday   ", True)


def test_rerun_after_rename_adds_nothing(spark):
    _, wh = loaded(spark)
    renamed = handmade.tables(spark, {"branch_customer": [
        (2, 1, "Boris Renamed", "cu-shared", "2025-03-01 00:00:00")]})
    again = L.load_warehouse(spark, renamed, wh.root, AS_OF)
    assert sum(again.rows_added.values()) == 0
    assert wh.read("dim_customer").where(F.col("customer_uid") == "cu-shared") \
        .first()["customer_name"] == "Boris"


def test_sale_totals(spark):
    t = handmade.tables(spark)
    s = Q.stage(t)
    got = {(r["branch_key"], r["id"]): r["in_total"] for r in
           R.sale_totals(s.valid["branch_sale"], s.valid["branch_sale_item"], AS_OF).collect()}
    assert got == {(1, 1): Decimal("4691.00"), (1, 2): Decimal("299.97"), (1, 3): Decimal("0.00"),
                   (2, 1): Decimal("400.50")}


def test_deletes(spark):
    t = handmade.tables(spark)
    cur = Q.current_tables({k: v for k, v in t.items() if k in Q.TABLES})
    west = F.col("branch_key") == 1
    result = cascade_delete(cur, {"branch_sale": cur["branch_sale"].where(west & (F.col("id") == 1))})
    assert sorted((r[0], r[2]) for r in result.removed.collect()) == \
        [("branch_sale", 1), ("branch_sale_item", 1), ("branch_sale_item", 2)]
    requests = {
        "branch_product": cur["branch_product"].where(west & F.col("id").isin(1, 3)),
        "branch_customer": cur["branch_customer"].where(west & (F.col("id") == 1)),
        "branch_category": cur["branch_category"].where(west & (F.col("id") == 1)),
    }
    blocked = {(r["table_name"], r["id"]) for r in blocked_deletes(cur, requests).collect()}
    assert blocked == {("branch_product", 1), ("branch_customer", 1), ("branch_category", 1)}


def test_injected_faults_are_reported(spark):
    # Made-up faulty rows, one per rule.
    faults = {
        "branch_customer": [(3, 1, None, "cu-w3", EARLY := handmade.EARLY),
                            (4, 1, "x" * 51, "cu-w4", EARLY)],
        "branch_product": [(4, 1, "D", "Bad price", "-0.01", "pr-w4", EARLY),
                           (5, 1, "E", "Huge", "10000000000.00", "pr-w5", EARLY),
                           (6, 1, "A", "Same sku", "1.00", "pr-w6", EARLY)],
        "branch_sale_item": [(5, 1, 1, 1, 0, "1.00", None, "li-w5", EARLY),
                             (6, 1, 99, 1, 1, "1.00", None, "li-w6", EARLY)],
    }
    v = Q.validate({k: df for k, df in handmade.tables(spark, faults).items() if k in Q.TABLES})
    got = {(r["table_name"], r["id"], r["rule"], r["column_name"]) for r in v.collect()}
    assert got == {
        ("branch_customer", 3, "not_null", "customer_name"),
        ("branch_customer", 4, "length", "customer_name"),
        ("branch_product", 4, "range", "price"),
        ("branch_product", 5, "precision", "price"),
        ("branch_product", 6, "unique", "sku"),
        ("branch_sale_item", 5, "range", "quantity"),
        ("branch_sale_item", 6, "foreign_key", "sale_id"),
    }
