"""Streams fed in batches, in unfriendly orders, with restarts between batches."""

from __future__ import annotations

import handmade
from pyspark.sql import functions as F
from retailyard.operators.warehouse import FACT_COLUMNS
from retailyard.streaming import jobs as S

AS_OF = "2026-06-01 00:00:00"


def test_snapshot_stream_keeps_latest_whatever_the_order(spark, tmp_path):
    folder = str(tmp_path)
    newer = [(2, 1, "Boris II", "cu-shared", "2025-05-01 00:00:00")]
    older = handmade.CUSTOMERS
    for i, rows in enumerate([newer, older, newer]):
        handmade.write_files(folder, i, {"branch_customer": rows})
    out = S.stream_branch_snapshot(spark, folder)
    names = {(r["branch_key"], r["id"]): r["customer_name"] for r in out.collect()}
    assert names == {(1, 1): "Anna", (1, 2): "Boris II", (2, 1): "Clara", (2, 2): "Boris B."}


def test_quality_stream_counts_each_line_once(spark, tmp_path):
    folder = str(tmp_path)
    bad = [(7, 1, 1, 1, 0, "1.00", None, "li-bad", "2025-01-05 00:00:00"),
           (8, 1, 1, 1, 2, "-5.00", None, "li-neg", "2025-01-05 00:00:00")]
    for i, rows in enumerate([handmade.LINES + bad, bad, bad[:1]]):
        handmade.write_files(folder, i, {"branch_sale_item": rows})
    got = {(r["rule"], r["column_name"]): r["violating_lines"]
           for r in S.stream_quality_violations(spark, folder).collect()}
    assert got == {("range", "quantity"): 1, ("range", "unit_price"): 1}
    assert F is not None


def test_snapshot_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    folder = handmade.write(spark, handmade.tables(spark), str(tmp_path))
    assert S.stream_branch_snapshot(spark, folder).count() == len(handmade.CUSTOMERS)


def test_fact_stream_reads_tables_stored_as_folders(spark, tmp_path):
    folder = handmade.write(spark, handmade.tables(spark), str(tmp_path))
    assert S.stream_fact_sales(spark, folder).count() == len(handmade.LINES)


def test_quality_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    # Made up for the test: a line without a quantity sold.
    bad = (7, 1, 1, 1, 0, "1.00", None, "li-bad", "2025-01-05 00:00:00")
    folder = handmade.write(spark, handmade.tables(spark, {"branch_sale_item": [bad]}), str(tmp_path))
    assert [tuple(r) for r in S.stream_quality_violations(spark, folder).collect()] == [("range", "quantity", 1)]


def test_mart_stream_reads_tables_stored_as_folders(spark, tmp_path):
    folder = handmade.write(spark, handmade.tables(spark), str(tmp_path))
    weeks = S.stream_weekly_sales(spark, folder)
    assert weeks.agg(F.sum("total_quantity")).first()[0] == sum(line[4] for line in handmade.LINES)
