"""How the rules of the branch tables are judged."""

from datetime import datetime
from decimal import Decimal

import handmade

from retailyard.model import EXTRACT_SCHEMAS
from retailyard.operators.quality import current_tables, judge
from retailyard.plans.stage import JudgedWriter, writer_to


def test_uniqueness_shares_the_shuffle_of_current_rows(spark):
    tables = {"branch_customer": handmade.tables(spark)["branch_customer"]}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = judge(current_tables(tables))["branch_customer"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "ReusedExchange" in plan


def test_rows_that_break_no_rule_are_judged_without_a_shuffle(spark, tmp_path):
    at = datetime(2025, 1, 1)
    customers = [(n, 1, "A", f"c{n}", at) for n in range(1, 40)]
    odd = [(1, 1, "B", "c1", datetime(2025, 2, 1)),     # a later version
           (40, 1, "A", "c2", at), (40, 1, "A", "c2", at), (41, 2, "A", "c2", at),     # one uid in a branch, and in another
           (42, 1, "A", None, at), (43, 1, "A", None, at), (None, 1, "A", "c43", at), (44, None, "A", "c3", at)]
    sales = [(n, 1, n, at, Decimal(1), f"s{n}", at) for n in (1, 2, 3, 40, 99)] + [(5, None, 1, at, Decimal(1), "s5", at)]
    stored = {t: spark.createDataFrame(rows, EXTRACT_SCHEMAS[t]) for t, rows in
              (("branch_customer", customers + odd), ("branch_sale", sales))}
    judged = judge(current_tables(stored), writer_to(spark, f"{tmp_path}/judged"), stored)
    plain = judge(current_tables(stored))
    for t in stored:
        assert sorted(map(repr, judged[t].collect())) == sorted(map(repr, plain[t].select(judged[t].columns).collect()))
    clean = {"branch_customer": spark.createDataFrame(customers, EXTRACT_SCHEMAS["branch_customer"])}
    plans = []

    class Writer(JudgedWriter):
        def __call__(self, name, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().__call__(name, df)

    judge(current_tables(clean), Writer(spark, f"{tmp_path}/clean"), clean)
    assert len(plans) == 1 and "Exchange" not in plans[0]
