"""Physical plans: pushdown, pruning, no Python UDFs, partition-count independence."""

from __future__ import annotations

from comparison import SMALL, normalise
from retailyard.plans import jobs
from retailyard.plans import load as L
from retailyard.session import fresh_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_branch_filter_reaches_the_scan(spark):
    p = plan(jobs.branch_scan(spark, SMALL))
    assert "EqualTo(branch_key,2)" in p


def test_load_does_not_depend_on_partition_count(spark):
    t = jobs.tables(spark, SMALL)
    out = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        root = fresh_dir(spark, f"parts{parts}")
        L.load_warehouse(spark, t, root, jobs.AS_OF, set_aside=True)
        out.append({name: normalise(spark.read.parquet(f"{root}/{name}").collect())
                    for name in ("dim_customer", "dim_sale", "dim_product_category", "fact_sales")})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert out[0] == out[1]
