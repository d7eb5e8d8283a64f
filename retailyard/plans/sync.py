"""Regular runs that keep the warehouse and its weekly mart current together.

A run reads from each branch only what changed since the run before, appends
what that adds to the warehouse, and refreshes the mart weeks that gained facts
and no others.  The mart remembers the last fact that it has seen, so a run
stopped between the two is made good by the next one.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.functions.columns import iso_week_key
from retailyard.model import BRANCH_TABLES
from retailyard.operators.keys import max_key
from retailyard.plans.load import Warehouse, incremental_run
from retailyard.plans.mart import refresh_activity, refresh_mart
from retailyard.sources.store import latest_version, write_version

RUN = "branch_key long, rows_read long, facts_added long, lines_waiting long, weeks_refreshed long"


def rows_by_branch(tables: dict[str, DataFrame]) -> DataFrame:
    """``branch_key`` and ``rows`` over all branch tables, repeats counted."""
    counts = None
    for t in BRANCH_TABLES:
        rows = tables[t].groupBy("branch_key").count()
        counts = rows if counts is None else counts.unionByName(rows)
    return counts.groupBy("branch_key").agg(F.sum("count").alias("rows"))


def refresh_new_weeks(spark: SparkSession, root: str, as_of: str | datetime) -> list[int]:
    """Refresh the mart weeks of all facts that the mart has not seen; return their keys.

    Keys of facts grow with every load, so those after the mart's mark are new.
    """
    facts, marks = Warehouse(spark, root).read("fact_sales"), f"{root}/mart/facts_seen"
    if facts is None:
        return []
    seen = latest_version(spark, marks)
    new = facts.where(F.col("sale_item_key") > (seen.first()["sale_item_key"] if seen is not None else 0))
    weeks = sorted(r["week"] for r in new.select(iso_week_key("sale_date").alias("week")).distinct().collect())
    if weeks:
        highest = max_key(new, "sale_item_key")
        refresh_mart(spark, root, weeks, as_of, mart_root=f"{root}/mart")
        refresh_activity(spark, root, as_of, weeks, mart_root=f"{root}/mart")
        write_version(spark.createDataFrame([(highest,)], "sale_item_key long").coalesce(1), marks)
    return weeks


def synchronise(spark: SparkSession, extracts: dict[str, DataFrame], root: str, as_of: str | datetime,
                lookback: timedelta = timedelta(days=2), set_aside: bool = False) -> DataFrame:
    """One run over the branches' current extracts; see :func:`incremental_run` for the parameters.

    Returns for every registered branch the rows read, the facts added, the
    lines that still wait for a missing parent, and the mart weeks that its new
    facts fall into.  The mart is stored under ``root``/mart.
    """
    wh = Warehouse(spark, root)
    before = max_key(wh.read("fact_sales"), "sale_item_key")
    result = incremental_run(spark, extracts, root, as_of, lookback, set_aside)
    refresh_new_weeks(spark, root, as_of)
    branches = extracts["branch_registry"].select("branch_key")
    read = rows_by_branch({t: spark.read.parquet(f"{result.read_dir}/{t}") for t in BRANCH_TABLES})
    parts = [read.withColumnRenamed("rows", "rows_read"),
             latest_version(spark, wh.path("_state/held_back")).groupBy("branch_key").agg(F.count("*").alias("lines_waiting"))]
    facts = wh.read("fact_sales")
    if facts is None:
        branches = branches.withColumns({"facts_added": F.lit(0), "weeks_refreshed": F.lit(0)})
    else:
        parts.append(facts.where(F.col("sale_item_key") > before).groupBy("branch_key").agg(
            F.count("*").alias("facts_added"), F.count_distinct(iso_week_key("sale_date")).alias("weeks_refreshed")))
    for part in parts:
        branches = branches.join(part, "branch_key", "left")
    columns = RUN.replace(" long", "").split(", ")
    # One row per branch, fetched now, as the next run changes the tables that it comes from.
    return spark.createDataFrame([tuple(r) for r in branches.fillna(0).select(*columns).collect()], RUN)
