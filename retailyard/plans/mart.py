"""Refreshing the weekly mart for a chosen run of weeks.

Each refresh writes only its own weeks, each to a folder of its own, and then
commits a new list of the folders that hold the current weeks.  Other weeks stay
where they are and are neither read nor written.  Readers follow the newest list,
so they see the old or the new mart, and a week that lost all its sales is no
longer listed.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.functions.columns import ts
from retailyard.operators.keys import assign_keys, max_key
from retailyard.operators.mart import calendar_from_dates, weekly_activity, weekly_sales
from retailyard.plans.load import Warehouse
from retailyard.session import prepare
from retailyard.sources.store import append, latest_version, read_table, write_version

MART_COLUMNS = ("weekly_sale_key", "week_key", "branch_key", "product_uid", "product_key",
                "total_quantity", "total_revenue", "sales_count", "last_update")
ACTIVITY = "week_key int, branch_key int, week_start_date date, customers binary, sales binary, last_update timestamp"
ACTIVITY_COLUMNS = tuple(column.split()[0] for column in ACTIVITY.split(", "))

WEEKS = "week_key int, folder string, highest_key long"


def current_weeks(spark: SparkSession, mart_path: str) -> dict[int, tuple[str, int]]:
    """Folder and highest mart key of every week that the mart holds."""
    listed = latest_version(spark, f"{mart_path}/weeks")
    return {} if listed is None else {r["week_key"]: (r["folder"], r["highest_key"]) for r in listed.collect()}


def read_weeks(spark: SparkSession, mart_path: str, week_keys: list[int] | None = None,
               columns: tuple[str, ...] = MART_COLUMNS) -> DataFrame | None:
    """Mart rows of ``week_keys`` (default: all weeks), or None if the mart has none of them."""
    weeks = current_weeks(spark, mart_path)
    folders = [folder for week, (folder, _) in sorted(weeks.items()) if week_keys is None or week in week_keys]
    if not folders:
        return None
    return spark.read.option("basePath", f"{mart_path}/rows").parquet(*folders).select(*columns)


def ensure_calendar(wh: Warehouse, mart: Warehouse, as_of: str | datetime) -> DataFrame:
    """Add to the mart's ``dim_week`` the weeks the warehouse dates span that it lacks."""
    existing = mart.read("dim_week")
    weeks = calendar_from_dates(wh.read("dim_date"), as_of)
    if existing is not None:
        weeks = weeks.join(existing.select("week_key"), "week_key", "left_anti")
    append(weeks, mart.path("dim_week"))
    return mart.read("dim_week")


def facts_of_weeks(wh: Warehouse, mart: Warehouse, week_keys: list[int], as_of: str | datetime) -> DataFrame:
    """Facts of the months that ``week_keys`` span, cut to the days from the first week to the last.

    Fails if the calendar lacks one of the weeks.
    """
    calendar = ensure_calendar(wh, mart, as_of)
    weeks = calendar.where(F.col("week_key").isin(week_keys)).select(
        "week_key", "week_start_date", "week_end_date").collect()   # at most len(week_keys) rows
    missing = sorted(set(week_keys) - {r["week_key"] for r in weeks})
    if missing:
        raise ValueError(f"weeks not in the calendar: {missing}")
    lo = min(r["week_start_date"] for r in weeks)
    hi = max(r["week_end_date"] for r in weeks)
    months = sorted({y * 100 + m for y in range(lo.year, hi.year + 1) for m in range(1, 13)
                     if lo.year * 100 + lo.month <= y * 100 + m <= hi.year * 100 + hi.month})
    return (wh.read("fact_sales")
            .where(F.col("sale_month").isin(months))            # partition pruning
            .where((F.to_date("sale_date") >= F.lit(lo)) & (F.to_date("sale_date") <= F.lit(hi))))


def replace_weeks(rows: DataFrame, path: str, week_keys: list[int], key: str | None = None) -> None:
    """Store ``rows`` as the new content of ``week_keys`` and list their folders as current.

    ``key`` names the column whose highest value the list keeps for each week.
    """
    spark = rows.sparkSession
    run = f"{path}/rows/run={uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").partitionBy("week_key").parquet(run)
    written = read_table(spark, run)
    highest = F.max(key) if key else F.lit(0)
    found = [] if written is None else written.groupBy("week_key").agg(highest.alias("key")).collect()
    listed = {week: kept for week, kept in current_weeks(spark, path).items() if week not in week_keys}
    listed |= {r["week_key"]: (f"{run}/week_key={r['week_key']}", r["key"]) for r in found}
    write_version(spark.createDataFrame([(week, *kept) for week, kept in listed.items()], WEEKS).coalesce(1),
                  f"{path}/weeks")


def refresh_activity(spark: SparkSession, root: str, as_of: str | datetime, week_keys: list[int] | None = None,
                     mart_root: str | None = None) -> DataFrame:
    """Replace the mart's summaries of who bought, for ``week_keys`` (default: all weeks); return all of them.

    See :func:`retailyard.operators.mart.weekly_activity`.
    """
    prepare(spark)
    wh, mart = Warehouse(spark, root), Warehouse(spark, mart_root or root)
    if week_keys is None:
        week_keys = [r["week_key"] for r in ensure_calendar(wh, mart, as_of).select("week_key").collect()]
    path = mart.path("weekly_activity")
    if week_keys:
        facts = facts_of_weeks(wh, mart, week_keys, as_of)
        fresh = weekly_activity(facts).where(F.col("week_key").isin(week_keys))
        replace_weeks(fresh.withColumn("last_update", ts(as_of)).select(*ACTIVITY_COLUMNS), path, week_keys)
    stored = read_weeks(spark, path, columns=ACTIVITY_COLUMNS)
    return spark.createDataFrame([], ACTIVITY) if stored is None else stored


def refresh_mart(spark: SparkSession, root: str, week_keys: list[int],
                 as_of: str | datetime, mart_root: str | None = None) -> DataFrame:
    """Replace the mart rows of ``week_keys`` with fresh weekly sales.

    Every requested week must be in ``dim_week``; otherwise the job fails
    before writing.  Rows that already existed keep their
    ``weekly_sale_key``; new rows are numbered after the largest key.
    The mart lives under ``mart_root`` (default: the warehouse folder).
    Returns the mart rows of the requested weeks from the committed version.
    """
    prepare(spark)
    wh = Warehouse(spark, root)
    mart = Warehouse(spark, mart_root or root)
    facts = facts_of_weeks(wh, mart, week_keys, as_of)
    fresh = weekly_sales(facts, wh.read("dim_product")).where(F.col("week_key").isin(week_keys))

    mart_path = mart.path("fact_weekly_sales")
    listed = current_weeks(spark, mart_path)
    current = read_weeks(spark, mart_path, week_keys)
    grain = ["week_key", "branch_key", "product_key"]
    highest = max((key for _, key in listed.values()), default=0)
    if current is None:
        refreshed = assign_keys(fresh, "weekly_sale_key", grain, start=highest)
    else:
        old_keys = current.select(*grain, "weekly_sale_key")
        refreshed = fresh.join(old_keys, grain, "inner").unionByName(
            assign_keys(fresh.join(old_keys, grain, "left_anti"), "weekly_sale_key", grain, start=highest))
    replace_weeks(refreshed.withColumn("last_update", ts(as_of)).select(*MART_COLUMNS), mart_path, week_keys,
                  "weekly_sale_key")
    rows = read_weeks(spark, mart_path, week_keys)
    return refreshed.withColumn("last_update", ts(as_of)).select(*MART_COLUMNS).where("false") if rows is None else rows
