"""Expected sales of the coming weeks, from the weekly sales of categories.

What a branch sells of a category changes slowly, while the season moves the
whole chain at once: few sales of one category in one week say little about
the same week a year later.  So the level of each branch and category comes
from its own last year, and the season from all sales of the chain.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailyard.functions.columns import iso_week_key

YEAR_WEEKS = 52
#: Years that the season is averaged over, where the history is that long.
SEASON_YEARS = 2
#: Items added to every week's total, so that chance sales of a small chain make no season.
SEASON_PRIOR = 100


def week_start(week_key: str) -> Column:
    """The Monday of an ISO week key (ISO year * 100 + week); January 4 is always in week 1."""
    key = F.col(week_key)
    first = F.trunc(F.make_date(F.floor(key / 100).cast("int"), F.lit(1), F.lit(4)), "week")
    return F.date_add(first, (key % 100 - 1).cast("int") * 7)


def forecast_categories(weekly: DataFrame, first_week: int, weeks: int = 13) -> DataFrame:
    """Expected quantity of each branch and category in the ``weeks`` weeks from ``first_week`` on.

    ``weekly`` has one row per ``week_key``, ``branch_key`` and
    ``category_uid`` with a sale, and its ``total_quantity``.  Rows of
    ``first_week`` and later are not used.  Every branch and category with an
    earlier sale gets all weeks; one without a sale in the last year gets 0.
    A history shorter than a year gives no season, and an empty one no rows.
    """
    start = date.fromisocalendar(first_week // 100, first_week % 100, 1)
    history = weekly.where(F.col("week_key") < first_week).withColumn(
        "age", F.date_diff(F.lit(start), week_start("week_key")) / 7)
    oldest = int(history.agg(F.max("age")).first()[0] or 1)
    recent, years = min(oldest, YEAR_WEEKS), min(oldest // YEAR_WEEKS, SEASON_YEARS)

    levels = history.groupBy("branch_key", "category_uid").agg(
        F.max("category_name").alias("category_name"),
        (F.coalesce(F.sum(F.when(F.col("age") <= recent, F.col("total_quantity"))), F.lit(0)) / recent).alias("level"))
    # Whole years before the first week; a week's place is its distance from the start of such a year.
    past = history.where(F.col("age") <= years * YEAR_WEEKS)
    mean = (past.agg(F.sum("total_quantity")).first()[0] or 0) / YEAR_WEEKS
    totals = past.groupBy(F.pmod(-F.col("age"), F.lit(YEAR_WEEKS)).cast("int").alias("place")).agg(
        F.sum("total_quantity").alias("total"))
    season = (F.coalesce("total", F.lit(0)) + SEASON_PRIOR) / (mean + SEASON_PRIOR)

    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    # One row for each week of a year, so every task may have them.
    return (levels.select("*", ahead).withColumn("place", F.col("ahead") % YEAR_WEEKS)
            .join(F.broadcast(totals), "place", "left")
            .select(iso_week_key(F.date_add(F.lit(start), F.col("ahead") * 7)).alias("week_key"), "branch_key",
                    "category_uid", "category_name", (F.col("level") * season).alias("expected_quantity")))


def forecast_errors(forecast: DataFrame, weekly: DataFrame) -> DataFrame:
    """How far a forecast was from the real sales, per branch, beside a naive one.

    The naive forecast repeats the same week number of the year before.
    ``squared_error`` and ``naive_squared_error`` are summed over all weeks and
    categories of the forecast; a week without a sale counts as 0.
    """
    keys = ["week_key", "branch_key", "category_uid"]
    real = weekly.select(*keys, F.col("total_quantity").alias("sold"))
    before = weekly.select((F.col("week_key") + 100).alias("week_key"), *keys[1:], F.col("total_quantity").alias("repeated"))
    sold, repeated = (F.coalesce(c, F.lit(0)) for c in ("sold", "repeated"))
    return (forecast.join(real, keys, "left").join(before, keys, "left").groupBy("branch_key").agg(
        F.sum("expected_quantity").alias("expected_quantity"), F.sum(sold).alias("sold_quantity"),
        F.sum((F.col("expected_quantity") - sold) ** 2).alias("squared_error"),
        F.sum((repeated - sold).cast("double") ** 2).alias("naive_squared_error")))
