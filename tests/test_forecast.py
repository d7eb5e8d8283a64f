"""Forecasts of category sales: values worked out by hand, and errors on real weeks."""

from __future__ import annotations

import pytest
from comparison import MEDIUM, ODD, SMALL
from pyspark.sql import functions as F

from retailyard.operators.forecast import SEASON_PRIOR, forecast_categories, forecast_errors, week_start
from retailyard.plans import jobs

WEEKLY = "week_key int, branch_key int, category_uid string, category_name string, total_quantity long"


def test_week_starts(spark):
    keys = spark.createDataFrame([(202053,), (202101,), (202501,), (202540,)], "k int")
    assert [str(r[0]) for r in keys.select(week_start("k")).collect()] == [
        "2020-12-28", "2021-01-04", "2024-12-30", "2025-09-29"]


def test_level_and_season(spark):
    """Branch 1 sells 10 a week, but 62 in the first of the 52 weeks; branch 2 stopped over a year ago."""
    weeks = [202400 + w for w in range(2, 53)] + [202501]
    rows = [(w, 1, "a", "Tea", 62 if w == 202402 else 10) for w in weeks]
    rows += [(202401, 2, "b", None, 5), (202502, 1, "a", "Tea", 9_999), (202502, 3, "c", "New", 1)]
    found = {tuple(r)[:4]: r[4] for r in forecast_categories(spark.createDataFrame(rows, WEEKLY), 202502, 2).collect()}
    level, mean = 11, 11 + SEASON_PRIOR
    assert found == pytest.approx({
        (202502, 1, "a", "Tea"): level * (62 + SEASON_PRIOR) / mean, (202503, 1, "a", "Tea"): level * (10 + SEASON_PRIOR) / mean,
        (202502, 2, "b", None): 0, (202503, 2, "b", None): 0})


def test_short_and_empty_history(spark):
    short = spark.createDataFrame([(202450, 1, "a", "Tea", 6), (202452, 1, "a", "Tea", 3)], WEEKLY)
    assert [r.expected_quantity for r in forecast_categories(short, 202501, 3).collect()] == [3, 3, 3]
    assert forecast_categories(short, 202401).count() == 0


def test_errors(spark):
    forecast = spark.createDataFrame([(202501, 1, "a", 4.0), (202502, 1, "a", 1.0)],
                                     "week_key int, branch_key int, category_uid string, expected_quantity double")
    weekly = spark.createDataFrame([(202401, 1, "a", "Tea", 2), (202501, 1, "a", "Tea", 7), (202402, 1, "a", "Tea", 5)], WEEKLY)
    assert [tuple(r) for r in forecast_errors(forecast, weekly).collect()] == [(1, 5.0, 7, 10.0, 50.0)]


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
def test_better_than_repeating_last_year(spark, folder):
    errors = jobs.forecast_accuracy(spark, folder).agg(F.sum("squared_error"), F.sum("naive_squared_error")).first()
    assert errors[0] < errors[1]


def test_every_pair_has_every_week(spark):
    rows = jobs.forecast_category_sales(spark, SMALL)
    pairs = jobs.weekly_category_sales(spark, SMALL).where("week_key < 202540").select("branch_key", "category_uid").distinct()
    assert rows.count() == rows.select("week_key", "branch_key", "category_uid").distinct().count() == 13 * pairs.count()
    assert rows.where("expected_quantity is null or expected_quantity < 0 or week_key not between 202540 and 202552").count() == 0


def test_only_quantities_are_summed_up(spark):
    """Telling all sales apart takes a task far more memory than their totals."""
    weekly = spark.read.parquet(f"{jobs._forecast(spark, SMALL)}/weekly")
    assert weekly.columns == ["week_key", "branch_key", "category_uid", "category_name", "total_quantity"]
