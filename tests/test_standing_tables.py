"""Jobs that meet in standing tables: refreshes replace, reruns add nothing, frozen champions hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aircast.families import FAMILIES, Family
from aircast.operators import fitting
from aircast.plans import jobs, series_reports
from aircast.plans.common import Tables, standing, table
from aircast.session import new_run_dir
from aircast.sources import sinks


@pytest.fixture
def tables(spark):
    """A fixed folder for the tables of all jobs in a test."""
    folder = new_run_dir(spark, "standing")
    spark.conf.set("aircast.tables", folder)
    yield Tables(folder)
    spark.conf.unset("aircast.tables")


def test_a_refresh_replaces_the_table_and_may_read_it(spark):
    path = new_run_dir(spark, "versions")
    sinks.write_snapshot(spark.range(3), path)
    sinks.insert_new(spark.range(2, 5), path, "id")
    whole = sinks.read_standing(spark, path, spark.range(1).schema)
    assert sorted(r.id for r in whole.collect()) == [0, 1, 2, 3, 4]
    sinks.write_snapshot(whole.where("id > 2"), path)
    assert sorted(r.id for r in sinks.read_standing(spark, path, whole.schema).collect()) == [3, 4]


def test_a_failed_refresh_leaves_the_old_table(spark):
    path = new_run_dir(spark, "failed-refresh")
    sinks.write_snapshot(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        sinks.write_snapshot(spark.range(3).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert sinks.read_current(spark, path).count() == 3


def test_only_the_days_of_a_batch_are_searched(spark):
    path = new_run_dir(spark, "days")
    rows = [(f"k{d}", dt.date(2025, 1, d)) for d in range(1, 10)]
    make = lambda some: spark.createDataFrame(some, "alert_key string, day date")
    assert sinks.insert_new(make(rows), path, within="day").count() == 9
    assert sinks.insert_new(make([rows[3], ("new", dt.date(2025, 1, 4))]), path, within="day").count() == 1
    stored = sinks.read_standing(spark, path, make(rows).schema).where("day = date'2025-01-04'")
    assert "PartitionFilters: [isnotnull(day" in stored._jdf.queryExecution().executedPlan().toString()


def test_series_and_ledger_on_a_second_day(spark, sf001, tables):
    first = series_reports.ward_daily_series(spark, sf001).count()
    series_reports.ward_daily_series(spark, sf001)
    assert sinks.read_current(spark, tables.gold_ward_daily_ts).count() == first
    assert jobs.record_new_alerts(spark, sf001).count() > 0
    assert jobs.record_new_alerts(spark, sf001).count() == 0


def test_archived_runs_leave_the_runs_table(spark, sf001, tables):
    moved = jobs.archive_old_runs(spark, sf001).count()
    kept = standing(spark, sf001, tables, "model_runs").count()
    assert moved > 0 and moved + kept == table(spark, sf001, "model_runs").count()
    assert jobs.archive_old_runs(spark, sf001).count() == 0
    assert sinks.read_current(spark, tables.model_runs_archive).count() == moved


def test_frozen_champions_ignore_later_versions(spark, odd, tables):
    before = {(r.ward_id, r.ds): r for r in jobs.score_frozen_champions(spark, odd).collect()}
    versions = standing(spark, odd, tables, "model_versions")
    later = versions.withColumns({"version": F.col("version") + 100, "alias": F.lit("champion"),
                                  "model_family": F.lit("SeasonalNaive")})
    sinks.write_snapshot(versions.unionByName(later), tables.model_versions)
    after = {(r.ward_id, r.ds): r for r in jobs.score_frozen_champions(spark, odd).collect()}
    assert before == after
    wards = {w for w, _ in before}
    assert len(before) == 7 * len(wards)
    assert all((r.error is None) == (r.yhat_pm25 is not None) == (r.daqi is not None) for r in before.values())


def test_states_are_stored_once_and_forecast_without_fitting(spark, odd, tables, monkeypatch):
    states = jobs.model_states(spark, odd)
    wards = series_reports.holdout_split(spark, odd).select("ward_id").distinct().count()
    assert states.count() == 5 * wards
    kinds = sum(F.col(c).isNotNull().cast("int") for c in ("train_tail", "frozen_forecast", "fitted", "error"))
    assert states.where(kinds != 1).isEmpty()
    assert states.where((F.col("n_train") > 0) & (F.col("family") == "SeasonalNaive") & F.col("error").isNotNull()).isEmpty()

    def no_fit(*args):
        raise AssertionError("forecasting from states must not fit")

    for name, family in list(FAMILIES.items()):
        monkeypatch.setitem(FAMILIES, name, Family(name, no_fit, family.predict))
    found = jobs.forecast_from_state(spark, odd, 10)
    trained = states.where("n_train > 0").select("ward_id").distinct().count()
    assert found.where("yhat_pm25 IS NOT NULL").count() == 10 * trained
    assert fitting.forecast_states(states, 40).where("yhat IS NULL").isEmpty()


def test_forecast_profile_has_equal_weeks_for_all_families(spark, odd):
    profile = sinks.stage(jobs.forecast_profile(spark, odd), "profile")
    per_week = profile.groupBy("ward_id", "week").agg(F.count("*").alias("models"), F.count_distinct("n").alias("ns"))
    assert per_week.where("models != 5 OR ns != 1").isEmpty() and not per_week.isEmpty()
    assert profile.where("dayofweek(week) != 2 OR min_yhat > mean_yhat + 1e-9 OR (n = n_null) != (mean_yhat IS NULL)").isEmpty()
