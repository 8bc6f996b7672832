"""Reports and forecasts over the ward series built from the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.daqi import band_from_scale
from aircast.operators import alerts, feeds, fitting, forecast, series
from aircast.plans.common import (
    active_subscriptions,
    as_of,
    refresh,
    silver_readings,
    table,
    ward_series,
)


def silver_readings_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings as a batch: one typed row per ward and day, first arrival wins."""
    return silver_readings(spark, root)


def ward_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the gold series table (overwritten, rows ordered by ward and day)."""
    return refresh(series.ordered_series(ward_series(spark, root)), "gold_ward_daily_ts")


def _naive(spark: SparkSession, root: str) -> DataFrame:
    return forecast.seasonal_naive(ward_series(spark, root), horizon=7, season=7)


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day seasonal-naive forecast per ward, written to the forecast table."""
    return refresh(series.ordered_series(_naive(spark, root)), "gold_ward_forecast")


def forecast_breaches(spark: SparkSession, root: str) -> DataFrame:
    return forecast.breaches(_naive(spark, root), min_band=4)


def naive_alerts_next_week(spark: SparkSession, root: str) -> DataFrame:
    """Who gets an alert in the next seven days under the seasonal-naive forecast."""
    return alerts.match_alerts(forecast_breaches(spark, root), active_subscriptions(spark, root))


def last_observations(spark: SparkSession, root: str) -> DataFrame:
    return series.last_n(ward_series(spark, root), 7)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return series.holdout_split(ward_series(spark, root), 28)


def holdout_naive_scores(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of the seasonal-naive forecast per ward, in one pass over the split series."""
    return fitting.score_fits(fitting.naive_fits(fitting.pack_series(holdout_split(spark, root))))


def lag_training_windows(spark: SparkSession, root: str) -> DataFrame:
    return series.lag_windows(ward_series(spark, root), lag=28, horizon=7)


def series_lengths(spark: SparkSession, root: str) -> DataFrame:
    return series.series_lengths(ward_series(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.series_gaps(ward_series(spark, root))


def ward_coverage(spark: SparkSession, root: str) -> DataFrame:
    return series.coverage(ward_series(spark, root))


def ward_distribution(spark: SparkSession, root: str) -> DataFrame:
    return series.distribution(ward_series(spark, root))


def worst_wards_30d(spark: SparkSession, root: str) -> DataFrame:
    return series.worst_series(ward_series(spark, root), as_of(spark), days=30, k=10)


def series_profile_monthly(spark: SparkSession, root: str) -> DataFrame:
    return series.profile_series(ward_series(spark, root), "month")


def ward_band_days(spark: SparkSession, root: str) -> DataFrame:
    return series.band_days(ward_series(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.reading_file_quality(table(spark, root, "ward_readings"))


def discarded_corrections(spark: SparkSession, root: str) -> DataFrame:
    return feeds.discarded_corrections(table(spark, root, "ward_readings"))


POLLUTANTS = (("pm25", "y"), ("no2", "no2"), ("o3", "o3"))


def multi_pollutant_naive_index(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal-naive forecasts of each pollutant, banded on its own scale, plus the
    overall index (the highest band) labelled on the PM2.5 scale.

    The series is unpivoted to one row per ward, day and pollutant, so one pass with
    the pollutant added to the series keys forecasts all three; the result is pivoted
    back to one row per ward and day."""
    ts = ward_series(spark, root)
    scale = table(spark, root, "band_scale")
    long = ts.select("ward_id", "ds", F.explode(F.array(*[
        F.struct(F.lit(name).alias("pollutant"), F.col(column).alias("v"))
        for name, column in POLLUTANTS])).alias("_p")).select("ward_id", "ds", "_p.*")
    fc = (forecast.seasonal_naive(long, 7, 7, value="v", keys=("ward_id", "pollutant"))
          .select("ward_id", "pollutant", "ds", F.col("yhat_pm25").alias("v")))
    banded = band_from_scale(fc, "v", None, scale, "band", pollutant_col="pollutant")
    wide = banded.groupBy("ward_id", "ds").agg(*[
        agg for name, _c in POLLUTANTS for agg in (
            F.max(F.when(F.col("pollutant") == name, F.col("v"))).alias(name),
            F.max(F.when(F.col("pollutant") == name, F.col("band"))).alias(f"{name}_band"))])
    overall = F.greatest(*[F.col(f"{n}_band") for n, _ in POLLUTANTS])
    labels = (scale.filter(F.col("pollutant") == "pm25")
              .select(F.col("band").alias("overall_band"), F.col("label").alias("overall_label")))
    out = wide.withColumn("overall_band", overall).join(F.broadcast(labels), "overall_band", "left")
    return out.select("ward_id", "ds", "pm25", "pm25_band", "no2", "no2_band", "o3", "o3_band",
                      "overall_band", "overall_label")


def ward_exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive observed days at Moderate or worse per ward."""
    return series.exceedance_streaks(ward_series(spark, root), 4)
