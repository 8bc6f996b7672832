"""Daily series operators over long-form ``(keys..., ds, y)`` frames.

Every per-series window is partitioned by the series keys only; a series holds at
most one row per calendar day, so a window group is bounded by the calendar span
rather than by the data volume. Row-number limits compile to a partial
``WindowGroupLimit`` that trims rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.daqi import daqi_band, daqi_label

KEYS = ("ward_id",)


def to_series(silver: DataFrame, date: str = "reading_date", target: str = "pm25") -> DataFrame:
    """Gold series: ``ds`` and ``y`` renamed, ward name and the other pollutants carried."""
    return silver.select("ward_id", "ward_name", F.col(date).alias("ds"),
                         F.col(target).alias("y"), "no2", "o3")


def ordered_series(df: DataFrame, keys: Sequence[str] = KEYS, date: str = "ds") -> DataFrame:
    """Rows sorted by series and day inside each partition, for compact, prunable files.
    Readers never rely on stored order; fits sort inside each group."""
    return df.sortWithinPartitions(*keys, date)


def observed(ts: DataFrame, value: str = "y") -> DataFrame:
    """Rows with a usable value."""
    return ts.filter(F.col(value).isNotNull())


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row by a broadcast equi-join."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(scalar.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def holdout_split(ts: DataFrame, days: int = 28) -> DataFrame:
    """Flag rows as training (``ds <= cutoff``) by one cutoff: the table's last day minus ``days``."""
    cutoff = ts.agg(F.date_sub(F.max("ds"), days).alias("cutoff"))
    return (with_scalar(ts, cutoff)
            .select("ward_id", "ds", "y", (F.col("ds") <= F.col("cutoff")).alias("is_train"),
                    "cutoff"))


def last_n(ts: DataFrame, n: int, keys: Sequence[str] = KEYS, value: str = "y") -> DataFrame:
    """The last ``n`` observations per series; ``pos`` runs 1 = oldest to k = newest."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    recent = observed(ts, value).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    k = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return recent.select(*keys, "ds", F.col(value).alias(value),
                         (k - F.col("_rn") + 1).cast("int").alias("pos"))


def lag_windows(ts: DataFrame, lag: int = 28, horizon: int = 7,
                keys: Sequence[str] = KEYS, value: str = "y") -> DataFrame:
    """Supervised windows by position: previous ``lag`` values and the next ``horizon``."""
    order = Window.partitionBy(*keys).orderBy("ds")
    obs = observed(ts, value).withColumn("_t", F.row_number().over(order) - 1)
    back = order.rowsBetween(-lag, -1)
    ahead = order.rowsBetween(0, horizon - 1)
    out = obs.select(*keys, F.col("ds").alias("target_start"), "_t",
                     F.collect_list(value).over(back).alias("lags"),
                     F.collect_list(value).over(ahead).alias("targets"))
    return (out.filter((F.col("_t") >= lag) & (F.size("targets") == horizon))
            .select(*keys, "target_start", "lags", "targets"))


def series_lengths(ts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return ts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count("y").alias("n_obs"))


def series_gaps(ts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Maximal runs of missing calendar days strictly inside each series."""
    w = Window.partitionBy(*keys).orderBy("ds")
    prev = ts.select(*keys, "ds").withColumn("_prev", F.lag("ds").over(w))
    gaps = prev.filter(F.datediff("ds", "_prev") > 1)
    return gaps.select(*keys, F.date_add("_prev", 1).alias("gap_start"),
                       F.date_sub("ds", 1).alias("gap_end"),
                       (F.datediff("ds", "_prev") - 1).cast("int").alias("days"))


def coverage(ts: DataFrame) -> DataFrame:
    """Days and first and last day per ward id and name as written."""
    return ts.groupBy("ward_id", "ward_name").agg(
        F.count(F.lit(1)).alias("days"), F.min("ds").alias("first_day"),
        F.max("ds").alias("last_day"))


def distribution(ts: DataFrame) -> DataFrame:
    """Mean, sample deviation and maximum of ``y`` per ward name, to two places."""
    return (ts.groupBy("ward_name")
            .agg(F.round(F.avg("y"), 2).alias("mean_pm25"),
                 F.round(F.stddev_samp("y"), 2).alias("sd_pm25"),
                 F.round(F.max("y"), 2).alias("max_pm25"))
            .orderBy(F.col("mean_pm25").desc_nulls_last(), F.col("ward_name").asc_nulls_first()))


def profile_series(ts: DataFrame, grain: str = "month", keys: Sequence[str] = KEYS,
                   date: str = "ds", value: str = "y") -> DataFrame:
    """Per slice and period: rows, NULL values, mean, deviation, minimum and maximum.

    ``keys`` are the slices (ward for readings; ward and model for forecasts)."""
    period = F.trunc(date, grain).alias(grain)
    v = F.col(value)
    return ts.groupBy(*keys, period).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(v.isNull()).alias("n_null"),
        F.avg(v).alias("mean_y"), F.stddev_samp(v).alias("sd_y"),
        F.min(v).alias("min_y"), F.max(v).alias("max_y"))


def band_days(ts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Observed days per series in each DAQI band."""
    banded = observed(ts).withColumn("band", daqi_band(F.col("y")))
    return (banded.groupBy(*keys, "band")
            .agg(F.count(F.lit(1)).alias("days"), F.min("ds").alias("first_day"),
                 F.max("ds").alias("last_day"))
            .select(*keys, "band", daqi_label(F.col("band")).alias("label"), "days",
                    "first_day", "last_day"))


def worst_series(ts: DataFrame, as_of, days: int = 30, k: int = 10) -> DataFrame:
    """Top ``k`` wards by mean ``y`` since the date of ``as_of`` minus ``days``."""
    since = F.date_sub(F.to_date(F.lit(as_of)), days)
    means = (observed(ts).filter(F.col("ds") >= since)
             .groupBy("ward_id").agg(F.avg("y").alias("_mean"), F.count(F.lit(1)).alias("n_days")))
    top = means.orderBy(F.col("_mean").desc(), F.col("ward_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("ward_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "ward_id",
                      F.round("_mean", 1).alias("mean_pm25"), "n_days")


def exceedance_streaks(ts: DataFrame, min_band: int = 4, keys: Sequence[str] = KEYS) -> DataFrame:
    """Maximal runs of consecutive calendar days at ``min_band`` or worse per series.

    Gaps and islands: over the flagged days of a series, ``ds - row_number`` is constant
    exactly within a run of consecutive days, so it labels the run. A missing or
    cleaner day ends a streak."""
    flagged = (observed(ts).withColumn("band", daqi_band(F.col("y")))
               .filter(F.col("band") >= min_band))
    run = F.date_sub("ds", F.row_number().over(Window.partitionBy(*keys).orderBy("ds")))
    return (flagged.withColumn("_run", run)
            .groupBy(*keys, "_run")
            .agg(F.min("ds").alias("streak_start"), F.max("ds").alias("streak_end"),
                 F.count(F.lit(1)).alias("days"), F.max("band").alias("worst_band"),
                 F.max("y").alias("peak_pm25"))
            .drop("_run"))
