"""Seasonal-naive forecasts in SQL, and scores and champions of backtested families.

The last ``season`` observations of each series become a short array and the steps index into
it. Fits of other families are in ``fitting``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.daqi import daqi_struct
from aircast.operators.series import KEYS, last_n


def season_arrays(ts: DataFrame, season: int = 7, value: str = "y",
                  keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series: its last ``season`` values oldest first, their count and last day."""
    recent = last_n(ts, season, keys, value)
    return recent.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", value))),
                    lambda s: s[value]).alias("_season"),
        F.max("ds").alias("_last"), F.count(F.lit(1)).cast("int").alias("_k"))


def seasonal_naive(ts: DataFrame, horizon: int = 7, season: int = 7, value: str = "y",
                   keys: Sequence[str] = KEYS, first_day: str | None = None) -> DataFrame:
    """``horizon`` daily forecasts per series, banded on the DAQI.

    They begin on ``first_day``, however old a series is, or on the day after its last one."""
    s = season_arrays(ts, season, value, keys)
    steps = s.select(*keys, "_last", "_k", "_season",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    yhat = F.element_at("_season", F.pmod(F.col("step") - 1, F.col("_k")) + 1)
    before = F.col("_last") if first_day is None else F.date_sub(F.to_date(F.lit(first_day)), 1)
    return steps.select(*keys, F.date_add(before, F.col("step")).alias("ds"),
                        F.col("step").cast("int").alias("step"), yhat.alias("yhat_pm25"),
                        F.lit("SeasonalNaive").alias("model"),
                        daqi_struct(yhat).alias("daqi"))


def breaches(forecast: DataFrame, min_band: int = 4) -> DataFrame:
    """Forecast rows at ``min_band`` or worse, with band and label as columns."""
    return (forecast.filter(F.col("daqi.band") >= min_band)
            .select("ward_id", "ds", "yhat_pm25", F.col("daqi.band").alias("daqi_band"),
                    F.col("daqi.label").alias("daqi_label")))


def score(paired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """sMAPE (0-200, zero denominators count as 1) and MAE of paired ``y``/``yhat``."""
    err = F.abs(F.col("y") - F.col("yhat"))
    denom = (F.abs(F.col("y")) + F.abs(F.col("yhat"))) / 2
    return paired.groupBy(*keys).agg(
        (F.avg(err / F.when(denom == 0, F.lit(1.0)).otherwise(denom)) * 100).alias("smape"),
        F.avg(err).alias("mae"), F.count(F.lit(1)).cast("int").alias("n_test"))


def finite_or_inf(c):
    """NULL, NaN and infinite errors all become +Infinity."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")),
                  F.lit(float("inf"))).otherwise(c)


def select_champions(bakeoff: DataFrame, keys: Sequence[str] = KEYS,
                     metric: str = "smape_backtest") -> DataFrame:
    """Lowest error per series, ties by family name; flags series where every fit failed."""
    w = Window.partitionBy(*keys).orderBy(finite_or_inf(F.col(metric)), F.col("model"))
    all_failed = F.min(finite_or_inf(F.col(metric))).over(Window.partitionBy(*keys)) == float("inf")
    return (bakeoff.withColumn("all_failed", all_failed)
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))
