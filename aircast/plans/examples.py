"""A worked example: add a forecast family of your own and backtest it beside the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.families import Family, register_family
from aircast.operators.fitting import BASELINE, SEASON
from aircast.plans import jobs


def last_value(y, horizon, ds):
    """The latest value holds for all days to come; it is also all that there is to store."""
    return [y[-1]] * horizon, {"value": y[-1]}


def last_value_bakeoff(spark: SparkSession, root: str) -> DataFrame:
    """Does the last value forecast a ward better than its last week?"""
    register_family(Family("LastValue", last_value, lambda state, horizon: [state["value"]] * horizon,
                           min_obs=SEASON, clean=False))
    fits = jobs.holdout_fits(jobs.staged_series(spark, root), (BASELINE, "LastValue"))
    return jobs.bakeoff(fits).select("ward_id", "model", "smape_backtest", "mae_backtest",
                                     (F.col("smape_backtest") == float("inf")).alias("failed"))
