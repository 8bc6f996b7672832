"""Shared inputs of the plans: the run moment, the landed frames and the job's own tables.

The run moment ``as_of`` replaces the wall clock so that reports and alerts are
reproducible; it is read from the session setting ``aircast.as_of`` and defaults to
the moment the reports of the current data are stated for. The setting ``aircast.tables``
names the folder of the standing tables; without it each job starts in a fresh folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aircast.operators import alerts, feeds, series
from aircast.session import new_run_dir
from aircast.sources import sinks
from aircast.sources.tables import SCHEMAS, read_table

# Run moment (UTC) of the daily job the current tables were landed for.
DEFAULT_AS_OF = "2026-01-01 12:00:00"


class Tables:
    """Paths of the job's own tables below one folder."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.base}/{name}"


def job_tables(spark: SparkSession, job: str) -> Tables:
    """The standing tables if the session names their folder, else those of a fresh run."""
    return Tables(spark.conf.get("aircast.tables", None) or new_run_dir(spark, job))


def standing(spark: SparkSession, root: str, t: Tables, name: str) -> DataFrame:
    """A table that begins with the landed rows and that jobs append to or replace."""
    return sinks.read_standing(spark, getattr(t, name), SCHEMAS[name], table(spark, root, name))


def refresh(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the standing table ``name`` by ``df``; return it."""
    return sinks.write_snapshot(df, getattr(job_tables(df.sparkSession, name), name), partition_by)


def prepare(spark: SparkSession) -> None:
    """Jobs compute dates from UTC timestamps."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_of(spark: SparkSession) -> str:
    prepare(spark)
    return spark.conf.get("aircast.as_of", DEFAULT_AS_OF)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def silver_readings(spark: SparkSession, root: str) -> DataFrame:
    return feeds.silver_readings(table(spark, root, "ward_readings"))


def ward_series(spark: SparkSession, root: str) -> DataFrame:
    return series.to_series(silver_readings(spark, root))


def current_residents(spark: SparkSession, root: str) -> DataFrame:
    return feeds.current_residents(table(spark, root, "resident_feed"))


def current_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return feeds.current_subscriptions(table(spark, root, "subscription_feed"))


def active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return alerts.active_subscriptions(current_subscriptions(spark, root),
                                       current_residents(spark, root))
