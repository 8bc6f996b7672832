"""Plans over the tracked runs and the registered champion versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aircast.operators import runs
from aircast.plans.common import as_of, refresh, table


def search_runs(spark: SparkSession, root: str, limit: int = 200, **tags: str) -> DataFrame:
    """Runs of one family (Prophet unless other tags are given), newest first."""
    return runs.search_runs(table(spark, root, "model_runs"), limit, **(tags or {"model": "Prophet"}))


def champions_from_latest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Champion per ward from its latest bake-off, written to the champion snapshot table."""
    return refresh(runs.champions_from_runs(table(spark, root, "model_runs")), "gold_ward_champion")


def bakeoff_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return runs.bakeoff_leaderboard(table(spark, root, "model_runs"))


def roster_review(spark: SparkSession, root: str) -> DataFrame:
    return runs.roster_review(table(spark, root, "model_runs"),
                              table(spark, root, "model_versions"), as_of(spark))


def family_accuracy_by_bakeoff(spark: SparkSession, root: str) -> DataFrame:
    return runs.family_accuracy_by_bakeoff(table(spark, root, "model_runs"))
