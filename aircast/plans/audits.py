"""Audits of alerting over the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aircast.operators import audits, forecast
from aircast.plans.common import (active_subscriptions, current_subscriptions, job_tables, silver_readings, standing, table,
                                  ward_series)
from aircast.sources import sinks

# Inclusive upper bounds of PM2.5 bands 1 to 9 under discussion.
PROPOSED_BOUNDS = (10, 20, 30, 40, 50, 56, 62, 68, 75)


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return audits.alert_outcomes(table(spark, root, "alert_ledger"), ward_series(spark, root))


def duplicate_sms(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_sms(table(spark, root, "delivery_receipts"), table(spark, root, "alert_ledger"))


def opted_out_but_active(spark: SparkSession, root: str) -> DataFrame:
    return audits.opted_out_but_active(active_subscriptions(spark, root), table(spark, root, "alert_ledger"),
                                       table(spark, root, "delivery_receipts"))


def send_log_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.send_log_report(table(spark, root, "send_log"))


def feed_timeliness(spark: SparkSession, root: str) -> DataFrame:
    return audits.feed_timeliness(silver_readings(spark, root))


def alert_lineage(spark: SparkSession, root: str) -> DataFrame:
    return audits.alert_lineage(*[table(spark, root, name) for name in ("alert_ledger", "model_versions", "model_runs")])


def purge_revoked_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ledger by one without the phones of residents who withdrew all consent."""
    t = job_tables(spark, "purge")
    purged = audits.without_withdrawn_contacts(standing(spark, root, t, "alert_ledger"), current_subscriptions(spark, root))
    return sinks.write_snapshot(purged, t.alert_ledger, ["forecast_date"])


def band_refresh_impact(spark: SparkSession, root: str, bounds: Sequence[float] = PROPOSED_BOUNDS) -> DataFrame:
    """Who would gain or lose next week's alerts if the band limits changed."""
    return audits.band_refresh_impact(forecast.seasonal_naive(ward_series(spark, root)), active_subscriptions(spark, root),
                                      bounds)
