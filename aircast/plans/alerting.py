"""Subscriber, ledger and delivery plans over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators import alerts, delivery, feeds
from aircast.plans.common import (
    active_subscriptions as _active,
    as_of,
    current_residents,
    current_subscriptions,
    refresh,
    table,
)


def ingest_residents_batch(spark: SparkSession, root: str) -> DataFrame:
    """Current resident table: the latest landed row per resident."""
    return current_residents(spark, root)


def ingest_subscriptions_batch(spark: SparkSession, root: str) -> DataFrame:
    """Current subscription table: the latest landed row per subscription."""
    return current_subscriptions(spark, root)


def active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the gold active-subscriptions table (overwritten each run)."""
    return refresh(_active(spark, root), "gold_active_subscriptions")


def subscription_health(spark: SparkSession, root: str) -> DataFrame:
    return _active(spark, root).groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("active_subs"),
        F.count_distinct("resident_id").alias("distinct_residents"),
        F.avg("daqi_threshold").alias("mean_threshold"))


def contact_view(spark: SparkSession, root: str) -> DataFrame:
    return alerts.contact_view(_active(spark, root))


def consent_audit(spark: SparkSession, root: str) -> DataFrame:
    landed = table(spark, root, "subscription_feed")
    return alerts.consent_audit(feeds.kept_subscriptions(landed),
                                feeds.current_subscriptions(landed),
                                current_residents(spark, root))


def _ledger(spark, root):
    return table(spark, root, "alert_ledger")


def _receipts(spark, root):
    return table(spark, root, "delivery_receipts")


def pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.pending_alerts(_ledger(spark, root), _receipts(spark, root))


def orphan_receipts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.orphan_receipts(_receipts(spark, root), _ledger(spark, root))


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    return alerts.retry_candidates(_ledger(spark, root), _receipts(spark, root), as_of(spark))


def _pending_keys(spark, root):
    return pending_alerts(spark, root).select("alert_key").distinct()


def sample_pending_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.sample_keys(_pending_keys(spark, root), 60, "seed-1")


def send_batches(spark: SparkSession, root: str) -> DataFrame:
    return alerts.assign_batches(_pending_keys(spark, root), 60)


def alerts_created_since(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of the last five minutes before the moment just after the latest run."""
    ledger = _ledger(spark, root)
    moment = ledger.agg((F.max("created_at") + F.expr("INTERVAL 1 MINUTE")).alias("_as_of"))
    start = F.col("_as_of") - F.expr("INTERVAL 5 MINUTES")
    return (ledger.join(F.broadcast(moment), F.col("created_at") >= start)
            .drop("_as_of"))


def realert_band_changes(spark: SparkSession, root: str) -> DataFrame:
    return alerts.realert_band_changes(_ledger(spark, root))


def delivery_events(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_events(_receipts(spark, root), _ledger(spark, root))


def delivery_events_with_subscription(spark: SparkSession, root: str) -> DataFrame:
    return delivery.with_subscription(delivery_events(spark, root), _active(spark, root))


def delivery_kpis_24h(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_kpis(delivery_events(spark, root), as_of(spark), 24)


def delivery_throughput_60m(spark: SparkSession, root: str) -> DataFrame:
    return delivery.throughput(_receipts(spark, root), as_of(spark), 60)


def alerts_by_ward(spark: SparkSession, root: str) -> DataFrame:
    return delivery.alerts_by_ward(delivery_events(spark, root))


def alerts_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    return delivery.alerts_by_threshold(delivery_events_with_subscription(spark, root))


def delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_summary(_receipts(spark, root))


def message_feed(spark: SparkSession, root: str) -> DataFrame:
    return delivery.message_feed(_receipts(spark, root), _ledger(spark, root), 12)


def audit_log_recent(spark: SparkSession, root: str) -> DataFrame:
    return delivery.audit_log(_receipts(spark, root), _ledger(spark, root), 200)


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return delivery.latency_quantiles(_receipts(spark, root))


def alert_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return delivery.alert_reach(_ledger(spark, root))


def alert_funnel(spark: SparkSession, root: str) -> DataFrame:
    return delivery.alert_funnel(_ledger(spark, root), _receipts(spark, root))
