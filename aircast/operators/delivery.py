"""Delivery reports over the audit log (gateway callbacks) and the alert ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.text import alert_body
from aircast.operators.alerts import since

LEDGER_FIELDS = ["subscription_id", "resident_id", "ward_id", "forecast_date", "daqi_band",
                 "daqi_label", "phone_masked", "preferred_language"]
RECEIPT_FIELDS = ["audit_id", "alert_key", "message_id", "delivery_status", "delivery_ts",
                  "latency_ms", "failure_reason", "sent_at"]


def delivery_events(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every receipt joined to each ledger row of its key (inner join)."""
    return (receipts.select(*RECEIPT_FIELDS)
            .join(ledger.select("alert_key", *LEDGER_FIELDS), "alert_key")
            .select(*RECEIPT_FIELDS, *LEDGER_FIELDS))


def with_subscription(events: DataFrame, active: DataFrame) -> DataFrame:
    """Events of subscriptions that are still active, with their threshold."""
    return events.join(active.select("subscription_id", "daqi_threshold"), "subscription_id").select(
        *events.columns, "daqi_threshold")


def delivery_kpis(events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Events, residents and wards reached, mean latency and percent delivered."""
    recent = since(events, "delivery_ts", as_of, hours * 60)
    n = F.count(F.lit(1))
    return recent.agg(
        n.alias("n_dispatched"),
        F.count_distinct("resident_id").alias("n_residents"),
        F.count_distinct("ward_id").alias("n_wards"),
        F.round(F.avg("latency_ms"), 0).alias("avg_latency_ms"),
        F.round(100.0 * F.count_if(F.col("delivery_status") == "DELIVERED")
                / F.nullif(n, F.lit(0)), 1).alias("pct_delivered"))


def throughput(receipts: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Receipts per minute and status since ``as_of - minutes``; empty minutes are absent."""
    return (since(receipts, "delivery_ts", as_of, minutes)
            .groupBy(F.date_trunc("minute", "delivery_ts").alias("minute"), "delivery_status")
            .agg(F.count(F.lit(1)).alias("n")))


def alerts_by_ward(events: DataFrame) -> DataFrame:
    return events.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.count_distinct("resident_id").alias("n_residents"),
        F.max("daqi_band").alias("worst_band"))


def alerts_by_threshold(events_with_sub: DataFrame) -> DataFrame:
    return events_with_sub.groupBy(F.col("daqi_threshold").alias("sensitivity_threshold")).agg(
        F.count_distinct("alert_key").alias("n_alerts"))


def delivery_summary(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("delivery_status").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.avg("latency_ms"), 0).alias("avg_latency_ms"),
        F.min("delivery_ts").alias("first_ts"), F.max("delivery_ts").alias("last_ts"))


def _latest(receipts: DataFrame, ledger: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest delivery events, ranked.

    Receipts are cut down to the latest that have an alert before they take up the ledger's columns."""
    newest = [F.col("delivery_ts").desc_nulls_last(), F.col("audit_id").asc_nulls_last(), F.col("alert_key")]
    # Receipts equal in all three bring the same alerts, so ties stay until the events are ordered.
    latest = (receipts.select(*RECEIPT_FIELDS).join(ledger.select("alert_key"), "alert_key", "left_semi")
              .withColumn("_place", F.rank().over(Window.orderBy(*newest))).where(F.col("_place") <= n).drop("_place"))
    # Newest first, then audit id; the remaining columns only make the order total.
    order = [*newest[:2], *[F.col(c).asc_nulls_first() for c in (
        "alert_key", "subscription_id", "ward_id", "forecast_date", "daqi_band", "phone_masked", "message_id",
        "delivery_status", "daqi_label", "latency_ms", "failure_reason")]]
    top = delivery_events(latest, ledger).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def message_feed(receipts: DataFrame, ledger: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` latest messages for a live feed."""
    top = _latest(receipts, ledger, n)
    band_text = F.concat(F.lit("Band "), F.col("daqi_band").cast("string"), F.lit(" ("),
                         F.col("daqi_label"), F.lit(")"))
    return top.select(
        "rank", F.date_format("delivery_ts", "HH:mm:ss").alias("sent"), "ward_id",
        band_text.alias("daqi"), F.col("phone_masked").alias("phone"),
        alert_body(F.col("ward_id"), F.col("daqi_band"), F.col("daqi_label"),
                   F.col("forecast_date")).alias("body"),
        F.col("delivery_status").alias("status"))


def audit_log(receipts: DataFrame, ledger: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` latest audit events."""
    return _latest(receipts, ledger, n).select(
        "rank", "delivery_ts", "ward_id", "daqi_band", "daqi_label",
        F.col("phone_masked").alias("phone"), "message_id", "delivery_status", "latency_ms",
        "failure_reason")


def latency_quantiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per status (a mergeable sketch per group)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (receipts.filter(F.col("latency_ms").isNotNull())
            .groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("delivery_status", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def alert_reach(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Ledger rows and approximate distinct residents per ward and forecast month."""
    return ledger.groupBy("ward_id", F.trunc("forecast_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.approx_count_distinct("resident_id", rsd).alias("residents"))


def alert_funnel(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per forecast day: distinct alerts recorded, audited, delivered, only failed, only
    pending or otherwise unresolved, and never audited."""
    per_key = receipts.groupBy("alert_key").agg(
        F.max(F.col("delivery_status") == "DELIVERED").alias("_delivered"),
        F.max(F.col("delivery_status") == "FAILED").alias("_failed"),
        F.lit(True).alias("_audited"))
    keys = ledger.select("alert_key", "forecast_date").distinct()
    j = keys.join(per_key, "alert_key", "left")
    audited = F.coalesce(F.col("_audited"), F.lit(False))
    delivered = F.coalesce(F.col("_delivered"), F.lit(False))
    failed = F.coalesce(F.col("_failed"), F.lit(False))
    return j.groupBy("forecast_date").agg(
        F.count_distinct("alert_key").alias("n_alerts"),
        F.count_if(audited).alias("n_audited"),
        F.count_if(delivered).alias("n_delivered"),
        F.count_if(audited & ~delivered & failed).alias("n_failed_only"),
        F.count_if(audited & ~delivered & ~failed).alias("n_unresolved"),
        F.count_if(~audited).alias("n_never_audited"))
