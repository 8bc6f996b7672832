"""Matching forecasts to subscribers, the alert ledger's selections, and payloads.

Joins are plain equi-joins on their keys; adaptive execution picks broadcast when a
side is measured small at run time and splits skewed keys (a ward with a large share
of subscribers) otherwise, so no side is broadcast on assumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.text import alert_body, alert_key, mask_phone, render_message
from aircast.sources.tables import LEDGER_COLUMNS


def active_only(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.filter(F.col("opt_in_status") == "ACTIVE")


def active_subscriptions(subscriptions: DataFrame, residents: DataFrame) -> DataFrame:
    """Active subscriptions whose resident lives in the subscribed ward, with raw and masked phone."""
    res = residents.select("resident_id", "ward_id", "phone_e164", "preferred_language")
    return (active_only(subscriptions)
            .select("subscription_id", "resident_id", "ward_id", "daqi_threshold")
            .join(res, ["resident_id", "ward_id"], "inner")
            .select("subscription_id", "resident_id", "ward_id", "daqi_threshold",
                    "preferred_language", F.col("phone_e164").alias("phone_e164_raw"),
                    mask_phone(F.col("phone_e164")).alias("phone_e164_masked")))


def contact_view(active: DataFrame) -> DataFrame:
    """The analyst projection: the raw phone column is dropped."""
    return active.drop("phone_e164_raw")


def match_alerts(breach_rows: DataFrame, active: DataFrame, min_band: int = 4) -> DataFrame:
    """One alert per subscription and breaching forecast day in its ward at or above
    its threshold; a threshold below ``min_band`` acts as ``min_band``."""
    b = breach_rows.select("ward_id", F.col("ds").alias("forecast_date"), "yhat_pm25",
                           "daqi_band", "daqi_label")
    # A NULL threshold never matches: the comparison is NULL and the row is filtered out.
    cond = (F.col("daqi_band") >= F.col("daqi_threshold")) & (F.col("daqi_band") >= min_band)
    m = active.join(b, "ward_id").filter(cond)
    return m.select(
        alert_key(F.col("subscription_id"), F.col("ward_id"), F.col("forecast_date"),
                  F.col("daqi_band")).alias("alert_key"),
        "subscription_id", "resident_id", "ward_id", "forecast_date", "yhat_pm25",
        "daqi_band", "daqi_label", F.col("phone_e164_raw").alias("phone_e164"),
        F.col("phone_e164_masked").alias("phone_masked"), "preferred_language")


def stamp(alerts: DataFrame, created_at) -> DataFrame:
    """Ledger rows: alerts stamped with the run time, in ledger column order."""
    return alerts.withColumn("created_at", F.to_timestamp(F.lit(created_at))).select(*LEDGER_COLUMNS)


def since(df: DataFrame, column: str, as_of, minutes: int) -> DataFrame:
    """Rows at or after ``as_of - minutes``, with no upper bound."""
    start = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return df.filter(F.col(column) >= start)


def pending_alerts(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Ledger rows whose key has no receipt of any status.

    Receipt keys are made distinct first (combined map-side), so an alert with a flood of
    repeated callbacks adds one key to the join, not all of its rows."""
    keys = receipts.select("alert_key").distinct()
    return ledger.join(keys, "alert_key", "left_anti").select(*ledger.columns)


def orphan_receipts(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Receipts whose key is not in the ledger."""
    keys = ledger.select("alert_key").distinct()
    return receipts.join(keys, "alert_key", "left_anti").select(*receipts.columns)


def retry_candidates(ledger: DataFrame, receipts: DataFrame, as_of, max_retries: int = 3,
                     backoff_base_minutes: int = 1) -> DataFrame:
    """Never-delivered keys with 1..max_retries failures whose backoff has elapsed.

    Backoff is ``base * 2^attempts`` minutes after the last failure."""
    per_key = receipts.groupBy("alert_key").agg(
        F.max(F.col("delivery_status") == "DELIVERED").alias("_delivered"),
        F.count_distinct(F.when(F.col("delivery_status") == "FAILED", F.col("audit_id")))
        .alias("attempts"),
        F.max(F.when(F.col("delivery_status") == "FAILED", F.col("delivery_ts")))
        .alias("last_failed_at"))
    keys = ledger.select("alert_key").distinct()
    due = F.col("last_failed_at") + F.make_dt_interval(
        mins=(F.pow(F.lit(2), F.col("attempts")) * backoff_base_minutes).cast("int"))
    out = (keys.join(per_key, "alert_key")
           .filter(~F.coalesce(F.col("_delivered"), F.lit(False)))
           .filter(F.col("attempts").between(1, max_retries))
           .withColumn("due_at", due)
           .filter(F.col("due_at") <= F.to_timestamp(F.lit(as_of))))
    return out.select("alert_key", "attempts", "last_failed_at", "due_at")


def sample_keys(keys: DataFrame, n: int, seed: str) -> DataFrame:
    """A repeatable pseudo-random pick of ``n`` keys: order by SHA-256 of seed|key."""
    h = F.sha2(F.concat(F.lit(seed + "|"), F.col("alert_key")), 256)
    top = keys.select("alert_key", h.alias("_h")).orderBy("_h", "alert_key").limit(n)
    rank = F.row_number().over(Window.orderBy("_h", "alert_key"))
    return top.select(rank.cast("int").alias("rank"), "alert_key")


def assign_batches(keys: DataFrame, size: int = 60, buckets: int | None = None) -> DataFrame:
    """Cut distinct keys into batches of at most ``size``, exactly ceil(N / size) of them.

    Keys are hashed into buckets; a per-bucket count (one small aggregate) gives each
    bucket its starting offset, and a key's global index is that offset plus its row
    number in the bucket. Only the bucket window is sorted, never the whole set."""
    spark = keys.sparkSession
    nb = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = keys.select("alert_key", F.pmod(F.xxhash64("alert_key"), F.lit(nb)).alias("_b"))
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_b", (F.sum("_n").over(Window.orderBy("_b")
                                                     .rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    idx = F.row_number().over(Window.partitionBy("_b").orderBy("alert_key")) - 1
    return (keyed.withColumn("_i", idx)
            .join(F.broadcast(offsets), "_b")
            .select("alert_key",
                    F.floor((F.coalesce("_off", F.lit(0)) + F.col("_i")) / size)
                    .cast("bigint").alias("batch_id")))


def realert_band_changes(ledger: DataFrame) -> DataFrame:
    """Subscription-days alerted under two or more bands."""
    # One row per key: its first recording (earliest created_at).
    keyed = (ledger.groupBy("alert_key")
             .agg(F.min(F.struct("created_at", "subscription_id", "forecast_date", "daqi_band")).alias("_k"))
             .select("alert_key", "_k.*"))
    first = F.min_by("daqi_band", F.struct("created_at", "alert_key"))
    # Latest created_at first, then alert_key ascending.
    last = F.min_by("daqi_band", F.struct(-F.unix_micros("created_at"), F.col("alert_key")))
    g = keyed.groupBy("subscription_id", "forecast_date").agg(
        F.count_distinct("alert_key").alias("n_alerts"),
        F.count_distinct("daqi_band").alias("_bands"),
        first.alias("first_band"), last.alias("last_band"),
        F.min("daqi_band").alias("min_band"), F.max("daqi_band").alias("max_band"))
    return (g.filter(F.col("_bands") >= 2)
            .select("subscription_id", "forecast_date", "n_alerts", "first_band", "last_band",
                    "min_band", "max_band"))


def consent_audit(kept_subs: DataFrame, current_subs: DataFrame,
                  current_res: DataFrame) -> DataFrame:
    """Subscriptions once ACTIVE that must not alert now, with the reason."""
    candidates = kept_subs.filter(F.col("opt_in_status") == "ACTIVE").select("subscription_id").distinct()
    cur = current_subs.join(candidates, "subscription_id", "left_semi")
    res = current_res.select("resident_id", F.col("ward_id").alias("_res_ward"),
                             F.lit(True).alias("_has_res"))
    j = cur.join(res, "resident_id", "left")
    reason = (F.when(F.col("opt_in_status").isNull(), F.lit("STATUS_NULL"))
              .when(F.col("opt_in_status") != "ACTIVE", F.concat(F.lit("STATUS_"), F.col("opt_in_status")))
              .when(F.col("_has_res").isNull(), F.lit("NO_RESIDENT"))
              .when(~F.col("_res_ward").eqNullSafe(F.col("ward_id")), F.lit("WARD_MISMATCH")))
    return (j.select("subscription_id", "resident_id", "ward_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def due_alerts(ledger: DataFrame, receipts: DataFrame, send_log: DataFrame | None,
               as_of) -> DataFrame:
    """Ledger keys never audited nor sent whose forecast day has not passed, one row per
    key (the smallest phone and language, NULL first)."""
    fresh = pending_alerts(ledger, receipts).filter(
        F.col("forecast_date") >= F.to_date(F.to_timestamp(F.lit(as_of))))
    if send_log is not None:
        fresh = fresh.join(send_log.select("alert_key").distinct(), "alert_key", "left_anti")
    pick = F.min(F.struct("phone_e164", "preferred_language", "phone_masked", "ward_id",
                          "forecast_date", "daqi_band", "daqi_label")).alias("_r")
    return fresh.groupBy("alert_key").agg(pick).select("alert_key", "_r.*")


def build_payloads(due: DataFrame) -> DataFrame:
    """One SMS payload per alert: recipient, masked recipient, ward, date, band and body."""
    body = render_message(alert_body(F.col("ward_id"), F.col("daqi_band"), F.col("daqi_label"),
                                     F.col("forecast_date")), F.col("preferred_language"))
    return due.select(
        "alert_key", F.col("phone_e164").alias("to"), F.col("phone_masked").alias("to_masked"),
        "ward_id", F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
        F.struct(F.col("daqi_band").alias("band"), F.col("daqi_label").alias("label")).alias("daqi"),
        body.alias("body"))


def payload_json(payloads: DataFrame) -> DataFrame:
    """Payloads serialised as one JSON object each, NULL fields written as null."""
    return payloads.select(
        "alert_key",
        F.to_json(F.struct(*payloads.columns), {"ignoreNullFields": "false"}).alias("json"))
