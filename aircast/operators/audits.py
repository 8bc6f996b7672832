"""Checks of what alerting did: did alerts come true, did people get them once, and may they.

Repeated callbacks and ledger rows are combined by key before any join, so a key with very many
of them adds one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.daqi import daqi_band
from aircast.operators.runs import champion_name
from aircast.operators.series import observed, with_scalar


def alert_outcomes(ledger: DataFrame, ts: DataFrame, min_band: int = 4) -> DataFrame:
    """Per ward: alerted days that readings confirm, false alarms, and polluted days without alert.

    Days without an alert count from the first to the last forecast day of the whole ledger."""
    alerted = ledger.select("ward_id", F.col("forecast_date").alias("ds"), F.lit(True).alias("alerted")).distinct()
    period = ledger.agg(F.min("forecast_date").alias("_from"), F.max("forecast_date").alias("_to"))
    seen = (with_scalar(observed(ts).select("ward_id", "ds", "y"), period).where("ds BETWEEN _from AND _to")
            .select("ward_id", "ds", (daqi_band(F.col("y")) >= min_band).alias("polluted")))
    counts = alerted.join(seen, ["ward_id", "ds"], "full").groupBy("ward_id").agg(
        F.count_if("alerted").alias("alerted_days"),
        F.count_if(F.col("alerted") & F.col("polluted")).alias("hits"),
        F.count_if(F.col("alerted") & ~F.col("polluted")).alias("false_alarms"),
        F.count_if(F.col("alerted") & F.col("polluted").isNull()).alias("unobserved"),
        F.count_if(F.col("alerted").isNull() & F.col("polluted")).alias("misses"))
    return counts.withColumn("precision", F.try_divide("hits", F.col("hits") + F.col("false_alarms")))


def duplicate_sms(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Residents who got several messages about one forecast day, and the counts that tell why.

    More messages than alert keys: the gateway sent a key twice. More keys than subscriptions:
    the forecast band changed between runs."""
    messages = (receipts.where("delivery_status = 'DELIVERED' AND message_id IS NOT NULL")
                .groupBy("alert_key", "message_id")
                .agg(F.min("delivery_ts").alias("first_ts"), F.max("delivery_ts").alias("last_ts")))
    alerts = (ledger.where("resident_id IS NOT NULL")
              .select("alert_key", "resident_id", "forecast_date", "subscription_id").distinct())
    return messages.join(alerts, "alert_key").groupBy("resident_id", "forecast_date").agg(
        F.count_distinct("alert_key", "message_id").alias("messages"),
        F.count_distinct("alert_key").alias("alert_keys"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).where("messages > 1")


def opted_out_but_active(active: DataFrame, ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Active subscriptions whose present phone the gateway has refused as opted out or unknown."""
    refused = (receipts.where("delivery_status = 'FAILED' AND failure_reason IN ('OPT_OUT_DETECTED', 'UNKNOWN_NUMBER')")
               .groupBy("alert_key", "audit_id", "failure_reason").agg(F.max("delivery_ts").alias("at")))
    sent_to = ledger.select("alert_key", "subscription_id", F.col("phone_e164").alias("phone_e164_raw")).distinct()
    found = refused.join(sent_to, "alert_key").join(active, ["subscription_id", "phone_e164_raw"])
    audit = lambda reason: F.count_distinct(F.when(F.col("failure_reason") == reason, F.col("audit_id")))
    return found.groupBy("subscription_id", "resident_id", "ward_id", "phone_e164_masked").agg(
        audit("OPT_OUT_DETECTED").alias("opt_outs"), audit("UNKNOWN_NUMBER").alias("unknown_numbers"),
        F.max("at").alias("last_rejected_at"))


def send_log_report(log: DataFrame) -> DataFrame:
    """Per dispatch run: alerts composed, sent and skipped, and those composed that no live run sent."""
    did = lambda action: F.bool_or(F.coalesce(F.col("action") == action, F.lit(False))).alias(action.lower())
    keys = log.groupBy("run_id", "dry_run", "alert_key").agg(
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
        did("COMPOSED"), did("SENT"), did("SKIPPED"))
    live = log.where("action = 'SENT' AND NOT dry_run").select("alert_key", F.lit(True).alias("live")).distinct()
    return keys.join(live, "alert_key", "left").groupBy("run_id", "dry_run").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        *[F.count_if(c).alias(c) for c in ("composed", "sent", "skipped")],
        F.count_if(F.col("composed") & F.col("live").isNull()).alias("never_sent"))


def feed_timeliness(silver: DataFrame, hour: int = 6, zone: str = "Europe/London") -> DataFrame:
    """Per day: wards whose readings had arrived by ``hour`` local time next morning, later, or never.

    A ward is expected from its first to its last reading day."""
    arrived = silver.select("ward_id", "reading_date", "ingested_at")
    run_at = F.to_utc_timestamp(F.date_add("reading_date", 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(hour)), zone)
    on_time = F.coalesce(F.col("ingested_at") <= run_at, F.lit(False))
    by_day = arrived.groupBy("reading_date").agg(F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"))
    spans = arrived.groupBy("ward_id").agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last"))
    # A ward adds one to the days from its first on, and takes it back after its last.
    steps = (spans.select(F.inline(F.array(F.struct(F.col("first").alias("reading_date"), F.lit(1).alias("step")),
                                           F.struct(F.date_add("last", 1).alias("reading_date"), F.lit(-1).alias("step")))))
             .groupBy("reading_date").agg(F.sum("step").alias("step")))
    days = spans.agg(F.min("first").alias("a"), F.max("last").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("reading_date"))
    expected = F.sum(F.coalesce("step", F.lit(0))).over(Window.orderBy("reading_date"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (days.join(steps, "reading_date", "left").withColumn("expected", expected).join(by_day, "reading_date", "left")
            .select("reading_date", run_at.alias("run_at"), "expected", count("on_time"), count("late"))
            .withColumn("missing", F.col("expected") - F.col("on_time") - F.col("late")))


def alert_lineage(ledger: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each alert with the champion version then in force and the run, branch and commit behind it."""
    alerts = ledger.select("alert_key", "ward_id", "created_at").distinct()
    moments = alerts.select("ward_id", "created_at").distinct().withColumn("name", champion_name(F.col("ward_id")))
    registered = versions.select("name", "version", "model_family", "run_id", F.col("created_at").alias("_since"))
    in_force = (moments.join(registered, "name").where("_since <= created_at").groupBy("ward_id", "created_at")
                .agg(F.max(F.struct("version", "model_family", "run_id")).alias("v")).select("ward_id", "created_at", "v.*"))
    # Runs are looked up for the few versions, not for every alert.
    trained = in_force.join(runs.select("run_id", F.col("start_time").alias("trained_at"), "run_purpose", "branch",
                                        "git_commit"), "run_id", "left")
    return alerts.join(trained, ["ward_id", "created_at"], "left").select(
        "alert_key", "ward_id", "created_at", "version", "model_family", "run_id", "trained_at", "run_purpose", "branch",
        "git_commit")


def without_withdrawn_contacts(ledger: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The ledger without the phones of residents whose subscriptions are all revoked."""
    revoked = F.bool_and(F.coalesce(F.col("opt_in_status") == "REVOKED", F.lit(False)))
    withdrawn = subscriptions.groupBy("resident_id").agg(revoked.alias("_gone")).where("_gone")
    kept = lambda c: F.when(F.col("_gone").isNull(), F.col(c)).alias(c)
    return ledger.join(withdrawn, "resident_id", "left").select(
        *[kept(c) if c in ("phone_e164", "phone_masked") else c for c in ledger.columns])


def band_refresh_impact(forecast: DataFrame, active: DataFrame, new_bounds: Sequence[float], min_band: int = 4) -> DataFrame:
    """Per ward: alerts under the present and under new band limits, and who gains or loses them.

    An alert is a subscription and forecast day. One whose band changes is sent a second time."""
    days = forecast.select("ward_id", F.col("daqi.band").alias("band"), daqi_band(F.col("yhat_pm25"), new_bounds).alias("new_band"))
    least = F.greatest("daqi_threshold", F.lit(min_band))
    alerted = lambda band: (F.col("daqi_threshold").isNotNull() & (F.col(band) >= least))
    both = (active.select("resident_id", "ward_id", "daqi_threshold").join(days, "ward_id")
            .withColumns({"now": alerted("band"), "new": alerted("new_band")}).where("now OR new"))
    residents = both.groupBy("ward_id", "resident_id").agg(
        F.count_if("now").alias("now"), F.count_if("new").alias("new"),
        F.count_if(F.col("now") & F.col("new") & (F.col("band") != F.col("new_band"))).alias("rebanded"))
    return residents.groupBy("ward_id").agg(
        F.sum("now").alias("alerts_now"), F.sum("new").alias("alerts_new"), F.sum("rebanded").alias("rebanded"),
        F.count_if(F.col("now") == 0).alias("residents_gained"), F.count_if(F.col("new") == 0).alias("residents_lost"))
