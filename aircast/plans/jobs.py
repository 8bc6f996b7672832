"""Training, scoring and daily jobs, and the tables they write.

Jobs read the landed tables of ``root`` and write their own standing tables (see ``common``).
The ledger, runs, versions and audit begin with the landed rows, which are looked up and never
copied. Stages pass data only through written tables, so a later stage never re-runs an
earlier one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.families import BAKEOFF_FAMILIES
from aircast.functions.daqi import daqi_struct
from aircast.operators import alerts, dispatch as dispatch_ops, fitting, forecast, runs, series, shared_model
from aircast.plans.common import Tables, active_subscriptions, as_of, job_tables, prepare, standing, table, ward_series
from aircast.plans.ingest import ingest_feeds
from aircast.plans.series_reports import naive_alerts_next_week
from aircast.sources import sinks
from aircast.sources.landing import stream_feed
from aircast.sources.tables import AUDIT_COLUMNS, stream_table

# Tags of runs recorded by the scheduled job.
RUN_TAGS = {"owner": "svc-forecast@aq-team.example", "branch": "main", "commit": "abc1234"}
FEEDS = ("ward_readings", "resident_feed", "subscription_feed")


# ------------------------------------------------------------------ forecasting

def banded(days: DataFrame) -> DataFrame:
    """Forecast rows with their DAQI band; days without a forecast have none."""
    band = F.when(F.col("yhat").isNotNull(), daqi_struct(F.col("yhat")))
    return days.select("ward_id", "ds", "step", F.col("yhat").alias("yhat_pm25"), "model", band.alias("daqi"), "error")


def family_forecast(ts: DataFrame, family: str, horizon: int = 7) -> DataFrame:
    """Fit ``family`` on each ward's full history and forecast ``horizon`` days, banded.

    Wards that it cannot fit, such as short ones, get the seasonal-naive forecast, under its name."""
    fits = fitting.fit_series(fitting.with_models(fitting.pack_series(ts, horizon), [family]))
    return banded(fitting.forecast_days(fitting.or_naive(fits), horizon)).drop("error")


def additive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return family_forecast(ward_series(spark, root), "Prophet")


def auto_arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    return family_forecast(ward_series(spark, root), "AutoARIMA")


def auto_ets_forecast(spark: SparkSession, root: str) -> DataFrame:
    return family_forecast(ward_series(spark, root), "AutoETS")


def lag_mlp_forecast(spark: SparkSession, root: str) -> DataFrame:
    return family_forecast(ward_series(spark, root), "Keras")


def holdout_fits(ts: DataFrame, families: Sequence[str] = BAKEOFF_FAMILIES, days: int = 28) -> DataFrame:
    """Every family fitted on every ward's rows before the holdout, written once."""
    packed = fitting.pack_series(series.holdout_split(ts, days))
    return sinks.stage(fitting.fit_series(fitting.with_models(packed, families)), "holdout-fits")


def bakeoff(fits: DataFrame, run_at=None) -> DataFrame:
    """Backtest errors of each ward and family, with a run id."""
    run_id = F.sha2(F.concat_ws("|", "ward_id", "model", F.lit(str(run_at)), F.lit(uuid.uuid4().hex)), 256)
    return fitting.score_fits(fits).withColumn("run_id", F.substring(run_id, 1, 32))


def staged_series(spark: SparkSession, root: str) -> DataFrame:
    """The gold series written once to the shared folder: every later pass of a job
    (cutoff, fits) reads it instead of re-deduplicating."""
    return sinks.stage(series.ordered_series(ward_series(spark, root)), "series")


def model_bakeoff(spark: SparkSession, root: str) -> DataFrame:
    b = bakeoff(holdout_fits(staged_series(spark, root)), as_of(spark))
    return b.select("ward_id", "model", "smape_backtest", "mae_backtest", "run_id", "horizon",
                    "n_train", "n_test", "error")


def backtest_error_by_step(spark: SparkSession, root: str) -> DataFrame:
    """sMAPE and MAE of every family by days ahead over the 28-day holdout, to see how
    fast each family's accuracy decays with the horizon."""
    fits = holdout_fits(staged_series(spark, root)).where(f"error IS NULL AND n_train >= {fitting.SEASON}")
    pairs = fits.select("model", F.inline(fitting.holdout_pairs()))
    return forecast.score(pairs, ["model", "step"]).withColumnRenamed("n_test", "n_pairs")


def forecast_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weekly profile of every family's holdout forecasts per ward, to notice families that
    drift or forecast implausible values. Days of failed fits count as null."""
    days = fitting.forecast_days(holdout_fits(staged_series(spark, root)).where(fitting.held_days() > 0),
                                 fitting.held_days())
    profile = series.profile_series(days, "week", ("ward_id", "model"), value="yhat")
    return profile.withColumnsRenamed({f"{s}_y": f"{s}_yhat" for s in ("mean", "sd", "min", "max")})


def series_fit_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Series fitted per second by each family on all wards, one family after the other."""
    packed = sinks.stage(fitting.pack_series(series.holdout_split(staged_series(spark, root))), "packed-series")
    n, tasks = packed.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = []
    for family in BAKEOFF_FAMILIES:
        begun = time.monotonic()
        (fitting.fit_series(fitting.with_models(packed, [family]).repartition(tasks))
         .write.format("noop").mode("overwrite").save())
        seconds = time.monotonic() - begun
        found.append((family, n, seconds, n / seconds))
    return spark.createDataFrame(found, "family string, series long, seconds double, series_per_second double")


def global_ward_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit one linear model on all wards' plausible readings, store its weights, and forecast every ward."""
    t = job_tables(spark, "shared-model")
    ts = staged_series(spark, root).where("y BETWEEN 0 AND 500")
    weights = sinks.write_snapshot(shared_model.fit_weights(ts), t.shared_weights)
    return sinks.write_snapshot(series.ordered_series(shared_model.forecast_with_weights(ts, weights)), t.gold_ward_forecast)


# ------------------------------------------------------------------ champions and states

def fit_by_ward(ts: DataFrame, models: DataFrame, key, horizon: int = 7) -> DataFrame:
    """Fit each ward's own family (``models``: key, model) on its full history.

    ``key`` gives a ward's key from its id. Wards without a row in ``models`` are naive."""
    chosen = models.select(F.col("key").alias("_key"), "model", F.lit(True).alias("_chosen"))
    packed = fitting.pack_series(ts, horizon).withColumn("_key", key(F.col("ward_id"))).join(chosen, "_key", "left")
    model = F.when(F.col("_chosen"), F.col("model")).otherwise(F.lit(fitting.BASELINE))
    return fitting.fit_series(packed.withColumn("models", F.array(model)).drop("_key", "model", "_chosen"))


def champion_forecast_from(ts: DataFrame, champions: DataFrame, horizon: int = 7) -> DataFrame:
    """Refit each ward's champion family on its full history and forecast ``horizon`` days.

    Wards without a champion, whose every backtest failed, or whose refit fails are scored with
    seasonal naive, so every ward with a reading is forecast."""
    models = champions.where(~F.col("all_failed")).select(F.col("ward_id").alias("key"), "model")
    fits = fit_by_ward(ts, models, lambda ward: ward, horizon)
    return banded(fitting.forecast_days(fitting.or_naive(fits), horizon)).drop("error")


def champion_forecast(spark: SparkSession, root: str) -> DataFrame:
    champs = runs.champions_from_runs(standing(spark, root, job_tables(spark, "runs"), "model_runs"))
    fc = champion_forecast_from(staged_series(spark, root), champs)
    return sinks.write_snapshot(series.ordered_series(fc), job_tables(spark, "champion-forecast").gold_ward_forecast)


def freeze_into(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    """Copy the champion versions now in force to the frozen table."""
    frozen = runs.current_champions(standing(spark, root, t, "model_versions"), as_of(spark))
    return sinks.write_snapshot(frozen, t.frozen_champions)


def freeze_champions(spark: SparkSession, root: str) -> DataFrame:
    return freeze_into(spark, root, job_tables(spark, "freeze"))


def score_frozen_champions(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Forecast every ward with the family frozen for it, whatever versions came later.

    Champions are frozen first if they never were. A fit that fails keeps its days, without a
    forecast and with the error; the forecast table is replaced."""
    t = job_tables(spark, "frozen-scores")
    if sinks.current_version(spark, t.frozen_champions) is None:
        freeze_into(spark, root, t)
    frozen = sinks.read_current(spark, t.frozen_champions)
    ts = series.observed(staged_series(spark, root))
    fits = fit_by_ward(ts, frozen.select(F.col("name").alias("key"), F.col("model_family").alias("model")),
                       runs.champion_name, horizon)
    scored = banded(fitting.forecast_days(fits, horizon)).drop("step")
    return sinks.write_snapshot(series.ordered_series(scored), t.gold_ward_forecast).select(
        "ward_id", "ds", "yhat_pm25", "model", "daqi", "error")


def model_states(spark: SparkSession, root: str) -> DataFrame:
    """Store what each family learned from each ward's training rows (see ``fitting.states_of``)."""
    states = fitting.states_of(holdout_fits(staged_series(spark, root)))
    return sinks.write_snapshot(states, job_tables(spark, "states").model_states)


def forecast_from_state(spark: SparkSession, root: str, horizon: int = 10) -> DataFrame:
    """Forecast each ward from the stored state of its champion family, without fitting.

    The family comes from the champion version in force; where it has no usable state, the
    stored season is repeated. States are stored first if none are."""
    t = job_tables(spark, "state-forecast")
    stored = sinks.current_version(spark, t.model_states) is not None
    states = sinks.read_current(spark, t.model_states) if stored else model_states(spark, root)
    champs = runs.current_champions(standing(spark, root, t, "model_versions"), as_of(spark)).select("name", "model_family")
    is_champion = F.coalesce(F.col("family") == F.col("model_family"), F.lit(False))
    usable = (states.where("error IS NULL").withColumn("name", runs.champion_name(F.col("ward_id")))
              .join(champs, "name", "left").where(is_champion | (F.col("family") == fitting.BASELINE)))
    best = usable.groupBy("ward_id").agg(F.max_by(F.struct(*fitting.STATE_COLUMNS[1:]), is_champion).alias("s"))
    return fitting.forecast_states(best.select("ward_id", "s.*"), horizon).select(
        "ward_id", "model", "ds", "step", F.col("yhat").alias("yhat_pm25"))


# ------------------------------------------------------------------ runs and registry

def log_backtest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Record one run per ward for the seasonal-naive backtest and append it to the runs table."""
    scores = fitting.score_fits(fitting.naive_fits(fitting.pack_series(series.holdout_split(staged_series(spark, root)))))
    records = runs.backtest_run_records(scores, as_of(spark), RUN_TAGS["owner"], RUN_TAGS["branch"],
                                        RUN_TAGS["commit"], uuid.uuid4().hex)
    return sinks.insert_new(records, job_tables(spark, "backtest-runs").model_runs, "run_id",
                            table(spark, root, "model_runs"))


def archive_old_runs(spark: SparkSession, root: str) -> DataFrame:
    """Move runs older than six months to an archive table; the runs table keeps the rest.

    Returns the runs moved. The archive grows by them before the runs table is replaced, so a
    failure in between loses no run."""
    t = job_tables(spark, "archive-runs")
    old, kept = runs.split_old_runs(standing(spark, root, t, "model_runs"), as_of(spark), 6)
    moved = sinks.stage(old, "archived-runs")
    archive = sinks.read_standing(spark, t.model_runs_archive, old.schema)
    sinks.write_snapshot(archive.unionByName(moved), t.model_runs_archive)
    sinks.write_snapshot(kept, t.model_runs)
    return moved


def register_into(spark: SparkSession, root: str, champs: DataFrame, t: Tables, run_at) -> DataFrame:
    """Add a version for each ward with a new champion and move the alias to it; return these."""
    versions = standing(spark, root, t, "model_versions")
    new = sinks.stage(runs.register_champions(champs, versions, run_at), "new-versions")
    sinks.write_snapshot(runs.apply_registrations(versions, new), t.model_versions)
    return new


def register_champion_versions(spark: SparkSession, root: str) -> DataFrame:
    """Append each ward's new champion version and move the champion alias to it."""
    t = job_tables(spark, "register")
    champs = runs.champions_from_runs(standing(spark, root, t, "model_runs"))
    return register_into(spark, root, champs, t, as_of(spark))


def train_and_compare_into(spark: SparkSession, ts: DataFrame, t: Tables, root: str,
                           run_at, families: Sequence[str] = BAKEOFF_FAMILIES) -> DataFrame:
    """Bake-off, champion choice, model states, run records and registration, written as tables."""
    fits = holdout_fits(ts, families)
    sinks.write_snapshot(fitting.states_of(fits), t.model_states)
    bk = sinks.write_snapshot(bakeoff(fits, run_at), t.model_bakeoff)
    champs = sinks.write_snapshot(forecast.select_champions(bk).select(
        "ward_id", "model", "smape_backtest", "mae_backtest", "run_id", "all_failed"),
        t.ward_champion)
    records = runs.backtest_run_records(bk, run_at, RUN_TAGS["owner"], RUN_TAGS["branch"], RUN_TAGS["commit"])
    sinks.insert_new(records, t.model_runs, "run_id", table(spark, root, "model_runs"))
    register_into(spark, root, champs, t, run_at)
    return champs


def train_and_compare(spark: SparkSession, root: str) -> DataFrame:
    return train_and_compare_into(spark, staged_series(spark, root), job_tables(spark, "train"), root, as_of(spark))


# ------------------------------------------------------------------ alerting

def record_alerts(alert_rows: DataFrame, ledger_path: str, created_at, first: DataFrame | None = None) -> DataFrame:
    """Stamp alerts with the run time and insert them once per key.

    ``first`` gives the landed ledger. Only alerts for the same forecast days are searched."""
    return sinks.insert_new(alerts.stamp(alert_rows, created_at), ledger_path, "alert_key", first, "forecast_date")


def record_new_alerts(spark: SparkSession, root: str) -> DataFrame:
    return record_alerts(naive_alerts_next_week(spark, root), job_tables(spark, "record-alerts").alert_ledger,
                         as_of(spark), table(spark, root, "alert_ledger"))


def due_payloads(spark: SparkSession, ledger: DataFrame, receipts: DataFrame,
                 send_log: str | None, run_at) -> DataFrame:
    return alerts.build_payloads(alerts.due_alerts(ledger, receipts, dispatch_ops.accepted(spark, send_log), run_at))


def dispatch_due_alerts(spark: SparkSession, root: str, sender=None, dry_run: bool = True,
                        send_log: str | None = None, batch_size: int = 60) -> DataFrame:
    """Compose (and unless dry run, send) payloads for alerts never sent nor audited."""
    payloads = due_payloads(spark, table(spark, root, "alert_ledger"),
                            table(spark, root, "delivery_receipts"), send_log, as_of(spark))
    return dispatch_ops.dispatch(payloads, sender, send_log, dry_run, batch_size)


def append_delivery_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Append gateway callbacks to the audit log partitioned by status."""
    t = job_tables(spark, "audit")
    receipts = table(spark, root, "delivery_receipts").select(*AUDIT_COLUMNS)
    sinks.append_partitioned(receipts, t.alerts_audit, "delivery_status")
    return spark.read.parquet(t.alerts_audit).select(*AUDIT_COLUMNS)


def score_and_alert_into(spark: SparkSession, root: str, ts: DataFrame, champions: DataFrame,
                         active: DataFrame, t: Tables, run_at, sender=None, dry_run: bool = True) -> DataFrame:
    """Champion forecasts, bands, breaches matched to subscribers, ledger insert, send."""
    fc = sinks.write_snapshot(series.ordered_series(champion_forecast_from(ts, champions)),
                              t.gold_ward_forecast)
    matched = alerts.match_alerts(forecast.breaches(fc), active)
    new = record_alerts(matched, t.alert_ledger, run_at, table(spark, root, "alert_ledger"))
    payloads = due_payloads(spark, standing(spark, root, t, "alert_ledger"),
                            table(spark, root, "delivery_receipts"), t.send_log, run_at)
    dispatch_ops.dispatch(payloads, sender, t.send_log, dry_run)
    return new


def score_and_alert(spark: SparkSession, root: str, sender=None, dry_run: bool = True) -> DataFrame:
    t = job_tables(spark, "score")
    champs = runs.champions_from_runs(standing(spark, root, t, "model_runs"))
    return score_and_alert_into(spark, root, staged_series(spark, root), champs,
                                active_subscriptions(spark, root), t, as_of(spark), sender, dry_run)


def daily_run(spark: SparkSession, root: str, sender=None, dry_run: bool = True,
              families: Sequence[str] = BAKEOFF_FAMILIES, tables_dir: str | None = None) -> DataFrame:
    """Ingest, then train and compare, then score, alert and send; stages meet only in tables.

    ``tables_dir`` holds the job's tables and checkpoints; with a fixed one, each day's run
    resumes the streams. Returns the alerts recorded by this run."""
    prepare(spark)
    run_at = as_of(spark)
    t = Tables(tables_dir) if tables_dir else job_tables(spark, "daily")
    ts, active = ingest_feeds(spark, {name: stream_table(spark, root, name) for name in FEEDS}, t)
    champs = train_and_compare_into(spark, ts, t, root, run_at, families)
    return score_and_alert_into(spark, root, ts, champs, active, t, run_at, sender, dry_run)


def daily_run_from_csv(spark: SparkSession, landing: str, run_date: str, tables_dir: str) -> DataFrame:
    """Ingest the CSV files that have landed since the last run, forecast, and record each alert once.

    ``landing`` has a folder of header CSVs for each of ``FEEDS``. The next seven days from
    ``run_date`` on are forecast for every ward, however old its last reading is. The series,
    subscription and forecast tables are replaced; the ledger only grows. Returns the alerts
    that this run added."""
    prepare(spark)
    t = Tables(tables_dir)
    ts, active = ingest_feeds(spark, {name: stream_feed(spark, f"{landing}/{name}", name, f"{t.base}/_columns/{name}")
                                      for name in FEEDS}, t)
    fc = sinks.write_snapshot(forecast.seasonal_naive(ts, first_day=run_date), t.gold_ward_forecast)
    return record_alerts(alerts.match_alerts(forecast.breaches(fc), active), t.alert_ledger, run_date)
