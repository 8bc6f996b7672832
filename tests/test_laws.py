"""Laws of the queries whose output is not fixed row by row, on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from aircast.families import BAKEOFF_FAMILIES
from aircast.operators import forecast, runs as run_ops
from aircast.plans import alerting, jobs, series_reports
from aircast.plans.common import table, ward_series
from aircast.session import new_run_dir
from aircast.sources import sinks

from compare import duck


def test_latency_quantiles_are_actual_values_near_the_exact_rank(spark, sf001):
    got = {r.delivery_status: r for r in alerting.latency_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    groups = {}
    for status, lat in con.execute("SELECT delivery_status, latency_ms FROM delivery_receipts "
                                   "WHERE latency_ms IS NOT NULL").fetchall():
        groups.setdefault(status, []).append(lat)
    assert set(got) == set(groups)
    for status, vals in groups.items():
        vals.sort()
        n = len(vals)
        r = got[status]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} is not a latency of {status}"
            assert min(abs(k - exact) for k in ranks) <= max(0.01 * n, 1)


def test_reach_counts_within_five_percent(spark, sf001):
    got = {(r.ward_id, r.month): r for r in alerting.alert_reach_approx(spark, sf001).collect()}
    exact = (table(spark, sf001, "alert_ledger")
             .groupBy("ward_id", F.trunc("forecast_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("resident_id").alias("d")).collect())
    assert len(got) == len(exact)
    for e in exact:
        g = got[(e.ward_id, e.month)]
        assert g.n_alerts == e.n and abs(g.residents - e.d) <= 0.05 * max(e.d, 1)


def test_send_batches_laws(spark, sf001):
    b = alerting.send_batches(spark, sf001)
    keys = alerting.pending_alerts(spark, sf001).select("alert_key").distinct().count()
    sizes = [r["count"] for r in b.groupBy("batch_id").count().collect()]
    assert b.count() == keys == b.select("alert_key").distinct().count()
    assert len(sizes) == math.ceil(keys / 60) and max(sizes) <= 60
    assert sum(1 for s in sizes if s != 60) <= 1


def test_record_alerts_twice_appends_nothing(spark, sf001):
    path = f"{new_run_dir(spark, 'law-ledger')}/alert_ledger"
    landed = table(spark, sf001, "alert_ledger")
    new = series_reports.naive_alerts_next_week(spark, sf001)
    first = jobs.record_alerts(new, path, "2026-01-01 12:00:00", landed).count()
    again = jobs.record_alerts(new, path, "2026-01-01 12:05:00", landed).count()
    assert first > 0 and again == 0
    assert sinks.read_standing(spark, path, landed.schema, landed).count() == landed.count() + first


def test_register_twice_adds_nothing(spark, sf001):
    versions = table(spark, sf001, "model_versions")
    champs = run_ops.champions_from_runs(table(spark, sf001, "model_runs"))
    new = sinks.stage(run_ops.register_champions(champs, versions, "2026-01-01 12:00:00"), "law-versions")
    after = sinks.stage(run_ops.apply_registrations(versions, new), "law-versions-after")
    assert new.count() > 0
    assert run_ops.register_champions(champs, after, "2026-01-01 12:00:00").count() == 0
    aliased = after.filter(F.col("alias") == "champion").groupBy("name").count()
    assert aliased.filter("count > 1").count() == 0


def test_archive_split_keeps_every_run_once(spark, sf001):
    runs = table(spark, sf001, "model_runs")
    old, kept = run_ops.split_old_runs(runs, "2026-01-01 12:00:00", 6)
    assert old.count() + kept.count() == runs.count()
    assert old.join(kept, "run_id").count() == 0
    assert old.agg(F.max("start_time")).first()[0].isoformat() < "2025-07-01T12:00:00"


def test_bakeoff_scores_every_family_and_keeps_naive_exact(spark, sf001):
    ts = ward_series(spark, sf001)
    bk = sinks.stage(jobs.bakeoff(jobs.holdout_fits(ts), "2026-01-01 12:00:00"), "law-bakeoff")
    wards = ts.select("ward_id").distinct().count()
    assert bk.count() == wards * len(BAKEOFF_FAMILIES)
    naive = {r.ward_id: r for r in series_reports.holdout_naive_scores(spark, sf001).collect()}
    for r in bk.filter(F.col("model") == "SeasonalNaive").collect():
        assert r.smape_backtest == pytest.approx(naive[r.ward_id].smape_backtest)
    failed = bk.filter(F.col("error").isNotNull())
    assert failed.filter(F.col("smape_backtest") != float("inf")).count() == 0
    ok = bk.filter(F.col("error").isNull())
    assert ok.filter((F.col("smape_backtest") < 0) | (F.col("smape_backtest") > 200)).count() == 0
    assert bk.select("run_id").distinct().count() == bk.count()
    champs = forecast.select_champions(bk)
    best = bk.groupBy("ward_id").agg(F.min("smape_backtest").alias("m"))
    assert champs.join(best, "ward_id").filter(F.col("smape_backtest") != F.col("m")).count() == 0


@pytest.mark.parametrize("job", [jobs.additive_forecast, jobs.auto_arima_forecast, jobs.auto_ets_forecast,
                                 jobs.lag_mlp_forecast, jobs.champion_forecast])
def test_every_ward_with_a_reading_is_forecast(spark, sf001, job):
    fc = sinks.stage(job(spark, sf001), "law-forecast")
    per = fc.groupBy("ward_id").count()
    assert per.filter("count != 7").count() == 0
    assert per.count() == ward_series(spark, sf001).filter("y IS NOT NULL").select("ward_id").distinct().count()
    assert fc.filter(F.isnan("yhat_pm25") | F.col("yhat_pm25").isNull()).count() == 0


def test_forecast_from_state_extends_beyond_the_fitted_horizon(spark, sf001):
    fc = jobs.forecast_from_state(spark, sf001)
    assert fc.groupBy("ward_id").count().filter("count != 10").count() == 0


def test_scoring_twice_records_nothing_new(spark, sf001):
    t = jobs.Tables(new_run_dir(spark, "law-score"))
    champs = run_ops.champions_from_runs(table(spark, sf001, "model_runs"))
    args = (sf001, ward_series(spark, sf001), champs, alerting.active_subscriptions(spark, sf001))
    first = jobs.score_and_alert_into(spark, *args, t, "2026-01-01 12:00:00").count()
    again = jobs.score_and_alert_into(spark, *args, t, "2026-01-01 12:00:00").count()
    assert first > 0 and again == 0


def test_backtest_run_records_carry_the_scores(spark, sf001):
    recs = {r.ward_id: r for r in jobs.log_backtest_runs(spark, sf001).collect()}
    scores = {r.ward_id: r for r in series_reports.holdout_naive_scores(spark, sf001).collect()}
    assert set(recs) == set(scores)
    for w, r in recs.items():
        s = scores[w]
        assert r.run_name == f"{w}__SeasonalNaive" and r.run_purpose == "bakeoff"
        assert (r.horizon_days, r.n_train, r.backtest_days) == (s.horizon, s.n_train, 28)
        assert r.smape == s.smape_backtest and r.error == s.error
        assert len(r.run_id) == 32
    assert len({r.run_id for r in recs.values()}) == len(recs)


def test_model_families_hold_out_accuracy(spark, sf001):
    """Held-out accuracy: each fitted family's median sMAPE stays within 1.5x seasonal naive's."""
    bk = jobs.model_bakeoff(spark, sf001).filter(F.col("error").isNull())
    med = {r.model: r.m for r in bk.groupBy("model").agg(
        F.percentile_approx("smape_backtest", 0.5).alias("m")).collect()}
    assert set(med) == set(BAKEOFF_FAMILIES)
    for family, value in med.items():
        assert value <= 1.5 * med["SeasonalNaive"], (family, value, med["SeasonalNaive"])


def test_daily_run_passes_data_through_tables(spark, sf001):
    from compare import assert_same
    from aircast.plans import oracle_sql as q

    base = new_run_dir(spark, "law-daily")
    t = jobs.Tables(base)
    new = jobs.daily_run(spark, sf001, families=("SeasonalNaive", "AutoETS"), tables_dir=base)
    n_new = new.count()
    assert n_new > 0 and new.select("alert_key").distinct().count() == n_new
    assert new.join(table(spark, sf001, "alert_ledger"), "alert_key", "left_semi").count() == 0
    assert_same(sinks.read_current(spark, t.gold_ward_daily_ts), duck(sf001), q.WARD_DAILY_SERIES_SQL)
    champs = sinks.read_current(spark, t.ward_champion)
    assert champs.count() == champs.select("ward_id").distinct().count()
    landed = table(spark, sf001, "alert_ledger")
    assert sinks.read_standing(spark, t.alert_ledger, landed.schema, landed).count() == landed.count() + n_new
    # The same day again: the streams find nothing new and no alert is recorded twice.
    again = jobs.daily_run(spark, sf001, families=("SeasonalNaive", "AutoETS"), tables_dir=base)
    assert again.count() == 0


def test_error_by_step_agrees_with_the_naive_backtest(spark, sf001):
    """The seasonal-naive family's step errors, pooled, give the naive backtest's MAE."""
    by_step = jobs.backtest_error_by_step(spark, sf001).filter(F.col("model") == "SeasonalNaive")
    pooled = by_step.agg((F.sum(F.col("mae") * F.col("n_pairs")) / F.sum("n_pairs")).alias("m"),
                         F.sum("n_pairs").alias("n")).first()
    scores = series_reports.holdout_naive_scores(spark, sf001).filter(F.col("error").isNull())
    exact = scores.agg((F.sum(F.col("mae_backtest") * F.col("n_test")) / F.sum("n_test")).alias("m"),
                       F.sum("n_test").alias("n")).first()
    assert pooled.n == exact.n and pooled.m == pytest.approx(exact.m)
    # Steps count days from each ward's last training day, so a ward missing days just
    # before the cutoff is forecast more than 28 days ahead.
    lo, hi = by_step.agg(F.min("step"), F.max("step")).first()
    assert lo == 1 and hi >= 28
