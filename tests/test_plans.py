"""Physical plans: relational reports stay in the JVM and scans read only what they need."""

import re

import pytest

from aircast.plans import alerting, runs, series_reports as sr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

RELATIONAL = [
    sr.ward_coverage, sr.ward_distribution, sr.series_lengths, sr.series_gaps,
    sr.series_profile_monthly, sr.ward_band_days, sr.worst_wards_30d, sr.last_observations,
    sr.holdout_split, sr.lag_training_windows, sr.forecast_breaches, sr.naive_alerts_next_week,
    sr.holdout_naive_scores, sr.multi_pollutant_naive_index, sr.feed_quality_report,
    sr.discarded_corrections, sr.ward_exceedance_streaks,
    alerting.subscription_health, alerting.consent_audit, alerting.pending_alerts,
    alerting.retry_candidates, alerting.sample_pending_alerts, alerting.send_batches,
    alerting.realert_band_changes, alerting.delivery_events_with_subscription,
    alerting.delivery_kpis_24h, alerting.alerts_by_threshold, alerting.message_feed,
    alerting.audit_log_recent, alerting.latency_quantiles, alerting.alert_reach_approx,
    alerting.alert_funnel, runs.search_runs, runs.bakeoff_leaderboard, runs.roster_review,
    runs.family_accuracy_by_bakeoff,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", RELATIONAL, ids=[p.__name__ for p in RELATIONAL])
def test_no_python_in_relational_plans(spark, sf001, plan):
    text = plan_text(plan(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_series_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(sr.series_lengths(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert scans and all("station_id" not in s for s in scans)


def test_subscription_filters_reach_the_scan(spark, sf001):
    text = plan_text(sr.naive_alerts_next_week(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(resident_id\)", text)


def test_top_k_reports_use_a_bounded_sort(spark, sf001):
    text = plan_text(alerting.audit_log_recent(spark, sf001))
    assert "TakeOrderedAndProject" in text
