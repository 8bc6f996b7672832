"""Hand-worked cases of the column functions and small operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.functions import alert_key, daqi_struct, mask_phone, render_message
from aircast.functions.text import alert_body, digits_int, plain_decimal, strict_date, strict_timestamp
from aircast.operators import alerts, forecast, series
from aircast.operators.quality import READING_WARN_RULES, expect, expect_or_drop, READING_DROP_RULES


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", typ)]))


def test_daqi_bands_at_bounds(spark):
    vals = [11.0, 23.0, 35.0, 41.0, 47.0, 53.0, 58.0, 64.0, 70.0]
    out = one_col(spark, vals, T.DoubleType()).select(daqi_struct(F.col("v")).alias("d")).collect()
    assert [r.d.band for r in out] == list(range(1, 10))
    assert [r.d.label for r in out] == ["Low"] * 3 + ["Moderate"] * 3 + ["High"] * 3


def test_daqi_between_bounds_null_negative_nan(spark):
    vals = [11.5, 35.01, 70.01, 2e9, None, -5.0, float("nan")]
    out = one_col(spark, vals, T.DoubleType()).select(daqi_struct(F.col("v")).alias("d")).collect()
    assert [r.d.band for r in out] == [2, 4, 10, 10, 1, 1, 10]
    assert out[3].d.label == "Very High"


def test_mask_phone(spark):
    vals = ["+447700900123", "+44 7700 900123", "07700900123", None, "+44 (0)7700 900123"]
    out = [r.m for r in one_col(spark, vals, T.StringType()).select(mask_phone(F.col("v")).alias("m")).collect()]
    assert out == ["+447700900***", "+44 7700 900***", "***", None, "***"]


def test_alert_key_golden(spark):
    df = spark.createDataFrame([("S00001", "W01", dt.date(2026, 1, 1), 4)], "s string, w string, d date, b int")
    key = df.select(alert_key(F.col("s"), F.col("w"), F.col("d"), F.col("b")).alias("k")).first().k
    assert key == "6cf295b2dfa2d0fa878496b95848ae81fd53c6ed801a3fba001429a688e9c598"


def test_message_language_prefix(spark):
    df = spark.createDataFrame([("bn",), (None,), ("fr",), ("",), ("BN",)], "lang string")
    body = alert_body(F.lit("W01"), F.lit(5), F.lit("Moderate"), F.lit(dt.date(2026, 1, 2)))
    out = [r.m for r in df.select(render_message(body, F.col("lang")).alias("m")).collect()]
    plain = ("Air quality alert for W01: DAQI band 5 (Moderate) forecast for 2026-01-02. "
             "Sensitive groups should limit time outdoors.")
    assert out == ["[BN] " + plain, plain, plain, plain, plain]


def test_parsers(spark):
    df = spark.createDataFrame(
        [(" 12.5 ", "2025-02-28", " 5", "2025-01-01 10:00:00"),
         ("NaN", "2025-02-30", "4.0", "2025-01-01T10:00:00Z"),
         ("n/a", "31/12/2025", "high", "01/01/2025 10:00"),
         ("-3", None, "", None),
         ("1.", "2025-1-05", "11", "2025-01-01 10:00")],
        "p string, d string, t string, o string")
    out = df.select(plain_decimal(F.col("p")).alias("p"), strict_date(F.col("d")).alias("d"),
                    digits_int(F.col("t")).alias("t"), strict_timestamp(F.col("o")).alias("o")).collect()
    assert [r.p for r in out] == [12.5, None, None, -3.0, None]
    assert [r.d for r in out] == [dt.date(2025, 2, 28), None, None, None, None]
    assert [r.t for r in out] == [5, None, None, None, 11]
    assert out[0].o == dt.datetime(2025, 1, 1, 10, 0) and all(r.o is None for r in out[1:])


def test_smape_and_mae(spark):
    df = spark.createDataFrame([("w", 10.0, 10.0), ("w", 20.0, 30.0), ("w", 0.0, 0.0)], "ward_id string, y double, yhat double")
    r = forecast.score(df, ["ward_id"]).first()
    assert r.smape == pytest.approx(40 / 3) and r.mae == pytest.approx(10 / 3)


def series_df(spark, ys, start=dt.date(2025, 1, 1), ward="W01", skip=()):
    rows = [(ward, start + dt.timedelta(days=i), float(y)) for i, y in enumerate(ys) if i not in skip]
    return spark.createDataFrame(rows, "ward_id string, ds date, y double")


def test_seasonal_naive_golden(spark):
    fc = forecast.seasonal_naive(series_df(spark, range(1, 11)), horizon=9)
    out = fc.orderBy("step").collect()
    assert [r.yhat_pm25 for r in out] == [4, 5, 6, 7, 8, 9, 10, 4, 5]
    assert out[0].ds == dt.date(2025, 1, 11)


def test_seasonal_naive_short_series_repeats_what_it_has(spark):
    fc = forecast.seasonal_naive(series_df(spark, [3, 5]), horizon=4)
    assert [r.yhat_pm25 for r in fc.orderBy("step").collect()] == [3, 5, 3, 5]


def test_holdout_cutoff_for_a_full_year(spark):
    split = series.holdout_split(series_df(spark, [1.0] * 365), 28)
    r = split.groupBy("cutoff").agg(F.count_if("is_train").alias("tr"), F.count_if(~F.col("is_train")).alias("te")).first()
    assert (r.cutoff, r.tr, r.te) == (dt.date(2025, 12, 3), 337, 28)


def test_lag_window_counts(spark):
    assert series.lag_windows(series_df(spark, range(365)), 28, 7).count() == 331
    assert series.lag_windows(series_df(spark, range(337)), 28, 28).count() == 282
    w = series.lag_windows(series_df(spark, range(40)), 28, 7).orderBy("target_start").first()
    assert w.lags == [float(i) for i in range(28)] and w.targets == [float(i) for i in range(28, 35)]


def test_series_gaps(spark):
    gaps = series.series_gaps(series_df(spark, range(10), skip={3, 4, 7})).orderBy("gap_start").collect()
    assert [(g.gap_start.day, g.gap_end.day, g.days) for g in gaps] == [(4, 5, 2), (8, 8, 1)]


def test_champion_picks_lowest_finite_error(spark):
    bk = spark.createDataFrame([("W", "A", 12.0), ("W", "B", 9.0), ("W", "C", float("inf")),
                                ("V", "A", float("inf")), ("V", "B", None)],
                               "ward_id string, model string, smape_backtest double")
    out = {r.ward_id: r for r in forecast.select_champions(bk).collect()}
    assert out["W"].model == "B" and not out["W"].all_failed
    assert out["V"].all_failed


def test_match_thresholds(spark):
    br = spark.createDataFrame([("W", dt.date(2026, 1, 1), 1.0, b, "x") for b in (3, 4, 5, 6)],
                               "ward_id string, ds date, yhat_pm25 double, daqi_band int, daqi_label string")
    subs = spark.createDataFrame([("S3", "R", "W", 3, "en", "+447700900123", "m"),
                                  ("S6", "R", "W", 6, "en", "+447700900123", "m"),
                                  ("SN", "R", "W", None, "en", "+447700900123", "m")],
                                 "subscription_id string, resident_id string, ward_id string, daqi_threshold int, "
                                 "preferred_language string, phone_e164_raw string, phone_e164_masked string")
    got = sorted((r.subscription_id, r.daqi_band) for r in alerts.match_alerts(br, subs).collect())
    assert got == [("S3", 4), ("S3", 5), ("S3", 6), ("S6", 6)]


def test_ward_mismatch_gives_no_active_row(spark):
    subs = spark.createDataFrame([("S1", "R1", "W1", "ACTIVE", 4), ("S2", "R2", "W2", "ACTIVE", 4),
                                  ("S3", "R3", "W1", "REVOKED", 4)],
                                 "subscription_id string, resident_id string, ward_id string, opt_in_status string, daqi_threshold int")
    res = spark.createDataFrame([("R1", "W1", "+447700900001", "en"), ("R2", "W9", "+447700900002", "bn"),
                                 ("R3", "W1", "+447700900003", "en")],
                                "resident_id string, ward_id string, phone_e164 string, preferred_language string")
    out = alerts.active_subscriptions(subs, res).collect()
    assert [r.subscription_id for r in out] == ["S1"] and out[0].phone_e164_masked == "+447700900***"


def test_drop_and_warn_rules(spark):
    df = spark.createDataFrame([(None, dt.date(2025, 1, 1), 10.0, 10.0), ("W", dt.date(2025, 1, 1), 501.0, None),
                                ("W", None, 1.0, 1.0)],
                               "ward_id string, reading_date date, pm25 double, no2 double")
    kept = expect_or_drop(df, READING_DROP_RULES)
    _, counts = expect(kept, READING_WARN_RULES)
    c = counts.first()
    assert kept.count() == 1 and (c.plausible_pm25, c.plausible_no2) == (1, 1)


def test_batches_cover_every_key_in_ceil_n_over_size(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(245)], "alert_key string")
    out = alerts.assign_batches(keys, 60, buckets=7)
    sizes = [r["count"] for r in out.groupBy("batch_id").count().collect()]
    assert out.count() == 245 and len(sizes) == 5 and max(sizes) == 60 and sorted(sizes)[0] == 5


def test_sample_is_repeatable_and_seeded(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(100)], "alert_key string")
    a = [r.alert_key for r in alerts.sample_keys(keys, 10, "seed-1").orderBy("rank").collect()]
    b = [r.alert_key for r in alerts.sample_keys(keys, 10, "seed-1").orderBy("rank").collect()]
    c = [r.alert_key for r in alerts.sample_keys(keys, 10, "seed-2").orderBy("rank").collect()]
    assert a == b and a != c and len(set(a)) == 10


def test_kpis_of_an_empty_window(spark):
    from aircast.operators.delivery import delivery_kpis

    ev = spark.createDataFrame([], "delivery_ts timestamp, resident_id string, ward_id string, "
                                   "latency_ms int, delivery_status string")
    r = delivery_kpis(ev, "2026-01-01 12:00:00").first()
    assert (r.n_dispatched, r.n_residents, r.n_wards, r.avg_latency_ms, r.pct_delivered) == (0, 0, 0, None, None)
