"""The shared linear model against a plain ridge regression over all windows."""

import datetime as dt

import numpy as np
import pytest

from aircast.operators import shared_model

DAY = dt.date(2025, 1, 1)


def made_up_series(spark, lengths):
    rng = np.random.default_rng(5)
    series = {f"w{i}": 20 + 5 * np.sin(np.arange(n)) + rng.normal(0, 2, n) for i, n in enumerate(lengths)}
    rows = [(w, DAY + dt.timedelta(days=i), float(v)) for w, y in series.items() for i, v in enumerate(y)]
    return series, spark.createDataFrame(rows, "ward_id string, ds date, y double").repartition(5)


def test_weights_and_forecasts_equal_a_plain_ridge_regression(spark):
    series, ts = made_up_series(spark, [90, 60, 35, 34, 28, 10, 3])
    windows = np.array([y[i:i + 35] for y in series.values() for i in range(len(y) - 34)])
    inputs = np.column_stack([np.ones(len(windows)), windows[:, :28]])
    # A ridge penalty equals one more row for each weight, with target zero.
    inputs, targets = np.vstack([inputs, np.eye(29)[1:]]), np.vstack([windows[:, 28:], np.zeros((28, 7))])
    expected = np.linalg.lstsq(inputs, targets, rcond=None)[0]
    weights = shared_model.fit_weights(ts)
    assert np.allclose([[r.intercept, *r.weights] for r in weights.orderBy("step").collect()], expected.T)
    found = shared_model.forecast_with_weights(ts, weights).orderBy("ward_id", "step").collect()
    assert len(found) == 7 * len(series)
    for i, (ward, y) in enumerate(series.items()):
        mine = found[7 * i:7 * i + 7]
        plain = np.array([1, *y[-28:]]) @ expected if len(y) >= 28 else np.resize(y[-7:], 7)
        assert [r.yhat_pm25 for r in mine] == pytest.approx(list(plain))
        assert {r.model for r in mine} == {"GlobalLinear" if len(y) >= 28 else "SeasonalNaive"}
        assert mine[0].ds == DAY + dt.timedelta(days=len(y))


def test_without_any_window_all_are_naive(spark):
    _, ts = made_up_series(spark, [30, 2])
    found = shared_model.forecast_with_weights(ts, shared_model.fit_weights(ts))
    assert found.count() == 14 and found.where("model <> 'SeasonalNaive'").isEmpty()
