"""Model properties: every family continues simple series and runs as a Spark job."""

import datetime as dt

import numpy as np
import pytest

from aircast.families import FAMILIES, ets
from aircast.families.mlp import n_params
from aircast.operators import fitting

DAYS = np.datetime64("2025-01-01") + np.arange(200)


@pytest.mark.parametrize("name", list(FAMILIES))
def test_constant_series(name):
    yhat, _ = FAMILIES[name].fit(np.full(200, 20.0), 7, DAYS)
    assert len(yhat) == 7 and np.all(np.isfinite(yhat))
    assert np.allclose(yhat, 20.0, atol=2.0)


@pytest.mark.parametrize("name", list(FAMILIES))
def test_weekly_cycle(name):
    cycle = np.array([10, 20, 30, 40, 30, 20, 10], dtype=float)
    y = np.tile(cycle, 30)[:200]
    yhat, _ = FAMILIES[name].fit(y, 7, DAYS)
    truth = np.tile(cycle, 40)[200:207]
    assert np.mean(np.abs(yhat - truth)) < (8.0 if name == "Keras" else 3.0)


@pytest.mark.parametrize("name", ["Prophet", "AutoARIMA", "AutoETS"])
def test_trend_beats_naive(name):
    rng = np.random.default_rng(1)
    y = 10 + 0.3 * np.arange(200) + rng.normal(0, 0.5, 200)
    truth = 10 + 0.3 * np.arange(200, 228)
    yhat, _ = FAMILIES[name].fit(y, 28, DAYS)
    naive, _ = FAMILIES["SeasonalNaive"].fit(y, 28, DAYS)
    assert np.mean(np.abs(yhat - truth)) < np.mean(np.abs(naive - truth))


@pytest.mark.parametrize("name", [n for n, f in FAMILIES.items() if f.predict])
def test_state_extends_the_fit(name):
    rng = np.random.default_rng(2)
    y = 30 + 5 * np.sin(np.arange(200) * 2 * np.pi / 7) + rng.normal(0, 1, 200)
    yhat, state = FAMILIES[name].fit(y, 7, DAYS)
    longer = FAMILIES[name].predict(state, 12)
    assert len(longer) == 12 and np.allclose(longer[:7], yhat)


def test_stored_seasons_repeat_and_frozen_forecasts_go_on(spark):
    day = dt.date(2025, 1, 31)
    states = spark.createDataFrame(
        [("a", "SeasonalNaive", day, 3, [1.0, 2.0, 3.0], None, None, None),
         ("b", "Prophet", day, 9, None, [4.0, 5.0], None, None),
         ("c", "Keras", day, 9, None, None, None, "failed")],
        "ward_id string, family string, origin date, n_train int, train_tail array<double>, "
        "frozen_forecast array<double>, fitted string, error string")
    found = fitting.forecast_states(states, 5).orderBy("ward_id", "ds").collect()
    assert [r.yhat for r in found] == [1, 2, 3, 1, 2, 4, 5, 5, 5, 5]
    assert found[0].ds == dt.date(2025, 2, 1)


def test_network_size():
    assert n_params(7) == 4167 and n_params(28) == 4860


def test_grouped_fits_ignore_row_order_and_other_series(spark):
    rng = np.random.default_rng(3)
    rows = []
    for w in ("A", "B"):
        for i in range(120):
            rows.append((w, dt.date(2025, 1, 1) + dt.timedelta(days=i), float(20 + 3 * np.sin(i) + rng.normal())))
    rows.append(("C", dt.date(2025, 1, 1), 5.0))  # far too short: recorded as a failure
    base = spark.createDataFrame(rows, "ward_id string, ds date, y double")
    fams = ["AutoETS", "AutoARIMA", "Prophet"]

    def fits(df, parts):
        out = fitting.fit_series(fitting.with_models(fitting.pack_series(df, 7, parts), fams)).collect()
        return {(r.ward_id, r.model): (tuple(np.round(r.yhat, 6)) if r.yhat else None, r.error) for r in out}

    a = fits(base, 4)
    b = fits(base.orderBy("y").repartition(3), 2)
    alone = fits(base.filter("ward_id = 'A'"), 1)
    assert a == b
    assert all(a[("A", f)] == alone[("A", f)] for f in fams)
    assert all(a[("C", f)][1] for f in fams) and all(a[("A", f)][1] is None for f in fams)


def test_every_order_shares_one_long_autoregression(monkeypatch):
    solved, plain = [], np.linalg.lstsq
    monkeypatch.setattr(np.linalg, "lstsq", lambda *a, **k: solved.append(1) or plain(*a, **k))
    y = 30 + np.random.default_rng(4).normal(0, 3, 300)
    FAMILIES["AutoARIMA"].fit(y, 7)
    assert len(solved) < 36  # there are 36 candidate orders


def test_all_smoothing_forms_run_in_one_pass(monkeypatch):
    passes, plain = [], ets._run
    monkeypatch.setattr(ets, "_run", lambda *a: passes.append(1) or plain(*a))
    FAMILIES["AutoETS"].fit(np.arange(60.0), 7)
    assert len(passes) == 1


def test_networks_trained_together_equal_those_trained_alone():
    rng = np.random.default_rng(5)
    ys = [list(20 + rng.normal(0, 3, n)) for n in (80, 90, 80, 80, 30, 80, 80)]
    rows = [(["Keras", "Prophet"], None, y, 7) for y in ys]
    found = fitting.fit_together(FAMILIES, rows)
    assert set(found) == {(i, "Keras") for i in (0, 1, 2, 3, 5, 6)}
    for (i, _), yhat in found.items():
        assert np.allclose(yhat, FAMILIES["Keras"].fit(ys[i], 7)[0], rtol=1e-9)


def test_series_smoothed_together_equal_those_smoothed_alone(monkeypatch):
    rng = np.random.default_rng(6)
    ys = [list(20 + rng.normal(0, 3, n)) for n in (80, 90, 80, 80, 10)]
    passes, plain = [], ets._run
    monkeypatch.setattr(ets, "_run", lambda *a: passes.append(1) or plain(*a))
    found = fitting.fit_together(FAMILIES, [(["AutoETS"], None, y, 7) for y in ys])
    assert set(found) == {(i, "AutoETS") for i in range(4)} and len(passes) == 2  # one for each length
    for (i, _), state in found.items():
        assert state == FAMILIES["AutoETS"].fit(ys[i], 7)[1]


def test_orders_are_ranked_by_one_solve_for_each_longest_lag(monkeypatch):
    solved, plain = [], np.linalg.solve
    monkeypatch.setattr(np.linalg, "solve", lambda *a: solved.append(1) or plain(*a))
    FAMILIES["AutoARIMA"].fit(30 + np.random.default_rng(7).normal(0, 3, 300), 7)
    assert len(solved) == 4  # longest lags of 0, 1, 2 and 7 days
