"""Additive model: piecewise-linear trend plus weekly and yearly Fourier seasonality.

Fitted by penalised least squares after Taylor and Letham (2018), "Forecasting at
Scale": hinge terms at evenly spaced changepoints over the first 80% of the history
carry the trend changes, and a ridge penalty shrinks changepoint and yearly terms
(a year of history or less cannot pin a yearly cycle). No holidays, no intervals.
"""

from __future__ import annotations

import numpy as np

N_CHANGEPOINTS = 25
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINT_PENALTY = 0.2
YEARLY_PENALTY = 30.0
WEEKLY_PENALTY = 0.1


def yearly_order(span_days: float) -> int:
    """Yearly harmonics the history can carry: none below half a year, then one per
    two months of history, at most ``YEARLY_ORDER``. A partial cycle fitted with many
    harmonics is ill-conditioned and explodes just outside the data."""
    if span_days < 182:
        return 0
    return int(min(YEARLY_ORDER, span_days // 61))


def _design(days: np.ndarray, state: dict) -> np.ndarray:
    t = (days - state["t0"]) / state["scale"]
    cols = [np.ones_like(t), t]
    for c in state["changepoints"]:
        cols.append(np.maximum(0.0, t - c))
    for period, order in ((7.0, WEEKLY_ORDER), (365.25, state.get("yearly_order", YEARLY_ORDER))):
        for k in range(1, order + 1):
            angle = 2.0 * np.pi * k * days / period
            cols.append(np.sin(angle))
            cols.append(np.cos(angle))
    return np.column_stack(cols)


def _penalties(n_cp: int, n_yearly: int) -> np.ndarray:
    return np.concatenate([
        [0.0, 0.0], np.full(n_cp, CHANGEPOINT_PENALTY),
        np.full(2 * WEEKLY_ORDER, WEEKLY_PENALTY), np.full(2 * n_yearly, YEARLY_PENALTY)])


def fit(y: np.ndarray, horizon: int, ds: np.ndarray):
    days = np.asarray(ds, dtype="datetime64[D]").astype(np.int64).astype(float)
    y = np.asarray(y, dtype=float)
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    n_cp = min(N_CHANGEPOINTS, max(len(y) // 10, 0))
    cps = np.linspace(0.0, 0.8, n_cp + 2)[1:-1] if n_cp else np.array([])
    state = {"kind": "additive", "family": "Prophet", "t0": float(t0), "scale": float(span),
             "changepoints": cps.tolist(), "last_day": float(days[-1]),
             "yearly_order": yearly_order(span)}
    X = _design(days, state)
    y_scale = max(np.abs(y).max(), 1.0)
    lam = _penalties(len(cps), state["yearly_order"]) * len(y) / 100.0
    A = np.vstack([X, np.diag(np.sqrt(lam))])
    b = np.concatenate([y / y_scale, np.zeros(X.shape[1])])
    coef, *_ = np.linalg.lstsq(A, b, rcond=None)
    state["coef"] = (coef * y_scale).tolist()
    return predict(state, horizon), state


def predict(state: dict, horizon: int) -> np.ndarray:
    future = state["last_day"] + np.arange(1, horizon + 1, dtype=float)
    return _design(future, state) @ np.asarray(state["coef"])
