"""Seasonal ARIMA with automatic order selection (weekly season).

Differencing follows Hyndman and Khandakar (2008), "Automatic Time Series
Forecasting": a seasonal-strength test picks the seasonal difference and a KPSS
test the ordinary one. Each candidate order in a bounded grid is estimated by the
Hannan-Rissanen two-stage regression (a long autoregression supplies innovation
estimates, then one least-squares fit on lagged values and lagged innovations),
and the lowest AICc wins. Seasonal terms enter as extra lags at multiples of 7.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np

MAX_P, MAX_Q, MAX_SP, MAX_SQ = 2, 2, 1, 1
KPSS_CRITICAL = 0.463
SEASONAL_STRENGTH = 0.64


def _kpss(x: np.ndarray) -> float:
    e = x - x.mean()
    n = len(e)
    s = np.cumsum(e)
    lags = int(np.floor(4 * (n / 100.0) ** 0.25))
    lrv = (e @ e) / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    return float((s @ s) / (n * n * max(lrv, 1e-12)))


def _seasonal_strength(x: np.ndarray, m: int) -> float:
    if len(x) < 3 * m:
        return 0.0
    trend = np.convolve(x, np.ones(m) / m, mode="same")
    detr = x - trend
    idx = np.arange(len(x)) % m
    season = np.array([detr[idx == j].mean() for j in range(m)])[idx]
    rem = detr - season
    denom = np.var(season + rem)
    return max(0.0, 1.0 - np.var(rem) / denom) if denom > 0 else 0.0


def _difference(y: np.ndarray, d: int, D: int, m: int) -> np.ndarray:
    w = y.copy()
    for _ in range(D):
        w = w[m:] - w[:-m]
    for _ in range(d):
        w = w[1:] - w[:-1]
    return w


def _lagmat(x: np.ndarray, lags: list[int], start: int) -> np.ndarray:
    n = len(x)
    return np.column_stack([x[start - k:n - k] for k in lags]) if lags else np.empty((n - start, 0))


def _outside_unit_circle(lags: list[int], coefs: np.ndarray, sign: float) -> bool:
    """True when 1 + sign * sum(c_k z^k) has every root outside the unit circle."""
    if not lags:
        return True
    poly = np.zeros(max(lags) + 1)
    poly[0] = 1.0
    for k, c in zip(lags, coefs):
        poly[k] += sign * c
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.001))


def _innovations(w: np.ndarray, m: int) -> tuple[np.ndarray, int] | None:
    """Residuals of a long autoregression, and its order; the same for every candidate order."""
    n = len(w)
    long_p = min(max(2 * m, 10), n // 4)
    if long_p < 1:
        return None
    Xl = _lagmat(w, list(range(1, long_p + 1)), long_p)
    Xl = np.column_stack([np.ones(len(Xl)), Xl])
    phi_l, *_ = np.linalg.lstsq(Xl, w[long_p:], rcond=None)
    e = np.zeros(n)
    e[long_p:] = w[long_p:] - Xl @ phi_l
    return e, long_p


@lru_cache(maxsize=8)
def _orders(mean: bool, m: int) -> tuple[list, list]:
    """Every candidate order as lags of values and of innovations; and those of one longest lag together:
    the lag, their places, the lags up to it, and which columns of the shared regressors each one uses."""
    orders = [(list(range(1, p + 1)) + [m * j for j in range(1, sp + 1)],
               list(range(1, q + 1)) + [m * j for j in range(1, sq + 1)])
              for p, q, sp, sq in itertools.product(range(MAX_P + 1), range(MAX_Q + 1),
                                                    range(MAX_SP + 1), range(MAX_SQ + 1))]
    reach, groups = np.array([max(ar + ma + [0]) for ar, ma in orders]), []
    for far in sorted(set(reach.tolist())):
        near, at = [k for k in (1, 2, m) if k <= far], np.flatnonzero(reach == far)
        uses = np.array([[mean] + [k in orders[i][0] for k in near] + [k in orders[i][1] for k in near] for i in at])
        groups.append((far, at, near, uses))
    return orders, groups


def _rough_aicc(w: np.ndarray, e: np.ndarray, long_p: int, mean: bool, m: int) -> np.ndarray | None:
    """AICc of every order from shared cross products; None where these are too inexact to rank by."""
    n = len(w)
    orders, groups = _orders(mean, m)
    found = np.full(len(orders), np.inf)
    for far, at, near, uses in groups:
        start = long_p + far
        if n - start < 10:
            continue
        X = np.column_stack([np.ones(n - start), _lagmat(w, near, start), _lagmat(e, near, start), w[start:]])
        G = X.T @ X
        size = np.sqrt(np.diag(G))
        if size.min() == 0 or np.linalg.eigvalsh(G[:-1, :-1] / np.outer(size[:-1], size[:-1]))[0] < 1e-7:
            return None
        # One system for each order; columns that it does not use get a coefficient of zero.
        both = uses[:, :, None] & uses[:, None, :]
        target = np.where(uses, G[:-1, -1], 0.0)
        coef = np.linalg.solve(np.where(both, G[:-1, :-1], np.eye(len(G) - 1)), target[:, :, None])[:, :, 0]
        rss, k, nn = G[-1, -1] - (target * coef).sum(axis=1), uses.sum(axis=1) + 1, n - start
        if rss.min() < max(1e-7 * G[-1, -1], 1e-9 * nn):
            return None
        left = nn - k - 1
        found[at] = np.where(left > 0, nn * np.log(rss / nn) + 2 * k + 2 * k * (k + 1) / np.maximum(left, 1), np.inf)
    return found


def _fit_order(w: np.ndarray, e: np.ndarray, long_p: int, ar: list[int], ma: list[int], mean: bool):
    n = len(w)
    start = long_p + max(ar + ma + [0])
    if n - start < 10:
        return None
    cols = [_lagmat(w, ar, start), _lagmat(e, ma, start)]
    if mean:
        cols.insert(0, np.ones((n - start, 1)))
    X = np.column_stack(cols) if cols else np.empty((n - start, 0))
    target = w[start:]
    if X.shape[1]:
        coef, *_ = np.linalg.lstsq(X, target, rcond=None)
        resid = target - X @ coef
    else:
        coef, resid = np.array([]), target
    off = 1 if mean else 0
    phi, theta = coef[off:off + len(ar)], coef[off + len(ar):]
    # Keep only stationary and invertible estimates; others extrapolate explosively.
    if not (_outside_unit_circle(ar, phi, -1.0) and _outside_unit_circle(ma, theta, 1.0)):
        return None
    k = X.shape[1] + 1
    nn = len(resid)
    sigma2 = max(resid @ resid / nn, 1e-12)
    if nn - k - 1 <= 0:
        return None
    aicc = nn * np.log(sigma2) + 2 * k + 2 * k * (k + 1) / (nn - k - 1)
    full_e = np.zeros(n)
    full_e[start:] = resid
    return aicc, coef, full_e


def fit(y: np.ndarray, horizon: int, ds=None, m: int = 7):
    y = np.asarray(y, dtype=float)
    D = 1 if _seasonal_strength(y, m) > SEASONAL_STRENGTH and len(y) > 3 * m else 0
    x = _difference(y, 0, D, m)
    d = 1 if len(x) > 20 and _kpss(x) > KPSS_CRITICAL else 0
    w = _difference(y, d, D, m)
    mean = d + D == 0
    orders, _ = _orders(mean, m)
    best, known = None, _innovations(w, m)
    rough = _rough_aicc(w, *known, mean, m) if known else None
    # The most promising orders are fitted first. One that is valid ends the search, but for ties.
    for i in np.argsort(rough, kind="stable") if rough is not None else range(len(orders) if known else 0):
        if best is not None and rough is not None and rough[i] > best[0] + 1e-6:
            break
        res = _fit_order(w, *known, *orders[i], mean)
        if res is not None and (best is None or (res[0], i) < (best[0], best[-1])):
            best = (res[0], *orders[i], res[1], res[2], i)
    if best is None:
        raise ValueError(f"series too short for ARIMA: {len(y)} observations")
    _, ar, ma, coef, e, _ = best
    tail = max(ar + ma + [1])
    state = {"kind": "arima", "family": "AutoARIMA", "d": d, "D": D, "m": m, "mean": mean,
             "ar": ar, "ma": ma, "coef": coef.tolist(),
             "w_tail": w[-tail:].tolist(), "e_tail": e[-tail:].tolist(),
             "y_tail": y[-(m * D + d + m):].tolist()}
    return predict(state, horizon), state


def predict(state: dict, horizon: int) -> np.ndarray:
    ar, ma, m = state["ar"], state["ma"], state["m"]
    coef = np.asarray(state["coef"])
    c = coef[0] if state["mean"] else 0.0
    off = 1 if state["mean"] else 0
    phi, theta = coef[off:off + len(ar)], coef[off + len(ar):]
    w = list(state["w_tail"])
    e = list(state["e_tail"])
    out = []
    for _ in range(horizon):
        v = c + sum(phi[i] * w[-k] for i, k in enumerate(ar)) \
            + sum(theta[i] * e[-k] for i, k in enumerate(ma))
        w.append(v)
        e.append(0.0)
        out.append(v)
    out = np.asarray(out)
    # Undo the differences: ordinary first, then seasonal.
    hist = np.asarray(state["y_tail"], dtype=float)
    if state["D"]:
        base = hist[m:] - hist[:-m] if state["d"] else hist
    else:
        base = hist
    if state["d"]:
        out = base[-1] + np.cumsum(out)
    if state["D"]:
        series = list(hist)
        for v in out:
            series.append(v + series[-m])
        out = np.asarray(series[len(hist):])
    return out
