"""Exponential smoothing with automatic form selection.

Additive-error state space forms after Hyndman, Koehler, Snyder and Grose (2002):
trend none, additive or damped, and weekly season none or additive. Smoothing
parameters are chosen by a vectorised grid search on the one-step squared error,
then the form with the lowest AICc wins.
"""

from __future__ import annotations

import itertools

import numpy as np

ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
BETAS = (0.01, 0.05, 0.1, 0.2)
GAMMAS = (0.01, 0.05, 0.1, 0.2, 0.3)
PHIS = (0.8, 0.9, 0.98)
FORMS = (("N", False), ("A", False), ("Ad", False), ("N", True), ("A", True), ("Ad", True))


def _grid(trend: str, seasonal: bool) -> np.ndarray:
    betas = BETAS if trend != "N" else (0.0,)
    gammas = GAMMAS if seasonal else (0.0,)
    phis = PHIS if trend == "Ad" else ((1.0,) if trend == "A" else (0.0,))
    return np.array(list(itertools.product(ALPHAS, betas, gammas, phis)), dtype=float)


GRIDS = [_grid(*form) for form in FORMS]


def _run(ys: np.ndarray, forms: list[tuple[str, bool]], grids: list[np.ndarray], m: int):
    """Smooth each row of ``ys`` with every parameter set of every form at once; a form's sets are neighbours."""
    a, b, g, phi = np.ascontiguousarray(np.concatenate(grids).T)
    (k, n), sizes = ys.shape, [len(grid) for grid in grids]
    trended = np.repeat([trend != "N" for trend, _ in forms], sizes)
    seasonal = np.repeat([s for _, s in forms], sizes)
    first = ys[:, :m].mean(axis=1, keepdims=True)
    b0 = (ys[:, m:2 * m].mean(axis=1, keepdims=True) - first) / m if n >= 2 * m else np.zeros((k, 1))
    level = np.where(seasonal, first, ys[:, :1])
    slope = np.where(trended, b0, 0.0)
    season = np.zeros((m, k, len(a)))
    if seasonal.any():
        season[:, :, seasonal] = (ys[:, :m] - first).T[:, :, None]
    ab, sse = a * b, np.zeros((k, len(a)))
    drift, base, err, part = np.empty((4, k, len(a)))
    for t in range(n):
        s = season[t % m]
        np.multiply(phi, slope, out=drift)
        np.add(level, drift, out=base)
        np.add(base, s, out=err)
        np.subtract(ys[:, t:t + 1], err, out=err)
        sse += np.multiply(err, err, out=part)
        np.add(base, np.multiply(a, err, out=part), out=level)
        np.add(drift, np.multiply(ab, err, out=part), out=slope)
        s += np.multiply(g, err, out=part)
    cuts = np.cumsum(sizes)[:-1]
    return zip(*[np.split(x, cuts, axis=1) for x in (sse, level, slope, season.transpose(1, 2, 0))])


def fit_many(ys: np.ndarray, horizon: int, m: int = 7) -> list[dict]:
    """The state of the best form for each row of ``ys``, series of one length, smoothed together."""
    ys = np.asarray(ys, dtype=float)
    n, best = ys.shape[1], [(np.inf, None)] * len(ys)
    forms, grids = zip(*[(form, grid) for form, grid in zip(FORMS, GRIDS) if not form[1] or n >= 2 * m])
    for (trend, seasonal), grid, (sse, level, slope, season) in zip(forms, grids, _run(ys, forms, grids, m)):
        k = 2 + (2 if trend != "N" else 0) + (1 if trend == "Ad" else 0) + (m if seasonal else 0)
        for row, i in enumerate(np.nanargmin(sse, axis=1)):
            sigma2 = max(sse[row, i] / n, 1e-12)
            aicc = n * np.log(sigma2) + 2 * k + (2 * k * (k + 1) / (n - k - 1) if n - k - 1 > 0 else np.inf)
            if best[row][1] is None or aicc < best[row][0]:
                alpha, beta, gamma, phi = grid[i]
                best[row] = aicc, {
                    "kind": "ets", "family": "AutoETS", "trend": trend, "seasonal": bool(seasonal),
                    "alpha": alpha, "beta": beta, "gamma": gamma,
                    "phi": phi if trend == "Ad" else (1.0 if trend == "A" else 0.0),
                    "level": float(level[row, i]), "slope": float(slope[row, i]), "season": season[row, i].tolist(),
                    "m": m, "n": n}
    return [state for _, state in best]


def fit(y: np.ndarray, horizon: int, ds=None, m: int = 7):
    state = fit_many(np.asarray(y, dtype=float)[None], horizon, m)[0]
    return predict(state, horizon), state


def predict(state: dict, horizon: int) -> np.ndarray:
    phi, m, n = state["phi"], state["m"], state["n"]
    steps = np.arange(1, horizon + 1)
    if state["trend"] == "N":
        damp = np.zeros(horizon)
    elif state["trend"] == "A":
        damp = steps.astype(float)
    else:
        damp = np.cumsum(phi ** steps)
    out = state["level"] + damp * state["slope"]
    if state["seasonal"]:
        season = np.asarray(state["season"])
        out = out + season[(n + steps - 1) % m]
    return out
