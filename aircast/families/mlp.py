"""Lag network: a direct multi-step multilayer perceptron on unscaled lags.

28 lagged values feed 64 ReLU units, dropout 0.1, 32 ReLU units and one linear
output per forecast step. Trained with Adam (Kingma and Ba, 2015) on mean absolute
error for 30 epochs in batches of 32, seeded, so a series always gets the same fit.
The forecast is all that is kept of a fit.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

LAG, H1, H2 = 28, 64, 32
EPOCHS, BATCH, DROPOUT, LR = 30, 32, 0.1, 1e-3
SEED = 42


def n_params(horizon: int) -> int:
    return (LAG * H1 + H1) + (H1 * H2 + H2) + (H2 * horizon + horizon)


def windows(y: np.ndarray, horizon: int, lag: int = LAG):
    """Every run of ``lag`` values, and the ``horizon`` values that follow it."""
    if len(y) < lag + horizon:
        return np.zeros((0, lag)), np.zeros((0, horizon))
    return np.split(np.lib.stride_tricks.sliding_window_view(y, lag + horizon), [lag], axis=1)


def _glorot(rng, fan_in, fan_out):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


@lru_cache(maxsize=64)
def _draws(n: int, horizon: int, seed: int) -> tuple[list, list, np.ndarray]:
    """First weights, order of windows in each epoch, and units kept; the same for series of one length."""
    rng = np.random.default_rng(seed)
    weights = [_glorot(rng, *shape) for shape in ((LAG, H1), (H1, H2), (H2, horizon))]
    orders, kept = [], np.empty((EPOCHS, n, H1), dtype=bool)
    for epoch in range(EPOCHS):
        orders.append(rng.permutation(n))
        for s in range(0, n, BATCH):
            kept[epoch, s:s + BATCH] = rng.random((min(BATCH, n - s), H1)) >= DROPOUT
    return weights, orders, kept


def fit_many(ys: np.ndarray, horizon: int, seed: int = SEED) -> np.ndarray:
    """Train one network per row of ``ys``, series of one length, step by step together; their forecasts.

    Each layer's biases are the last row of its weights, met by a column of ones in its input."""
    ys = np.asarray(ys, dtype=np.float64)
    k, n = len(ys), ys.shape[1] - LAG - horizon + 1
    if n < 1:
        raise ValueError(f"series too short for {LAG} lags and {horizon} steps: {ys.shape[1]}")
    weights, orders, kept = _draws(n, horizon, seed)
    shapes = [(LAG + 1, H1), (H1 + 1, H2), (H2 + 1, horizon)]
    ends = np.cumsum([0] + [a * b for a, b in shapes])
    flat, grad, m1, m2, step_size = np.zeros((5, k, ends[-1]))
    layers = lambda x: [x[:, s:e].reshape(k, *shape) for s, e, shape in zip(ends, ends[1:], shapes)]
    (P1, P2, P3), (G1, G2, G3) = layers(flat), layers(grad)
    for P, first in zip((P1, P2, P3), weights):
        P[:, :-1] = first
    W2, W3 = P2[:, :-1].transpose(0, 2, 1), P3[:, :-1].transpose(0, 2, 1)
    both = np.lib.stride_tricks.sliding_window_view(ys, LAG + horizon, axis=1)
    X, Y = np.concatenate([both[..., :LAG], np.ones((k, n, 1))], axis=2), both[..., LAG:]
    h1, h2 = np.ones((k, BATCH, H1 + 1)), np.ones((k, BATCH, H2 + 1))
    b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
    for order, keep in zip(orders, kept):
        Xe, Ye, scale = X[:, order], Y[:, order], keep / (1.0 - DROPOUT)
        for s in range(0, n, BATCH):
            x, y = Xe[:, s:s + BATCH], Ye[:, s:s + BATCH]
            a1, a2 = h1[:, :x.shape[1]], h2[:, :x.shape[1]]
            z1 = x @ P1
            open1 = (z1 > 0) * scale[s:s + BATCH]
            np.multiply(z1, open1, out=a1[..., :-1])
            z2 = a1 @ P2
            np.maximum(z2, 0.0, out=a2[..., :-1])
            g = a2 @ P3
            g -= y
            np.sign(g, out=g)
            g /= g[0].size
            np.matmul(a2.transpose(0, 2, 1), g, out=G3)
            g = g @ W3
            g *= z2 > 0
            np.matmul(a1.transpose(0, 2, 1), g, out=G2)
            g = g @ W2
            g *= open1
            np.matmul(x.transpose(0, 2, 1), g, out=G1)
            # Adam; the moments lack their constant factors, which the step's size makes up for.
            step += 1
            m1 *= b1
            m1 += grad
            m2 *= b2
            grad *= grad
            m2 += grad
            r = np.sqrt((1 - b2) / (1 - b2 ** step))
            np.sqrt(m2, out=step_size)
            step_size += eps / r
            np.divide(m1, step_size, out=step_size)
            step_size *= LR * (1 - b1) / (1 - b1 ** step) / r
            flat -= step_size
    out = np.concatenate([ys[:, None, -LAG:], np.ones((k, 1, 1))], axis=2)
    for P in (P1, P2):
        out = np.concatenate([np.maximum(out @ P, 0), np.ones((k, 1, 1))], axis=2)
    return (out @ P3)[:, 0]


def fit(y: np.ndarray, horizon: int, ds=None, seed: int = SEED):
    yhat = fit_many(np.asarray(y, dtype=np.float64)[None], horizon, seed)[0]
    return yhat, {"n_params": n_params(horizon), "n_train_samples": len(y) - LAG - horizon + 1}
