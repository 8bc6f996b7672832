"""Outlier cleaning of a training series before a model fit.

Landed readings carry implausible spikes (thousands of µg/m³) that least-squares fits
chase. A Hampel filter replaces a value lying more than ``k`` scaled median absolute
deviations from the median of its centred window by that median. Forecasts are still
scored against the raw values.
"""

from __future__ import annotations

import numpy as np

WINDOW = 7
K = 5.0


def hampel(y: np.ndarray, window: int = WINDOW, k: float = K) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3:
        return y.copy()
    half = window // 2
    padded = np.pad(y, half, mode="edge")
    views = np.lib.stride_tricks.sliding_window_view(padded, 2 * half + 1)
    # A window has an odd number of values, so its median is the middle one.
    med = np.sort(views, axis=1)[:, half]
    mad = 1.4826 * np.sort(np.abs(views - med[:, None]), axis=1)[:, half]
    floor = 1.4826 * np.median(np.abs(y - np.median(y))) * 0.1 + 1e-9
    out = y.copy()
    bad = np.abs(y - med) > k * np.maximum(mad, floor)
    out[bad] = med[bad]
    return out
