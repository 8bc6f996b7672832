"""Seasonal naive: repeat the last season of observations."""

from __future__ import annotations

import numpy as np


def fit(y: np.ndarray, horizon: int, ds=None, season: int = 7):
    return np.resize(np.asarray(y[-season:], dtype=float), horizon), None
