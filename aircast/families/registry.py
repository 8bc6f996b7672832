"""Registry of forecast families by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

import numpy as np

from aircast.families import additive, arima, ets, mlp, naive
from aircast.families.clean import hampel


@dataclass(frozen=True)
class Family:
    """A forecast family: ``raw_fit(y, horizon, ds) -> (yhat, state)``, ``predict(state, horizon)``,
    the fewest observations it accepts, and whether spikes are cleaned before fitting.

    The state must be JSON. A family without ``predict`` is stored by its forecast alone.
    ``raw_fit_many(ys, horizon)``, if given, fits the rows of ``ys``, series of one length, as
    ``raw_fit`` does each of them, but faster. It returns their states, or their forecasts if the
    family has no ``predict``."""

    name: str
    raw_fit: Callable
    predict: Callable | None = None
    min_obs: int = 1
    clean: bool = True
    raw_fit_many: Callable | None = None

    def prepared(self, y) -> np.ndarray:
        y = np.asarray(y, dtype=float)
        return hampel(y) if self.clean else y

    def fit(self, y, horizon, ds=None):
        return self.raw_fit(self.prepared(y), horizon, ds)

    def fit_many(self, ys, horizon) -> Sequence:
        return self.raw_fit_many(np.array([self.prepared(y) for y in ys]), horizon)


FAMILIES: dict[str, Family] = {}


def register_family(family: Family) -> Family:
    FAMILIES[family.name] = family
    return family


register_family(Family("SeasonalNaive", naive.fit, None, 1, clean=False))
register_family(Family("Prophet", additive.fit, None, 14))
register_family(Family("AutoARIMA", arima.fit, arima.predict, 30))
register_family(Family("AutoETS", ets.fit, ets.predict, 14, raw_fit_many=ets.fit_many))
register_family(Family("Keras", mlp.fit, None, mlp.LAG + 1, raw_fit_many=mlp.fit_many))

# Families of the scheduled bake-off, in roster order.
BAKEOFF_FAMILIES = ("SeasonalNaive", "Prophet", "AutoARIMA", "AutoETS", "Keras")
