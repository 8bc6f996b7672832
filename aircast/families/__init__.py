"""Forecast families: small NumPy fits run per series inside Spark grouped maps.

Each family has ``fit(y, horizon, ds) -> (yhat, state)`` over one series' observed
values in date order and may have ``predict(state, horizon) -> yhat``, which extends a
stored state without refitting. Families are registered by name; callers may add their own
with :func:`register_family`.
"""

from aircast.families.registry import (
    Family,
    FAMILIES,
    BAKEOFF_FAMILIES,
    register_family,
)

__all__ = ["Family", "FAMILIES", "BAKEOFF_FAMILIES", "register_family"]
