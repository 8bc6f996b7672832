"""Column expressions shared by the operators; all stay inside Spark's code generation."""

from aircast.functions.daqi import (
    DAQI_LABELS,
    PM25_UPPER_BOUNDS,
    daqi_band,
    daqi_label,
    daqi_struct,
    band_from_scale,
)
from aircast.functions.text import (
    alert_key,
    alert_body,
    mask_phone,
    plain_decimal,
    strict_date,
    strict_timestamp,
    digits_int,
    render_message,
    model_names,
)

__all__ = [
    "DAQI_LABELS", "PM25_UPPER_BOUNDS", "daqi_band", "daqi_label", "daqi_struct",
    "band_from_scale", "alert_key", "alert_body", "mask_phone", "plain_decimal",
    "strict_date", "strict_timestamp", "digits_int", "render_message", "model_names",
]
