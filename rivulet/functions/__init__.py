"""Column expressions shared by the operators: JSON text, time and URL helpers."""

from rivulet.functions.json import (
    json_object_text,
    variant_array,
    variant_is_missing,
    variant_text,
    variant_type,
)
from rivulet.functions.time import epoch_millis_to_utc_ntz, utc_day, utc_hour
from rivulet.functions.urls import applog_param, request_outcome

__all__ = [
    "applog_param",
    "epoch_millis_to_utc_ntz",
    "json_object_text",
    "request_outcome",
    "utc_day",
    "utc_hour",
    "variant_array",
    "variant_is_missing",
    "variant_text",
    "variant_type",
]
