"""Column expressions shared by the jobs."""

from bridgeflow.functions.jsonfields import json_fields
from bridgeflow.functions.text import norm_key, norm_symbol, safe_ratio
from bridgeflow.functions.timeparts import (
    bucket_start,
    date_lit,
    hours_between,
    iso_weekday,
    month_start,
    utc_day,
    utc_hour,
    utc_instant,
    week_start,
    whole_seconds_between,
)

__all__ = [
    "bucket_start", "date_lit", "hours_between", "iso_weekday", "json_fields", "month_start",
    "norm_key", "norm_symbol", "safe_ratio", "utc_day", "utc_hour", "utc_instant", "week_start",
    "whole_seconds_between",
]
