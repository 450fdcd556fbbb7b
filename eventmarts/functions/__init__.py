"""Column expressions shared by the operators."""

from eventmarts.functions.rates import pct_divide_first, pct_multiply_first, round2
from eventmarts.functions.time import (
    epoch_seconds,
    hour_start,
    parse_iso_timestamp,
    seconds_between,
    utc_date,
    utc_text,
    week_start,
)

__all__ = [
    "epoch_seconds", "hour_start", "parse_iso_timestamp", "pct_divide_first",
    "pct_multiply_first", "round2", "seconds_between", "utc_date", "utc_text",
    "week_start",
]
