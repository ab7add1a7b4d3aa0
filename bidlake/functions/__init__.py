"""Column-level helpers: market-time parsing, time binning and band columns."""

from bidlake.functions.timecols import (
    day_start,
    dispatch_interval_ts,
    floor_minutes,
    market_date,
    parse_market_ts,
    time_of_day_label,
    time_of_day_minutes,
)
from bidlake.functions.columns import band_columns, clean_double, nan_to_null

__all__ = [
    "band_columns",
    "clean_double",
    "day_start",
    "dispatch_interval_ts",
    "floor_minutes",
    "market_date",
    "nan_to_null",
    "parse_market_ts",
    "time_of_day_label",
    "time_of_day_minutes",
]
