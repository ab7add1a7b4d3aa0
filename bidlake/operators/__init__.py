"""Reusable DataFrame operators of the market analytics."""

from bidlake.operators.cap import cap_top_band, cap_top_band_cascade, cap_top_band_wide
from bidlake.operators.enrich import enrich_units, load_unit_map
from bidlake.operators.forecast import best_forecast, effective_max
from bidlake.operators.reshape import pivot_fill, unpivot_bands
from bidlake.operators.rules import RULES, TableRule, apply_rule, window_prefilter
from bidlake.operators.stack import (
    band_mean_prices,
    band_mean_prices_wide,
    clearing_label,
    crossing,
    log_price,
    merit_order,
    parse_regions,
    price_blocks,
    region_filter,
)

__all__ = [
    "RULES",
    "TableRule",
    "apply_rule",
    "band_mean_prices",
    "band_mean_prices_wide",
    "best_forecast",
    "cap_top_band",
    "cap_top_band_cascade",
    "cap_top_band_wide",
    "clearing_label",
    "crossing",
    "effective_max",
    "enrich_units",
    "load_unit_map",
    "log_price",
    "merit_order",
    "parse_regions",
    "pivot_fill",
    "price_blocks",
    "region_filter",
    "unpivot_bands",
    "window_prefilter",
]
