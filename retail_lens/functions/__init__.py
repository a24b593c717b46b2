"""Column expressions shared by the reports."""

from retail_lens.functions.columns import (
    all_false,
    contains_any,
    date_label,
    date_lit,
    day_of_week,
    first_contained,
    fiscal_week,
    half_up_div,
    in_date_range,
    is_false,
    line_revenue,
    local_midnight,
    round_half_up,
    safe_ratio,
    ts_lit,
    usd,
    yoy_flag,
    zip_key,
)

__all__ = [
    "all_false",
    "contains_any",
    "date_label",
    "date_lit",
    "day_of_week",
    "first_contained",
    "fiscal_week",
    "half_up_div",
    "in_date_range",
    "is_false",
    "line_revenue",
    "local_midnight",
    "round_half_up",
    "safe_ratio",
    "ts_lit",
    "usd",
    "yoy_flag",
    "zip_key",
]
