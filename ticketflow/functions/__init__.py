"""Column expressions: strict parsers, validators, rounding, labels and flags."""

from ticketflow.functions.expressions import (
    day_of_week,
    delay_band,
    mean_of,
    money,
    null_safe_key_order,
    on_time_flag,
    percent,
    period_label,
    period_predicate,
    round_half_even,
    rounded_percent,
    route_label,
    strip_edges,
    weekday_index,
)
from ticketflow.functions.parsing import (
    is_valid_date,
    is_valid_integer,
    is_valid_number,
    is_valid_time,
    parse_date,
    parse_date_timestamp,
    parse_departure,
    parse_minutes,
    parse_price,
    parse_price_or_zero,
)

__all__ = [
    "day_of_week",
    "delay_band",
    "weekday_index",
    "is_valid_date",
    "is_valid_integer",
    "is_valid_number",
    "is_valid_time",
    "mean_of",
    "money",
    "null_safe_key_order",
    "on_time_flag",
    "parse_date",
    "parse_date_timestamp",
    "parse_departure",
    "parse_minutes",
    "parse_price",
    "parse_price_or_zero",
    "percent",
    "period_label",
    "period_predicate",
    "round_half_even",
    "rounded_percent",
    "route_label",
    "strip_edges",
]
