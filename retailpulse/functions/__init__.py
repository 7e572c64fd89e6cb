"""Shared column expressions: sums, ratios, money, dates and month keys."""

from retailpulse.functions.expressions import (
    as_double,
    key_to_date,
    line_cost,
    line_revenue,
    month_end,
    month_key,
    month_label,
    month_start,
    parse_day_text,
    ratio,
    repriced_revenue,
    total,
    zero_if_null,
)

__all__ = [
    "as_double",
    "key_to_date",
    "line_cost",
    "line_revenue",
    "month_end",
    "month_key",
    "month_label",
    "month_start",
    "parse_day_text",
    "ratio",
    "repriced_revenue",
    "total",
    "zero_if_null",
]
