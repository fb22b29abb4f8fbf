"""Reusable Column expressions and small calendar DataFrames."""

from shoplens.functions.columns import (
    money, net_money, norm_code, norm_key, ratio, struct_order,
)
from shoplens.functions.periods import (
    day_calendar, month_calendar, month_index, month_start, week_start,
)

__all__ = [
    "money", "net_money", "norm_code", "norm_key", "ratio", "struct_order",
    "day_calendar", "month_calendar", "month_index", "month_start", "week_start",
]
