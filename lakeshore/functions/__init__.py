"""Column expressions shared by the operators."""

from lakeshore.functions.columns import (
    glob_regex,
    hour_start,
    is_missing,
    month_start,
    path_matches,
    period_start,
    strftime_ymd_hms_ok,
)

__all__ = [
    "glob_regex",
    "hour_start",
    "is_missing",
    "month_start",
    "path_matches",
    "period_start",
    "strftime_ymd_hms_ok",
]
