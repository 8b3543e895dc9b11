"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def month_start(date_col: Column) -> Column:
    """Midnight of the first day of the month, as ``timestamp_ntz``; NULL stays NULL."""
    return F.trunc(F.to_date(date_col), "month").cast("timestamp_ntz")


def hour_start(ts_col: Column) -> Column:
    """The timestamp truncated to its hour, as ``timestamp_ntz``."""
    return F.date_trunc("hour", ts_col).cast("timestamp_ntz")


def period_start(ts_col: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period ``[start, start + seconds)`` holding ``ts_col``."""
    return F.window(ts_col, f"{int(seconds)} seconds").start.cast("timestamp_ntz")


def is_missing(col: Column, dtype=None) -> Column:
    """NULL, or NaN for floating-point columns: the values a profile counts as missing."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def glob_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``) into an anchored Java regex.

    Wildcards never cross a ``/``, and matching is case-sensitive, as object-store listings are.
    """
    out = []
    i = 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = glob.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1 : end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "\\z"


def path_matches(path_col: Column, prefix: str, glob: str) -> Column:
    """True when ``path_col`` lies directly under ``prefix`` (no further ``/``) and its name
    matches ``glob``."""
    prefix = prefix if prefix.endswith("/") else prefix + "/"
    name = F.substring(path_col, len(prefix) + 1, 1 << 30)
    return path_col.startswith(prefix) & ~name.contains("/") & name.rlike(glob_regex(glob))


# A ``%Y-%m-%d %H:%M:%S`` timestamp: a four-digit year, then 1-2 digit fields, with one or more
# white-space characters between the date and the time.
_YMD_HMS = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def strftime_ymd_hms_ok(text: Column) -> Column:
    """True when the whole text parses with ``%Y-%m-%d %H:%M:%S`` as ``strptime`` reads it:
    fields may be unpadded, the separator may be several white-space characters, and the
    date must exist (30 February fails). NULL for NULL input."""
    parts = [F.regexp_extract(text, _YMD_HMS, i).try_cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    first_of_month = F.make_date(
        F.when(year >= 1, year), F.when(month.between(1, 12), month), F.lit(1)
    )
    valid = (
        text.rlike(_YMD_HMS)
        & (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(first_of_month)))
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(valid, F.lit(False)))
