"""Data checks that return their failing rows: no rows means the check passes.

Row checks are plain filters, so they fuse with the scan and push down to Parquet. Key checks
aggregate with partial (map-side) aggregation, so a hot key never funnels its raw rows into
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.windows import blocked_row_window

#: Allowed order lifecycle moves: from a state, the states that may follow it.
ALLOWED_TRANSITIONS = {
    "pending": ("processing", "cancelled"),
    "processing": ("completed", "failed"),
}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value occurring in more than one row, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact comparison), with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is 0 or less; NULL passes."""
    return df.where(F.col(column) <= 0)


def check_primary_key_integrity(df: DataFrame, column_name: str, ts: str = "created_at") -> DataFrame:
    """Repeated keys, the NULL key included, with occurrences and first and last ``ts``."""
    return (
        df.groupBy(F.col(column_name).alias("primary_key"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(ts).alias("first_seen"),
            F.max(ts).alias("last_seen"),
        )
        .where(F.col("occurrences") > 1)
    )


def check_value_in_range(df: DataFrame, column_name: str, min_value, max_value) -> DataFrame:
    """Rows whose value lies outside ``[min_value, max_value]``; both bounds and NULL pass."""
    c = F.col(column_name)
    return df.where((c < F.lit(min_value)) | (c > F.lit(max_value)))


def check_date_not_in_future(df: DataFrame, column_name: str, as_of: dt.datetime) -> DataFrame:
    """Rows whose timestamp is strictly later than ``as_of``; NULL passes."""
    return df.where(F.col(column_name) > F.lit(as_of).cast("timestamp_ntz"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key.

    Only the child's distinct keys (deduplicated map-side) meet the parent keys in the anti
    join; the orphan keys then select the child rows through a semi join, which adaptive
    execution broadcasts when the orphans are few, so the child rows themselves need not be
    shuffled and a hot key costs one row per task.
    """
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    keys = child.select(F.col(column).alias("__orphan_key")).where(F.col("__orphan_key").isNotNull()).distinct()
    orphans = keys.join(parents, F.col("__orphan_key") == F.col("__parent_key"), "left_anti")
    return child.join(orphans, F.col(column) == F.col("__orphan_key"), "left_semi")


def check_total_orders(dim: DataFrame) -> DataFrame:
    """Dimension rows whose order total is negative; zero passes."""
    return dim.where(F.col("total_orders") < 0).select("customer_id", "total_orders")


def check_status_transitions(
    df: DataFrame,
    status_column: str = "status",
    timestamp_column: str = "changed_at",
    key: str = "id",
    tiebreak: Sequence[str] = (),
    allowed: dict | None = None,
    block_rows: int = 100_000,
) -> DataFrame:
    """Rows whose move from the previous status breaks the lifecycle, plus ``previous_status``.

    Within a key, rows are ordered by the timestamp and then the tie-break columns. Only moves
    out of a state listed in ``allowed`` are judged; comparisons are exact. The previous row
    comes from a window over blocks of ``block_rows`` rows, so no key has to fit one task.
    """
    allowed = allowed or ALLOWED_TRANSITIONS
    order = [F.col(timestamp_column).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]
    prev = F.col("previous_status")
    status = F.col(status_column)
    broken = F.lit(False)
    for state, nxt in allowed.items():
        broken = broken | ((prev == F.lit(state)) & ~status.isin(list(nxt)))
    with_prev = blocked_row_window(
        df, [key], order, F.date_trunc("minute", F.col(timestamp_column)), lookback=1,
        compute=lambda w: {"previous_status": F.lag(status).over(w)}, block_rows=block_rows, nulls_first=False,
    )
    return with_prev.where(broken)
