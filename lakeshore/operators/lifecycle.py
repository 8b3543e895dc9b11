"""Load lateness and order lifecycle timings.

Both are grouped aggregates with map-side combining: per-order timestamps come from conditional
minimums per order id, never from a window over an order's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions import month_start

#: States that end an order's lifecycle.
FINAL_STATES = ("completed", "failed", "cancelled")


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(3.6e9)


def late_load_report(raw_orders: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Per load day of the raw extract: rows loaded, rows loaded more than ``max_delay_hours``
    after their creation, and the largest delay in hours (NULL times give no delay)."""
    delay = _hours_between(F.col("_etl_loaded_at"), F.col("created_at"))
    return raw_orders.groupBy(F.to_date("_etl_loaded_at").alias("load_day")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(delay > F.lit(max_delay_hours)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


def order_lifecycle_durations(status_log: DataFrame) -> DataFrame:
    """Per month of the first ``pending`` change: orders, how many reached ``processing`` and a
    final state afterwards, and the average hours to each (status compared exactly)."""
    per_order = status_log.groupBy("id").agg(
        F.min(F.when(F.col("status") == "pending", F.col("changed_at"))).alias("pending_at"),
        F.min(F.when(F.col("status") == "processing", F.col("changed_at"))).alias("processing_at"),
        F.min(F.when(F.col("status").isin(list(FINAL_STATES)), F.col("changed_at"))).alias("final_at"),
    ).where(F.col("pending_at").isNotNull())
    to_processing = F.when(F.col("processing_at") >= F.col("pending_at"),
                           _hours_between(F.col("processing_at"), F.col("pending_at")))
    to_final = F.when(F.col("final_at") >= F.col("pending_at"), _hours_between(F.col("final_at"), F.col("pending_at")))
    return per_order.groupBy(month_start(F.col("pending_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(to_processing).alias("reached_processing"),
        F.count(to_final).alias("reached_final"),
        F.avg(to_processing).alias("avg_hours_to_processing"),
        F.avg(to_final).alias("avg_hours_to_final"),
    )
