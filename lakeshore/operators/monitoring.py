"""Metric rollups, alarms, log panels and storage and dashboard rollups.

Metric points are a long table ``ts, namespace, metric_name, dim_name, dim_value, value``.
Periods are epoch-aligned and half-open; a period without matching points gives no row. Every
rollup is a map-side-combined aggregate over (period, key), so late or hot series cost nothing
extra. The same functions serve batch runs and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions import hour_start, period_start

#: The two data-quality alarms: name, metric, period in seconds, statistic and threshold.
FAILED_TESTS_ALARM = ("data-quality-failures", "FailedTests", 300, "sum", 0.0)
STALE_DATA_ALARM = ("data-freshness-check", "StaleData", 3600, "max", 0.0)

PRODUCTION = {"namespace": "DataQuality", "dim_name": "Pipeline", "dim_value": "Production"}


def metric_filter(points: DataFrame, namespace: str, metric_names, dim_name: str, dim_values) -> DataFrame:
    """Points of the given namespace, metrics and dimension values, compared exactly."""
    metric_names = [metric_names] if isinstance(metric_names, str) else list(metric_names)
    dim_values = [dim_values] if isinstance(dim_values, str) else list(dim_values)
    return points.where(
        (F.col("namespace") == namespace)
        & F.col("metric_name").isin(metric_names)
        & (F.col("dim_name") == dim_name)
        & F.col("dim_value").isin(dim_values)
    )


_STATISTICS = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}


def period_rollup(points: DataFrame, seconds: int, statistic: str, by=()) -> DataFrame:
    """``window_start``, the ``by`` columns and ``value``: the statistic of non-NULL values per
    period, NULL when all are NULL."""
    return points.groupBy(period_start(F.col("ts"), seconds).alias("window_start"), *by).agg(
        _STATISTICS[statistic]("value").cast("double").alias("value")
    )


def quality_issues_hourly(points: DataFrame) -> DataFrame:
    """Hourly sums of production ``FailedTests`` and ``StaleData``."""
    chosen = metric_filter(points, "DataQuality", ["FailedTests", "StaleData"], "Pipeline", "Production")
    return period_rollup(chosen, 3600, "sum", by=["metric_name"])


def stage_processing_time(points: DataFrame, stages=("dbt", "quality_checks")) -> DataFrame:
    """Average processing time per five minutes for each stage."""
    chosen = metric_filter(points, "Pipeline", "ProcessingTime", "Stage", list(stages))
    return period_rollup(chosen, 300, "avg", by=[F.col("dim_value").alias("stage")])


def alarm_state(value_col="value", threshold: float = 0.0):
    """``ALARM`` when the period's value exceeds the threshold, otherwise (NULL too) ``OK``."""
    return F.when(F.col(value_col) > F.lit(threshold), F.lit("ALARM")).otherwise(F.lit("OK"))


def metric_alarm(points: DataFrame, metric_name: str, period: int, statistic: str, threshold: float = 0.0,
                 namespace: str = "DataQuality", dim_name: str = "Pipeline", dim_value: str = "Production") -> DataFrame:
    """One alarm evaluation per period holding matching points: ``window_start, value, state``."""
    chosen = metric_filter(points, namespace, metric_name, dim_name, dim_value)
    return period_rollup(chosen, period, statistic).withColumn("state", alarm_state(threshold=threshold))


def alarm_failed_tests(points: DataFrame, period: int = 300, threshold: float = 0.0) -> DataFrame:
    return metric_alarm(points, "FailedTests", period, "sum", threshold)


def alarm_stale_data(points: DataFrame, period: int = 3600, threshold: float = 0.0) -> DataFrame:
    return metric_alarm(points, "StaleData", period, "max", threshold)


def both_alarms(points: DataFrame) -> DataFrame:
    """Rows of both data-quality alarms, tagged with ``alarm_name``."""
    parts = []
    for name, metric, period, statistic, threshold in (FAILED_TESTS_ALARM, STALE_DATA_ALARM):
        parts.append(metric_alarm(points, metric, period, statistic, threshold).select(
            F.lit(name).alias("alarm_name"), "window_start", "value", "state"))
    return parts[0].unionByName(parts[1])


def alarm_notifications(alarms: DataFrame) -> DataFrame:
    """Periods in which an alarm enters ``ALARM``: its first period, or one whose previous
    present period was ``OK``. The window runs over alarm periods, whose number is bounded by
    the time span, not by the number of points."""
    w = Window.partitionBy("alarm_name").orderBy("window_start")
    prev = F.lag("state").over(w)
    return (
        alarms.withColumn("__prev", prev)
        .where((F.col("state") == "ALARM") & (F.col("__prev").isNull() | (F.col("__prev") == "OK")))
        .select("alarm_name", "window_start", "value")
    )


def error_log_filter(logs: DataFrame, pattern: str = "ERROR", ts_col: str = "logged_at",
                     message_col: str = "message") -> DataFrame:
    """Time and message of the lines whose message matches ``pattern`` (an unanchored,
    case-sensitive regular expression); NULL messages never match."""
    return logs.where(F.col(message_col).rlike(pattern)).select(ts_col, message_col)


def error_log_hourly_counts(logs: DataFrame, pattern: str = "ERROR") -> DataFrame:
    """Matching log lines per log group and hour."""
    return (
        logs.where(F.col("message").rlike(pattern))
        .groupBy("log_group", hour_start(F.col("logged_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("error_lines"))
    )


def dashboard_daily_rollup(events: DataFrame) -> DataFrame:
    """Per partition day and event type: events, distinct users, summed value (NULL and NaN
    skipped) and late events, whose timestamp falls on another day than their partition."""
    same_day = (
        (F.year("timestamp") == F.col("year").try_cast("int"))
        & (F.month("timestamp") == F.col("month").try_cast("int"))
        & (F.dayofmonth("timestamp") == F.col("day").try_cast("int"))
    )
    valid_value = F.when(~F.isnan("value"), F.col("value"))
    return events.groupBy("year", "month", "day", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum(valid_value).alias("value_sum"),
        F.count_if(~F.coalesce(same_day, F.lit(False))).alias("late_events"),
    )


def lake_zone_inventory(objects: DataFrame) -> DataFrame:
    """Objects, bytes, empty objects and data files per zone (the key's first segment) and
    storage class."""
    zone = F.substring_index(F.col("key"), "/", 1)
    return objects.groupBy(zone.alias("zone"), "storage_class").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").alias("total_bytes"),
        F.count_if(F.col("size") == 0).alias("empty_objects"),
        F.count_if(F.col("key").endswith(".parquet") | F.col("key").endswith(".gz")).alias("data_files"),
    )
