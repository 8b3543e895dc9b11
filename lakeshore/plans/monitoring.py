"""Monitoring queries: dashboard series, alarms, notifications, log panels and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import session
from lakeshore.operators import monitoring
from lakeshore.sources.tables import read_table


def _points(spark, root):
    session.configure(spark)
    return read_table(spark, root, "metric_points")


def quality_issues_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly production failed tests and stale-data signals."""
    return monitoring.quality_issues_hourly(_points(spark, root))


def stage_processing_time(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute average processing time of the dbt and quality-check stages."""
    return monitoring.stage_processing_time(_points(spark, root))


def alarm_failed_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failed-tests alarm state per five minutes."""
    return monitoring.alarm_failed_tests(_points(spark, root))


def alarm_stale_data(spark: SparkSession, root: str) -> DataFrame:
    """Stale-data alarm state per hour."""
    return monitoring.alarm_stale_data(_points(spark, root))


def alarm_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notifications due when either alarm enters the alarm state."""
    return monitoring.alarm_notifications(monitoring.both_alarms(_points(spark, root)))


def error_log_filter(spark: SparkSession, root: str) -> DataFrame:
    """Log lines reporting errors."""
    session.configure(spark)
    return monitoring.error_log_filter(read_table(spark, root, "app_logs"), "ERROR")


def error_log_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per log group and hour."""
    session.configure(spark)
    return monitoring.error_log_hourly_counts(read_table(spark, root, "app_logs"), "ERROR")


def dashboard_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard events per partition day and event type."""
    session.configure(spark)
    return monitoring.dashboard_daily_rollup(read_table(spark, root, "dashboard_metrics"))


def lake_zone_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Storage inventory per lake zone and storage class."""
    session.configure(spark)
    return monitoring.lake_zone_inventory(read_table(spark, root, "lake_objects"))


# Reference SQL over the raw tables, for checking the queries above on another engine. --------

_PROD = "namespace = 'DataQuality' AND dim_name = 'Pipeline' AND dim_value = 'Production'"


def _period(seconds: int) -> str:
    return f"to_timestamp(floor(epoch(ts) / {seconds}) * {seconds})::TIMESTAMP"


QUALITY_ISSUES_HOURLY_SQL = f"""
SELECT {_period(3600)} AS window_start, metric_name, sum(value) AS value
FROM metric_points WHERE {_PROD} AND metric_name IN ('FailedTests', 'StaleData')
GROUP BY 1, 2
"""

STAGE_PROCESSING_TIME_SQL = f"""
SELECT {_period(300)} AS window_start, dim_value AS stage, avg(value) AS value
FROM metric_points
WHERE namespace = 'Pipeline' AND metric_name = 'ProcessingTime' AND dim_name = 'Stage'
  AND dim_value IN ('dbt', 'quality_checks')
GROUP BY 1, 2
"""

ALARM_FAILED_TESTS_SQL = f"""
SELECT {_period(300)} AS window_start, sum(value) AS value,
       CASE WHEN sum(value) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM metric_points WHERE {_PROD} AND metric_name = 'FailedTests' GROUP BY 1
"""

ALARM_STALE_DATA_SQL = f"""
SELECT {_period(3600)} AS window_start, max(value) AS value,
       CASE WHEN max(value) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM metric_points WHERE {_PROD} AND metric_name = 'StaleData' GROUP BY 1
"""

ALARM_NOTIFICATIONS_SQL = f"""
WITH a AS (
    SELECT 'data-quality-failures' AS alarm_name, * FROM ({ALARM_FAILED_TESTS_SQL})
    UNION ALL SELECT 'data-freshness-check', * FROM ({ALARM_STALE_DATA_SQL})),
p AS (SELECT *, lag(state) OVER (PARTITION BY alarm_name ORDER BY window_start) AS prev FROM a)
SELECT alarm_name, window_start, value FROM p WHERE state = 'ALARM' AND (prev IS NULL OR prev = 'OK')
"""

ERROR_LOG_FILTER_SQL = "SELECT logged_at, message FROM app_logs WHERE contains(message, 'ERROR')"

ERROR_LOG_HOURLY_COUNTS_SQL = """
SELECT log_group, date_trunc('hour', logged_at) AS hour, count(*) AS error_lines
FROM app_logs WHERE contains(message, 'ERROR') GROUP BY 1, 2
"""

DASHBOARD_DAILY_ROLLUP_SQL = """
SELECT year, month, day, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(value) FILTER (WHERE NOT isnan(value)) AS value_sum,
       CAST(count_if(NOT coalesce(year(timestamp) = try_cast(year AS INT) AND month(timestamp) = try_cast(month AS INT)
                                  AND day(timestamp) = try_cast(day AS INT), false)) AS BIGINT) AS late_events
FROM dashboard_metrics GROUP BY 1, 2, 3, 4
"""

LAKE_ZONE_INVENTORY_SQL = """
SELECT split_part(key, '/', 1) AS zone, storage_class, count(*) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes,
       CAST(count_if(size = 0) AS BIGINT) AS empty_objects,
       CAST(count_if(suffix(key, '.parquet') OR suffix(key, '.gz')) AS BIGINT) AS data_files
FROM lake_objects GROUP BY 1, 2
"""
