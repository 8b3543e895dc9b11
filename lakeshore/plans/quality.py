"""Data-quality queries: column checks, expectation verdicts, profiles and anomalies."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import checks, expectations, lifecycle, marts, metrics, profiling
from lakeshore.plans import DEFAULT_AS_OF
from lakeshore.sources.tables import read_table


def _raw_orders(spark, root):
    session.configure(spark)
    return read_table(spark, root, "raw_orders")


def _landed(spark, root):
    session.configure(spark)
    return read_table(spark, root, "landed_orders")


# Column checks -------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders without an order key."""
    return checks.check_not_null(_raw_orders(spark, root), "order_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw order keys occurring more than once."""
    return checks.check_unique(_raw_orders(spark, root), "order_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw order statuses outside the lifecycle's five states."""
    return checks.check_accepted_values(_raw_orders(spark, root), "status", expectations.ORDER_STATUSES)


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders whose amount is zero or negative."""
    return checks.check_positive(_raw_orders(spark, root), "amount")


def check_primary_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Repeated raw order keys with first and last creation time."""
    return checks.check_primary_key_integrity(_raw_orders(spark, root), "order_id", "created_at")


def check_value_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders whose total lies outside 0 to 1,000,000."""
    return checks.check_value_in_range(_landed(spark, root), "total_amount", 0, 1000000)


def check_date_not_in_future(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw orders created after the check time."""
    return checks.check_date_not_in_future(_raw_orders(spark, root), "created_at", as_of)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders whose customer is unknown."""
    raw = _raw_orders(spark, root)
    return checks.check_relationships(
        marts.stg_orders(raw), "customer_id", marts.stg_customers(read_table(spark, root, "raw_customers")), "customer_id"
    )


def check_total_orders(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows with a negative order total."""
    raw = _raw_orders(spark, root)
    dim = marts.dim_customers(marts.stg_customers(read_table(spark, root, "raw_customers")), marts.stg_orders(raw))
    return checks.check_total_orders(dim)


def check_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Order status changes that break the lifecycle."""
    session.configure(spark)
    log = read_table(spark, root, "order_status_log")
    return checks.check_status_transitions(log, "status", "changed_at", key="id", tiebreak=["change_id"])


# Expectations --------------------------------------------------------------------------------


def _single(spark, root, expectation):
    return expectations.evaluate(_landed(spark, root), [expectation])


def expect_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Verdict: the landed order key is never NULL."""
    return _single(spark, root, expectations.expect_not_null("order_id"))


def expect_unique(spark: SparkSession, root: str) -> DataFrame:
    """Verdict: the landed order key is unique."""
    return _single(spark, root, expectations.expect_unique("order_id"))


def expect_between(spark: SparkSession, root: str) -> DataFrame:
    """Verdict: landed totals lie within 0 to 1,000,000."""
    return _single(spark, root, expectations.expect_between("total_amount", 0, 1000000))


def expect_in_set(spark: SparkSession, root: str) -> DataFrame:
    """Verdict: landed statuses are lifecycle states."""
    return _single(spark, root, expectations.expect_in_set("status", expectations.ORDER_STATUSES))


def expect_strftime_format(spark: SparkSession, root: str) -> DataFrame:
    """Verdict: landed creation times follow ``%Y-%m-%d %H:%M:%S``."""
    return _single(spark, root, expectations.expect_strftime_format("created_at", "%Y-%m-%d %H:%M:%S"))


def validate_suite(spark: SparkSession, root: str) -> DataFrame:
    """The orders suite on all landed orders."""
    return expectations.validate_suite(_landed(spark, root), expectations.ORDERS_SUITE)


def validate_partition(spark: SparkSession, root: str, ds: str = "2026-03-02") -> DataFrame:
    """The orders suite on one landing day."""
    return expectations.validate_partition(_landed(spark, root), ds, expectations.ORDERS_SUITE)


# Profiles, freshness and anomalies -----------------------------------------------------------


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact column profile of the raw orders."""
    return profiling.quality_profile(_raw_orders(spark, root))


def approx_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the raw orders with HyperLogLog++ distinct counts (1% deviation)."""
    return profiling.quality_profile(_raw_orders(spark, root), approx_rsd=0.01)


def daily_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of each landing day."""
    return profiling.grouped_quality_profile(_landed(spark, root), ["ds"])


def table_freshness(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest load and staleness per table at the check time."""
    session.configure(spark)
    return profiling.table_freshness(read_table(spark, root, "data_freshness_log"), as_of, 4)


def hourly_volume(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Raw orders created per hour over the last seven days."""
    return profiling.hourly_volume(_raw_orders(spark, root), "created_at", as_of, 7)


def rolling_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Metric points far from the mean of the last 24 points of their series."""
    session.configure(spark)
    points = read_table(spark, root, "metric_points")
    series = ["namespace", "metric_name", "dim_name", "dim_value"]
    order = [F.col("ts").asc(), F.col("received_at").asc(), F.col("value").asc_nulls_first(), F.col("unit").asc()]
    flagged = profiling.rolling_anomalies(
        points, "value", order, F.date_trunc("minute", F.col("ts")), window=24, k=3, partition_by=series
    )
    return flagged.select(*points.columns, "rolling_mean", "rolling_std")


def order_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose order volume is far from the preceding 24 observed hours."""
    return profiling.order_volume_anomalies(_raw_orders(spark, root), "created_at", 24, 3)


def hourly_volume_baseline_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours of March 2026 deviating from the hour-of-week baseline of the 21 weeks before."""
    return profiling.hourly_volume_baseline_anomalies(
        spark,
        _raw_orders(spark, root),
        "created_at",
        train_start=dt.datetime(2025, 10, 6),
        train_weeks=21,
        score_start=dt.datetime(2026, 3, 2),
        score_end=dt.datetime(2026, 3, 30),
    )


def approx_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per month."""
    facts = marts.fct_orders(marts.stg_orders(_raw_orders(spark, root)))
    return profiling.approx_percentiles(facts, "amount", ["order_month"], (0.5, 0.9, 0.99), 10000)


def approx_hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct dashboard users and exact events per hour."""
    session.configure(spark)
    return profiling.approx_hourly_active_users(read_table(spark, root, "dashboard_metrics"), "timestamp", "user_id")



# Reference SQL over the raw tables, for checking the queries above on another engine. --------

_ORDER_COLUMNS = "order_id, customer_id, order_date, status, amount, created_at, updated_at, _etl_loaded_at"
_LANDED_COLUMNS = "order_id, customer_id, status, total_amount, created_at, ds, source_file"
_STATUSES = "'pending', 'processing', 'completed', 'cancelled', 'failed'"

CHECK_NOT_NULL_SQL = f"SELECT {_ORDER_COLUMNS} FROM raw_orders WHERE order_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT order_id, count(*) AS n_records FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT status, count(*) AS n_records FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ({_STATUSES}) GROUP BY status
"""

CHECK_POSITIVE_SQL = f"SELECT {_ORDER_COLUMNS} FROM raw_orders WHERE amount <= 0"

CHECK_PRIMARY_KEY_INTEGRITY_SQL = """
SELECT order_id AS primary_key, count(*) AS occurrences, min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM raw_orders GROUP BY order_id HAVING count(*) > 1
"""

CHECK_VALUE_IN_RANGE_SQL = f"""
SELECT {_LANDED_COLUMNS} FROM landed_orders WHERE total_amount < 0 OR total_amount > 1000000
"""

CHECK_DATE_NOT_IN_FUTURE_SQL = f"""
SELECT {_ORDER_COLUMNS} FROM raw_orders WHERE created_at > TIMESTAMP '2026-04-01 00:00:00'
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status,
       CAST(amount AS DECIMAL(10,2)) AS amount, created_at, updated_at, _etl_loaded_at
FROM raw_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
"""

CHECK_TOTAL_ORDERS_SQL = """
WITH totals AS (SELECT customer_id, count(*) AS n FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, coalesce(t.n, 0) AS total_orders
FROM raw_customers c LEFT JOIN totals t ON c.customer_id = t.customer_id
WHERE coalesce(t.n, 0) < 0
"""

CHECK_STATUS_TRANSITIONS_SQL = """
SELECT change_id, id, status, changed_at, source, previous_status FROM (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS previous_status
    FROM order_status_log) t
WHERE (previous_status = 'pending' AND status NOT IN ('processing', 'cancelled'))
   OR (previous_status = 'processing' AND status NOT IN ('completed', 'failed'))
"""


def _verdict_sql(expectation_type: str, column: str, missing: str, unexpected: str, denominator: str,
                 source: str = "landed_orders") -> str:
    missing, unexpected = f"CAST(coalesce({missing}, 0) AS BIGINT)", f"CAST(coalesce({unexpected}, 0) AS BIGINT)"
    return f"""
SELECT '{expectation_type}' AS expectation_type, '{column}' AS column_name,
       count(*) AS element_count, {missing} AS missing_count, {unexpected} AS unexpected_count,
       CASE WHEN {denominator} > 0 THEN 100.0 * {unexpected} / {denominator} END AS unexpected_percent,
       {unexpected} = 0 AS success
FROM {source}
"""


EXPECT_NOT_NULL_SQL = _verdict_sql(
    "expect_column_values_to_not_be_null", "order_id",
    "count_if(order_id IS NULL)", "count_if(order_id IS NULL)", "count(*)")

EXPECT_UNIQUE_SQL = """
WITH k AS (SELECT order_id, count(*) AS c FROM landed_orders GROUP BY order_id)
SELECT 'expect_column_values_to_be_unique' AS expectation_type, 'order_id' AS column_name,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS element_count,
       CAST(coalesce(sum(c) FILTER (WHERE order_id IS NULL), 0) AS BIGINT) AS missing_count,
       CAST(coalesce(sum(c) FILTER (WHERE order_id IS NOT NULL AND c > 1), 0) AS BIGINT) AS unexpected_count,
       CASE WHEN coalesce(sum(c) FILTER (WHERE order_id IS NOT NULL), 0) > 0
            THEN 100.0 * coalesce(sum(c) FILTER (WHERE order_id IS NOT NULL AND c > 1), 0)
                 / sum(c) FILTER (WHERE order_id IS NOT NULL) END AS unexpected_percent,
       coalesce(sum(c) FILTER (WHERE order_id IS NOT NULL AND c > 1), 0) = 0 AS success
FROM k
"""

EXPECT_BETWEEN_SQL = _verdict_sql(
    "expect_column_values_to_be_between", "total_amount",
    "count_if(total_amount IS NULL)", "count_if(total_amount < 0 OR total_amount > 1000000)",
    "count(total_amount)")

EXPECT_IN_SET_SQL = _verdict_sql(
    "expect_column_values_to_be_in_set", "status",
    "count_if(status IS NULL)", f"count_if(status NOT IN ({_STATUSES}))", "count(status)")

# A value passes when the whole text is a %Y-%m-%d %H:%M:%S timestamp of a real calendar day.
_STRFTIME_OK = r"""(
    regexp_full_match(created_at, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_cast(regexp_extract(created_at, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']).y
                 || '-' || lpad(regexp_extract(created_at, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']).m, 2, '0')
                 || '-' || lpad(regexp_extract(created_at, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']).d, 2, '0')
                 AS DATE) IS NOT NULL
    AND try_cast(regexp_extract(created_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', ['h', 'mi', 's']).h AS INT) < 24
    AND try_cast(regexp_extract(created_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', ['h', 'mi', 's']).mi AS INT) < 60
    AND try_cast(regexp_extract(created_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', ['h', 'mi', 's']).s AS INT) < 60)"""

EXPECT_STRFTIME_FORMAT_SQL = _verdict_sql(
    "expect_column_values_to_match_strftime_format", "created_at",
    "count_if(created_at IS NULL)", f"count_if(created_at IS NOT NULL AND NOT coalesce({_STRFTIME_OK}, false))",
    "count(created_at)")

VALIDATE_SUITE_SQL = f"""
WITH v AS (
    SELECT * FROM ({EXPECT_NOT_NULL_SQL}) UNION ALL SELECT * FROM ({EXPECT_UNIQUE_SQL})
    UNION ALL SELECT * FROM ({EXPECT_BETWEEN_SQL}) UNION ALL SELECT * FROM ({EXPECT_IN_SET_SQL})
    UNION ALL SELECT * FROM ({EXPECT_STRFTIME_FORMAT_SQL}))
SELECT *, bool_and(success) OVER () AS suite_success FROM v
"""

VALIDATE_PARTITION_SQL = "SELECT 'fact_orders_validation_2026-03-02' AS run_name, * FROM (" + VALIDATE_SUITE_SQL.replace(
    "FROM landed_orders", "FROM (SELECT * FROM landed_orders WHERE ds = '2026-03-02')"
).replace("FROM landed_orders GROUP BY", "FROM (SELECT * FROM landed_orders WHERE ds = '2026-03-02') GROUP BY") + ")"

QUALITY_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS d FROM raw_orders),
c AS (
    SELECT 'order_id' AS column_name, count_if(order_id IS NULL) AS m, count(DISTINCT order_id) AS u FROM raw_orders
    UNION ALL SELECT 'customer_id', count_if(customer_id IS NULL), count(DISTINCT customer_id) FROM raw_orders
    UNION ALL SELECT 'order_date', count_if(order_date IS NULL), count(DISTINCT order_date) FROM raw_orders
    UNION ALL SELECT 'status', count_if(status IS NULL), count(DISTINCT status) FROM raw_orders
    UNION ALL SELECT 'amount', count_if(amount IS NULL), count(DISTINCT amount) FROM raw_orders
    UNION ALL SELECT 'created_at', count_if(created_at IS NULL), count(DISTINCT created_at) FROM raw_orders
    UNION ALL SELECT 'updated_at', count_if(updated_at IS NULL), count(DISTINCT updated_at) FROM raw_orders
    UNION ALL SELECT '_etl_loaded_at', count_if(_etl_loaded_at IS NULL), count(DISTINCT _etl_loaded_at) FROM raw_orders)
SELECT c.column_name, t.n AS total_rows,
       CASE WHEN t.n > 0 THEN 100.0 * c.m / t.n END AS null_percentage,
       CASE WHEN t.n > 0 THEN 100.0 * (t.n - t.d) / t.n END AS duplicate_percentage,
       c.u AS unique_values
FROM c, t
"""

_LANDED_PROFILE_COLUMNS = ("order_id", "customer_id", "status", "total_amount", "created_at", "source_file")

DAILY_QUALITY_PROFILE_SQL = (
    "WITH t AS (SELECT ds, count(*) AS n FROM landed_orders GROUP BY ds),\n"
    "d AS (SELECT ds, count(*) AS d FROM (SELECT DISTINCT * FROM landed_orders) GROUP BY ds),\n"
    "c AS ("
    + "\n    UNION ALL ".join(
        f"SELECT ds, '{c}' AS column_name, count_if({c} IS NULL) AS m, count(DISTINCT {c}) AS u "
        f"FROM landed_orders GROUP BY ds"
        for c in _LANDED_PROFILE_COLUMNS
    )
    + ")\n"
    "SELECT c.ds, c.column_name, t.n AS total_rows, 100.0 * c.m / t.n AS null_percentage,\n"
    "       100.0 * (t.n - d.d) / t.n AS duplicate_percentage, c.u AS unique_values\n"
    "FROM c JOIN t ON c.ds = t.ds JOIN d ON c.ds = d.ds"
)

TABLE_FRESHNESS_SQL = """
SELECT table_name, max(last_update) AS last_update,
       CASE WHEN max(last_update) < TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 4 HOUR THEN 'STALE'
            ELSE 'FRESH' END AS freshness_status
FROM data_freshness_log GROUP BY table_name
"""

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour, count(*) AS record_count
FROM raw_orders WHERE created_at >= TIMESTAMP '2026-03-25 00:00:00'
GROUP BY 1 ORDER BY 1
"""

ROLLING_ANOMALIES_SQL = """
SELECT ts, namespace, metric_name, dim_name, dim_value, value, unit, received_at, rolling_mean, rolling_std
FROM (
    SELECT *, avg(value) OVER w AS rolling_mean, stddev_samp(value) OVER w AS rolling_std,
           count(*) OVER w AS n_rows, count(value) OVER w AS n_values
    FROM metric_points
    WINDOW w AS (PARTITION BY namespace, metric_name, dim_name, dim_value
                 ORDER BY ts, received_at, value NULLS FIRST, unit
                 ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)) t
WHERE n_rows = 24 AND n_values = 24 AND abs(value - rolling_mean) > 3 * rolling_std
"""

ORDER_VOLUME_ANOMALIES_SQL = """
SELECT hour, record_count, rolling_mean, rolling_std FROM (
    SELECT hour, record_count, avg(record_count) OVER w AS rolling_mean,
           stddev_samp(record_count) OVER w AS rolling_std, count(*) OVER w AS n
    FROM (SELECT date_trunc('hour', created_at) AS hour, count(*) AS record_count
          FROM raw_orders WHERE created_at IS NOT NULL GROUP BY 1) h
    WINDOW w AS (ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)) t
WHERE n = 24 AND abs(record_count - rolling_mean) > 3 * rolling_std
"""

HOURLY_VOLUME_BASELINE_ANOMALIES_SQL = """
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-10-06 00:00:00', TIMESTAMP '2026-03-29 23:00:00',
                                  INTERVAL 1 HOUR)) AS hour),
counts AS (SELECT date_trunc('hour', created_at) AS hour, count(*) AS c FROM raw_orders
           WHERE created_at IS NOT NULL GROUP BY 1),
series AS (
    SELECT h.hour, coalesce(c.c, 0) AS record_count,
           ((dayofweek(h.hour) + 6) % 7) * 24 + hour(h.hour) AS slot
    FROM hours h LEFT JOIN counts c ON h.hour = c.hour),
baseline AS (
    SELECT slot, avg(record_count) AS baseline_mean, stddev_samp(record_count) AS baseline_std
    FROM series WHERE hour < TIMESTAMP '2026-03-02 00:00:00' GROUP BY slot)
SELECT s.hour, s.record_count, b.baseline_mean, b.baseline_std
FROM series s JOIN baseline b ON s.slot = b.slot
WHERE s.hour >= TIMESTAMP '2026-03-02 00:00:00'
  AND abs(s.record_count - b.baseline_mean) > 3 * b.baseline_std
"""



# Validation history and metric points --------------------------------------------------------


def record_validations(spark: SparkSession, verdicts: DataFrame, history: str,
                       suite_name: str = "orders_suite") -> None:
    """Append validation result rows to the history store, which keeps every run under its own id."""
    verdicts.withColumn("suite_name", F.lit(suite_name)).withColumn(
        "recorded_at", F.current_timestamp().cast("timestamp_ntz")
    ).withColumn("run_id", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(history)


def validation_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Validate every landing day, append each run to the history, summarise per run.

    ``work`` keeps the history of earlier calls; by default it is a new folder.
    """
    history = f"{work or session.work_dir(spark, 'validations')}/history"
    runs = expectations.validate_partitions(_landed(spark, root), expectations.ORDERS_SUITE)
    record_validations(spark, runs, history)
    return expectations.summarize_runs(spark.read.parquet(history))


def quality_metric_points(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """FailedTests and StaleData points from the orders suite and table freshness."""
    verdicts = expectations.validate_suite(_landed(spark, root), expectations.ORDERS_SUITE)
    freshness = profiling.table_freshness(read_table(spark, root, "data_freshness_log"), as_of, 4)
    return metrics.quality_metric_points(verdicts, freshness, as_of)


QUALITY_METRIC_POINTS_SQL = f"""
WITH v AS ({VALIDATE_SUITE_SQL}), f AS ({TABLE_FRESHNESS_SQL})
SELECT TIMESTAMP '2026-04-01 00:00:00' AS ts, 'DataQuality' AS namespace, 'FailedTests' AS metric_name,
       'Pipeline' AS dim_name, 'Production' AS dim_value, CAST(count_if(NOT success) AS DOUBLE) AS value FROM v
UNION ALL
SELECT TIMESTAMP '2026-04-01 00:00:00', 'DataQuality', 'StaleData', 'Pipeline', 'Production',
       CAST(count_if(freshness_status = 'STALE') AS DOUBLE) FROM f
"""


# Load lateness and order lifecycle -----------------------------------------------------------


def late_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows per load day, and how many arrived more than a day after creation."""
    return lifecycle.late_load_report(_raw_orders(spark, root), 24.0)


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts and average hours from pending to processing and to a final state."""
    session.configure(spark)
    return lifecycle.order_lifecycle_durations(read_table(spark, root, "order_status_log"))


LATE_LOAD_REPORT_SQL = """
SELECT CAST(_etl_loaded_at AS DATE) AS load_day, count(*) AS rows_loaded,
       CAST(coalesce(count_if((epoch_us(_etl_loaded_at) - epoch_us(created_at)) / 3.6e9 > 24), 0) AS BIGINT)
           AS late_rows,
       max((epoch_us(_etl_loaded_at) - epoch_us(created_at)) / 3.6e9) AS max_delay_hours
FROM raw_orders GROUP BY 1
"""

ORDER_LIFECYCLE_DURATIONS_SQL = """
WITH per_order AS (
    SELECT id, min(changed_at) FILTER (WHERE status = 'pending') AS pending_at,
           min(changed_at) FILTER (WHERE status = 'processing') AS processing_at,
           min(changed_at) FILTER (WHERE status IN ('completed', 'failed', 'cancelled')) AS final_at
    FROM order_status_log GROUP BY id),
d AS (
    SELECT pending_at,
           CASE WHEN processing_at >= pending_at
                THEN (epoch_us(processing_at) - epoch_us(pending_at)) / 3.6e9 END AS to_processing,
           CASE WHEN final_at >= pending_at THEN (epoch_us(final_at) - epoch_us(pending_at)) / 3.6e9 END AS to_final
    FROM per_order WHERE pending_at IS NOT NULL)
SELECT CAST(date_trunc('month', pending_at) AS TIMESTAMP) AS month, count(*) AS orders,
       count(to_processing) AS reached_processing, count(to_final) AS reached_final,
       avg(to_processing) AS avg_hours_to_processing, avg(to_final) AS avg_hours_to_final
FROM d GROUP BY 1
"""

VALIDATION_HISTORY_SQL = f"""
WITH verdicts AS (
    SELECT ds, count_if(order_id IS NULL) = 0 AS ok FROM landed_orders GROUP BY ds
    UNION ALL
    SELECT ds, coalesce(sum(c) FILTER (WHERE order_id IS NOT NULL AND c > 1), 0) = 0
    FROM (SELECT ds, order_id, count(*) AS c FROM landed_orders GROUP BY ds, order_id) GROUP BY ds
    UNION ALL
    SELECT ds, coalesce(count_if(total_amount < 0 OR total_amount > 1000000), 0) = 0 FROM landed_orders GROUP BY ds
    UNION ALL
    SELECT ds, coalesce(count_if(status NOT IN ({_STATUSES})), 0) = 0 FROM landed_orders GROUP BY ds
    UNION ALL
    SELECT ds, coalesce(count_if(created_at IS NOT NULL AND NOT coalesce({_STRFTIME_OK}, false)), 0) = 0
    FROM landed_orders GROUP BY ds)
SELECT 'orders_suite' AS suite_name, 'fact_orders_validation_' || ds AS run_name, count(*) AS evaluated,
       CAST(count_if(ok) AS BIGINT) AS successful, CAST(count_if(NOT ok) AS BIGINT) AS failed,
       count_if(NOT ok) = 0 AS success
FROM verdicts GROUP BY ds
"""
