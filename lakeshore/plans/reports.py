"""Reports and curated tables for finance, marketing, support and on-call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore import session
from lakeshore.operators import analytics, curation, identity, incidents, monitoring
from lakeshore.plans.marts import CUSTOMER_IDENTITY_CLUSTERS_SQL, DEDUP_RAW_ORDERS_SQL, customer_identity_clusters
from lakeshore.plans.streams import MONITORING_ALARM_JOB_SQL
from lakeshore.sources.tables import read_table


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue at month close and as known now."""
    session.configure(spark)
    return analytics.month_close_restatement(read_table(spark, root, "raw_orders"))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order, the customers that order again in each later month."""
    session.configure(spark)
    return analytics.customer_retention_cohorts(read_table(spark, root, "raw_orders"))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the visitors that fill a cart and purchase within 24 hours."""
    session.configure(spark)
    return analytics.purchase_funnel(read_table(spark, root, "dashboard_metrics"))


def incident_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Incidents of both data-quality alarms with the error lines logged meanwhile."""
    session.configure(spark)
    alarms = monitoring.both_alarms(read_table(spark, root, "metric_points"))
    return incidents.incident_report(alarms, read_table(spark, root, "app_logs"))


def golden_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """One record for all identities of a customer.

    Replaces the tables ``customer_clusters`` (every ``customer_id`` with its ``cluster_id``) and
    ``golden_customers`` of the database ``identity``, and returns the latter.
    """
    session.configure(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS identity")
    mapping = customer_identity_clusters(spark, root).select("customer_id", "cluster_id")
    mapping.write.mode("overwrite").format("parquet").saveAsTable("identity.customer_clusters")
    golden = identity.golden_customers(
        read_table(spark, root, "raw_customers"), read_table(spark, root, "raw_orders"), spark.table("identity.customer_clusters")
    )
    golden.write.mode("overwrite").format("parquet").saveAsTable("identity.golden_customers")
    return spark.table("identity.golden_customers")


def curated_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish one valid row per landed order, and the rows that break a rule; returns every row's outcome."""
    session.configure(spark)
    judged = curation.judge_landed_orders(read_table(spark, root, "landed_orders"))
    curation.publish_orders(judged)
    return judged


# Reference SQL over the raw tables, for checking the queries above on another engine. --------

MONTH_CLOSE_RESTATEMENT_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m FROM raw_orders WHERE order_date IS NOT NULL),
seen AS (
    SELECT m, true AS closed, r.* FROM raw_orders r JOIN months
      ON _etl_loaded_at IS NULL OR _etl_loaded_at < m + INTERVAL 1 MONTH + INTERVAL 4 DAY
    UNION ALL SELECT m, false, r.* FROM raw_orders r CROSS JOIN months),
kept AS (
    SELECT * FROM seen WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY m, closed, order_id
        ORDER BY updated_at DESC NULLS LAST, _etl_loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, amount DESC NULLS LAST, order_date DESC NULLS LAST) = 1),
counted AS (
    SELECT m, closed, CAST(coalesce(round(amount, 2), 0) AS DECIMAL(20,2)) AS amount FROM kept
    WHERE status = 'completed' AND date_trunc('month', order_date) = m)
SELECT m AS order_month, count(*) FILTER (closed) AS closed_orders,
       CAST(coalesce(sum(amount) FILTER (closed), 0) AS DECIMAL(20,2)) AS closed_revenue,
       count(*) FILTER (NOT closed) AS current_orders,
       CAST(coalesce(sum(amount) FILTER (NOT closed), 0) AS DECIMAL(20,2)) AS current_revenue,
       CAST(current_revenue - closed_revenue AS DECIMAL(20,2)) AS restatement
FROM counted GROUP BY m
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH orders AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, CAST(coalesce(round(amount, 2), 0) AS DECIMAL(20,2)) AS amount
    FROM ({DEDUP_RAW_ORDERS_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM orders GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, m) AS month_number, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(n) AS retention, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, m
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (
    SELECT DISTINCT user_id, lower(trim(event_type, ' ')) AS step, "timestamp" AS seen_at FROM dashboard_metrics WHERE user_id IS NOT NULL),
visits AS (SELECT user_id, CAST(seen_at AS DATE) AS event_date, min(seen_at) AS started FROM e WHERE step = 'page_view' GROUP BY ALL),
carted AS (
    SELECT v.*, min(seen_at) AS cart FROM visits v LEFT JOIN e
      ON e.user_id = v.user_id AND step = 'add_to_cart' AND seen_at >= started AND seen_at < started + INTERVAL 24 HOUR GROUP BY ALL),
bought AS (
    SELECT c.*, min(seen_at) AS purchase FROM carted c LEFT JOIN e
      ON e.user_id = c.user_id AND step = 'purchase' AND seen_at >= cart AND seen_at < started + INTERVAL 24 HOUR GROUP BY ALL)
SELECT event_date, count(*) AS visitors, count(cart) AS carted, count(purchase) AS purchased, count(purchase) / count(*) AS conversion
FROM bought GROUP BY event_date
"""

INCIDENT_REPORT_JOB_SQL = f"""
WITH alarms AS (
    SELECT *, CASE alarm_name WHEN 'data-quality-failures' THEN INTERVAL 5 MINUTE ELSE INTERVAL 1 HOUR END AS length
    FROM ({MONITORING_ALARM_JOB_SQL}) WHERE state = 'ALARM'),
incidents AS (
    SELECT alarm_name, min(window_start) AS started_at, max(window_start + length) AS ended_at, count(*) AS periods, max(value) AS peak_value
    FROM (SELECT *, window_start - length * row_number() OVER (PARTITION BY alarm_name ORDER BY window_start) AS run FROM alarms)
    GROUP BY alarm_name, run),
lines AS (
    SELECT alarm_name, started_at, log_group, count(*) AS n FROM incidents
    JOIN app_logs ON logged_at >= started_at AND logged_at < ended_at AND contains(message, 'ERROR') GROUP BY ALL),
most AS (
    SELECT alarm_name, started_at, CAST(sum(n) AS BIGINT) AS error_lines, arg_min(log_group, struct_pack(a := -n, b := log_group)) AS worst
    FROM lines GROUP BY ALL)
SELECT i.*, coalesce(error_lines, 0) AS error_lines, worst AS worst_log_group FROM incidents i LEFT JOIN most USING (alarm_name, started_at)
"""

GOLDEN_CUSTOMERS_JOB_SQL = f"""
WITH RECURSIVE clusters AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
merged AS (
    SELECT cluster_id, list_sort(list(DISTINCT customer_id)) AS customer_ids,
           first(email ORDER BY updated_at DESC NULLS LAST, customer_id DESC, email DESC) FILTER (email IS NOT NULL) AS email,
           first(first_name ORDER BY updated_at DESC NULLS LAST, customer_id DESC, first_name DESC) FILTER (first_name IS NOT NULL) AS first_name,
           first(last_name ORDER BY updated_at DESC NULLS LAST, customer_id DESC, last_name DESC) FILTER (last_name IS NOT NULL) AS last_name
    FROM raw_customers JOIN clusters USING (customer_id) GROUP BY cluster_id),
totals AS (
    SELECT cluster_id, count(*) AS n, sum(CAST(coalesce(round(amount, 2), 0) AS DECIMAL(20,2))) AS value
    FROM ({DEDUP_RAW_ORDERS_SQL}) JOIN clusters USING (customer_id) GROUP BY cluster_id)
SELECT merged.*, coalesce(n, 0) AS total_orders, CAST(coalesce(value, 0) AS DECIMAL(20,2)) AS lifetime_value
FROM merged LEFT JOIN totals USING (cluster_id)
"""
