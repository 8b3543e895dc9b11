"""Lake queries: prefix scans, arrival checks, loads, day partitions, external tables,
exports and catalog crawls over a lake folder's tables.

The landed order table records each row's ``source_file`` under ``raw/{ds}/``, and the
``lake_objects`` table is the bucket listing; these queries apply the lake operators to them.
Queries that publish data write under a fresh folder of the session's shared checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.sources import catalog, lake
from lakeshore.sources.tables import read_table


def _landed(spark, root):
    session.configure(spark)
    return read_table(spark, root, "landed_orders")


def _unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def scan_parquet_prefix(spark: SparkSession, root: str, ds: str = "2026-03-02", glob: str = "*.parquet") -> DataFrame:
    """Landed order rows from the files directly under ``raw/{ds}/`` matching ``glob``."""
    return lake.select_files(_landed(spark, root), "source_file", f"raw/{ds}/", glob)


def source_arrival_check(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 3, 1),
                         last: dt.date = dt.date(2026, 3, 31), glob: str = "*.parquet") -> DataFrame:
    """Files arrived and readiness per expected daily prefix ``raw/{ds}/``."""
    session.configure(spark)
    objects = read_table(spark, root, "lake_objects")
    return lake.arrival_check(objects, lake.day_range(first, last), glob, "raw/{ds}/")


def bulk_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed order files bulk-appended into the warehouse order table, without deduplication."""
    landed = _landed(spark, root)
    work = session.work_dir(spark, "bulk_append_load")
    table = _unique_name("fact_orders")
    lake.bulk_append_load(landed, table, f"{work}/{table}")
    return spark.table(table)


def daily_partition_etl(spark: SparkSession, root: str, rerun_day: str = "2026-03-10") -> DataFrame:
    """Every landing day processed into the day-partitioned processed zone, then one day rerun."""
    landed = _landed(spark, root)
    target = f"{session.work_dir(spark, 'processed')}/orders"
    lake.daily_partition_etl(landed, target)
    lake.daily_partition_etl(landed, target, days=[rerun_day])
    return lake.read_day_partitioned(spark, target, landed.schema).select(*landed.columns)


def external_partitioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard events written to, registered as, and read back from an external table."""
    session.configure(spark)
    events = read_table(spark, root, "dashboard_metrics")
    name = _unique_name("dashboard_metrics")
    location = f"{session.work_dir(spark, 'analytics')}/dashboard_metrics"
    table = lake.external_partitioned_table(spark, events, name, location)
    return table.select(*events.columns)


def partition_preview(spark: SparkSession, root: str, year: str = "2026", month: str = "03", day: str = "15",
                      n: int = 10) -> DataFrame:
    """A few rows of one partition of the dashboard events table."""
    session.configure(spark)
    return lake.partition_preview(read_table(spark, root, "dashboard_metrics"), year, month, day, n)


ADHOC_EVENT_COUNTS_SQL = "SELECT event_type, count(*) AS events FROM dashboard_metrics GROUP BY event_type"


def adhoc_query_export(spark: SparkSession, root: str, sql: str = ADHOC_EVENT_COUNTS_SQL) -> DataFrame:
    """An ad-hoc query over the dashboard events table, saved as CSV and read back."""
    session.configure(spark)
    read_table(spark, root, "dashboard_metrics").createOrReplaceTempView("dashboard_metrics")
    results_root = f"{session.work_dir(spark, 'lake')}/query-results"
    _, back = lake.adhoc_query_export(spark, sql, results_root)
    return back


def write_partitioned(df: DataFrame, folder: str, *keys: str, mode: str = "append") -> None:
    """Write ``df`` under ``folder/key=value/...``, each partition in as few files as its size allows."""
    df.hint("rebalance", *map(F.col, keys)).write.mode(mode).partitionBy(*keys).parquet(folder)


def discover_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish landed orders by day and dashboard events by year, month and day into a lake zone, and let
    a crawl that knows only the zone register both; rows per table and partition."""
    session.configure(spark)
    zone = session.work_dir(spark, "zone")
    write_partitioned(read_table(spark, root, "landed_orders"), f"{zone}/landed_orders", "ds")
    write_partitioned(read_table(spark, root, "dashboard_metrics"), f"{zone}/dashboard_metrics", "year", "month", "day")
    return catalog.crawl_zone(spark, zone, "discovered")


def listed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables and partitions inferred from the bucket listing, with objects and bytes."""
    session.configure(spark)
    return lake.crawl_listing(read_table(spark, root, "lake_objects"))


def listed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog changes between a crawl one day earlier and a crawl now.

    The earlier crawl sees only objects modified before the listing's latest day, so partitions
    whose objects all arrived on that day are ``new``, the others ``active``; an entry the earlier
    crawl had but the current one lacks would be ``deprecated``.
    """
    session.configure(spark)
    objects = read_table(spark, root, "lake_objects")
    earlier = lake.listing_before_last_day(objects)
    return lake.evolve_catalog(lake.crawl_listing(earlier), lake.crawl_listing(objects))


ADHOC_QUERY_EXPORT_SQL = ADHOC_EVENT_COUNTS_SQL

SCAN_PARQUET_PREFIX_SQL = """
SELECT * FROM landed_orders
WHERE starts_with(source_file, 'raw/2026-03-02/')
  AND NOT contains(substr(source_file, 16), '/') AND suffix(substr(source_file, 16), '.parquet')
"""

SOURCE_ARRIVAL_CHECK_SQL = """
WITH days AS (
    SELECT strftime(d, '%Y-%m-%d') AS ds
    FROM unnest(generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS t(d)),
files AS (
    SELECT regexp_extract(key, '^raw/([^/]+)/([^/]+)$', 1) AS ds, count(*) AS n FROM lake_objects
    WHERE regexp_matches(key, '^raw/[^/]+/[^/]*\\.parquet$') GROUP BY 1)
SELECT 'raw/' || days.ds || '/' AS prefix, coalesce(n, 0) AS file_count, coalesce(n, 0) >= 1 AS ready
FROM days LEFT JOIN files ON days.ds = files.ds
"""

BULK_APPEND_LOAD_SQL = "SELECT * FROM landed_orders"

DAILY_PARTITION_ETL_SQL = "SELECT * FROM landed_orders"

EXTERNAL_PARTITIONED_TABLE_SQL = "SELECT * FROM dashboard_metrics"
