"""Stream queries: decoding and routing as batch transforms, and the checkpointed stream jobs.

Stream jobs read the ``stream_records`` (or ``metric_points``) table of a lake folder as a file
stream, run every micro-batch through their handler until the input is exhausted
(``availableNow``), and return what their sinks keep. Each run uses a fresh folder under the
session's shared checkpoint root for its checkpoint and sinks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions import hour_start
from lakeshore.sources.tables import read_table
from lakeshore.streaming import decode, live_orders, sinks
from lakeshore.streaming import jobs as stream_jobs
from lakeshore.streaming.source import run_batches, table_stream


def _records(spark, root):
    session.configure(spark)
    return read_table(spark, root, "stream_records")


def _stream(spark, root, table="stream_records"):
    session.configure(spark)
    return table_stream(spark, root, table)


# Batch transforms -----------------------------------------------------------------------------


def stream_decode_json(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose payload is a JSON object, with their type."""
    return decode.decode_json(_records(spark, root))


def stream_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that cannot be decoded, with the reason."""
    return decode.dead_letters(_records(spark, root))


def stream_route_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records routed to the order, customer and product handlers."""
    return decode.route_by_type(decode.decode_json(_records(spark, root)))


def stream_stamp_processed_at(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records stamped with their processing time."""
    return decode.stamp_processed_at(decode.decode_json(_records(spark, root)))


def transform_hook(records: DataFrame, transform: Callable[[DataFrame], DataFrame] | None, enabled: bool) -> DataFrame:
    """Apply the caller's transform to records before delivery when ``enabled``."""
    if enabled and transform is not None:
        return records.transform(transform)
    return records


def default_delivery_transform(records: DataFrame) -> DataFrame:
    """The default delivery transform: decode and stamp the processing time."""
    return decode.stamp_processed_at(decode.decode_json(records))


def stream_transform_hook(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """Records after the optional delivery transform (decode and stamp by default)."""
    return transform_hook(_records(spark, root), default_delivery_transform, enabled)


def stream_warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Order ids seen only on the stream or only in the warehouse extract."""
    decoded = decode.with_decoded(_records(spark, root))
    stream_ids = (
        decoded.where((decode.outcome() == "order") & F.col("decoded.order_id").isNotNull())
        .groupBy(F.col("decoded.order_id").alias("order_id"))
        .agg(F.count_distinct(F.struct(*stream_jobs.RECORD_KEY)).alias("stream_records"))
    )
    warehouse_ids = (
        read_table(spark, root, "raw_orders")
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("warehouse_rows"))
    )
    both = stream_ids.join(warehouse_ids, "order_id", "full_outer")
    return both.where(F.col("stream_records").isNull() | F.col("warehouse_rows").isNull()).select(
        "order_id",
        F.col("stream_records").isNotNull().alias("in_stream"),
        F.col("warehouse_rows").isNotNull().alias("in_warehouse"),
        F.coalesce("stream_records", F.lit(0)).cast("bigint").alias("stream_records"),
        F.coalesce("warehouse_rows", F.lit(0)).cast("bigint").alias("warehouse_rows"),
    )



def event_time(decoded: str = "decoded"):
    """The event time a record carries: ``created_at`` for orders, ``updated_at`` for customers
    and products, ``ts`` otherwise; ISO-8601 text read as a UTC timestamp, NULL if unreadable."""
    d = F.col(decoded)
    text = F.coalesce(d["created_at"], d["updated_at"], d["ts"])
    return F.try_to_timestamp(F.regexp_replace(text, "T", " ")).cast("timestamp_ntz")


def stream_event_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and arrival hour: decoded records, records with a readable event time, and the
    approximate median and 95th percentile of the arrival lag in seconds."""
    decoded = decode.with_decoded(_records(spark, root)).where(F.col("decoded.error_type").isNull())
    lag = (F.unix_micros(F.col("arrival_ts").cast("timestamp")) - F.unix_micros(event_time().cast("timestamp"))) / F.lit(1e6)
    return decoded.groupBy("stream_name", hour_start(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(lag).alias("timed_records"),
        F.percentile_approx(lag, [0.5, 0.95], 10000).alias("__p"),
    ).select("stream_name", "hour", "records", "timed_records",
             F.col("__p")[0].alias("p50_lag_seconds"), F.col("__p")[1].alias("p95_lag_seconds"))

# Stream jobs ----------------------------------------------------------------------------------


def run_source(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Land every delivery of ``stream`` unchanged in the batch log ``out``."""
    run_batches(stream, lambda df, bid: sinks.write_batch(df, out, bid), checkpoint)


def stream_source(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery of the record stream, landed through a checkpointed stream."""
    work = session.work_dir(spark, "stream_source")
    stream = _stream(spark, root)
    run_source(spark, stream, f"{work}/records", f"{work}/_checkpoint")
    return sinks.read_batches(spark, f"{work}/records", stream.schema).drop("batch_id")


def run_processing(spark: SparkSession, stream: DataFrame, work: str,
                   outputs=stream_jobs.ALL_OUTPUTS, compact_every: int | None = None) -> stream_jobs.ProcessingSinks:
    """Run the record-processing job over ``stream`` with its checkpoint and sinks under
    ``work``, writing the ``outputs`` asked for. With ``compact_every``, the profile and
    inventory upserts are folded into snapshots after every that many micro-batches, so reads
    stay bounded however long the stream runs."""
    out = stream_jobs.ProcessingSinks(f"{work}/sinks")

    def handle(df, batch_id):
        stream_jobs.process_batch(df, batch_id, out, outputs)
        if compact_every and (batch_id + 1) % compact_every == 0:
            stream_jobs.compact_profiles(spark, out)

    run_batches(stream, handle, f"{work}/_checkpoint")
    return out


def stream_processing_job(spark: SparkSession, root: str) -> DataFrame:
    """Decode, stamp, route and keep every record; distinct records per outcome."""
    work = session.work_dir(spark, "stream_processing")
    out = run_processing(spark, _stream(spark, root), work)
    return stream_jobs.outcome_counts(spark, out)


def stream_order_sink(spark: SparkSession, root: str) -> DataFrame:
    """The order table the stream keeps: one row per distinct order record."""
    work = session.work_dir(spark, "stream_orders")
    out = run_processing(spark, _stream(spark, root), work, outputs=("orders",))
    return stream_jobs.order_table(spark, out).select(
        "stream_name", "shard_id", "seq", "arrival_ts", "payload", "order_id", "customer_id", "status",
        "amount", "created_at",
    )


def run_live_orders(spark: SparkSession, stream: DataFrame, work: str) -> None:
    """Apply what is new in ``stream`` to the live order table under ``work``."""
    run_batches(stream, lambda df, bid: live_orders.apply_batch(df, bid, f"{work}/orders"), f"{work}/_checkpoint")


def live_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order's newest version, from the warehouse extract or from the stream."""
    work = session.work_dir(spark, "live_orders")
    stream = _stream(spark, root)
    live_orders.load_warehouse(read_table(spark, root, "raw_orders"), f"{work}/orders")
    run_live_orders(spark, stream, work)
    return live_orders.live_orders(spark, f"{work}/orders")


def stream_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles kept current from the stream."""
    work = session.work_dir(spark, "stream_customers")
    out = run_processing(spark, _stream(spark, root), work, outputs=("customers",))
    return stream_jobs.customer_profiles(spark, out).select(
        "customer_id", "email", "first_name", "last_name", "updated_at", "arrival_ts", "seq"
    )


def stream_product_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Product inventory levels kept current from the stream."""
    work = session.work_dir(spark, "stream_products")
    out = run_processing(spark, _stream(spark, root), work, outputs=("products",))
    return stream_jobs.product_inventory(spark, out).select(
        "product_id", "sku", "warehouse", "quantity", "updated_at", "arrival_ts", "seq"
    )


def stream_hourly_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per arrival hour and outcome, counted by a checkpointed stream."""
    work = session.work_dir(spark, "stream_hourly_counts")
    run_batches(_stream(spark, root), lambda df, bid: stream_jobs.count_batch(df, bid, f"{work}/counts"),
                f"{work}/_checkpoint")
    return stream_jobs.hourly_outcome_counts(spark, f"{work}/counts")


def run_archive(spark: SparkSession, root: str, work: str, raw: bool = True, errors: bool = True,
                available_now: bool = True) -> str:
    """Archive the record stream under ``work/lake``: every delivery under ``raw/`` and failed
    deliveries under ``errors/``, each by a checkpointed file sink. With ``available_now``
    everything present is delivered and the queries stop; otherwise a micro-batch is delivered
    every 60 seconds, each taking at most ``BATCH_BYTES`` of input."""
    archive = f"{work}/lake"
    queries = []
    if raw:
        queries.append(stream_jobs.start_archive(
            stream_jobs.raw_archive_rows(_stream(spark, root)), f"{archive}/raw",
            stream_jobs.ARCHIVE_KEYS, f"{work}/_checkpoints/raw", available_now))
    if errors:
        queries.append(stream_jobs.start_archive(
            stream_jobs.error_archive_rows(_stream(spark, root)), f"{archive}/errors",
            [*stream_jobs.ARCHIVE_KEYS, "error_type"], f"{work}/_checkpoints/errors", available_now))
    if available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return archive


def stream_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every delivery under hourly raw prefixes and failures under error prefixes."""
    work = session.work_dir(spark, "stream_archive_job")
    archive = run_archive(spark, root, work)
    return stream_jobs.archive_stats(spark, archive)


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every delivery under hourly raw prefixes; records and bytes per folder."""
    work = session.work_dir(spark, "stream_archive")
    archive = run_archive(spark, root, work, errors=False)
    return stream_jobs.archive_stats(spark, archive, errors=False).select(
        "year", "month", "day", "hour", "records", "bytes")


def stream_error_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive failed deliveries under error prefixes; records and bytes per folder."""
    work = session.work_dir(spark, "stream_error_archive")
    archive = run_archive(spark, root, work, raw=False)
    return stream_jobs.archive_stats(spark, archive, raw=False).select(
        "year", "month", "day", "hour", "error_type", "records", "bytes")


def monitoring_alarm_job(spark: SparkSession, root: str) -> DataFrame:
    """Both data-quality alarms kept current from the metric stream."""
    work = session.work_dir(spark, "monitoring_alarms")
    run_batches(_stream(spark, root, "metric_points"),
                lambda df, bid: stream_jobs.alarm_batch(df, bid, f"{work}/partials"), f"{work}/_checkpoint")
    return stream_jobs.alarm_table(spark, f"{work}/partials")


# Reference SQL over the raw tables, for checking the stream jobs above on another engine. -----

STREAM_SOURCE_SQL = "SELECT seq, stream_name, shard_id, partition_key, arrival_ts, data FROM stream_records"

STREAM_ARCHIVE_SQL = """
SELECT strftime(arrival_ts, '%Y') AS year, strftime(arrival_ts, '%m') AS month,
       strftime(arrival_ts, '%d') AS day, strftime(arrival_ts, '%H') AS hour,
       count(*) AS records, CAST(sum(octet_length(data)) AS BIGINT) AS bytes
FROM stream_records GROUP BY 1, 2, 3, 4
"""

_PRODUCTION = "namespace = 'DataQuality' AND dim_name = 'Pipeline' AND dim_value = 'Production'"

MONITORING_ALARM_JOB_SQL = f"""
SELECT 'data-quality-failures' AS alarm_name,
       to_timestamp(floor(epoch(ts) / 300) * 300)::TIMESTAMP AS window_start, sum(value) AS value,
       CASE WHEN sum(value) > 0 THEN 'ALARM' ELSE 'OK' END AS state
FROM metric_points WHERE {_PRODUCTION} AND metric_name = 'FailedTests' GROUP BY 1, 2
UNION ALL
SELECT 'data-freshness-check', to_timestamp(floor(epoch(ts) / 3600) * 3600)::TIMESTAMP, max(value),
       CASE WHEN max(value) > 0 THEN 'ALARM' ELSE 'OK' END
FROM metric_points WHERE {_PRODUCTION} AND metric_name = 'StaleData' GROUP BY 1, 2
"""
