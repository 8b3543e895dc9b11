"""Stream jobs: record processing, archiving, hourly outcome counts and data-quality alarms.

Each job is a ``foreachBatch`` handler plus a reader for what it keeps. Handlers write every
output of a micro-batch into folders named by the batch id, so a replayed batch changes nothing,
and the streaming checkpoint guarantees no batch is skipped: together a stop and restart at any
point neither loses nor repeats a record. Readers merge the batch folders with distributed
aggregates. The archives are the exception: they are written by Spark's exactly-once file
sink straight into the hourly folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeshore.functions import hour_start, period_start
from lakeshore.operators.monitoring import FAILED_TESTS_ALARM, STALE_DATA_ALARM, metric_filter
from lakeshore.streaming import sinks
from lakeshore.streaming.decode import (
    PROCESSED_AT_FORMAT,
    outcome,
    spread,
    with_decoded,
)

RECORD_KEY = ("stream_name", "shard_id", "seq")
#: Order in which a later record of the same entity wins.
RECORD_ORDER = ("arrival_ts", "seq", "shard_id", "stream_name")


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


ENVELOPE_FIELDS = (
    ("stream_name", StringType()),
    ("shard_id", StringType()),
    ("seq", LongType()),
    ("arrival_ts", TimestampNTZType()),
)

ORDER_SCHEMA = _fields(
    *ENVELOPE_FIELDS,
    ("payload", StringType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("status", StringType()),
    ("amount", DoubleType()),
    ("created_at", StringType()),
    ("processed_at", StringType()),
)
CUSTOMER_SCHEMA = _fields(
    ("customer_id", LongType()),
    ("arrival_ts", TimestampNTZType()),
    ("seq", LongType()),
    ("shard_id", StringType()),
    ("stream_name", StringType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("updated_at", StringType()),
    ("processed_at", StringType()),
)
PRODUCT_SCHEMA = _fields(
    ("product_id", LongType()),
    ("arrival_ts", TimestampNTZType()),
    ("seq", LongType()),
    ("shard_id", StringType()),
    ("stream_name", StringType()),
    ("sku", StringType()),
    ("warehouse", StringType()),
    ("quantity", LongType()),
    ("updated_at", StringType()),
    ("processed_at", StringType()),
)
OUTCOME_SCHEMA = _fields(*ENVELOPE_FIELDS, ("outcome", StringType()))
DEAD_LETTER_SCHEMA = _fields(*ENVELOPE_FIELDS, ("data", BinaryType()), ("error_type", StringType()))
COUNT_SCHEMA = _fields(("hour", TimestampNTZType()), ("outcome", StringType()), ("deliveries", LongType()))
ALARM_PARTIAL_SCHEMA = _fields(
    ("alarm_name", StringType()),
    ("window_start", TimestampNTZType()),
    ("value_sum", DoubleType()),
    ("value_max", DoubleType()),
    ("value_count", LongType()),
)


# Handlers' projections ------------------------------------------------------------------------


def order_records(decoded: DataFrame) -> DataFrame:
    """Routed order records with their typed top-level fields."""
    return decoded.where(outcome() == "order").select(
        *[n for n, _ in ENVELOPE_FIELDS],
        F.col("decoded.payload").alias("payload"),
        *[F.col(f"decoded.{n}") for n in ("order_id", "customer_id", "status", "amount", "created_at")],
        "processed_at",
    )


def customer_records(decoded: DataFrame) -> DataFrame:
    """Routed customer records carrying an integer ``customer_id``."""
    return decoded.where((outcome() == "customer") & F.col("decoded.customer_id").isNotNull()).select(
        F.col("decoded.customer_id"),
        *RECORD_ORDER,
        *[F.col(f"decoded.{n}") for n in ("email", "first_name", "last_name", "updated_at")],
        "processed_at",
    )


def product_records(decoded: DataFrame) -> DataFrame:
    """Routed product records carrying an integer ``product_id``."""
    return decoded.where((outcome() == "product") & F.col("decoded.product_id").isNotNull()).select(
        F.col("decoded.product_id"),
        *RECORD_ORDER,
        *[F.col(f"decoded.{n}") for n in ("sku", "warehouse", "quantity", "updated_at")],
        "processed_at",
    )


# Record processing ----------------------------------------------------------------------------


@dataclass(frozen=True)
class ProcessingSinks:
    """Folders of the record-processing job's outputs under one root."""

    root: str

    def _folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def orders(self) -> str:
        return self._folder("orders")

    @property
    def customers(self) -> str:
        return self._folder("customers")

    @property
    def products(self) -> str:
        return self._folder("products")

    @property
    def dead_letters(self) -> str:
        return self._folder("dead_letters")

    @property
    def outcomes(self) -> str:
        return self._folder("outcomes")


#: Every output of the record-processing job.
ALL_OUTPUTS = ("outcomes", "orders", "customers", "products", "dead_letters")


def process_batch(batch: DataFrame, batch_id: int, out: ProcessingSinks, outputs=ALL_OUTPUTS) -> None:
    """Decode, stamp and route one micro-batch; keep orders, upsert profiles and inventory,
    set failures aside and record every delivery's outcome (or only the ``outputs`` asked for)."""
    decoded = with_decoded(spread(batch)).withColumn(
        "processed_at", F.date_format(F.current_timestamp(), PROCESSED_AT_FORMAT)
    )
    if len(outputs) > 1:
        decoded = decoded.persist()
    writes = {
        "outcomes": lambda: decoded.select(*[n for n, _ in ENVELOPE_FIELDS], outcome().alias("outcome")),
        "orders": lambda: order_records(decoded).dropDuplicates(list(RECORD_KEY)),
        "customers": lambda: sinks.latest_per_key(customer_records(decoded), "customer_id", RECORD_ORDER),
        "products": lambda: sinks.latest_per_key(product_records(decoded), "product_id", RECORD_ORDER),
        "dead_letters": lambda: decoded.where(F.col("decoded.error_type").isNotNull()).select(
            *[n for n, _ in ENVELOPE_FIELDS], "data", F.col("decoded.error_type").alias("error_type")),
    }
    try:
        for name in outputs:
            sinks.write_batch(writes[name](), getattr(out, name), batch_id)
    finally:
        if len(outputs) > 1:
            decoded.unpersist()


def outcome_counts(spark: SparkSession, out: ProcessingSinks) -> DataFrame:
    """Distinct records per outcome over every processed batch."""
    log = sinks.read_batches(spark, out.outcomes, OUTCOME_SCHEMA)
    return log.groupBy("outcome").agg(F.count_distinct(F.struct(*RECORD_KEY)).alias("records"))


def order_table(spark: SparkSession, out: ProcessingSinks) -> DataFrame:
    """The order sink: one row per distinct order record."""
    return sinks.distinct_records(sinks.read_batches(spark, out.orders, ORDER_SCHEMA), RECORD_KEY)


def dead_letter_table(spark: SparkSession, out: ProcessingSinks) -> DataFrame:
    """Deliveries set aside because they could not be decoded, one row per delivery kept."""
    return sinks.read_batches(spark, out.dead_letters, DEAD_LETTER_SCHEMA).drop("batch_id")


def customer_profiles(spark: SparkSession, out: ProcessingSinks) -> DataFrame:
    """Current customer profiles: per customer, its latest record."""
    return sinks.read_latest(spark, out.customers, CUSTOMER_SCHEMA, "customer_id", RECORD_ORDER)


def product_inventory(spark: SparkSession, out: ProcessingSinks) -> DataFrame:
    """Current inventory: per product, its latest reported record."""
    return sinks.read_latest(spark, out.products, PRODUCT_SCHEMA, "product_id", RECORD_ORDER)


def compact_profiles(spark: SparkSession, out: ProcessingSinks) -> None:
    """Fold the customer and product upserts written so far into snapshots."""
    sinks.compact_latest(spark, out.customers, CUSTOMER_SCHEMA, "customer_id", RECORD_ORDER)
    sinks.compact_latest(spark, out.products, PRODUCT_SCHEMA, "product_id", RECORD_ORDER)


# Hourly outcome counts ------------------------------------------------------------------------


def count_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Partial counts of one micro-batch's deliveries per arrival hour and outcome."""
    counted = (
        with_decoded(spread(batch))
        .groupBy(hour_start(F.col("arrival_ts")).alias("hour"), outcome().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    sinks.write_batch(counted, root, batch_id)


def hourly_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return (
        sinks.read_batches(spark, root, COUNT_SCHEMA)
        .groupBy("hour", "outcome")
        .agg(F.sum("deliveries").cast("bigint").alias("deliveries"))
    )


# Archive --------------------------------------------------------------------------------------

ARCHIVE_KEYS = ("year", "month", "day", "hour")


def archive_line() -> Column:
    """A payload as one line of text: base64 without the line breaks Spark inserts into long encodings."""
    return F.regexp_replace(F.base64("data"), "[\r\n]", "").alias("value")


def raw_archive_rows(records: DataFrame) -> DataFrame:
    """Archive lines of every delivery, with the zero-padded UTC ``year, month, day, hour`` of the
    arrival time. Base64 keeps every byte of a payload, its line breaks too.

    Rows are dealt by ranges of hour and sequence number: a task writes few folders, and an hour
    that holds most of a micro-batch is written by many tasks.
    """
    folders = sinks.archive_folders("arrival_ts")
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, 1)
    rows = records.select(archive_line(), "seq", *[c.alias(k) for k, c in folders.items()])
    return rows.repartitionByRange(tasks, *ARCHIVE_KEYS, "seq").drop("seq")


def error_archive_rows(records: DataFrame) -> DataFrame:
    """Archive lines of the deliveries that fail decoding, with folder values and ``error_type``."""
    folders = sinks.archive_folders("arrival_ts")
    decoded = with_decoded(spread(records))
    rows = decoded.where(F.col("decoded.error_type").isNotNull()).select(
        archive_line(), *[c.alias(k) for k, c in folders.items()],
        F.col("decoded.error_type").alias("error_type"),
    )
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, 1)
    return rows.repartition(tasks, *ARCHIVE_KEYS, "error_type")


def start_archive(rows: DataFrame, path: str, partition_by, checkpoint: str, available_now: bool = True,
                  interval: str = "60 seconds", max_records_per_file: int = 1_000_000):
    """Start a sink of GZIP text files writing the lines of ``rows`` under ``path/k=v/...``.

    Spark's file sink is exactly-once: tasks write into the final folders and each micro-batch
    is committed by one entry in ``path/_spark_metadata``, which readers of ``path`` follow, so
    a replayed or failed batch never shows twice.
    """
    writer = (
        rows.writeStream.format("text")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_archive(spark: SparkSession, root: str, archive: str = "raw") -> DataFrame:
    """The committed payloads of an archive (``raw`` or ``errors``) as ``data``, with their folder values."""
    keys = (*ARCHIVE_KEYS, "error_type") if archive == "errors" else ARCHIVE_KEYS
    schema = StructType([StructField(name, StringType()) for name in ("value", *keys)])
    lines = spark.read.schema(schema).text(f"{root}/{archive}")
    return lines.select(F.unbase64("value").alias("data"), *keys)


def archive_stats(spark: SparkSession, root: str, raw: bool = True, errors: bool = True) -> DataFrame:
    """Records and payload bytes per archive folder, counted from the archived files."""
    parts = []
    if raw:
        parts.append(read_archive(spark, root).withColumn("error_type", F.lit(None).cast("string")).withColumn("archive", F.lit("raw")))
    if errors:
        parts.append(read_archive(spark, root, "errors").withColumn("archive", F.lit("errors")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("archive", *ARCHIVE_KEYS, "error_type").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("data")).cast("bigint").alias("bytes"))


# Data-quality alarms --------------------------------------------------------------------------


def alarm_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Mergeable partial aggregates of one micro-batch per alarm and period."""
    parts = []
    for name, metric, period, _statistic, _threshold in (FAILED_TESTS_ALARM, STALE_DATA_ALARM):
        chosen = metric_filter(batch, "DataQuality", metric, "Pipeline", "Production")
        parts.append(
            chosen.groupBy(period_start(F.col("ts"), period).alias("window_start")).agg(
                F.sum("value").alias("value_sum"), F.max("value").alias("value_max"),
                F.count("value").alias("value_count"),
            ).select(F.lit(name).alias("alarm_name"), "window_start", "value_sum", "value_max", "value_count")
        )
    sinks.write_batch(parts[0].unionByName(parts[1]), root, batch_id)


def alarm_table(spark: SparkSession, root: str) -> DataFrame:
    """Current alarm rows: partials of all batches combined, so late points revise their period."""
    thresholds = {FAILED_TESTS_ALARM[0]: FAILED_TESTS_ALARM[4], STALE_DATA_ALARM[0]: STALE_DATA_ALARM[4]}
    merged = sinks.read_batches(spark, root, ALARM_PARTIAL_SCHEMA).groupBy("alarm_name", "window_start").agg(
        F.sum("value_sum").alias("s"), F.max("value_max").alias("m"), F.sum("value_count").alias("n")
    )
    value = F.when(F.col("n") > 0, F.when(F.col("alarm_name") == FAILED_TESTS_ALARM[0], F.col("s"))
                   .otherwise(F.col("m")))
    rows = merged.select("alarm_name", "window_start", value.cast("double").alias("value"))
    threshold = F.when(F.col("alarm_name") == FAILED_TESTS_ALARM[0], F.lit(thresholds[FAILED_TESTS_ALARM[0]])) \
        .otherwise(F.lit(thresholds[STALE_DATA_ALARM[0]]))
    return rows.withColumn(
        "state", F.when(F.col("value") > threshold, F.lit("ALARM")).otherwise(F.lit("OK"))
    )

