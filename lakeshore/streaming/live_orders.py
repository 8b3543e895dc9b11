"""Live orders: the warehouse extract kept current by the order records of the stream.

The latest warehouse version of every order is the snapshot that the stream starts from. Each micro-batch
adds its own latest version per order. Readers take the greatest version, so repeated or late records and
replayed batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from lakeshore.operators.marts import dedup_raw_orders
from lakeshore.streaming import sinks
from lakeshore.streaming.decode import PROCESSED_AT_FORMAT, spread, with_decoded
from lakeshore.streaming.jobs import order_records

#: A later version wins; at equal times the stream does, then the later record.
VERSION_ORDER = ("changed_at", "streamed", "seq", "shard_id", "stream_name")
VERSION_SCHEMA = (
    StructType().add("order_id", "long").add("changed_at", TimestampNTZType()).add("streamed", "boolean").add("seq", "long")
    .add("shard_id", "string").add("stream_name", "string").add("customer_id", "long").add("status", "string")
    .add("amount", DecimalType(14, 2))
)
#: The number of the snapshot before the first micro-batch, which is number 0.
BEFORE_STREAM = -1


def _amount():
    """Cents, rounded half away from zero; NULL if the amount is no finite number or too large."""
    return F.col("amount").try_cast("decimal(14,2)").alias("amount")


def load_warehouse(raw_orders: DataFrame, table: str) -> None:
    """Write the latest warehouse version of every order as the snapshot of ``table``."""
    versions = dedup_raw_orders(raw_orders).select(
        "order_id", F.col("updated_at").alias("changed_at"), F.lit(False).alias("streamed"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("shard_id"), F.lit(None).cast("string").alias("stream_name"), "customer_id", "status", _amount(),
    )
    versions.write.parquet(sinks.snapshot_folder(table, BEFORE_STREAM))


def apply_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Add the latest version of every order in one micro-batch of stream records."""
    decoded = with_decoded(spread(batch)).withColumn("processed_at", F.date_format(F.current_timestamp(), PROCESSED_AT_FORMAT))
    versions = order_records(decoded).where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("arrival_ts").alias("changed_at"), F.lit(True).alias("streamed"), "seq", "shard_id", "stream_name",
        "customer_id", "status", _amount(),
    )
    sinks.write_batch(sinks.latest_per_key(versions, "order_id", VERSION_ORDER), table, batch_id)


def live_orders(spark: SparkSession, table: str) -> DataFrame:
    """One row per order that the warehouse or the stream knows, in its newest version."""
    newest = sinks.read_latest(spark, table, VERSION_SCHEMA, "order_id", VERSION_ORDER)
    source = F.when(F.col("streamed"), "stream").otherwise("warehouse")
    return newest.select("order_id", "customer_id", "status", "amount", "changed_at", source.alias("source"))
