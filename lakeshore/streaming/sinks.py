"""Replay-safe stream sinks on plain Parquet and text files.

Structured Streaming may run a micro-batch again after a failure, and ``foreachBatch`` then
receives the same ``batch_id`` with the same rows. Every sink here writes a batch into a folder
named by its batch id with overwrite semantics, so a replay rewrites the same files instead of
adding rows. (Archives of raw lines use Spark's own exactly-once file sink instead.) Tables are
read by combining the batch folders:

* append sinks keep one row per record key (a record delivered twice is stored once);
* keyed upserts keep, per key, the row greatest in an ordering - merge on read, so a batch
  never rewrites the whole table and older or replayed records cannot win;
* aggregate sinks store mergeable partial aggregates per batch and combine them on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id):012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches written under ``root``, with their ``batch_id``; empty when there are none."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def distinct_records(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per record key of an append log (copies of a record are identical)."""
    return log.drop("batch_id").dropDuplicates(list(keys))


def latest_per_key(log: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the row greatest in ``order``: a map-side-combined ``max`` of a struct."""
    columns = [c for c in log.columns if c != "batch_id"]
    rest = [c for c in columns if c not in order and c != key]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *rest)
    best = log.groupBy(key).agg(F.max(packed).alias("v"))
    return best.select(
        key,
        *[
            (F.col(f"v.o{list(order).index(c)}") if c in order else F.col(f"v.{c}")).alias(c)
            for c in columns
            if c != key
        ],
    )


def archive_folders(arrival_ts: str = "arrival_ts") -> dict:
    """Zero-padded UTC ``year, month, day, hour`` folder values of the arrival time."""
    ts = F.col(arrival_ts)
    return {
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
        "hour": F.date_format(ts, "HH"),
    }


def snapshot_folder(root: str, upto: int) -> str:
    return f"{root.rstrip('/')}/_snapshots/upto={int(upto):012d}"


def compact_latest(spark: SparkSession, root: str, schema: StructType, key: str, order: Sequence[str]) -> int | None:
    """Fold every batch written so far into a snapshot holding the latest row per key.

    The snapshot is named by the last batch it covers and written with overwrite semantics, so
    compacting twice is harmless; batch folders are kept (nothing is deleted) but readers skip
    those the newest snapshot covers. Returns the last covered batch id, or None when there is
    nothing to compact.
    """
    current = read_latest(spark, root, schema, key, order)
    upto = max_batch_id(spark, root, schema)
    if upto is None:
        return None
    current.write.mode("overwrite").parquet(snapshot_folder(root, upto))
    return upto


def max_batch_id(spark: SparkSession, root: str, schema: StructType) -> int | None:
    """The largest batch id written under ``root``."""
    return read_batches(spark, root, schema).agg(F.max("batch_id")).first()[0]


def latest_snapshot(spark: SparkSession, root: str, schema: StructType) -> tuple[int | None, DataFrame | None]:
    """The newest snapshot under ``root`` and the batch id it covers."""
    try:
        marks = spark.read.schema(StructType(list(schema.fields)).add("upto", "long")).parquet(f"{root.rstrip('/')}/_snapshots")
        upto = marks.agg(F.max("upto")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None, None
    if upto is None:
        return None, None
    return upto, spark.read.schema(schema).parquet(snapshot_folder(root, upto))


def read_latest(spark: SparkSession, root: str, schema: StructType, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the latest row over the newest snapshot and the batches written after it."""
    upto, snapshot = latest_snapshot(spark, root, schema)
    log = read_batches(spark, root, schema)
    if upto is not None:
        log = log.where(F.col("batch_id") > F.lit(upto)).unionByName(snapshot.withColumn("batch_id", F.lit(upto)))
    return latest_per_key(log, key, order)
