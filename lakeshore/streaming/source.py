"""Stream sources and runners.

Records arrive with the envelope ``seq, stream_name, shard_id, partition_key, arrival_ts, data``.
Offline, a stream is a folder of Parquet files read with ``readStream``; on a cluster the same
functions take any streaming DataFrame with that envelope (for example from a message broker).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshore.sources.tables import table_path


#: A micro-batch takes at most about this many bytes of input files, so a backlog runs in several.
BATCH_BYTES = 128 * 1024 * 1024


def file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", schema=None,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` whose names match ``glob``.

    The schema is taken from the files' footers when not given. A micro-batch takes at most
    ``max_files_per_trigger`` files or roughly ``max_bytes_per_trigger`` bytes of files.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A streaming DataFrame over the table ``name`` of a lake folder, be it one file or a folder of files.

    A micro-batch takes at most about ``BATCH_BYTES`` of files.
    """
    path = table_path(root, name)
    # Spark streams from a single file only if a pattern names it.
    pattern = path.removesuffix(".parquet") + "[.]parquet"
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, interval: str = "60 seconds", name: str | None = None,
                wait: bool = True) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch, with offsets and commits kept
    in ``checkpoint``. With ``available_now`` the query processes everything present and stops;
    otherwise it triggers every ``interval``. A restart resumes after the last committed batch.
    With ``wait`` (and ``available_now``) the call returns once the input is exhausted.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
