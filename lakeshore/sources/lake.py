"""Lake sources and sinks: prefix scans, arrival checks, loads, day partitions, external
tables, exports and catalog crawls.

Paths are arguments; nothing here assumes a particular bucket or folder. Object listings are
DataFrames with a ``key`` column (and ``size``, ``last_modified``), either read from a listing
table or produced by ``list_objects`` from a real folder.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.functions import glob_regex, path_matches

# Scans and listings ---------------------------------------------------------------------------


def scan_parquet_prefix(spark: SparkSession, root: str, prefix: str, glob: str = "*.parquet",
                        schema: StructType | None = None) -> DataFrame:
    """Read the Parquet files directly under ``root/prefix`` whose names match ``glob``.

    The glob is applied while listing, so files that do not match are never opened.
    """
    reader = spark.read.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{prefix.strip('/')}")


def select_files(df: DataFrame, path_col: str, prefix: str, glob: str = "*.parquet") -> DataFrame:
    """Rows whose ``path_col`` lies directly under ``prefix`` with a name matching ``glob``.

    Works on an object listing or on rows that carry their source file (``_metadata.file_path``
    of a scan, or a landed ``source_file`` column).
    """
    return df.where(path_matches(F.col(path_col), prefix, glob))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root``: ``key`` relative to it, ``size``, ``last_modified``.

    Only file metadata is read, never file contents.
    """
    root = root.rstrip("/")
    # Spark names local files file:/..., however many slashes the root has.
    base = re.escape("/" + root.split(":", 1)[-1].lstrip("/") if root.startswith("file:") else root)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.regexp_extract(F.col("path"), "^.*?" + base + "/(.*)$", 1).alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def arrival_check(objects: DataFrame, days: Sequence[str], glob: str = "*.parquet",
                  prefix_template: str = "raw/{ds}/") -> DataFrame:
    """Per expected day: ``prefix``, number of matching files directly under it, and ``ready``.

    Keys are matched case-sensitively; folder markers and names not matching the glob do not
    count. The expected days are a small parameter list joined to the per-day counts.
    """
    spark = objects.sparkSession
    head, _, tail = prefix_template.partition("{ds}")
    pattern = "^" + glob_regex(head)[1:-2] + "([^/]+)" + glob_regex(tail)[1:-2] + "([^/]+)$"
    name = F.regexp_extract(F.col("key"), pattern, 2)
    counts = (
        objects.where(F.col("key").startswith(head) & F.col("key").rlike(pattern) & name.rlike(glob_regex(glob)))
        .groupBy(F.regexp_extract(F.col("key"), pattern, 1).alias("ds"))
        .agg(F.count(F.lit(1)).alias("file_count"))
    )
    expected = spark.createDataFrame([(d, prefix_template.format(ds=d)) for d in days], "ds string, prefix string")
    return (
        F.broadcast(expected)
        .join(counts, "ds", "left")
        .select("prefix", F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"))
        .withColumn("ready", F.col("file_count") >= 1)
    )


def day_range(first: dt.date, last: dt.date) -> list[str]:
    """Every day from ``first`` to ``last`` inclusive, as ``yyyy-MM-dd``."""
    return [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


# Loads and day partitions ---------------------------------------------------------------------


def bulk_append_load(df: DataFrame, table: str, location: str) -> None:
    """Append ``df`` to the Parquet files at ``location`` and register them as ``table``.

    A bulk copy: nothing is deduplicated, so loading the same files twice adds them twice. Files
    that an earlier session wrote stay, whether or not this session's catalog knows the table.
    """
    df.write.mode("append").parquet(location)
    if not df.sparkSession.catalog.tableExists(table):
        df.sparkSession.catalog.createTable(table, path=location, source="parquet", schema=df.schema)
    df.sparkSession.catalog.refreshTable(table)


def daily_partition_etl(df: DataFrame, target: str, days: Sequence[str] | None = None,
                        transform: Callable[[DataFrame], DataFrame] | None = None,
                        ds_column: str = "ds") -> None:
    """Process landing days into ``target``, partitioned by ``ds``.

    With ``days``, exactly these days are replaced, also by nothing if no rows are left of them.
    Without, every day that ``df`` holds is replaced. No other day is touched.
    """
    chosen = df if days is None else df.where(F.col(ds_column).isin(list(days)))
    out = transform(chosen) if transform is not None else chosen
    for day in days or ():
        out.where(F.col(ds_column) == day).drop(ds_column).write.mode("overwrite").parquet(f"{target}/{ds_column}={day}")
    if days is not None:
        return
    (
        out.hint("rebalance", F.col(ds_column)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(ds_column)
        .parquet(target)
    )


def read_day_partitioned(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """A day-partitioned table with ``ds`` kept as text."""
    return spark.read.schema(schema).parquet(target)


# Models and external tables -------------------------------------------------------------------


def model_database(env: str, layer: str) -> str:
    """The database a model's tables are published into: one per environment and layer."""
    return f"{env}_{layer}"


def materialize(spark: SparkSession, df: DataFrame, name: str, layer: str, location: str | None = None,
                database: str | None = None) -> str:
    """Publish a model by its layer: staging and intermediate models as views, marts as tables
    rebuilt in full at ``location`` (in ``database`` when given). Returns the materialization."""
    if layer in ("staging", "intermediate"):
        df.createOrReplaceTempView(name)
        return "view"
    qualified = name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = f"`{database}`.`{name}`"
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(qualified)
    return "table"


def external_partitioned_table(spark: SparkSession, df: DataFrame, name: str, location: str,
                               partition_by: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Write ``df`` as Snappy Parquet partitioned by text keys under ``location``, register an
    external table over it, register every partition, and return the table.

    Partition values are kept verbatim as strings ('3' and '03' are different partitions). The
    location must not hold data yet; an existing external definition of ``name`` is replaced,
    while a managed table of that name is an error, so no data is ever removed.
    """
    (
        # Rows of a partition meet in few tasks, and a large partition is split over several.
        df.hint("rebalance", *map(F.col, partition_by)).write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(location)
    )
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    columns = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols]
                        + [f"`{p}` string" for p in partition_by])
    drop_external_definition(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"OPTIONS (compression 'snappy') PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def drop_external_definition(spark: SparkSession, name: str) -> None:
    """Remove the catalog definition of an external table ``name`` so it can be registered
    again; its files stay. A managed table, whose drop would delete data, is refused."""
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in ("EXTERNAL", "VIEW", "TEMPORARY"):
        raise ValueError(f"{name} is a {table_type.lower()} table; refusing to replace it")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def partition_preview(table: DataFrame, year: str, month: str, day: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of one partition; the partition keys compare as text."""
    return table.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)).limit(n)


def adhoc_query_export(spark: SparkSession, sql: str, results_root: str) -> tuple[str, DataFrame]:
    """Run ``sql`` over the catalog, save the result as CSV with a header in a new folder under
    ``results_root``, and return the folder and the saved result read back with its types."""
    result = spark.sql(sql)
    folder = f"{results_root.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    (
        result.write.mode("errorifexists")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    back = (
        spark.read.schema(result.schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    return folder, back


# Catalog crawl --------------------------------------------------------------------------------

_HIDDEN = r"(^|/)[._][^/]*$"
_SKIPPED_SUFFIX = r"(\.tmp|\.crc)$"
_PARTITION_SEGMENT = r"^[^/=]+=[^/]*$|^\d{4}-\d{2}-\d{2}$"


def crawl_listing(objects: DataFrame) -> DataFrame:
    """Infer tables and partitions from an object listing, as a crawler does.

    Data objects are keys that are not folder markers, hidden or ``_``-prefixed files, or
    ``.tmp``/``.crc`` leftovers. A table is the zone (first segment) plus the folders up to the
    first partition folder (``k=v`` or a ``yyyy-MM-dd`` day); the partition is the chain of
    partition folders. Returns one row per (zone, table, partition): objects, bytes, format,
    newest object and the partition keys.
    """
    data = objects.where(
        ~F.col("key").endswith("/") & ~F.col("key").rlike(_HIDDEN) & ~F.col("key").rlike(_SKIPPED_SUFFIX)
    )
    segments = F.split(F.col("key"), "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    is_part = F.transform(folders, lambda s: s.rlike(_PARTITION_SEGMENT))
    first_part = F.array_position(is_part, True)
    n_table = F.when(first_part > 0, first_part - 1).otherwise(F.size(folders))
    table_segments = F.slice(folders, 1, F.greatest(n_table, F.lit(1)))
    part_segments = F.when(first_part > 0, F.slice(folders, F.greatest(first_part, F.lit(1)), 1 << 20)).otherwise(
        F.array().cast("array<string>")
    )
    named_parts = F.transform(
        part_segments, lambda s: F.when(s.contains("="), s).otherwise(F.concat(F.lit("ds="), s))
    )
    ext = F.lower(F.regexp_extract(F.element_at(segments, -1), r"\.([A-Za-z0-9]+)$", 1))
    described = data.select(
        F.element_at(segments, 1).alias("zone"),
        F.array_join(table_segments, "/").alias("table_path"),
        F.array_join(named_parts, "/").alias("partition"),
        F.transform(named_parts, lambda s: F.substring_index(s, "=", 1)).alias("partition_keys"),
        ext.alias("format"),
        F.col("size"),
        F.col("last_modified"),
    )
    return described.groupBy("zone", "table_path", "partition").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").alias("bytes"),
        F.max("format").alias("format"),
        F.max("last_modified").alias("last_modified"),
        F.first("partition_keys").alias("partition_keys"),
    ).withColumn(
        "table_name", F.regexp_replace(F.col("table_path"), "[^A-Za-z0-9_]", "_")
    )


def crawl_tables(partitions: DataFrame) -> DataFrame:
    """One row per crawled table: partitions, objects, bytes, formats and partition keys."""
    return partitions.groupBy("zone", "table_path", "table_name").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("objects").alias("objects"),
        F.sum("bytes").alias("bytes"),
        F.array_sort(F.collect_set("format")).alias("formats"),
        F.max(F.size("partition_keys")).alias("partition_depth"),
        F.max("last_modified").alias("last_modified"),
    )


def evolve_catalog(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two crawls of the same zones, by (zone, table, partition).

    Entries present now are ``active`` (``new`` when the previous crawl lacked them); entries
    the previous crawl had but the current one lacks are marked ``deprecated`` rather than
    dropped, so their history stays queryable.
    """
    keys = ["zone", "table_path", "partition"]
    p = previous.select(*keys, F.lit(True).alias("in_previous"))
    c = current.select(*keys, "objects", "bytes", F.lit(True).alias("in_current"))
    both = p.join(c, keys, "full_outer")
    return both.select(
        *keys,
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.when(F.col("in_current").isNull(), F.lit("deprecated"))
        .when(F.col("in_previous").isNull(), F.lit("new"))
        .otherwise(F.lit("active"))
        .alias("status"),
    )


def listing_before_last_day(objects: DataFrame) -> DataFrame:
    """The objects last modified before the listing's latest day: the listing as a crawl one
    day earlier would have seen it. The latest day is one scalar, read once and applied as a
    pushed-down filter."""
    last_day = objects.agg(F.max(F.to_date("last_modified"))).first()[0]
    if last_day is None:
        return objects.limit(0)
    return objects.where(F.col("last_modified") < F.lit(dt.datetime.combine(last_day, dt.time())).cast("timestamp_ntz"))
