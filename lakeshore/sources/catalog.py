"""Crawling real lake folders into the catalog, and evolving registered tables.

A zone folder holds one folder per table; a table folder holds Parquet files, possibly under
``key=value`` partition folders. ``crawl_zone`` infers each table's schema (merging the schemas
of all its files), registers it as an external table with all partitions, and reports row
counts per table and partition. ``crawl_again`` applies what a later crawl finds: new columns
are added to the table (old partitions read them as NULL) and new partitions registered. A partition
whose files are gone stays in the catalog, so this and every later crawl report it as deprecated; it
reads as empty. Each crawl also replaces the table ``crawled_partitions`` of the database with what it found.

Partitions are found in the listing of files, and their values are text exactly as in the folder
names, so ``3`` and ``03`` are two partitions.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.lake import drop_external_definition, list_objects


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


#: The table that holds what the last crawl of a database found.
REPORT_TABLE = "crawled_partitions"
#: The folder value of a partition whose key is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _data_files(spark: SparkSession, location: str) -> DataFrame:
    """``key`` of each Parquet data file below ``location``."""
    listing = list_objects(spark, location)
    return listing.where(F.col("key").endswith(".parquet") & ~F.col("key").rlike(r"(^|/)[._]")).select("key")


def table_folders(spark: SparkSession, zone_root: str) -> list[str]:
    """Names of the table folders of a zone: first path segments holding Parquet data files."""
    inside = _data_files(spark, zone_root).where(F.col("key").contains("/"))
    return sorted(r.t for r in inside.select(F.substring_index("key", "/", 1).alias("t")).distinct().collect())


def _partition_name(folder: Column) -> Column:
    """``key=value/...`` as given: folder names escape some characters of the values."""
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


def partition_folders(spark: SparkSession, location: str) -> DataFrame:
    """``folder``: the ``key=value/...`` folders of a table that hold data, one for each catalog entry."""
    folder = F.rtrim(F.regexp_extract("key", "^((?:[^/=]+=[^/]*/)+)", 1), F.lit("/"))
    return _data_files(spark, location).select(folder.alias("folder")).where("folder != ''").distinct()


def register_table(spark: SparkSession, database: str, name: str, location: str) -> DataFrame:
    """Register ``location`` as an external Parquet table with its inferred (merged) schema and
    every partition, replacing an earlier external definition (never a managed table); returns
    the table."""
    inferred = spark.read.option("mergeSchema", "true").parquet(location)
    sample = partition_folders(spark, location).first()
    partitions = [part.split("=", 1)[0] for part in sample.folder.split("/")] if sample else []
    columns = ", ".join([f"{_quote(f.name)} {f.dataType.simpleString()}" for f in inferred.schema.fields if f.name not in partitions]
                        + [f"{_quote(p)} string" for p in partitions])
    qualified = f"{_quote(database)}.{_quote(name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    drop_external_definition(spark, f"{database}.{name}")
    partitioned = f" PARTITIONED BY ({', '.join(_quote(p) for p in partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet{partitioned} LOCATION '{location}'")
    if partitions:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def _listed(spark: SparkSession, database: str, name: str) -> DataFrame:
    """``partition``: the catalog's entries for a table, one empty one if it has no partitions."""
    if not any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
        return spark.createDataFrame([("",)], "partition string")
    entries = spark.sql(f"SHOW PARTITIONS {_quote(database)}.{_quote(name)}")
    return entries.select(_partition_name(F.col("partition")).alias("partition"))


def _partition_counts(spark: SparkSession, database: str, name: str) -> DataFrame:
    """``table_name, partition, row_count, column_names`` of every partition in the catalog."""
    columns = spark.catalog.listColumns(f"{database}.{name}")
    keys = [c.name for c in columns if c.isPartition]
    spec = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k), F.lit(NULL_PARTITION))) for k in keys])
    own = F.array(*[F.lit(c.name) for c in columns if not c.isPartition])
    counts = spark.table(f"{database}.{name}").groupBy(spec.alias("partition")).agg(F.count(F.lit(1)).alias("row_count"))
    return _listed(spark, database, name).join(counts, "partition", "left").select(
        F.lit(name).alias("table_name"), "partition", F.coalesce("row_count", F.lit(0)).alias("row_count"), own.alias("column_names")
    )


def _reported(spark: SparkSession, database: str, found: DataFrame) -> DataFrame:
    """``found``, kept in the report table of ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    found.write.mode("overwrite").format("parquet").saveAsTable(f"{_quote(database)}.{REPORT_TABLE}")
    return spark.table(f"{_quote(database)}.{REPORT_TABLE}")


def _united(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


_COUNTS = "table_name string, partition string, row_count bigint, column_names array<string>"


def crawl_zone(spark: SparkSession, zone_root: str, database: str) -> DataFrame:
    """Register every table of a zone and return ``table_name, partition, row_count, column_names``.

    Row counts come from one aggregate per table over its partition columns; tables without
    partitions report the partition as an empty string.
    """
    parts = []
    for name in table_folders(spark, zone_root):
        register_table(spark, database, name, f"{zone_root.rstrip('/')}/{name}")
        parts.append(_partition_counts(spark, database, name))
    return _reported(spark, database, _united(parts, spark, _COUNTS))


def crawl_again(spark: SparkSession, zone_root: str, database: str) -> DataFrame:
    """Bring the tables of an earlier ``crawl_zone`` up to date and return what the catalog holds now.

    Adds ``status`` (``active``, ``new`` or ``deprecated``) and ``added_columns`` to the columns of
    ``crawl_zone``. Tables found for the first time are registered. A table or partition whose files
    are gone is ``deprecated`` and has no rows, in this crawl and in all later ones until files return.
    """
    parts = []
    folders = table_folders(spark, zone_root)
    tables = {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} if spark.catalog.databaseExists(database) else set()
    registered = tables - {REPORT_TABLE}
    for name in folders:
        location = f"{zone_root.rstrip('/')}/{name}"
        if name in registered:
            parts.append(evolve_table(spark, database, name, location))
        else:
            register_table(spark, database, name, location)
            parts.append(_partition_counts(spark, database, name).select(
                "*", F.lit("new").alias("status"), F.array().cast("array<string>").alias("added_columns")))
    schema = f"{_COUNTS}, status string, added_columns array<string>"
    for name in sorted(registered - set(folders)):
        spark.sql(f"ALTER TABLE {_quote(database)}.{_quote(name)} SET TBLPROPERTIES ('deprecated' = 'true')")
        parts.append(spark.createDataFrame([(name, "", 0, [], "deprecated", [])], schema))
    return _reported(spark, database, _united(parts, spark, schema))


def evolve_table(spark: SparkSession, database: str, name: str, location: str) -> DataFrame:
    """Bring a registered table up to date with its files and return its partitions with their ``status``.

    Columns found in the files but not in the table are added (older partitions read them as
    NULL), and partitions holding data that the catalog lacks are registered. Entries without files stay.
    """
    qualified = f"{_quote(database)}.{_quote(name)}"
    current = {r.name for r in spark.catalog.listColumns(f"{database}.{name}")}
    found = spark.read.option("mergeSchema", "true").parquet(location)
    added = [f for f in found.schema.fields if f.name not in current]
    if added:
        spec = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({spec})")
    known = _listed(spark, database, name).withColumn("known", F.lit(True))
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
        spark.catalog.recoverPartitions(f"{database}.{name}")
        present = partition_folders(spark, location).select(_partition_name(F.col("folder")).alias("partition"))
    else:
        present = known.select("partition")
    spark.catalog.refreshTable(f"{database}.{name}")
    status = F.when(F.col("present").isNull(), "deprecated").when(F.col("known").isNull(), "new").otherwise("active")
    return (
        _partition_counts(spark, database, name)
        .join(known, "partition", "left").join(present.withColumn("present", F.lit(True)), "partition", "left")
        .select("table_name", "partition", "row_count", "column_names", status.alias("status"),
                F.array(*[F.lit(f.name) for f in added]).cast("array<string>").alias("added_columns"))
    )
