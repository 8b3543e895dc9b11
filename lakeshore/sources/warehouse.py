"""Reading a warehouse table in parallel slices over JDBC.

The table is split on a numeric key into ``slices`` ranges between its minimum and maximum; the
first range also takes NULL keys and both end ranges are open, so every row is read exactly
once, and each slice is one task reading through its own connection. Column types come from the
database (a ``NUMERIC(14,4)`` stays ``decimal(14,4)``, timestamps keep their microseconds).

The database must be reachable from every executor; an in-process database is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest non-NULL key, read with one single-row query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def warehouse_scan(spark: SparkSession, url: str, table: str, column: str, slices: int,
                   properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """All rows of ``table`` read in ``slices`` parallel ranges of ``column``."""
    properties = dict(properties or {})
    properties.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, slices), properties=properties,
    )
