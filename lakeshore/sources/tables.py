"""Reading the lake's Parquet tables by name.

A lake folder holds one Parquet dataset per table, ``{root}/{name}.parquet``. Reads are lazy,
so projections and filters applied later reach the scan (``ReadSchema``, ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the lake folder ``root``."""
    return spark.read.parquet(table_path(root, name))
