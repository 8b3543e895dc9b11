"""Curating landed orders: one valid row per order, and rows that break a rule set aside and explained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.expectations import ORDERS_SUITE, Suite, broken_rules

#: The fields that decide which landed row of an order is the latest, most significant first.
LANDED_ORDER = ("ds", "source_file", "created_at", "status", "total_amount", "customer_id")


def judge_landed_orders(landed: DataFrame, suite: Suite = ORDERS_SUITE) -> DataFrame:
    """Every landed row with ``broken_rules`` and its ``outcome``.

    A row that breaks a rule is ``quarantined``. Of the others, the latest row of each order is ``curated`` (one
    of several identical ones) and the rest are ``superseded``. Rows are numbered once in a stored table, so the
    latest ones, found by a map-side-combined maximum, meet their row through its own number.
    """
    spark = landed.sparkSession
    path = f"{session.work_dir(spark, 'judged-orders')}"
    landed.select("*", broken_rules(suite).alias("broken_rules"), F.monotonically_increasing_id().alias("__row")).write.parquet(path)
    judged = spark.read.parquet(path)
    valid = F.size("broken_rules") == 0
    latest = judged.where(valid).groupBy("order_id").agg(F.max(F.struct(*LANDED_ORDER, "__row")).alias("last"))
    return judged.join(latest.select(F.col("last.__row"), F.lit(True).alias("__latest")), "__row", "left").select(
        *landed.columns, "broken_rules",
        F.when(~valid, "quarantined").when(F.col("__latest"), "curated").otherwise("superseded").alias("outcome"),
    )


def publish_orders(judged: DataFrame, database: str = "curated") -> None:
    """Replace the tables ``orders`` (curated rows) and ``quarantined_orders`` (with the broken rules) of ``database``."""
    spark = judged.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, rows in (
        ("orders", judged.where("outcome = 'curated'").drop("broken_rules", "outcome")),
        ("quarantined_orders", judged.where("outcome = 'quarantined'").drop("outcome")),
    ):
        rows.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{table}")
