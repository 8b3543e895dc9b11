"""Data-quality metric points derived from validation results, freshness and stage timings.

Points have the monitoring layout ``ts, namespace, metric_name, dim_name, dim_value, value``,
so the dashboard series and alarms read them like any other metric.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_COLUMNS = ("ts", "namespace", "metric_name", "dim_name", "dim_value", "value")


def _point(stats: DataFrame, as_of: dt.datetime, namespace: str, metric: str, dim_name: str, dim_value: str,
           value) -> DataFrame:
    return stats.select(
        F.lit(as_of).cast("timestamp_ntz").alias("ts"),
        F.lit(namespace).alias("namespace"),
        F.lit(metric).alias("metric_name"),
        F.lit(dim_name).alias("dim_name"),
        F.lit(dim_value).alias("dim_value"),
        value.cast("double").alias("value"),
    )


def quality_metric_points(verdicts: DataFrame, freshness: DataFrame, as_of: dt.datetime,
                          pipeline: str = "Production") -> DataFrame:
    """``FailedTests`` (expectations whose success is false) and ``StaleData`` (tables whose
    freshness status is STALE), both at ``as_of`` for the given pipeline."""
    return failed_tests_point(verdicts, as_of, pipeline).unionByName(stale_data_point(freshness, as_of, pipeline))


def failed_tests_point(verdicts: DataFrame, as_of: dt.datetime, pipeline: str = "Production") -> DataFrame:
    failed = verdicts.agg(F.count_if(~F.col("success")).alias("n"))
    return _point(failed, as_of, "DataQuality", "FailedTests", "Pipeline", pipeline, F.col("n"))


def stale_data_point(freshness: DataFrame, as_of: dt.datetime, pipeline: str = "Production") -> DataFrame:
    stale = freshness.agg(F.count_if(F.col("freshness_status") == "STALE").alias("n"))
    return _point(stale, as_of, "DataQuality", "StaleData", "Pipeline", pipeline, F.col("n"))


def processing_time_points(spark: SparkSession, timings: dict[str, float], as_of: dt.datetime) -> DataFrame:
    """``ProcessingTime`` points in seconds, one per pipeline stage."""
    rows = [(as_of, "Pipeline", "ProcessingTime", "Stage", stage, float(secs)) for stage, secs in timings.items()]
    return spark.createDataFrame(
        rows, "ts timestamp_ntz, namespace string, metric_name string, dim_name string, dim_value string, value double"
    )
