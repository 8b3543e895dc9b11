"""End-to-end jobs: ordered steps, day isolation on reruns, and what each job keeps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeshore.plans import jobs, quality


def _folder(data_root):
    return f"{data_root}/sf0.01"


def test_ingestion_loads_validates_and_reruns_one_day(spark, data_root, scratch_dir):
    folder = _folder(data_root)
    first = sorted(jobs.ingestion_job(spark, folder, "2026-03-02", work=scratch_dir).collect())
    expected = sorted(quality.validate_partition(spark, folder, "2026-03-02").collect())
    assert first == expected and len(first) == 5
    jobs.ingestion_job(spark, folder, "2026-03-03", work=scratch_dir).collect()
    again = sorted(jobs.ingestion_job(spark, folder, "2026-03-02", work=scratch_dir).collect())
    assert again == first
    landed = spark.read.parquet(f"{folder}/landed_orders.parquet")
    fact = spark.read.schema(landed.schema).parquet(f"{scratch_dir}/warehouse/fact_orders")
    per_day = {r.ds: r["count"] for r in fact.groupBy("ds").count().collect()}
    truth = {r.ds: r["count"] for r in landed.where(F.col("ds").isin("2026-03-02", "2026-03-03")).groupBy("ds").count().collect()}
    assert per_day == truth
    runs = spark.read.parquet(f"{scratch_dir}/validations").select("run_name").distinct().count()
    assert runs == 2


def test_ingestion_of_a_missing_day_loads_nothing(spark, data_root, scratch_dir):
    assert jobs.ingestion_job(spark, _folder(data_root), "2026-03-05", work=scratch_dir).count() == 0
    assert not os.path.exists(f"{scratch_dir}/processed")


def test_quality_job_keeps_results_and_timings(spark, data_root, scratch_dir):
    points = {r.metric_name: r.value for r in jobs.quality_job(spark, _folder(data_root), work=scratch_dir).collect()}
    assert set(points) == {"FailedTests", "StaleData"}
    kept = spark.read.parquet(f"{scratch_dir}/metric_points")
    stages = {r.dim_value for r in kept.where(F.col("metric_name") == "ProcessingTime").collect()}
    assert stages == {"dbt", "quality_checks"}
    assert spark.read.parquet(f"{scratch_dir}/validations").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/freshness").count() > 0
    assert os.path.exists(f"{scratch_dir}/marts/fct_orders")


def test_transformation_checks_run_on_published_models(spark, data_root, scratch_dir):
    rows = jobs.transformation_job(spark, _folder(data_root), work=scratch_dir).collect()
    assert len(rows) == 19
    assert {r.status for r in rows} <= {"pass", "fail"}
    assert os.path.exists(f"{scratch_dir}/marts/dim_customers") and os.path.exists(f"{scratch_dir}/raw/raw_orders")


def test_command_line_lists_every_named_query():
    from lakeshore.__main__ import named_queries

    names = named_queries()
    assert {"dim_customers", "validate_suite", "stream_processing_job", "quality_job"} <= set(names)
    assert "publish_models" not in names and "run_archive" not in names
