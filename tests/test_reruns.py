"""Jobs and writes that run again on state they wrote before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.operators import incremental, profiling
from lakeshore.plans import jobs, marts, quality
from lakeshore.sources import lake


def test_batches_with_equal_times_and_counts_are_both_kept(spark, scratch_dir):
    schema = "id long, v string, loaded timestamp_ntz"
    at = dt.datetime(2026, 3, 1)
    first = spark.createDataFrame([(1, "a", at), (2, "b", at)], schema)
    second = spark.createDataFrame([(3, "c", at), (4, "d", at)], schema)
    for batch in (first, second, first):
        incremental.merge_batches(batch, scratch_dir, "id", ["loaded"], "loaded", batch.columns)
    merged = incremental.read_merged(spark, scratch_dir, first.schema, "id", ["loaded"])
    assert sorted(r.id for r in merged.collect()) == [1, 2, 3, 4]


def test_append_keeps_files_of_a_table_the_catalog_forgot(spark, scratch_dir):
    lake.bulk_append_load(spark.range(1, 2), "forgotten_case", f"{scratch_dir}/t")
    spark.sql("DROP TABLE forgotten_case")
    lake.bulk_append_load(spark.range(2, 3), "forgotten_case", f"{scratch_dir}/t")
    assert sorted(r.id for r in spark.table("forgotten_case").collect()) == [1, 2]


def test_rerun_without_rows_empties_the_day(spark, scratch_dir):
    df = spark.createDataFrame([(1, "2026-03-01"), (2, "2026-03-02")], "id long, ds string")
    target = f"{scratch_dir}/days"
    lake.daily_partition_etl(df, target)
    lake.daily_partition_etl(df, target, ["2026-03-02"], lambda d: d.where("id < 0"))
    assert [tuple(r) for r in lake.read_day_partitioned(spark, target, df.schema).collect()] == [(1, "2026-03-01")]


def test_quality_job_returns_the_points_of_its_own_run(spark, data_root, scratch_dir):
    runs = [sorted((r.metric_name, r.value) for r in jobs.quality_job(spark, f"{data_root}/sf0.001", work=scratch_dir).collect())
            for _ in range(2)]
    assert len(runs[0]) == 2 and runs[0] == runs[1]


def test_validating_a_day_again_adds_a_run(spark, data_root, scratch_dir):
    once = quality.validation_history(spark, f"{data_root}/sf0.001", scratch_dir).collect()
    twice = quality.validation_history(spark, f"{data_root}/sf0.001", scratch_dir).collect()
    assert len(twice) == 2 * len(once) and {r.evaluated for r in twice} == {5}


def test_models_are_rebuilt_under_their_own_names(spark, data_root, scratch_dir):
    counts = []
    for _ in range(2):
        jobs.transformation_job(spark, f"{data_root}/sf0.001", work=scratch_dir).collect()
        marts.materialize_model(spark, f"{data_root}/sf0.001")
        counts.append([spark.table(f"marts.{m}").count() for m in ("fct_orders", "dim_customers")])
    assert counts[0] == counts[1]
    tables = [t.name for t in spark.catalog.listTables("marts") if not t.isTemporary]
    assert sorted(tables) == ["dim_customers", "fct_orders"]


def test_equal_values_are_no_anomaly_but_a_spike_is(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(start + dt.timedelta(hours=i), v) for i, v in enumerate([0.1] * 40 + [5.0])]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, value double")
    flagged = profiling.rolling_anomalies(df, "value", [F.col("ts")], F.date_trunc("day", F.col("ts")))
    assert [r.value for r in flagged.collect()] == [5.0]
