"""Physical plan properties: pushdown, pruning, no Python in batch queries, no one-task windows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from lakeshore.plans import lake, marts, monitoring, quality


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_row_checks_push_filters_into_the_scan(spark, data_root):
    plan = _plan(quality.check_not_null(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNull(order_id)]" in plan
    assert "Exchange" not in plan


def test_dimension_reads_only_needed_columns(spark, data_root):
    plan = _plan(marts.dim_customers(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<customer_id:bigint,amount:decimal(14,4)>" in plan
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_partition_preview_prunes_partitions(spark, data_root):
    table = lake.external_partitioned_table(spark, f"{data_root}/sf0.01")
    from lakeshore.sources import lake as lake_sources

    plan = _plan(lake_sources.partition_preview(table, "2026", "03", "15"))
    assert "PartitionFilters: [" in plan and "(day#" in plan.split("PartitionFilters: [", 1)[1]


@pytest.mark.parametrize("fn", [marts.dim_customers, marts.fct_orders, quality.validate_suite,
                                quality.quality_profile, quality.rolling_anomalies, monitoring.alarm_notifications,
                                quality.check_status_transitions])
def test_batch_queries_run_without_python(spark, data_root, fn):
    plan = _plan(fn(spark, f"{data_root}/sf0.01"))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_rolling_windows_are_split_into_blocks(spark, data_root):
    plan = _plan(quality.rolling_anomalies(spark, f"{data_root}/sf0.01"))
    specs = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    # Row numbering per (series, bucket), running offsets over the per-bucket counts, and the
    # 24-row frame per (series, block): no window runs over a whole series.
    assert len(specs) == 3
    numbering, offsets, frame = specs
    assert "row_number()" in numbering and "__bucket" in numbering.split("ASC")[0]
    assert "sum(__n" in offsets
    assert "__block" in frame.split("ASC")[0] and "RowFrame, -23, currentrow" in frame
