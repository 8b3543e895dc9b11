"""Reports and curated tables: reference SQL on the given tables, and small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import analytics, curation
from lakeshore.plans import reports, streams
from lakeshore.streaming import live_orders
from tests.compare import assert_same

REPORTS = {
    reports.month_close_restatement: reports.MONTH_CLOSE_RESTATEMENT_SQL,
    reports.customer_retention_cohorts: reports.CUSTOMER_RETENTION_COHORTS_SQL,
    reports.purchase_funnel: reports.PURCHASE_FUNNEL_SQL,
    reports.incident_report_job: reports.INCIDENT_REPORT_JOB_SQL,
    reports.golden_customers_job: reports.GOLDEN_CUSTOMERS_JOB_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_match_their_sql(spark, data_root, report, scale):
    assert_same(report(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", REPORTS[report])


def test_a_late_change_restates_a_closed_month(spark):
    day = lambda month, day: dt.datetime(2026, month, day)
    rows = [
        (1, 7, day(1, 10), "completed", 100, day(1, 10), day(1, 10), day(1, 11)),
        (1, 7, day(1, 10), "cancelled", 100, day(1, 10), day(2, 20), day(2, 20)),  # cancelled after the close
        (2, 7, day(1, 31), "completed", 50, day(1, 31), day(1, 31), day(2, 5)),  # loaded at the very close
        (3, 7, day(1, 31), "completed", 25, day(1, 31), day(1, 31), None),
    ]
    schema = (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, amount int, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, _etl_loaded_at timestamp_ntz"
    )
    orders = spark.createDataFrame(rows * 2, schema).withColumn("amount", F.col("amount").cast("decimal(14,4)"))
    found = analytics.month_close_restatement(orders).collect()
    assert [tuple(map(str, r)) for r in found] == [("2026-01-01", "2", "125.00", "2", "75.00", "-50.00")]
    with pytest.raises(ValueError):
        analytics.month_close_restatement(orders, close_day=31)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_curated_orders(spark, data_root, scale):
    found = reports.curated_orders_job(spark, f"{data_root}/{scale}")
    given = spark.read.parquet(f"{data_root}/{scale}/landed_orders.parquet")
    assert found.columns == [*given.columns, "broken_rules", "outcome"]
    assert found.drop("broken_rules", "outcome").exceptAll(given).count() == 0 and found.count() == given.count()
    latest = {}
    for r in found.collect():
        assert (r.outcome == "quarantined") == bool(r.broken_rules)
        assert ("order_id" in r.broken_rules) == (r.order_id is None)
        if not r.broken_rules:
            key = tuple((v is not None, v or 0) if c in ("total_amount", "customer_id") else (v or "").encode() for c, v in ((c, r[c]) for c in curation.LANDED_ORDER))
            latest.setdefault(r.order_id, []).append((key, r.outcome))
    for versions in latest.values():
        curated = [key for key, outcome in versions if outcome == "curated"]
        assert curated == [max(key for key, _ in versions)]
    reports.curated_orders_job(spark, f"{data_root}/{scale}")
    assert spark.table("curated.orders").count() == len(latest)
    assert spark.table("curated.quarantined_orders").count() == found.where("outcome = 'quarantined'").count()


RECORD = "seq bigint, stream_name string, shard_id string, partition_key string, arrival_ts timestamp_ntz, data binary"


def record(seq, minute, **fields):
    payload = json.dumps({"type": "order", **fields}).encode()
    return seq, "orders", "shard-0", "key", dt.datetime(2026, 3, 1, 12, minute), payload


def test_live_orders_survive_restarts_and_late_records(spark, data_root, scratch_dir):
    at = dt.datetime(2026, 3, 1, 12, 5)
    schema = spark.read.parquet(f"{data_root}/sf0.001/raw_orders.parquet").schema
    orders = [(i, 9, at, "pending", None, at, at if i < 4 else None, at) for i in range(1, 5)]
    spark.createDataFrame(orders, schema).write.parquet(f"{scratch_dir}/raw_orders.parquet")
    batches = [
        [record(1, 5, order_id=1, status="tied", amount=12.345), record(2, 4, order_id=2, status="older"), record(3, 1, order_id=4, status="dated")],
        [record(5, 9, order_id=5, status="new", amount=float("nan")), record(6, 9, order_id=5, status="newest", amount=1e15), record(7, 9, order_id=None)],
        [record(1, 5, order_id=1, status="tied", amount=12.345), record(4, 8, order_id=5, status="late"), (8, "orders", "s", "k", at, b"{broken")],
    ]
    work = f"{scratch_dir}/live"
    live_orders.load_warehouse(spark.read.parquet(f"{scratch_dir}/raw_orders.parquet"), f"{work}/orders")
    for batch in batches:  # each run starts anew from the checkpoint
        spark.createDataFrame(batch, RECORD).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/stream_records.parquet")
        streams.run_live_orders(spark, streams._stream(spark, scratch_dir), work)
    expected = [
        (1, None, "tied", "12.35", "stream"), (2, 9, "pending", "None", "warehouse"), (3, 9, "pending", "None", "warehouse"),
        (4, None, "dated", "None", "stream"), (5, None, "newest", "None", "stream"),
    ]
    for found in (live_orders.live_orders(spark, f"{work}/orders"), streams.live_orders_job(spark, scratch_dir)):
        assert [(r.order_id, r.customer_id, r.status, str(r.amount), r.source) for r in found.orderBy("order_id").collect()] == expected
