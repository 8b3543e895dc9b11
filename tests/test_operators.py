"""Edge cases of the batch operators on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.functions import strftime_ymd_hms_ok
from lakeshore.operators import checks, expectations, marts, monitoring, profiling
from lakeshore.operators.incremental import connected_components

RAW_ORDERS = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, amount decimal(14,4), "
    "created_at timestamp_ntz, updated_at timestamp_ntz, _etl_loaded_at timestamp_ntz"
)
T0 = dt.datetime(2026, 3, 1)


def _orders(spark, rows):
    full = [r + (None,) * (8 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_ORDERS)


def test_stg_orders_rounds_half_away_from_zero(spark):
    raw = _orders(spark, [(1, 1, T0, "pending", Decimal("12.3450")), (2, 1, T0, "pending", Decimal("-12.3450")),
                          (3, 1, T0, "pending", Decimal("1000.0049")), (4, None, None, None, None)])
    got = {r.order_id: (r.amount, r.order_date) for r in marts.stg_orders(raw).collect()}
    assert got[1] == (Decimal("12.35"), T0.date())
    assert got[2][0] == Decimal("-12.35")
    assert got[3][0] == Decimal("1000.00")
    assert got[4] == (None, None)


def test_order_tiers_at_their_bounds(spark):
    amounts = ["500", "500.01", "1000", "1000.01", None, "0", "-5"]
    raw = _orders(spark, [(i, 1, T0, "x", Decimal(a) if a else None) for i, a in enumerate(amounts)])
    got = {r.order_id: r.order_tier for r in marts.fct_orders(marts.stg_orders(raw)).collect()}
    assert [got[i] for i in range(len(amounts))] == [
        "low_value", "medium_value", "medium_value", "high_value", "low_value", "low_value", "low_value"]


def test_dim_customers_totals(spark):
    customers = spark.createDataFrame(
        [(1, "a", "A", "B"), (2, "b", "C", "D"), (3, "c", "E", "F"), (3, "c", "E", "F"), (None, "n", "N", "N")],
        "customer_id bigint, email string, first_name string, last_name string")
    raw = _orders(spark, [(10, 2, T0, "completed", None), (11, 3, T0, "cancelled", Decimal("10")),
                          (12, None, T0, "completed", Decimal("5")), (13, 99, T0, "completed", Decimal("7"))])
    got = sorted((r.customer_id or -1, r.total_orders, r.lifetime_value)
                 for r in marts.dim_customers(customers, marts.stg_orders(raw)).collect())
    assert got == [(-1, 0, Decimal("0.00")), (1, 0, Decimal("0.00")), (2, 1, Decimal("0.00")),
                   (3, 1, Decimal("10.00")), (3, 1, Decimal("10.00"))]
    corrupted = spark.createDataFrame([(1, -1), (2, 0), (3, 1)], "customer_id bigint, total_orders bigint")
    assert [r.customer_id for r in checks.check_total_orders(corrupted).collect()] == [1]


def test_key_checks_on_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [(r.k, r.n_records) for r in checks.check_unique(df, "k").collect()] == [(1, 3)]
    pk = {r.primary_key: r.occurrences for r in checks.check_primary_key_integrity(
        df.withColumn("created_at", F.lit(None).cast("timestamp_ntz")), "k").collect()}
    assert pk == {1: 3, None: 2}
    verdict = expectations.evaluate(df, [expectations.expect_unique("k")]).first()
    assert (verdict.element_count, verdict.missing_count, verdict.unexpected_count) == (6, 2, 3)
    assert verdict.unexpected_percent == pytest.approx(75.0)
    profile = {r.column_name: r for r in profiling.quality_profile(df).collect()}
    assert profile["k"].duplicate_percentage == pytest.approx(50.0)
    assert profile["k"].unique_values == 2


def test_empty_profile_has_null_percentages(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    rows = profiling.quality_profile(empty).collect()
    assert [(r.total_rows, r.null_percentage, r.duplicate_percentage, r.unique_values) for r in rows] == [
        (0, None, None, 0), (0, None, None, 0)]


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (1.0,)], "v double")
    r = profiling.quality_profile(df).first()
    assert r.null_percentage == pytest.approx(50.0) and r.unique_values == 1


def test_relationships_only_unknown_non_null_keys_fail(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "customer_id bigint")
    parent = spark.createDataFrame([(1,), (None,), (1,)], "customer_id bigint")
    assert [r.customer_id for r in checks.check_relationships(child, "customer_id", parent, "customer_id").collect()] == [9]


def test_positive_and_range_bounds(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("0.0001"),), (None,), (Decimal("-1"),)], "a decimal(14,4)")
    assert sorted(r.a for r in checks.check_positive(df, "a").collect()) == [Decimal("-1"), Decimal("0")]
    totals = spark.createDataFrame([(Decimal("0.00"),), (Decimal("1000000.00"),), (Decimal("1000000.01"),), (None,)],
                                   "t decimal(12,2)")
    assert [r.t for r in checks.check_value_in_range(totals, "t", 0, 1000000).collect()] == [Decimal("1000000.01")]


def test_date_not_in_future_boundary(spark):
    as_of = dt.datetime(2026, 4, 1)
    df = spark.createDataFrame([(as_of,), (as_of + dt.timedelta(microseconds=1),), (None,)], "created_at timestamp_ntz")
    got = checks.check_date_not_in_future(df, "created_at", as_of).collect()
    assert [r.created_at for r in got] == [as_of + dt.timedelta(microseconds=1)]


def test_status_transitions(spark):
    rows = [
        (1, 1, "pending", T0), (2, 1, "pending", T0 + dt.timedelta(hours=1)),  # repeat fails
        (3, 2, "pending", T0), (4, 2, "completed", T0 + dt.timedelta(hours=1)),  # skip fails
        (5, 3, "processing", T0), (6, 3, "cancelled", T0 + dt.timedelta(hours=1)),  # fails
        (7, 4, "completed", T0), (8, 4, "pending", T0 + dt.timedelta(hours=1)),  # passes
        (9, 5, "pending", T0), (10, 5, None, T0 + dt.timedelta(hours=1)),  # NULL passes
        (11, 6, "pending", T0), (12, 6, "Processing", T0),  # same time: change_id breaks the tie
    ]
    df = spark.createDataFrame(rows, "change_id bigint, id bigint, status string, changed_at timestamp_ntz")
    got = sorted(r.change_id for r in checks.check_status_transitions(df, tiebreak=["change_id"]).collect())
    assert got == [2, 4, 6, 12]


@pytest.mark.parametrize(
    "text,ok",
    [("2024-1-5 1:2:3", True), ("2026-03-05 07:02:09", True), ("2026-03-05  07:02:09", True),
     ("2024-02-29 00:00:00", True), ("2023-02-29 00:00:00", False), ("1999-02-30 00:00:00", False),
     ("2026-03-05T07:02:09", False), ("2026-03-05 07:02:09.5", False), ("2026-03-05 07:02:09 ", False),
     (" 2026-03-05 07:02:09", False), ("", False), ("2026-03-05 24:00:00", False), ("2026-13-01 00:00:00", False),
     ("2026-03-05 07:02:09+00:00", False), ("26-03-05 07:02:09", False), ("2026-03-05 07:60:00", False)],
)
def test_strftime_rule_matches_strptime(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(strftime_ymd_hms_ok(F.col("t"))).first()[0]
    assert got is ok
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        python_ok = text == text.strip()
    except ValueError:
        python_ok = False
    assert python_ok is ok


def test_table_freshness_bounds(spark):
    as_of = dt.datetime(2026, 4, 1)
    log = spark.createDataFrame(
        [("a", as_of - dt.timedelta(hours=4)), ("b", as_of - dt.timedelta(hours=4, seconds=1)), ("c", None),
         ("A", as_of + dt.timedelta(days=1))], "table_name string, last_update timestamp_ntz")
    got = {r.table_name: r.freshness_status for r in profiling.table_freshness(log, as_of).collect()}
    assert got == {"a": "FRESH", "b": "STALE", "c": "FRESH", "A": "FRESH"}


def _pandas_flags(values, window=24, k=3.0):
    s = pd.Series(values, dtype="float64")
    mean = s.rolling(window).mean()
    std = s.rolling(window).std()
    return [i for i in range(len(s)) if abs(s[i] - mean[i]) > k * std[i]]


@pytest.mark.parametrize("block_rows", [30, 100_000])
def test_rolling_anomalies_match_pandas(spark, block_rows):
    rng = np.random.default_rng(7)
    values = list(rng.normal(10, 1, 400))
    for i in (50, 51, 200, 333):
        values[i] = 40.0
    values[120] = None
    start = dt.datetime(2026, 3, 1)
    rows = [(i, start + dt.timedelta(minutes=7 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i bigint, ts timestamp_ntz, value double")
    flagged = profiling.rolling_anomalies(df, "value", [F.col("ts")], F.date_trunc("hour", "ts"), block_rows=block_rows)
    got = sorted(r.i for r in flagged.collect())
    assert got == _pandas_flags([np.nan if v is None else v for v in values])


def test_rolling_anomalies_edge_series(spark):
    def flags(values):
        rows = [(i, T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "i bigint, ts timestamp_ntz, value double")
        return sorted(r.i for r in profiling.rolling_anomalies(df, "value", [F.col("ts")], F.date_trunc("day", "ts")).collect())

    assert flags([1.0] * 23 + [100.0]) == [23]
    assert flags([1.0] * 22 + [100.0]) == []
    assert flags([1.0] * 22 + [None, 100.0]) == []
    assert flags([5.0] * 60) == []


def test_alarm_windows_and_notifications(spark):
    rows = [
        (T0, "DataQuality", "FailedTests", "Pipeline", "Production", 1.0),
        (T0 + dt.timedelta(seconds=299), "DataQuality", "FailedTests", "Pipeline", "Production", None),
        (T0 + dt.timedelta(seconds=300), "DataQuality", "FailedTests", "Pipeline", "Production", 0.0),
        (T0 + dt.timedelta(seconds=900), "DataQuality", "FailedTests", "Pipeline", "Production", 2.0),
        (T0 + dt.timedelta(seconds=1200), "DataQuality", "FailedTests", "Pipeline", "Production", None),
        (T0, "DataQuality", "FailedTests", "Pipeline", "production", 5.0),
    ]
    points = spark.createDataFrame(rows, "ts timestamp_ntz, namespace string, metric_name string, dim_name string, "
                                         "dim_value string, value double")
    alarms = {r.window_start: (r.value, r.state) for r in monitoring.alarm_failed_tests(points).collect()}
    assert alarms == {T0: (1.0, "ALARM"), T0 + dt.timedelta(seconds=300): (0.0, "OK"),
                      T0 + dt.timedelta(seconds=900): (2.0, "ALARM"), T0 + dt.timedelta(seconds=1200): (None, "OK")}
    notes = monitoring.alarm_notifications(monitoring.both_alarms(points)).collect()
    assert sorted(r.window_start for r in notes) == [T0, T0 + dt.timedelta(seconds=900)]


def test_error_filter_is_case_sensitive(spark):
    logs = spark.createDataFrame([(T0, "ERROR: x"), (T0, "[ERROR] y"), (T0, "NOERRORS"), (T0, "error z"),
                                  (T0, "Error"), (T0, None), (T0, "trace\n  at ERROR")], "logged_at timestamp_ntz, message string")
    assert monitoring.error_log_filter(logs).count() == 4


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    links = [(int(c), f"e{int(e)}") for c, e in zip(rng.integers(0, 300, 400), rng.integers(0, 250, 400))]
    nodes = list(range(0, 320))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for c, e in links:
        by_email.setdefault(e, []).append(c)
    for members in by_email.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    expected = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    edges = spark.createDataFrame(links, "customer_id bigint, email string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "customer_id bigint")
    got = {r.customer_id: r.component for r in connected_components(edges, "customer_id", "email", node_df).collect()}
    assert got == expected


def test_windows_do_not_depend_on_block_size(spark):
    from lakeshore.operators.windows import blocked_row_window

    rows = [(1 if i % 3 else i, T0 + dt.timedelta(minutes=7 * i), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz, v bigint")

    def compute(w):
        return {"prev": F.lag("v").over(w), "nxt": F.lead("v").over(w), "pos": F.col("__pos"),
                "s3": F.sum("v").over(w.rowsBetween(-2, 0))}

    args = (df, ["k"], [F.col("ts")], F.date_trunc("hour", "ts"), 2, compute)
    split = blocked_row_window(*args, lookahead=1, block_rows=7)
    plain = blocked_row_window(*args, lookahead=1)
    assert split.count() == 500
    assert sorted(split.collect()) == sorted(plain.collect())


def test_status_transitions_and_scd2_agree_when_keys_are_split(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log = spark.read.parquet(f"{folder}/order_status_log.parquet")
    plain = checks.check_status_transitions(log, tiebreak=["change_id"])
    split = checks.check_status_transitions(log, tiebreak=["change_id"], block_rows=3)
    assert sorted(plain.collect()) == sorted(split.collect())
    customers = spark.read.parquet(f"{folder}/raw_customers.parquet")
    assert sorted(marts.customer_snapshot_scd2(customers).collect()) == sorted(
        marts.customer_snapshot_scd2(customers, block_rows=2).collect())


def test_connected_components_on_a_long_chain(spark):
    n = 200
    links = [(i, f"e{i}") for i in range(n)] + [(i + 1, f"e{i}") for i in range(n - 1)]
    edges = spark.createDataFrame(links, "customer_id bigint, email string")
    got = {r.component for r in connected_components(edges, "customer_id", "email").collect()}
    assert got == {0}
