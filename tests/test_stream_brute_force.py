"""Stream queries against a plain-Python brute force over the same table."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from lakeshore.plans import streams

ROUTES = ("order", "customer", "product")


def _records(folder):
    return pq.read_table(f"{folder}/stream_records.parquet").to_pylist()


def _decode(data):
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        value = json.loads(text)
    except ValueError:
        return "invalid_json", None
    if not isinstance(value, dict):
        return "not_an_object", None
    t = value.get("type")
    return (t if isinstance(t, str) and t in ROUTES else "ignored"), value


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None


def _text(v):
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = _records(folder)
    for r in rows:
        r["outcome"], r["value"] = _decode(r["data"])
    return folder, rows


def test_processing_outcomes(spark, case):
    folder, rows = case
    expected = {}
    seen = set()
    for r in rows:
        key = (r["stream_name"], r["shard_id"], r["seq"])
        if key in seen:
            continue
        seen.add(key)
        expected[r["outcome"]] = expected.get(r["outcome"], 0) + 1
    got = {r.outcome: r.records for r in streams.stream_processing_job(spark, folder).collect()}
    assert got == expected


def test_hourly_outcome_counts(spark, case):
    folder, rows = case
    expected = {}
    for r in rows:
        hour = r["arrival_ts"].replace(minute=0, second=0, microsecond=0)
        expected[(hour, r["outcome"])] = expected.get((hour, r["outcome"]), 0) + 1
    got = {(r.hour, r.outcome): r.deliveries for r in streams.stream_hourly_type_counts(spark, folder).collect()}
    assert got == expected


def test_decode_route_and_dead_letters(spark, case):
    folder, rows = case
    decoded = streams.stream_decode_json(spark, folder).collect()
    assert len(decoded) == sum(r["value"] is not None for r in rows)
    routed = streams.stream_route_by_type(spark, folder).collect()
    assert sorted((r.seq, r.route) for r in routed) == sorted((r["seq"], r["outcome"]) for r in rows if r["outcome"] in ROUTES)
    dead = streams.stream_dead_letter(spark, folder).collect()
    assert sorted((r.seq, r.error_type) for r in dead) == sorted(
        (r["seq"], r["outcome"]) for r in rows if r["outcome"] in ("invalid_utf8", "invalid_json", "not_an_object"))
    types = {}
    for r in rows:
        if r["value"] is not None:
            v = r["value"]
            types[(r["stream_name"], r["shard_id"], r["seq"])] = (
                "unknown" if "type" not in v else (v["type"] if isinstance(v["type"], str) else None))
    assert all(types[(d.stream_name, d.shard_id, d.seq)] == d.record_type for d in decoded)


def test_order_sink(spark, case):
    folder, rows = case
    expected = {}
    for r in rows:
        if r["outcome"] == "order":
            v = r["value"]
            amount = v.get("amount")
            amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
            expected[(r["stream_name"], r["shard_id"], r["seq"])] = (
                _int(v.get("order_id")), _int(v.get("customer_id")), _text(v.get("status")), amount,
                _text(v.get("created_at")))
    got = {(r.stream_name, r.shard_id, r.seq): (r.order_id, r.customer_id, r.status, r.amount, r.created_at)
           for r in streams.stream_order_sink(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[:3] == v[:3] and g[4] == v[4]
        assert (v[3] is None and g[3] is None) or (math.isnan(v[3]) and math.isnan(g[3])) or g[3] == v[3]


def _latest(rows, route, key, fields):
    best = {}
    for r in rows:
        if r["outcome"] != route:
            continue
        k = _int(r["value"].get(key))
        if k is None:
            continue
        rank = (r["arrival_ts"], r["seq"], r["shard_id"], r["stream_name"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, tuple(conv(r["value"].get(f)) for f, conv in fields))
    return {k: v[1] for k, v in best.items()}


def test_customer_profiles(spark, case):
    folder, rows = case
    fields = [("email", _text), ("first_name", _text), ("last_name", _text), ("updated_at", _text)]
    expected = _latest(rows, "customer", "customer_id", fields)
    got = {r.customer_id: (r.email, r.first_name, r.last_name, r.updated_at)
           for r in streams.stream_customer_profile(spark, folder).collect()}
    assert got == expected


def test_product_inventory(spark, case):
    folder, rows = case
    fields = [("sku", _text), ("warehouse", _text), ("quantity", _int), ("updated_at", _text)]
    expected = _latest(rows, "product", "product_id", fields)
    got = {r.product_id: (r.sku, r.warehouse, r.quantity, r.updated_at)
           for r in streams.stream_product_inventory(spark, folder).collect()}
    assert got == expected


def test_warehouse_reconciliation(spark, case):
    folder, rows = case
    stream_ids = {}
    for r in rows:
        if r["outcome"] == "order":
            oid = _int(r["value"].get("order_id"))
            if oid is not None:
                stream_ids.setdefault(oid, set()).add((r["stream_name"], r["shard_id"], r["seq"]))
    warehouse = {}
    for o in pq.read_table(f"{folder}/raw_orders.parquet", columns=["order_id"]).column("order_id").to_pylist():
        if o is not None:
            warehouse[o] = warehouse.get(o, 0) + 1
    expected = {}
    for oid in set(stream_ids) ^ set(warehouse):
        expected[oid] = (oid in stream_ids, oid in warehouse, len(stream_ids.get(oid, ())), warehouse.get(oid, 0))
    got = {r.order_id: (r.in_stream, r.in_warehouse, r.stream_records, r.warehouse_rows)
           for r in streams.stream_warehouse_reconciliation(spark, folder).collect()}
    assert got == expected


def test_stamped_records_share_one_time(spark, case):
    folder, _ = case
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r.processed_at for r in streams.stream_stamp_processed_at(spark, folder).select("processed_at").collect()}
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(stamps) == 1
    stamp = dt.datetime.strptime(stamps.pop(), "%Y-%m-%dT%H:%M:%S.%f")
    assert started - dt.timedelta(seconds=1) <= stamp <= finished


def test_event_lag_counts(spark, case):
    folder, rows = case
    expected = {}
    for r in rows:
        if r["value"] is not None:
            hour = r["arrival_ts"].replace(minute=0, second=0, microsecond=0)
            expected[(r["stream_name"], hour)] = expected.get((r["stream_name"], hour), 0) + 1
    got = streams.stream_event_lag(spark, folder).collect()
    assert {(g.stream_name, g.hour): g.records for g in got} == expected
    for g in got:
        assert g.timed_records <= g.records
        assert g.timed_records == 0 or g.p50_lag_seconds <= g.p95_lag_seconds


def test_error_archive_matches_failures(spark, case):
    folder, rows = case
    expected = {}
    for r in rows:
        if r["outcome"] in ("invalid_utf8", "invalid_json", "not_an_object"):
            key = (r["arrival_ts"].strftime("%Y/%m/%d/%H"), r["outcome"])
            n, b = expected.get(key, (0, 0))
            expected[key] = (n + 1, b + len(r["data"]))
    got = {(f"{g.year}/{g.month}/{g.day}/{g.hour}", g.error_type): (g.records, g.bytes)
           for g in streams.stream_error_archive(spark, folder).collect()}
    assert got == expected
