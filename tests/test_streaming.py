"""Stream decoding rules, routing, replay-safe sinks and restarts from the checkpoint.

The payloads below are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import streams
from lakeshore.streaming import decode, jobs, sinks
from lakeshore.streaming.source import file_stream, run_batches

T0 = dt.datetime(2026, 3, 1, 10, 0)
RECORD_SCHEMA = "seq bigint, stream_name string, shard_id string, partition_key string, arrival_ts timestamp_ntz, data binary"

PAYLOADS = [
    (b'{"type":"order","order_id":1,"customer_id":2,"status":"pending","amount":NaN,"created_at":"x"}', "order"),
    (b'{"type":"customer","customer_id":5,"email":"a@b.test"}', "customer"),
    (b'{"type":"product","product_id":7,"sku":"S","quantity":-3}', "product"),
    (b"{}", "ignored"),
    (b'{"type":null}', "ignored"),
    (b'{"type":"Order"}', "ignored"),
    (b'{"type":5}', "ignored"),
    (b'{"type":"a","type":"order","order_id":9}', "order"),
    (b"  {\"type\": \"order\"}\n", "order"),
    (b"\xff", "invalid_utf8"),
    (b"", "invalid_json"),
    (b"{'type':'order'}", "invalid_json"),
    (b'{"type":"order"} trailing', "invalid_json"),
    (b"\xef\xbb\xbf{}", "invalid_json"),
    (b'{"type": "order", "order_id": 12', "invalid_json"),
    (b"[1]", "not_an_object"),
    (b"3", "not_an_object"),
    (b"null", "not_an_object"),
    (b'"order"', "not_an_object"),
    (b'{"amount": Infinity, "type": "order"}', "order"),
]


def _python_outcome(data: bytes) -> str:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        value = json.loads(text)
    except ValueError:
        return "invalid_json"
    if not isinstance(value, dict):
        return "not_an_object"
    t = value.get("type")
    return t if isinstance(t, str) and t in ("order", "customer", "product") else "ignored"


def _records(spark, payloads, start_seq=0, shard="s0"):
    rows = [(start_seq + i, "transactions", shard, "k", T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_outcomes_follow_python_json(spark):
    df = decode.with_decoded(_records(spark, [p for p, _ in PAYLOADS])).select("seq", decode.outcome().alias("o"))
    got = {r.seq: r.o for r in df.collect()}
    for i, (payload, expected) in enumerate(PAYLOADS):
        assert got[i] == expected == _python_outcome(payload), payload


def test_decode_and_dead_letter_partition_the_input(spark):
    records = _records(spark, [p for p, _ in PAYLOADS])
    ok = decode.decode_json(records)
    bad = decode.dead_letters(records)
    assert ok.count() + bad.count() == len(PAYLOADS)
    types = {r.seq: r.record_type for r in ok.collect()}
    assert types[3] == "unknown" and types[4] is None and types[6] is None and types[7] == "order"
    assert {r.error_type for r in bad.collect()} == {"invalid_utf8", "invalid_json", "not_an_object"}


def test_stamp_format(spark):
    stamped = decode.stamp_processed_at(decode.decode_json(_records(spark, [b"{}", b"{}"]))).collect()
    assert len({r.processed_at for r in stamped}) == 1
    dt.datetime.strptime(stamped[0].processed_at, "%Y-%m-%dT%H:%M:%S.%f")
    assert len(stamped[0].processed_at) == 26


def _write_file(spark, folder, n, payloads):
    _records(spark, payloads, start_seq=1000 * n).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{n}")
    for name in os.listdir(f"{folder}/tmp{n}"):
        if name.endswith(".parquet"):
            os.rename(f"{folder}/tmp{n}/{name}", f"{folder}/stream_{n:03d}.parquet")


def test_processing_job_survives_restart_and_replay(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    os.makedirs(src)
    base = [p for p, _ in PAYLOADS]
    _write_file(spark, src, 0, base[:10])
    _write_file(spark, src, 1, base[10:])
    schema = spark.read.parquet(f"{src}/stream_000.parquet").schema
    out = jobs.ProcessingSinks(f"{scratch_dir}/sinks")

    def handle(df, bid):
        jobs.process_batch(df, bid, out)

    run_batches(file_stream(spark, src, "stream_*.parquet", schema, max_files_per_trigger=1), handle,
                f"{scratch_dir}/ckpt")
    # More records arrive while the job is stopped; it then restarts from its checkpoint.
    _write_file(spark, src, 2, base[:3])
    run_batches(file_stream(spark, src, "stream_*.parquet", schema, max_files_per_trigger=1), handle,
                f"{scratch_dir}/ckpt")
    # Replaying an already committed batch changes nothing.
    jobs.process_batch(_records(spark, base[:10], start_seq=0), 0, out)
    counts = {r.outcome: r.records for r in jobs.outcome_counts(spark, out).collect()}
    expected = {}
    for payload in base:
        o = _python_outcome(payload)
        expected[o] = expected.get(o, 0) + 1
    third = {}
    for payload in base[:3]:
        o = _python_outcome(payload)
        third[o] = third.get(o, 0) + 1
    for o, n in third.items():
        expected[o] += n  # the later file carries new sequence numbers, so they are new records
    assert counts == expected
    failed = sum(1 for p in base if _python_outcome(p) in ("invalid_utf8", "invalid_json", "not_an_object"))
    assert jobs.dead_letter_table(spark, out).count() == failed
    orders = jobs.order_table(spark, out)
    assert orders.count() == orders.select("stream_name", "shard_id", "seq").distinct().count()
    nan_amount = orders.where(F.col("seq") == 0).first().amount
    assert nan_amount != nan_amount


def test_latest_record_wins_regardless_of_order(spark, scratch_dir):
    newer = (T0 + dt.timedelta(hours=1), 5, b'{"type":"customer","customer_id":1,"email":"new@x.test"}')
    older = (T0, 9, b'{"type":"customer","customer_id":1,"email":"old@x.test"}')
    out = jobs.ProcessingSinks(scratch_dir)
    for bid, (ts, seq, payload) in enumerate([newer, older]):
        df = spark.createDataFrame([(seq, "transactions", "s0", "k", ts, payload)], RECORD_SCHEMA)
        jobs.process_batch(df, bid, out)
    jobs.process_batch(spark.createDataFrame([(older[1], "transactions", "s0", "k", older[0], older[2])],
                                             RECORD_SCHEMA), 1, out)
    profiles = jobs.customer_profiles(spark, out).collect()
    assert [(p.customer_id, p.email) for p in profiles] == [(1, "new@x.test")]


def test_batch_log_replay_overwrites(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "x bigint")
    sinks.write_batch(df, scratch_dir, 3)
    sinks.write_batch(df, scratch_dir, 3)
    assert sinks.read_batches(spark, scratch_dir, df.schema).count() == 2
    assert sinks.read_batches(spark, f"{scratch_dir}/missing", df.schema).count() == 0


def test_archive_round_trip_and_restart(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from lakeshore.plans.streams import run_archive

    payloads = [b'{"type":"order"}', b"\xff\xfe", b"[1]", b"plain", b"line\nbreak"]
    table = pa.table({
        "seq": pa.array(range(len(payloads)), pa.int64()),
        "stream_name": ["transactions"] * len(payloads), "shard_id": ["s0"] * len(payloads),
        "partition_key": ["k"] * len(payloads),
        "arrival_ts": pa.array([T0 + dt.timedelta(minutes=30 * i) for i in range(len(payloads))], pa.timestamp("us")),
        "data": pa.array(payloads, pa.binary()),
    })
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    pq.write_table(table, f"{src}/stream_records.parquet")
    work = f"{scratch_dir}/work"
    archive = run_archive(spark, src, work)
    run_archive(spark, src, work)  # a restart from the checkpoints finds nothing new
    stats = {(r.archive, r.hour, r.error_type): (r.records, r.bytes) for r in jobs.archive_stats(spark, archive).collect()}
    assert sum(v[0] for k, v in stats.items() if k[0] == "raw") == len(payloads)
    assert sum(v[1] for k, v in stats.items() if k[0] == "raw") == sum(len(p) for p in payloads)
    assert stats[("errors", "10", "invalid_utf8")] == (1, 2)
    assert sum(v[0] for k, v in stats.items() if k[0] == "errors") == 4
    raw = jobs.read_archive(spark, archive, "raw")
    assert sorted(bytes(r.data) for r in raw.collect()) == sorted(payloads)
    assert {(r.year, r.month, r.day) for r in raw.collect()} == {("2026", "03", "01")}
    errors = jobs.read_archive(spark, archive, "errors")
    assert sorted(bytes(r.data) for r in errors.collect()) == sorted([b"\xff\xfe", b"[1]", b"plain", b"line\nbreak"])
    files = [f"{folder}/{n}" for folder, _, names in os.walk(f"{archive}/raw/year=2026") for n in names if n.endswith(".gz")]
    lines = [line for name in files for line in gzip.open(name).read().splitlines()]
    assert sorted(map(base64.b64decode, lines)) == sorted(payloads)


def test_archive_counts_come_from_the_files(spark, scratch_dir):
    rows = [(b"a\nb", "2026", "03", "01", "10"), (b"", "2026", "03", "01", "10"), (b"c", "2026", "03", "01", "11")]
    frame = spark.createDataFrame(rows, "data binary, year string, month string, day string, hour string")
    frame = frame.select(jobs.archive_line(), *jobs.ARCHIVE_KEYS)
    for hour in ("10", "11"):
        frame.where(F.col("hour") == hour).write.mode("append").partitionBy(*jobs.ARCHIVE_KEYS).text(f"{scratch_dir}/raw")
        found = {r.hour: (r.records, r.bytes) for r in jobs.archive_stats(spark, scratch_dir, errors=False).collect()}
        assert found == {h: n for h, n in {"10": (2, 3), "11": (1, 1)}.items() if h <= hour}


def _decoded(spark, payloads):
    rows = decode.with_decoded(_records(spark, payloads)).orderBy("seq").select("decoded.*").collect()
    assert len(rows) == len(payloads)
    return rows


def _python_fields(data: bytes) -> tuple:
    """The type and the typed fields of a payload that is a JSON object, by Python's reader."""
    value = json.loads(data)
    kind = value.get("type", "unknown")
    out = [kind if isinstance(kind, str) else None]
    for name, wanted in decode.FIELDS:
        v = value.get(name)
        number = isinstance(v, (int, float)) and not isinstance(v, bool)
        if wanted == "text":
            out.append(v if isinstance(v, str) else None)
        elif wanted == "int":
            out.append(v if number and isinstance(v, int) and -(2**63) <= v < 2**63 else None)
        else:
            out.append(str(float(v)) if number else None)
    return tuple(out)


def _spark_fields(row) -> tuple:
    return (row.record_type, *[str(row[n]) if k == "number" and row[n] is not None else row[n] for n, k in decode.FIELDS])


def test_damaged_payloads_are_judged_like_python_json(spark):
    """Payloads made up for this test, each with a few characters inserted, removed or swapped."""
    samples = [
        '{"type":"order","order_id":12,"amount":-1.50e2,"status":"a\\"b: \\\\","x":[1,{"y":null}]}',
        '{"order_id":"12","type":12,"amount":"NaN","customer_id":true,"sku":["a", "b"],"email":"true"}',
        '{"amount":NaN,"status":null,"type":"pro\\u0064uct","quantity":3.0,"product_id":9223372036854775808}',
        ' {"amount":-Infinity,"type":{},"ts":"~é\u2028","t\\u0079pe":"customer"} ', "[1,2]", '"a"', "{}", "-0",
    ]
    rng = random.Random(7)
    payloads = [s.encode() for s in samples]
    for _ in range(4000):
        text = list(rng.choice(samples))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choice(["", *'"\\{}[],:0.+-eINFa~ \n\x01\x0b\ufeff', "true", '"k":', "Infinity", "+INF", "-INF"])
        payloads.append("".join(text).encode())
    valid = 0
    for data, row in zip(payloads, _decoded(spark, payloads)):
        expected = _python_outcome(data)
        if expected in decode.ERROR_TYPES:
            assert row.error_type == expected, data
        else:
            valid += 1
            assert row.error_type is None, data
            assert _spark_fields(row) == _python_fields(data), data
    assert 300 < valid < 3000


def test_very_long_parts_are_valid(spark):
    number, long = b"9" * 5000, b"k" * 60_000
    rows = _decoded(spark, [
        b'{"type":"order","order_id":7,"amount":' + number + b"}",
        b'{"type":"order","order_id":7,"' + long + b'":1,"status":"' + long + b'"}',
        b'"' + b'\\"' * 400_000,
    ])
    assert [(r.error_type, r.record_type, r.order_id) for r in rows] == [(None, "order", 7)] * 2 + [("invalid_json", None, None)]
    assert rows[0].amount is None
    assert rows[1].status == long.decode()


@pytest.mark.parametrize("depth", [10, 10_000, 200_000])
def test_deeply_nested_values(spark, depth):
    nested = '[{"k \\" ]":' * depth + '"}"' + "}]" * depth
    broken = (nested[:-1], nested + "]", nested + "1", nested.replace('"}"', "}"), nested.replace('"}"', '"}'), nested.replace('"}"', "1,"))
    texts = (f'{{"type":"order","deep":{nested},"order_id":7}}', f'{{"type":{nested}}}', f'{{"status":{nested}}}', nested, *broken)
    rows = _decoded(spark, [t.encode() for t in texts])
    assert [(r.error_type, r.record_type) for r in rows[:4]] == [(None, "order"), (None, None), (None, "unknown"), ("not_an_object", None)]
    assert rows[0].order_id == 7
    assert {r.error_type for r in rows[4:]} == {"invalid_json"}


def test_decoding_needs_no_python(spark, capsys):
    decode.decode_json(_records(spark, [b"{}"])).explain("formatted")
    assert "EvalPython" not in capsys.readouterr().out


def test_stream_queries_agree_on_table(spark, data_root):
    folder = f"{data_root}/odd"
    outcomes = {r.outcome: r.records for r in streams.stream_processing_job(spark, folder).collect()}
    records = spark.read.parquet(f"{folder}/stream_records.parquet")
    assert sum(outcomes.values()) == records.select("stream_name", "shard_id", "seq").distinct().count()
    hourly = streams.stream_hourly_type_counts(spark, folder).agg(F.sum("deliveries")).first()[0]
    assert hourly == records.count()
    archived = streams.stream_archive(spark, folder).agg(F.sum("records"), F.sum("bytes")).first()
    assert tuple(archived) == tuple(records.agg(F.count(F.lit(1)), F.sum(F.octet_length("data"))).first())
    assert streams.stream_source(spark, folder).count() == records.count()


@pytest.mark.parametrize("enabled", [True, False])
def test_transform_hook_switch(spark, enabled):
    records = _records(spark, [b"{}", b"[1]"])
    out = streams.transform_hook(records, streams.default_delivery_transform, enabled)
    assert ("processed_at" in out.columns) is enabled
    assert out.count() == (1 if enabled else 2)


def test_compaction_keeps_the_latest_rows(spark, scratch_dir):
    out = jobs.ProcessingSinks(scratch_dir)

    def record(seq, minutes, email):
        payload = ('{"type":"customer","customer_id":1,"email":"%s"}' % email).encode()
        return spark.createDataFrame([(seq, "transactions", "s0", "k", T0 + dt.timedelta(minutes=minutes), payload)],
                                     RECORD_SCHEMA)

    jobs.process_batch(record(1, 0, "a@x.test"), 0, out)
    jobs.process_batch(record(2, 5, "b@x.test"), 1, out)
    jobs.compact_profiles(spark, out)
    jobs.compact_profiles(spark, out)
    jobs.process_batch(record(3, 1, "older@x.test"), 2, out)
    assert [p.email for p in jobs.customer_profiles(spark, out).collect()] == ["b@x.test"]
    jobs.process_batch(record(4, 9, "c@x.test"), 3, out)
    assert [p.email for p in jobs.customer_profiles(spark, out).collect()] == ["c@x.test"]


def test_late_points_revise_their_own_alarm_period(spark, scratch_dir):
    schema = ("ts timestamp_ntz, namespace string, metric_name string, dim_name string, dim_value string, "
              "value double, unit string, received_at timestamp_ntz")

    def points(rows):
        return spark.createDataFrame(
            [(ts, "DataQuality", m, "Pipeline", "Production", v, "Count", ts + dt.timedelta(days=lag))
             for ts, m, v, lag in rows], schema)

    jobs.alarm_batch(points([(T0, "FailedTests", 0.0, 0), (T0 + dt.timedelta(minutes=10), "StaleData", None, 0)]),
                     0, scratch_dir)
    first = {(r.alarm_name, r.window_start): (r.value, r.state) for r in jobs.alarm_table(spark, scratch_dir).collect()}
    assert first[("data-quality-failures", T0)] == (0.0, "OK")
    assert first[("data-freshness-check", T0)] == (None, "OK")
    # Points for the same periods arrive three days late, in a later micro-batch.
    jobs.alarm_batch(points([(T0 + dt.timedelta(minutes=2), "FailedTests", 2.0, 3), (T0, "StaleData", 1.0, 3)]),
                     1, scratch_dir)
    jobs.alarm_batch(points([(T0 + dt.timedelta(minutes=2), "FailedTests", 2.0, 3), (T0, "StaleData", 1.0, 3)]),
                     1, scratch_dir)
    later = {(r.alarm_name, r.window_start): (r.value, r.state) for r in jobs.alarm_table(spark, scratch_dir).collect()}
    assert later[("data-quality-failures", T0)] == (2.0, "ALARM")
    assert later[("data-freshness-check", T0)] == (1.0, "ALARM")


def test_error_filter_runs_on_a_stream(spark, data_root, scratch_dir):
    from lakeshore.operators import monitoring

    folder = f"{data_root}/sf0.01"
    seen = []

    def handle(df, bid):
        seen.extend(tuple(r) for r in df.collect())

    stream = file_stream(spark, folder, "app_logs.parquet")
    run_batches(monitoring.error_log_filter(stream), handle, f"{scratch_dir}/ckpt")
    batch = monitoring.error_log_filter(spark.read.parquet(f"{folder}/app_logs.parquet"))
    assert sorted(seen, key=repr) == sorted((tuple(r) for r in batch.collect()), key=repr)


def test_periodic_compaction_keeps_results(spark, scratch_dir):
    from lakeshore.plans.streams import run_processing

    src = f"{scratch_dir}/in"
    os.makedirs(src)
    base = [p for p, _ in PAYLOADS]
    for n in range(3):
        _write_file(spark, src, n, base)
    schema = spark.read.parquet(f"{src}/stream_000.parquet").schema

    def run(work, every):
        out = run_processing(spark, file_stream(spark, src, "stream_*.parquet", schema, max_files_per_trigger=1),
                             work, compact_every=every)
        profiles = jobs.customer_profiles(spark, out).drop("processed_at")
        inventory = jobs.product_inventory(spark, out).drop("processed_at")
        return sorted(profiles.collect()), sorted(inventory.collect())

    assert run(f"{scratch_dir}/a", 2) == run(f"{scratch_dir}/b", None)
    assert os.path.exists(f"{scratch_dir}/a/sinks/customers/_snapshots")
