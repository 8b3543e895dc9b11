"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "raw_orders",
    "raw_customers",
    "landed_orders",
    "order_status_log",
    "stream_records",
    "metric_points",
    "app_logs",
    "data_freshness_log",
    "dashboard_metrics",
    "lake_objects",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, int):
        return (2, f"{float(v):.9g}") if abs(v) < 2**53 else (2, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, dt.datetime.combine(v, dt.time()).isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (4, bytes(v).hex())
    if isinstance(v, dict):
        return (5, repr(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(v.asDict(recursive=True) if hasattr(v, "asDict") else v for v in r))
    return out


def assert_same(df, folder: str, sql: str):
    names, expected = duckdb_rows(folder, sql)
    got = spark_rows(df)
    assert list(df.columns) == names, (df.columns, names)
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
