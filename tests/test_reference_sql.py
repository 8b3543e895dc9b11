"""Every query that has reference SQL gives the same multiset of rows as DuckDB running it.

The reference SQL of a query ``name`` is the constant ``NAME_SQL`` beside its function.
"""

from __future__ import annotations

import inspect

import pytest

from lakeshore.plans import jobs, lake, marts, monitoring, quality, streams
from tests.compare import assert_same

MODULES = (jobs, lake, marts, monitoring, quality, streams)


def _cases():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql:
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("fn,sql", list(_cases()))
def test_matches_reference_sql(spark, data_root, scale, fn, sql):
    folder = f"{data_root}/{scale}"
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("fn,sql", list(_cases()))
def test_matches_reference_sql_on_odd_rows(spark, data_root, fn, sql):
    folder = f"{data_root}/odd"
    assert_same(fn(spark, folder), folder, sql)
