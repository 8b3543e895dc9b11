"""Exact duplicates against grouping in plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import exact_dedup

SCHEMA = "doc_id long, text string"


def expected_copies(rows):
    digests = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest() for _, text in rows]
    groups = {}
    for (doc_id, _), digest in zip(rows, digests):
        groups.setdefault(digest, []).append(doc_id)
    return [(i, min(groups[d]), len(groups[d]), i == min(groups[d]), d) for (i, _), d in zip(rows, digests)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\x0bb", "a b", " a b", "é" * 50_000]
    texts += ["the same\nnotice"] * 400 + ["the same  notice"] * 100
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(7))) for _ in range(500)]
    ids = rng.sample(range(-10_000, 10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("share", [0.5, 0.1, 0.001])
def test_copies_are_grouped_whatever_is_split_off(spark, rows, share):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({c: F.lit(1) for c in ("place", "stays", "text_sha256")})
    found = [tuple(r) for r in exact_dedup.find_copies(docs, share).collect()]
    assert sorted(found) == sorted(expected_copies(rows))


def test_frequent_digests_hold_every_text_above_the_share(spark, rows):
    digests = spark.createDataFrame(rows, SCHEMA).select(
        exact_dedup.text_digest().alias("text_sha256"), F.struct("doc_id").alias("place")
    )
    found = {r.text_sha256: (r.group_size, r.stays.doc_id) for r in exact_dedup.frequent_digests(digests, 0.02).collect()}
    groups = {digest: (size, keep) for _, keep, size, _, digest in expected_copies(rows)}
    assert {d for d, (size, _) in groups.items() if size > 0.02 * len(rows)} <= set(found)
    assert all(groups[d] == found[d] for d in found) and len(found) <= 50


def test_repeated_and_missing_ids_leave_one_row(spark):
    rows = [(None, "x"), (3, "x"), (3, "x"), (3, "y"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_dedup.find_copies(docs).where("kept").select("doc_id", "keep_id", "group_size").collect()
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, found), key=key) == [(3, 3, 1), (3, 3, 3), (None, None, 2)]
    kept = exact_dedup.without_copies(docs.withColumn("group_size", F.lit("own")))
    assert kept.columns == ["doc_id", "text", "group_size"]
    assert sorted((r.doc_id, r.text or "") for r in kept.where("doc_id = 3").collect()) == [(3, "x"), (3, "y")]
    assert kept.count() == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(docs).count() == 0 and exact_dedup.without_copies(docs).count() == 0
