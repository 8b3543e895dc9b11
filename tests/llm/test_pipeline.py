"""All stages of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import packing


def test_all_stages(spark, scratch_dir):
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 7))) for _ in range(n))
    shared = words(60)
    clean = [words(120) for _ in range(20)]
    notices = [f"{words(100)} {shared} {words(100)}" for _ in range(8)]
    private = words(80) + " write to jane@example.org today"  # an invented address
    texts = [*clean, *notices, clean[0], private, "too short", None]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch_dir)
    pieces = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda p: p["ids"]))
    encoding = packing.encoder_of(os.environ["TOKENIZER_DIR"]).encoding
    found = {r.doc_id: r.ids for r in packed.groupBy("doc_id").agg(pieces.alias("ids")).collect()}
    assert all(ids[-1] == 2 for ids in found.values())
    found = {doc_id: encoding.decode(ids[:-1]) for doc_id, ids in found.items()}
    assert sorted(found) == [*range(28), 29]
    assert [found[i] for i in range(20)] == clean
    assert not any(shared[20:-20] in found[i] for i in range(20, 28))
    assert all(found[i].startswith(notices[i - 20][:300]) for i in range(20, 28))
    assert "jane@example.org" not in found[29]
