"""From raw documents to packed training sequences, in stages.

Each stage reads what the one before it wrote, so a lost executor or a failed stage never costs
the stages before. ``python corpus_pipeline.py ROOT`` runs them over a folder of tables.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from lakeshore import session
from lakeshore.llm import packing, personal_data, quality_rules, simhash, suffix_dedup
from lakeshore.llm.common import attach, stored
from lakeshore.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judge(docs, read_table(spark, sf_dir, "labels"))
    kept = judged.where("kept").select("doc_id", "text_hash").distinct()
    return attach(docs, kept, "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=4, max_distance=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share, from 250 bytes on: about fifty short words."""
    return suffix_dedup.without_repeats(docs, length=250)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced."""
    return personal_data.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, with their place in the training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], capacity=1024, end_id=2, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(session.configure(SparkSession.builder.getOrCreate()), sys.argv[1]).show()
