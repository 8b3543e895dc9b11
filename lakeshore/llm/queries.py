"""Named queries of the corpus operators over a folder of tables.

Each takes ``(spark, root)``, where ``root`` holds ``documents``, ``labels``, ``pages`` and ``embeddings``
as ``{name}.parquet``, works on every row and every whole text, and returns one row per document,
page, piece or hit. Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (
    alignment, credentials, exact_dedup, html_text, language_id, packing, personal_data, piece_codec, quality_rules, simhash, suffix_dedup, vector_search,
)
from lakeshore.llm.spans import count_kind, listed
from lakeshore.sources.tables import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing every repeated 400-byte passage leaves of each document."""
    found = suffix_dedup.remove_repeats(read_table(spark, root, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, by inner product."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts, positions, and the words that reveal an identifier."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.concat("spans", "terms")).alias("spans"),
        F.size("terms").cast("long").alias("n_revealing"),
    )


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Subword ids of each document, and whether they decode to its exact text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode(read_table(spark, root, "documents"), model)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"], capacity=1024, end_id=2)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, root, "pages")
    return html_text.extract_text(pages, html_text.train_labeller(pages))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_distance=4)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them; ``held_out`` marks the rest."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document's text, and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.drop("text_hash")


def leaked_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts, positions, how many look live or copied, and how far each is spread."""
    found = credentials.find_credentials(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in credentials.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "n_live", "n_examples", "spread",
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    return exact_dedup.find_copies(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return alignment.align_corpus(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
