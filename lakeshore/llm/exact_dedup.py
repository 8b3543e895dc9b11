"""Exact duplicates: documents whose texts are equal up to white space.

Texts are compared by the SHA-256 of their normalised form, so only digests travel. A text copied into a
large share of all documents would send all those rows to one task. Such digests are split off first:

- The Misra-Gries algorithm (``DataFrame.freqItems``) reads the digests once and keeps a fixed number of
  counters. It misses no digest above the given share, but may name others.
- An exact count of those few candidates verifies them and finds the document that stays.
- The verified digests are broadcast: their rows are decided where they lie, without a shuffle.

The remaining digests, each below the share, go through an ordinary shuffle. Everything runs in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored, text_of


def text_digest() -> Column:
    """Hex SHA-256 of the text with every run of white space as one space; NULL reads as empty."""
    return F.sha2(F.regexp_replace(text_of(), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_digests(rows: DataFrame, share: float) -> DataFrame:
    """``text_sha256, group_size, stays``: digests of at least two rows, among them all above ``share``.

    There are at most ``1 / share`` of them.
    """
    candidates = rows.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    return (
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.min("place").alias("stays"))
        .where("group_size > 1")
    )


def find_copies(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of equal texts, the row with the smallest ``doc_id`` stays; a NULL id comes last. Of rows that repeat
    both id and text, one stays. NULL, and a text of white space, are compared like any other text: NULL
    equals the empty text. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    ``share`` is the share of all rows from which on a text must be split off; it bounds the broadcast to
    ``1 / share`` rows.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(text_digest().alias("text_sha256"), place.alias("place")), "text-digests")
    frequent = F.broadcast(stored(frequent_digests(rows, share), "frequent-digests"))
    same = Window.partitionBy("text_sha256")
    rest = rows.join(frequent, "text_sha256", "left_anti").select(
        "text_sha256", "place", F.count(F.lit(1)).over(same).alias("group_size"), F.min("place").over(same).alias("stays")
    )
    return rows.join(frequent, "text_sha256").select(rest.columns).union(rest).select(
        F.col("place.doc_id").alias("doc_id"), F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("place.row") == F.col("stays.row")).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame, share: float = 0.001) -> DataFrame:
    """``docs`` with one row for each different text, all its columns as they were."""
    kept = find_copies(docs, share).where("kept").select(F.col("doc_id").alias("__kept_id__"), F.col("text_sha256").alias("__kept_text__"))
    keyed = docs.withColumn("__digest__", text_digest())
    same = F.col("doc_id").eqNullSafe(F.col("__kept_id__")) & (F.col("__digest__") == F.col("__kept_text__"))
    return keyed.dropDuplicates(["doc_id", "__digest__"]).join(kept, same, "left_semi").select(docs.columns)
