"""Helpers shared by the corpus operators: stored intermediate tables and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder on shared storage and read back.

    This cuts the lineage: losing an executor later costs a reread, not a recomputation.
    """
    path = session.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` with the columns of ``right`` for the same ``doc_id`` and ``text_hash``.

    A NULL id equals a NULL id. The hash keeps apart rows that repeat an id with another text.
    """
    other = right.withColumnsRenamed({"doc_id": "__doc_id", "text_hash": "__text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("text_hash") == F.col("__text_hash"))
    return left.join(other, same, how).drop("__doc_id", "__text_hash")


def attach(docs: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Every column of ``docs`` with those of ``found`` for the same document, named ``__NAME__``.

    Works whatever other columns ``docs`` has.
    """
    other = found.select(*[F.col(c).alias(f"__{c}__") for c in found.columns])
    same_text = F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == other["__text_hash__"]
    return docs.join(other, docs["doc_id"].eqNullSafe(other["__doc_id__"]) & same_text, how)
