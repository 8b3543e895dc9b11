"""Best-fit packing of tokenized documents into training sequences of a fixed size.

Documents are tokenized where they lie; only the lengths of their pieces go on. Packing is a
bulk-synchronous best fit, longest pieces first:

- Pieces and gaps are sorted into ranges of equal size. There are at most ``capacity`` of either,
  however large the corpus, so a sweep over the ranges is a small table.
- A sweep takes the longest unplaced range and its successor among the gaps: the smallest gap that
  holds it. The two ranges are matched piece by piece in order of rank, the filled gaps shrink,
  and the sweep goes on with what is left until every range is placed.
- Ranks within a range are handed out in parallel over buckets of documents, and every piece then
  reads its place off the matched ranges.

The result is that of best-fit decreasing on the single pieces.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

#: Pieces per bucket in which ranks are counted one after the other.
BUCKET_ROWS = 50_000
#: Word encodings that a Python worker remembers.
CACHE_WORDS = 400_000
#: Characters of the longest word it remembers. Text without spaces is one word, and would fill the memory.
LONGEST_WORD = 100

_RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's one special token; its id is the first one behind the ranks.
_SPECIAL_TOKEN = "<|endoftext|>"
#: The pattern by which the vocabulary's byte-pair encoding splits text into words.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class WordEncoder(dict):
    """Byte-pair encoding with a memory for words; ids are packed as 32-bit numbers.

    The encoding always starts a new word at a space before visible text, so what stands between
    such spaces is encoded on its own and remembered.
    """

    _inner_gap = re.compile(r" \s")

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, _RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-pairs", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special_id = np.array([len(ranks)], dtype="<u4").tobytes()

    def packed(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_WORD:
            return self.packed(" " + word)
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = self.packed(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if self._inner_gap.search(text):
            return self.packed(text)
        first, *rest = text.split(" ")
        return self.packed(first) + b"".join(map(self.__getitem__, rest))

    def encode_with_special(self, text: str) -> bytes:
        """The ids of ``text``, in which the special token's string stands for that token."""
        return self.special_id.join(map(self.encode, text.split(_SPECIAL_TOKEN)))


@functools.cache
def encoder_of(folder: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(folder)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every document.

    A document is its ids and ``end_id``. One longer than ``capacity`` is cut so that every piece
    but the first is full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(tokenizer_dir)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode_with_special(text or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    data = ids[4 * a : 4 * b]
                    row = (doc_id, piece, a, b - a, zlib.crc32(data))
                    rows.append((*row, np.frombuffer(data, dtype="<i4")) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            yield pd.DataFrame(rows, columns=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(cut, schema + ", ids array<int>" * with_ids)


def match_ranges(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ranges of equal pieces.

    ``counts`` gives the number of pieces per length. Returns rows ``length, first_rank, last_rank,
    sequence, per_sequence, offset``: the pieces with these ranks fill sequences from ``sequence``
    on, ``per_sequence`` in each, the first one at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    opened = 0
    matches = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), capacity)
            fits = gap // length
            if gap == capacity:
                first, sequences = opened, -(-left // fits)
                opened += sequences
            else:
                first, sequences = gaps[gap].pop()
            placed = min(left, sequences * fits)
            matches.append((length, rank, rank + placed - 1, first, fits, capacity - gap))
            full, rest = divmod(placed, fits)
            for at, n, used in ((first, full, fits), (first + full, int(rest > 0), rest)):
                if n:
                    gaps.setdefault(gap - used * length, []).append((at, n))
            untouched = sequences - full - (rest > 0)
            if untouched:
                gaps[gap].append((first + sequences - untouched, untouched))
            rank, left = rank + placed, left - placed
    return matches


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 within each length without gathering a length."""
    buckets = total // BUCKET_ROWS + 1
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = keyed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (
        keyed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("place"))
        .drop("bucket", "place", "before")
    )


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if asked
    for, its ``ids``. The string of the vocabulary's special token becomes that token. ``offset`` is the place in the sequence; sequences have no gaps before their
    end. A NULL or empty text is a document of only ``end_id``. Rows that repeat a document are
    packed once each. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_dir, capacity, end_id, with_ids), "token-pieces")
    # One row per length: at most ``capacity`` of them.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    matches = spark.createDataFrame(
        match_ranges(counts, capacity),
        "length long, first_rank long, last_rank long, sequence long, per_sequence long, at long",
    )
    places = matches.groupBy("length").agg(
        F.collect_list(F.struct("first_rank", "last_rank", "sequence", "per_sequence", "at")).alias("places")
    )
    own = F.filter("places", lambda p: F.col("rank").between(p["first_rank"], p["last_rank"]))[0]
    return (
        ranked(pieces, sum(counts.values()))
        .join(F.broadcast(places), "length")  # at most ``capacity`` rows
        .withColumn("p", own)
        .withColumn("nth", F.col("rank") - F.col("p.first_rank"))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("p.sequence") + F.floor(F.col("nth") / F.col("p.per_sequence"))).alias("sequence_id"),
            (F.col("p.at") + F.col("nth") % F.col("p.per_sequence") * F.col("length")).alias("offset"),
            *["ids"] * with_ids,
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the training sequences of pieces packed ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
