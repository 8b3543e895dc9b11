"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a substring of ``length`` bytes that also starts anywhere else, in the same
document or another, is removed. Repeats are judged on the input, so all occurrences go.

A corpus does not fit in one index, so it is cut where repeats can be found independently:

1. Each window of ``length`` bytes is assigned to an anchor: its substring of half that length with
   the smallest hash. Equal windows have equal anchors at equal offsets. Consecutive windows with
   one anchor make a segment, and only segments whose anchor occurs again can hold a repeat.
2. Segments that are equal as a whole are counted by hash: every window of such a segment repeats.
3. Different segments around one anchor repeat in part. They go, once each, into blocks by anchor;
   a run-length BWT index of each block (``run_index``) yields the matching statistics that mark
   the repeated windows.
4. An anchor with more different segments than ``group_limit`` (a passage that is copied into
   countless documents) would overload one block. Its windows are counted one by one instead, by
   a 128-bit hash with partial counts per task, which gives the same answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import attach, join_documents, stored, text_of
from lakeshore.llm.run_index import repeated_starts

#: Bytes of text per numpy pass; positions within a pass take 22 bits.
CHUNK_BYTES = 1 << 21
POSITION_BITS = 22
#: Bytes of different segments per index block.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, ... modulo 2**64."""
    out = np.ones(count, dtype=np.uint64)
    filled, power = 1, base
    while filled < count:
        more = min(filled, count - filled)
        out[filled : filled + more] = out[:more] * np.uint64(power)
        filled, power = filled + more, power * power % (1 << 64)
    return out


class Anchors:
    """Finds the segments of texts: runs of windows that share an anchor."""

    def __init__(self, length: int):
        self.length = length
        self.anchor_bytes = max(1, length // 2)
        size = max(CHUNK_BYTES, 2 * length) + 2
        self.up = _powers(_MULTIPLIER, size)
        self.down = _powers(pow(_MULTIPLIER, -1, 1 << 64), size)

    def segments(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, first window and last window of each segment of ``text``.

        ``text`` holds at most one chunk.
        """
        n, k = len(text), self.anchor_bytes
        if n < self.length:
            return (np.empty(0, np.int64),) * 3
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[text] * self.up[:n], out=sums[1:])
        hashes = (sums[k:] - sums[:-k]) * self.down[: n - k + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # The position in the low bits makes the smallest value also name the leftmost anchor.
        low = np.uint64((1 << POSITION_BITS) - 1)
        smallest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        span, reach = self.length - k + 1, 1
        while 2 * reach <= span:
            smallest = np.minimum(smallest[:-reach], smallest[reach:])
            reach *= 2
        if span > reach:
            smallest = np.minimum(smallest[: reach - span], smallest[span - reach :])
        anchor = (smallest & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        last = np.append(first[1:], len(anchor)) - 1
        return hashes[anchor[first]].view(np.int64), first, last

    def of_document(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The segments of a document of any size, read in overlapping chunks.

        A segment that a chunk border cuts in two is joined again.
        """
        text = np.frombuffer(data, dtype=np.uint8)
        if len(text) <= CHUNK_BYTES:
            return self.segments(text)
        parts = []
        step = CHUNK_BYTES - self.length + 1
        for at in range(0, len(text) - self.length + 1, step):
            anchor, first, last = self.segments(text[at : at + CHUNK_BYTES])
            if parts and len(parts[-1][0]) and parts[-1][0][-1] == anchor[0]:
                parts[-1][2][-1] = last[0] + at
                anchor, first, last = anchor[1:], first[1:], last[1:]
            parts.append((anchor, first + at, last + at))
        return tuple(np.concatenate(x) for x in zip(*parts))


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, anchor, first, last, content`` for every segment of every document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch["text"]):
                data = text.encode("utf-8")
                anchor, first, last = anchors.of_document(data)
                view = memoryview(data)
                content = [digest(view[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
                found.append((anchor, first, last, np.array(content, dtype=np.uint64).view(np.int64)))
                rows.append(np.full(len(anchor), row))
            if found:
                rows = np.concatenate(rows)
                columns = dict(zip(("anchor", "first", "last", "content"), map(np.concatenate, zip(*found))))
                ids = batch[["doc_id", "text_hash"]].iloc[rows].reset_index(drop=True)
                yield ids.assign(**columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        find, f"doc_id {id_type}, text_hash long, anchor long, first int, last int, content long"
    )


def _cut_segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``anchor, content, data``: the bytes of the segments ``wanted``, one occurrence each."""
    per_document = wanted.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("anchor", "content", "first", "last")).alias("cuts")
    )
    with_text = join_documents(docs, per_document).select("text", "cuts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, cuts in zip(batch["text"], batch["cuts"]):
                data = text.encode("utf-8")
                yield pd.DataFrame({
                    "anchor": [c["anchor"] for c in cuts],
                    "content": [c["content"] for c in cuts],
                    "data": [data[c["first"] : c["last"] + length] for c in cuts],
                })

    return with_text.mapInPandas(cut, "anchor long, content long, data binary").dropDuplicates(["anchor", "content"])


def _runs(starts: np.ndarray) -> list[dict]:
    """Ascending positions as maximal runs."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return [
        {"from_": a, "to": b}
        for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, -1)].tolist())
    ]


_RUNS = "anchor long, content long, runs array<struct<from_:int,to:int>>"


def _indexed_repeats(segments: DataFrame, blocks: int, length: int) -> DataFrame:
    """The repeated windows of each segment, found with one run-length index per block of anchors."""

    def search(block: pd.DataFrame) -> pd.DataFrame:
        starts = repeated_starts(block["data"].tolist(), length)
        found = block[["anchor", "content"]].assign(runs=[_runs(s) for s in starts])
        return found[found["runs"].map(len) > 0]

    keyed = segments.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)))
    return keyed.groupBy("block").applyInPandas(search, _RUNS)


def _counted_repeats(segments: DataFrame, length: int) -> DataFrame:
    """The repeated windows of each segment, found by counting every window's hash."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for anchor, content, data in zip(batch["anchor"], batch["content"], batch["data"]):
                view = memoryview(data)
                hashes = [digest(view[i : i + length]) for i in range(len(data) - length + 1)]
                yield pd.DataFrame({"anchor": anchor, "content": content, "at": range(len(hashes)), "window": hashes})

    each = segments.mapInPandas(windows, "anchor long, content long, at int, window binary")
    repeated = each.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    hits = each.join(repeated, "window", "left_semi")
    return hits.groupBy("anchor", "content").agg(
        F.collect_list(F.struct(F.col("at").alias("from_"), F.col("at").alias("to"))).alias("runs")
    )


def repeated_windows(docs: DataFrame, length: int, group_limit: int) -> DataFrame:
    """``doc_id, text_hash, runs``: per document the runs of positions where a repeated window starts."""
    segments = stored(_segments(docs, length), "segments")
    again = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = stored(segments.join(again, "anchor", "left_semi"), "shared-segments")
    different = shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("one"),
    )
    variants = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    partial = different.join(variants, "anchor").select("anchor", "content", "variants", "one.*")
    cut = stored(_cut_segments(docs, partial, length).join(variants, "anchor"), "cut-segments")
    size = cut.agg(F.sum(F.length("data"))).first()[0] or 0
    found = _indexed_repeats(cut.where(F.col("variants") <= group_limit), size // BLOCK_BYTES + 1, length).unionByName(
        _counted_repeats(cut.where(F.col("variants") > group_limit), length)
    )
    whole = different.where("copies > 1").select("anchor", "content", F.lit(True).alias("whole"))
    marked = found.join(whole, ["anchor", "content"], "full")
    own = F.when(F.col("whole"), F.array(F.struct(F.col("first").alias("from_"), F.col("last").alias("to")))).otherwise(
        F.transform("runs", lambda r: F.struct((r.from_ + F.col("first")).alias("from_"), (r.to + F.col("first")).alias("to")))
    )
    return (
        shared.join(marked, ["anchor", "content"])
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_list(own)).alias("runs"))
    )


def removed_spans(runs: list, length: int) -> list[tuple[int, int]]:
    """Maximal byte spans, end exclusive, covered by windows that start in ``runs``."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["from_"], r["to"] + length) for r in runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept_bytes(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    cuts = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _repeats_of(docs: DataFrame, length: int, group_limit: int) -> DataFrame:
    texts = docs.select("doc_id", text_of().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    return repeated_windows(texts, length, group_limit)


def without_repeats(docs: DataFrame, length: int = 400, group_limit: int = 2000) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; see ``remove_repeats``.

    A character that lost only some of its bytes goes as a whole. A NULL text stays NULL.
    """

    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([
            text if own is None else kept_bytes(text.encode("utf-8"), removed_spans(own, length)).decode("utf-8", "ignore")
            for text, own in zip(texts, runs)
        ], dtype=object)

    text = F.pandas_udf(cut, "string")(docs["text"], F.col("__runs__"))
    found = attach(docs, _repeats_of(docs, length, group_limit))
    return found.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def remove_repeats(docs: DataFrame, length: int = 400, group_limit: int = 2000) -> DataFrame:
    """What removing every byte covered by a repeated substring of ``length`` UTF-8 bytes leaves.

    Returns per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and
    ``kept_sha256``, the hash of the remaining bytes.

    A NULL text is read as empty; shorter texts than ``length`` stay whole. Rows that repeat a
    document are further copies of it, so their text goes from all of them. An empty table gives an
    empty result, and other columns of ``docs`` are ignored.
    """
    joined = attach(docs, _repeats_of(docs, length, group_limit)).select(
        docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"), F.col("__runs__").alias("runs")
    )

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                data = text.encode("utf-8")
                spans = removed_spans([] if runs is None else runs, length)
                kept = kept_bytes(data, spans)
                rows.append((doc_id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInPandas(remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
