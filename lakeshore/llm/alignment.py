"""Alignment of two tokenizers over a corpus: which tokens of one stand where tokens of the other stand.

Both tokenizers cut the same bytes. Where tokens of both end together, the text falls into groups; all
tokens of a group are linked. How many documents link two ids says how well they correspond.

The work runs on Arrow tables of some hundred kilobytes of text each. Token lists are flattened with the
index of their document, running sums of token sizes give each token's end in its document, and a hash join
on document and end finds the shared ends. About a megabyte of text is a part. It names its different id pairs
once, with the number of its documents that hold them. Spark adds up these partial counts, and sends back to
each part the counts of its own pairs only.

Every row that is stored or shuffled belongs to one document and grows with that document alone, so what a
task holds at a time does not grow with the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored
from lakeshore.llm.packing import CACHE_WORDS, LONGEST_WORD, WordEncoder

#: Text bytes of a part. A longer document is a part of its own.
PART_BYTES = 1_000_000
#: Text bytes that are aligned at a time. The tables in between take several hundred times as much memory.
STEP_BYTES = 200_000
#: Rows whose texts are taken out of an Arrow batch at a time.
_ROWS = 100

_PIECE_FILE = "piece_bpe_32k.model"
#: Spark already runs one worker per core.
_INNER = {"join_type": "inner", "use_threads": False}
_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


class PieceEncoder(dict):
    """SentencePiece ids with a memory for words; ids are packed as 32-bit numbers.

    No piece has a space after another character, so words behind single spaces are encoded on their own.
    """

    _gap = re.compile(r"^ |  | $|▁")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def token_bytes(self) -> list[bytes]:
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def packed(self, text: str) -> bytes:
        return np.array(self.model.encode(text, num_threads=1), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_WORD:
            return self.packed(word)
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = self.packed(word)
        return ids

    def encode(self, text: str) -> bytes:
        return self.packed(text) if self._gap.search(text) else b"".join(map(self.__getitem__, text.split(" ")))


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and the decimal text of their ids."""

    def __init__(self, folder: str):
        self.a, self.b = WordEncoder(folder), PieceEncoder(os.path.join(folder, _PIECE_FILE))
        self.bytes_a = pa.array([self.a.encoding.decode_single_token_bytes(i) for i in range(self.a.encoding.n_vocab)], pa.binary())
        self.bytes_b = pa.array(self.b.token_bytes(), pa.binary())
        # Each id followed by a comma, or by what ends its side of a group.
        self.names = pa.array(
            [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;"]
        )


@functools.cache
def tokenizers_of(folder: str) -> Tokenizers:
    """One pair of tokenizers per Python worker, so that later tasks know the words of earlier ones."""
    return Tokenizers(folder)


def _lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))


def _pieces_of(data: pa.Array, edges: np.ndarray) -> list[memoryview]:
    """The joined bytes of ``data`` between each two edges."""
    if not len(data):
        return [memoryview(b"")] * (len(edges) - 1)
    starts = np.frombuffer(data.buffers()[1], dtype=np.int32)[: len(data) + 1]
    joined = memoryview(data.buffers()[2]).cast("B")  # unsigned, as in bytes
    return [joined[starts[a] : starts[b]] for a, b in zip(edges, edges[1:])]


def encode(texts: list[str | None], tokenizers: Tokenizers) -> tuple[pa.ListArray, pa.ListArray]:
    """Ids of both tokenizers for a space and each text; none if either doesn't give back the text's bytes."""
    whole = [f" {t}".encode() if t else b"" for t in texts]
    a = _lists([tokenizers.a.encode(f" {t}") if t else b"" for t in texts])
    b = _lists([tokenizers.b.encode(t) if t else b"" for t in texts])
    exact = pa.array([
        x == w == y
        for w, x, y in zip(whole, *(
            _pieces_of(data.take(ids.flatten()), ids.offsets.to_numpy()) for ids, data in ((a, tokenizers.bytes_a), (b, tokenizers.bytes_b))
        ))
    ], pa.bool_())
    empty = pa.scalar([], pa.list_(pa.int32()))
    return pc.if_else(exact, a, empty), pc.if_else(exact, b, empty)


def token_ends(ids: pa.ListArray, data: pa.Array) -> pa.Table:
    """``doc, end, id, at``: every token, the byte of its document where it ends, and its place in the part."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(pc.cast(pc.binary_length(data.take(flat)), pa.int64()))
    first = np.cumsum([0, *pc.list_value_length(ids).to_numpy()])[:-1]  # each document's first token
    before = pa.array(np.concatenate([[0], total.to_numpy()])[first])
    at = pa.array(np.arange(len(flat)))
    return pa.table({"doc": doc, "end": pc.subtract(total, before.take(doc)), "id": flat, "at": at})


def group_numbers(size: int, closing: pa.ChunkedArray) -> np.ndarray:
    """The group of each of ``size`` tokens, if the tokens at ``closing`` end a group."""
    closes = np.zeros(size, dtype=np.int64)
    closes[closing.to_numpy()] = 1
    return np.cumsum(closes) - closes


def _spelled(tokenizers: Tokenizers, ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], edges: np.ndarray) -> list[str]:
    """Per document the digest of its groups, written ``a1,a2|b1;a3|b2,b3``."""
    (a, b), (group_a, group_b) = ids, groups
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in groups)
    names = np.empty(len(a) + len(b), dtype=np.int64)
    names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last_a
    names[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 2 * (len(tokenizers.bytes_a) + b) + last_b
    texts = _pieces_of(tokenizers.names.take(pa.array(names)), edges)
    return [hashlib.sha256(t[:-1]).hexdigest() if len(t) else "" for t in texts]


def align(texts: list[str | None], tokenizers: Tokenizers) -> tuple[dict[str, list], pa.Table]:
    """Figures of each text, and ``doc, a, b, links``: how often each text links two ids."""
    ids_a, ids_b = encode(texts, tokenizers)
    a, b = token_ends(ids_a, tokenizers.bytes_a), token_ends(ids_b, tokenizers.bytes_b)
    shared = a.select(["doc", "end", "at"]).join(b.select(["doc", "end", "at"]), ["doc", "end"], right_suffix="_b", **_INNER)
    group_a, group_b = group_numbers(len(a), shared["at"]), group_numbers(len(b), shared["at_b"])
    doc_of_group = np.zeros(len(shared), dtype=np.int64)
    doc_of_group[group_a] = a["doc"].to_numpy()
    # Equal ids of a group are counted before the join, which keeps it small where a token repeats.
    sides = [
        pa.table({"group": group, name: side["id"]}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
        for group, name, side in ((group_a, "a", a), (group_b, "b", b))
    ]
    linked = sides[0].join(sides[1], "group", right_suffix="_b", **_INNER)
    links = pa.table({
        "doc": doc_of_group[linked["group"].to_numpy()], "a": linked["a"], "b": linked["b"],
        "links": pc.multiply(linked["count_all"], linked["count_all_b"]),
    }).group_by(["doc", "a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["doc", "a", "b", "links"])
    n_a, n_b = (pc.list_value_length(ids).to_numpy() for ids in (ids_a, ids_b))
    n_links = np.zeros(len(texts), dtype=np.int64)
    np.add.at(n_links, links["doc"].to_numpy(), links["links"].to_numpy())
    figures = {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc_of_group, minlength=len(texts)) if len(shared) else np.zeros(len(texts), dtype=int),
        "n_links": n_links,
        "groups_sha256": _spelled(
            tokenizers, (a["id"].to_numpy(), b["id"].to_numpy()), (group_a, group_b), np.cumsum([0, *(n_a + n_b)])
        ),
    }
    return figures, links


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, _ROWS).columns))


def _runs(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Consecutive rows with ``size`` characters of text at most; the text comes last. A longer one stands alone."""
    run, filled = [], 0
    for row in rows:
        length = len(row[-1] or "")
        if run and filled + length > size:
            yield run
            run, filled = [], 0
        run.append(row)
        filled += length
    if run:
        yield run


def _align_part(rows: list[tuple], tokenizers: Tokenizers) -> tuple[dict[str, np.ndarray], pa.Table]:
    """What ``align`` finds in all texts of a part."""
    figures, links, before = [], [], 0
    for step in _runs(rows, STEP_BYTES):
        own, linked = align([row[-1] for row in step], tokenizers)
        figures.append(own)
        links.append(linked.set_column(0, "doc", pc.add(pc.cast(linked["doc"], pa.int64()), before)))
        before += len(step)
    return {name: np.concatenate([own[name] for own in figures]) for name in figures[0]}, pa.concat_tables(links)


def align_parts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Figures and id pairs of every document.

    The pairs of a part are numbered by the first document that holds them. That document's row lists them
    (``a, b``), with the number of the first one (``first``) and how many documents of the part hold each
    (``docs``). ``pair`` and ``links`` give the numbers of all pairs of a document and how often it links them.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(_rows(batches), PART_BYTES):
            figures, links = _align_part(rows, tokenizers_of(tokenizer_dir))
            pairs = links.group_by(["a", "b"], use_threads=False).aggregate([("doc", "min"), ([], "count_all")]).sort_by("doc_min")
            pairs = pairs.append_column("pair", pa.array(np.arange(len(pairs), dtype=np.int32)))
            links = links.join(pairs.select(["a", "b", "pair"]), ["a", "b"], **_INNER).sort_by([("doc", "ascending"), ("pair", "ascending")])
            own, new = (np.searchsorted(t.to_numpy(), np.arange(len(rows) + 1)).astype(np.int32) for t in (links["doc"], pairs["doc_min"]))
            columns = {
                "part": np.full(len(rows), rows[0][0]), "doc_id": [row[1] for row in rows], **figures, "first": new[:-1],
                "pair": (own, links["pair"]), "links": (own, links["links"]), "a": (new, pairs["a"]), "b": (new, pairs["b"]), "docs": (new, pairs["count_all"]),
            }
            yield pa.RecordBatch.from_arrays([_column(columns[f.name], f.type) for f in schema], schema=schema)

    long_list, int_list = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([
        ("part", pa.int64()), ("doc_id", _arrow_type(docs)), *((name, pa.int64()) for name in _FIGURES), ("groups_sha256", pa.string()),
        ("first", pa.int32()), ("pair", int_list), ("links", long_list), ("a", int_list), ("b", int_list), ("docs", long_list),
    ])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in _FIGURES)
    return docs.select(F.monotonically_increasing_id().alias("part"), "doc_id", "text").mapInArrow(
        aligned,
        f"part long, doc_id {id_type}, {figures}, groups_sha256 string, first int, pair array<int>, links array<long>, "
        "a array<int>, b array<int>, docs array<long>",
    )


def _arrow_type(docs: DataFrame) -> pa.DataType:
    return docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type


def _column(values, kind: pa.DataType) -> pa.Array:
    """``values`` as a column; those of lists come with the edges of the lists."""
    if not isinstance(values, tuple):
        return pa.array(values, kind)
    edges, items = values
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(items.to_numpy(), kind.value_type))


def pair_counts(parts: DataFrame) -> DataFrame:
    """``a, b, count, best``: how many documents link two ids, and whether no other ``b`` has more for this ``a``."""
    partial = parts.select(F.inline(F.arrays_zip("a", "b", "docs")))
    counts = partial.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    # A window holds one row for each id of the other vocabulary at most.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def align_corpus(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """How the tokens of both tokenizers correspond in every document.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of either kind,
    groups, linked token pairs, links to the id that most documents link with the first one (ties included), and
    over all links the number of documents that hold the same pair of ids.

    A text that is NULL or empty, or that a tokenizer doesn't give back byte by byte, has no tokens. Rows that
    repeat a document count each. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    parts = stored(align_parts(docs, tokenizer_dir), "aligned-parts")
    counts = stored(pair_counts(parts), "pair-counts")
    own = parts.select("part", "first", F.posexplode(F.arrays_zip("a", "b")))
    own = own.select(F.col("part").alias("known_part"), (F.col("first") + F.col("pos")).alias("pair"), "col.a", "col.b")
    known = own.join(counts, ["a", "b"]).select("known_part", "pair", "count", "best")
    columns = ["doc_id", *_FIGURES, "n_best", "count_sum", "groups_sha256"]

    def summed(part: pa.Table, known: pa.Table) -> pa.Table:
        pair, links = (pc.list_flatten(part[name]).to_numpy() for name in ("pair", "links"))
        edges = np.cumsum([0, *pc.list_value_length(part["pair"]).to_numpy()])
        for name, value in (("n_best", "best"), ("count_sum", "count")):
            values = np.zeros(len(known), dtype=np.int64)
            values[known["pair"].to_numpy()] = known[value].to_numpy()
            sums = np.append(0, np.cumsum(links * values[pair]))[edges]
            part = part.append_column(name, pa.array(np.diff(sums).astype(np.int64)))
        return part.select(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in columns[1:-1])
    # A group is the documents and pairs of one part.
    return (
        parts.select("part", "doc_id", *_FIGURES, "groups_sha256", "pair", "links").groupBy("part")
        .cogroup(known.groupBy("known_part"))
        .applyInArrow(summed, f"doc_id {id_type}, {numbers}, groups_sha256 string")
    )
