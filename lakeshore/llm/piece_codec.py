"""Subword encoding with a SentencePiece vocabulary by streaming Viterbi, and decoding.

The best segmentation of a text is the one whose pieces have the highest total weight. Viterbi
search keeps, for each position, the best piece that ends there. No piece is longer than
``max_piece``, so only the last ``max_piece`` positions can still grow new paths. As soon as the
paths back from all of them run through one boundary, the ids before that boundary are final: they
are committed and forgotten, so memory does not grow with the text.

Pieces never run from visible text into a following space, so all paths meet there. The text
between two such points is encoded on its own, and common words are remembered.

Encoding keeps every character: spaces are not merged, and what the vocabulary lacks becomes byte
pieces. Decoding the ids gives back the exact text.
"""

from __future__ import annotations

import functools
import math
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Word encodings that a Python worker remembers, some 150 MB.
CACHE_WORDS = 800_000


class PieceVocabulary:
    """Pieces with weights, read from a SentencePiece model file.

    A model for unigram segmentation stores log probabilities, which are used as they are. A model
    for merges stores the negative rank of each piece; ranks follow frequency, so the piece of rank
    ``r`` gets the log probability of Zipf's law, ``-log(r)`` less a constant.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_of: list[bytes] = [b""] * size
        self.byte_ids = [0] * 256
        pieces: dict[str, tuple[int, float]] = {}
        scores = {}
        for i in range(size):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(name[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = name.replace("▁", " ")
                self.bytes_of[i] = text.encode("utf-8")
                scores[text] = (i, model.get_score(i))
        ranked = all(s == int(s) for _, s in scores.values())
        norm = math.log(max(2.0, math.log(size + 1)))
        for text, (i, score) in scores.items():
            weight = -math.log(min(-score, size) + 2) - norm if ranked else score
            pieces[text] = (i, weight)
        self.pieces = pieces
        #: Every ending of a piece; those that are no piece themselves have the id -1.
        self.endings = {text[i:]: (-1, 0.0) for text in pieces for i in range(len(text))} | pieces
        self.max_piece = max(map(len, pieces), default=1)
        #: A byte piece costs more than any other, so bytes stand only for what has no piece.
        self.byte_weight = min((w for _, w in pieces.values()), default=0.0) - 10.0
        #: Whether all paths meet at a space after visible text.
        self.splits_at_spaces = not any(" " in p.lstrip(" ") for p in pieces)


def viterbi(text: str, vocabulary: PieceVocabulary) -> Iterator[list[int]]:
    """Ids of the best segmentation, in parts: each is yielded once it can no longer change."""
    endings, longest = vocabulary.endings, vocabulary.max_piece
    base = 0  # what is before it is committed
    # Per position from ``base`` on: best weight, where its last piece starts, and that piece's ids.
    score, back, last = [0.0], [0], [()]
    look_at = 4 * longest
    for end in range(1, len(text) + 1):
        best, came, ids = -math.inf, end - 1, ()
        start = end
        while start > base:
            start -= 1
            found = endings.get(text[start:end])
            if found is None:  # no piece ends like this, and so no longer one does
                break
            weight = score[start - base] + found[1]
            if weight >= best and found[0] >= 0:
                best, came, ids = weight, start, (found[0],)
        if best == -math.inf or text[end - 1] not in vocabulary.pieces:
            data = text[end - 1].encode("utf-8")
            weight = score[-1] + vocabulary.byte_weight * len(data)
            if weight > best:
                best, came, ids = weight, end - 1, tuple(vocabulary.byte_ids[b] for b in data)
        score.append(best)
        back.append(came)
        last.append(ids)
        if end - base >= look_at:
            # Follow the latest open positions back until they agree on one boundary.
            open_ = set(range(end - longest + 1, end + 1))
            while len(open_) > 1:
                furthest = max(open_)
                open_.remove(furthest)
                open_.add(back[furthest - base])
            met = open_.pop()
            # Where paths stay apart, as in one character repeated, look again after twice as much.
            look_at = 2 * (end - base)
            if met > base:
                yield _path(back, last, base, met)
                score, back, last = score[met - base :], back[met - base :], last[met - base :]
                base, look_at = met, 4 * longest + end - met
    yield _path(back, last, base, len(text))


def _path(back: list[int], last: list[tuple], base: int, end: int) -> list[int]:
    parts = []
    while end > base:
        parts.append(last[end - base])
        end = back[end - base]
    return [i for ids in reversed(parts) for i in ids]


class PieceCodec(dict):
    """Encodes and decodes texts; remembers the ids of words, packed as 32-bit numbers."""

    _words = re.compile(r" *[^ ]+| +")

    def __init__(self, model_file: str):
        self.vocabulary = PieceVocabulary(model_file)

    def packed(self, text: str) -> bytes:
        return b"".join(array("i", part).tobytes() for part in viterbi(text, self.vocabulary))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self.packed(word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = self._words.findall(text) if self.vocabulary.splits_at_spaces else [text]
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@functools.cache
def codec_of(model_file: str) -> PieceCodec:
    """One codec per Python worker, so that later tasks know the words of earlier ones."""
    return PieceCodec(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_ids, exact`` for every row of ``docs``; ``exact`` tells whether decoding the ids
    gives the text back.

    A NULL or empty text has no ids. Rows that repeat a document get equal results. An empty table
    gives an empty result. Other columns of ``docs`` are ignored.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model_file)
        for batch in batches:
            ids, exact = [], []
            for text in batch.column("text").to_pylist():
                found = codec.encode(text or "")
                ids.append(found)
                exact.append(codec.decode(found.tolist()) == (text or ""))
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            values = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values.astype(np.int32)), pa.array(sizes), pa.array(exact, pa.bool_())],
                names=["doc_id", "ids", "n_ids", "exact"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids int, exact boolean"
    return docs.select("doc_id", "text").mapInArrow(apply, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from the ``ids`` of ``encoded``; NULL ids give a NULL text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model_file)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"
    return encoded.select("doc_id", "ids").mapInArrow(apply, schema)
