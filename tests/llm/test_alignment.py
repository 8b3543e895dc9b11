"""Tokenizer alignment against a plain version that uses the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, product

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lakeshore.llm import alignment

PARTS = ["the ", "alignment", " of", "  ", "\n", "été", "<|endoftext|>", "</s>", "日本語", "🙂", "a", "1234", " ", "\x00", "don't", "▁", " ", "ﬁ"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    mixed = ["".join(rng.choice(PARTS[: rng.choice([8, 15, 18])]) for _ in range(rng.randrange(30))) for _ in range(120)]
    return [None, "", " ", " a", "a ", "x" * 3000, "long text. " * 20_000, *mixed, mixed[0], mixed[0]]


def byte_symbols():
    """The printable stand-ins of all bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = byte_symbols()
    documents = []
    for text in texts:
        groups = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            b = second.encode(text)
            bytes_a = [bytes(symbols[c] for c in t) for t in a.tokens]
            pieces = [second.id_to_piece(i) for i in b]
            bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                ends_a, ends_b = (list(accumulate(map(len, t))) for t in (bytes_a, bytes_b))
                shared = sorted(set(ends_a) & set(ends_b))
                groups = [([], []) for _ in shared]
                for side, (ids, ends) in enumerate(((a.ids, ends_a), (b, ends_b))):
                    for i, end in zip(ids, ends):
                        groups[bisect_left(shared, end)][side].append(i)
        documents.append(groups)
    linked = [Counter() for _ in documents]
    for groups, links in zip(documents, linked):
        for a, b in groups:
            for pair, n in ((p, m * n) for (x, m), (y, n) in product(Counter(a).items(), Counter(b).items()) for p in [(x, y)]):
                links[pair] += n
    counts = Counter(pair for links in linked for pair in links)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    spell = lambda groups: ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
    return [
        (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
            sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items()),
            hashlib.sha256(spell(groups).encode()).hexdigest() if groups else "",
        )
        for groups, links in zip(documents, linked)
    ]


@pytest.mark.parametrize("part_bytes", [4_000_000, 300])
def test_alignment_of_a_corpus(spark, monkeypatch, texts, part_bytes):
    monkeypatch.setattr(alignment, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.withColumns({c: F.lit(1) for c in ("part", "pair", "best")})
    found = alignment.align_corpus(docs, os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain_alignment(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_corpus(docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_rows_grow_with_their_own_document_only(spark):
    docs = spark.createDataFrame([(i, f"word{i} and some more") for i in range(200)], "doc_id long, text string").coalesce(1)
    rows = alignment.align_parts(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert [r.doc_id for r in rows] == list(range(200)) and len({r.part for r in rows}) == 1
    assert max(len(r.pair) for r in rows) < 50 and sum(len(r.a) for r in rows) == len({p for r in rows for p in zip(r.a, r.b)})


def test_text_without_spaces_is_not_remembered():
    both = alignment.Tokenizers(os.environ["TOKENIZER_DIR"])
    texts = ["日本語" * 1000 + str(i) for i in range(5)]
    alignment.encode([f"a {t}" for t in texts], both)
    assert set(both.a) | set(both.b) == {"a"}
