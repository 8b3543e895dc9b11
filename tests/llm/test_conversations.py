"""Conversation repair against a plain version, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(turns, faults):
    """``cost, letters, repaired turns``, by keeping for each state the least of whole edit sequences."""
    follow = lambda state: "a" if state == "u" else "u"
    name = {"u": "user", "a": "assistant"}
    paths = {"": (0, "", ())}

    def offer(found, state, path):
        found[state] = min(found.get(state, path), path)

    for (_, role, text), fault in zip(turns, faults):
        before = dict(paths)
        for _ in range(2):
            for state, (cost, letters, kept) in list(before.items()):
                offer(before, follow(state), (cost + 2, letters + "I", (*kept, (name[follow(state)], ""))))
        after = {}
        for state, (cost, letters, kept) in paths.items():
            offer(after, state, (cost + 3, letters + "D", kept))
        for state, (cost, letters, kept) in before.items():
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if role[:1] == follow(state) or (role[:1] == "s" and state == ""):
                    offer(after, role[0], (cost, letters + "K", (*kept, (role, text))))
                offer(after, follow(state), (cost + 2, letters + "R", (*kept, (name[follow(state)], text))))
        paths = after
    ends = []
    for state, (cost, letters, kept) in paths.items():
        while state in ("s", "u"):
            state = follow(state)
            cost, letters, kept = cost + 2, letters + "I", (*kept, (name[state], ""))
        ends.append((cost, letters, kept))
    return min(ends)


def expected(rows):
    found = {}
    for conv_id in {r[0] for r in rows}:
        turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv_id]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).hexdigest()))
        faults = faults_of(turns)
        cost, letters, kept = cheapest(turns, faults)
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        found[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "Because", " \n", "", None, "Good. \t"] + [f"Point {i}." for i in range(40)]
    found = [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for c in range(-60, 60) for _ in range(rng.randrange(1, 9))]
    found += [(None, i, "user", "Anyone?") for i in range(3)]
    found += [(2**60, i, roles[i % 2] if rng.random() < 0.9 else rng.choice(roles), f"Turn {i % 350}.") for i in range(400)]
    found.append((7_000, 1, "user", "long " * 100_000 + "."))
    return found


@pytest.mark.parametrize("block_bits", [14, 3])
def test_repair_is_the_cheapest(spark, monkeypatch, rows, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("pos", "fault", "edit")}).repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.summarise(conversations.repair(turns)).collect()}
    assert found == expected(rows)


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 1, "user", "Still there?"), (1, 2, "assistant", "Yes."), (1, 3, "assistant", "Yes.")]
    found = conversations.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("pos", "nth").collect()
    assert [(r.edit, r.role, r.text) for r in found] == [
        ("K", "user", "Hello?"), ("I", "assistant", ""), ("K", "user", "Still there?"), ("K", "assistant", "Yes."), ("D", None, None)
    ]


def test_empty_table(spark):
    assert conversations.summarise(conversations.repair(spark.createDataFrame([], SCHEMA))).count() == 0
