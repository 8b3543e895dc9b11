"""Cheapest conversation edits against trying every sequence of edits."""

from __future__ import annotations

import random
import re

import pytest

from lakeshore.llm import edit_paths

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def every_edit(codes):
    """``cost, letters`` of all edits that give a well-formed conversation, with at most two insertions in one place."""
    found = {(0, "", "")}
    for code in [*codes, None]:
        for _ in range(2):
            found |= {(c + 2, e + "I", r + role) for c, e, r in found for role in "ua" if not e.endswith("II")}
        if code is not None:
            cut = code.isupper()
            treated = {(c + 3, e + "D", r) for c, e, r in found}
            if code != edit_paths.FAULTY:
                treated |= {(c + cut, e + "K", r + code.lower()) for c, e, r in found}
                treated |= {(c + 2 + cut, e + "R", r + role) for c, e, r in found for role in "ua"}
            found = treated
        found = {f for f in found if re.fullmatch("s?(ua)*u?", f[2])}
    return [(c, e) for c, e, r in found if WELL_FORMED.fullmatch(r)]


def edits_of(blocks):
    """The edits of a conversation that is cut into blocks."""
    state, edits = edit_paths.START, ""
    for codes, ahead in zip(blocks, edit_paths.costs_ahead([edit_paths.block_costs(b) for b in blocks])):
        state, part = edit_paths.block_edits(codes, state, ahead)
        edits += part
    return edits + "I" * (edit_paths.END_COSTS[state] // edit_paths.INSERT)


def clear_caches():
    edit_paths.block_edits.cache_clear()


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])  # with 3, hashes collide all the time
def test_cheapest_first_edits(monkeypatch, prime):
    monkeypatch.setattr(edit_paths, "_HASH_PRIME", prime)
    clear_caches()
    rng = random.Random(1)
    for _ in range(150):
        codes = "".join(rng.choice("suaoSUAOxua") for _ in range(rng.randrange(5)))
        cut = rng.randrange(len(codes) + 1)
        least = min(every_edit(codes))[1]
        assert edits_of([codes]) == least, codes
        assert edits_of([codes[:cut], codes[cut:]]) == least, codes
    clear_caches()


def test_blocks_do_not_change_long_conversations(monkeypatch):
    rng = random.Random(2)
    for letters in ("ua", "uuax", "suaoSUAOx", "u"):
        codes = "".join(rng.choice(letters) for _ in range(600))
        whole = edits_of([codes])
        assert edits_of([codes[i : i + 70] for i in range(0, 600, 70)]) == whole
        monkeypatch.setattr(edit_paths, "_HASH_PRIME", 5)
        clear_caches()
        assert edits_of([codes]) == whole
        monkeypatch.undo()
        clear_caches()
