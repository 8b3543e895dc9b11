"""Cheapest edits that turn a sequence of chat turns into a well-formed conversation.

A conversation is well formed if it is empty, or an optional system turn and then user and assistant turns
in alternation, the last one the assistant's. Every turn is kept, given another role or deleted, and empty
turns can be inserted. Of equally cheap edits, those whose initials come first in ASCII order win.

A dynamic program runs over the turns with four states: nothing yet, and after a system, user or
assistant turn. The edits that led to a state are a node of a tree, so all states share the nodes of their
common prefix. Two equally cheap paths are compared at their first difference: a binary search over
ancestors finds it by comparing rolling hashes, and the letters above it are verified one by one until
both paths share a node.

Deleting before inserting costs the same as the other way round and comes first in ASCII order, so an
insertion always stands before a turn that stays, or at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

#: A turn's code is the initial of its role (s, u, a, or o for another one), a capital if the turn is
#: truncated, or this letter if it must be deleted.
FAULTY = "x"
#: State after the edits so far, and the role that an added turn can have there.
START, SYSTEM, USER, ASSISTANT = range(4)
ADDED_ROLE = ("user", "user", "assistant", "user")
#: Cost of the insertions that end a conversation well from each state.
END_COSTS = (0, 4, 2, 0)
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2

_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1
_NEVER = float("inf")


def _after_added(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def steps(code: str, state: int) -> tuple[tuple[int, int, str], ...]:
    """``next state, cost, letters`` of every way to treat one turn, with up to two insertions before it."""
    found = [(state, DELETE, "D")]
    if code == FAULTY:
        return tuple(found)
    initial, cut = code.lower(), int(code.isupper())
    for inserted in range(3):
        cost, before = INSERT * inserted + cut, "I" * inserted
        if initial == "s" and state == START and not inserted:
            found.append((SYSTEM, cost + KEEP, "K"))
        if initial == ADDED_ROLE[state][0]:
            found.append((_after_added(state), cost + KEEP, before + "K"))
        found.append((_after_added(state), cost + REROLE, before + "R"))
        state = _after_added(state)
    return tuple(found)


class EditTree:
    """Edit sequences as linked nodes; node 0 is the empty sequence."""

    def __init__(self):
        self.letters, self.depths, self.hashes, self.above = [""], [0], [0], [(0,)]

    def add(self, node: int, letters: str) -> int:
        for letter in letters:
            # The ancestors 1, 2, 4, ... steps up.
            above = [node]
            while (higher := len(above) - 1) < len(self.above[above[-1]]) and above[-1]:
                above.append(self.above[above[-1]][higher])
            self.letters.append(letter)
            self.depths.append(self.depths[node] + 1)
            self.hashes.append((self.hashes[node] * _HASH_BASE + ord(letter)) % _HASH_PRIME)
            self.above.append(tuple(above))
            node = len(self.letters) - 1
        return node

    def lifted(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``."""
        while (up := self.depths[node] - depth) > 0:
            node = self.above[node][min(up.bit_length(), len(self.above[node])) - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence of ``a`` comes before that of ``b`` in ASCII order."""
        depth = min(self.depths[a], self.depths[b])
        first = self.depths[a] < self.depths[b]  # if one sequence begins with the other
        x, y = self.lifted(a, depth), self.lifted(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for i in reversed(range(len(self.above[x]))):
                if i < len(self.above[x]):
                    up_x, up_y = self.above[x][i], self.above[y][i]
                    if self.hashes[up_x] != self.hashes[up_y]:
                        x, y = up_x, up_y
        # Above x and y the hashes agree. The letters prove it, up to the node that both share.
        while x != y:
            if self.letters[x] != self.letters[y]:
                first = self.letters[x] < self.letters[y]
            x, y = self.above[x][0], self.above[y][0]
        return first

    def sequence(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))


@lru_cache(maxsize=50_000)
def block_costs(codes: str) -> tuple[tuple[float, ...], ...]:
    """The lowest cost of the edits of a block of turns, from each state to each."""
    rows = []
    for entry in range(4):
        costs = [_NEVER] * 4
        costs[entry] = 0
        for code in codes:
            reached = [_NEVER] * 4
            for state, so_far in enumerate(costs):
                if so_far < _NEVER:
                    for after, cost, _ in steps(code, state):
                        reached[after] = min(reached[after], so_far + cost)
            costs = reached
        rows.append(tuple(costs))
    return tuple(rows)


def costs_ahead(blocks: list[tuple[tuple[float, ...], ...]]) -> list[tuple[float, ...]]:
    """For each block of a conversation, the cost of all that follows it, by the state at its end."""
    through = lambda ahead, block: tuple(min(c + a for c, a in zip(row, ahead)) for row in block)
    return list(accumulate(reversed(blocks[1:]), through, initial=END_COSTS))[::-1]


@lru_cache(maxsize=50_000)
def block_edits(codes: str, entry: int, ahead: tuple[float, ...]) -> tuple[int, str]:
    """The state after a block of turns and the edits of its turns, entered in state ``entry``.

    ``ahead`` gives the cost of all that follows, by the state at the block's end.
    """
    tree = EditTree()
    paths = {entry: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (so_far, node) in paths.items():
            for after, cost, letters in steps(code, state):
                known = best.get(after)
                if known is None or so_far + cost < known[0]:
                    best[after] = (so_far + cost, node, letters)
                elif so_far + cost == known[0]:
                    # Sequences that treat the same turns at the same cost never begin with each other.
                    if letters < known[2] if node == known[1] else tree.before(node, known[1]):
                        best[after] = (known[0], node, letters)
        paths = {state: (cost, tree.add(node, letters)) for state, (cost, node, letters) in best.items()}
    exit_state, least, chosen = entry, _NEVER, 0
    for state, (cost, node) in paths.items():
        total = cost + ahead[state]
        if total < least or (total == least < _NEVER and tree.before(node, chosen)):
            exit_state, least, chosen = state, total, node
    return exit_state, tree.sequence(chosen)


def with_roles(codes: str, edits: str, entry: int, ends: bool) -> Iterator[tuple[str, str | None]]:
    """Each edit of a block, with the role of a turn that is inserted or gets another role.

    ``ends`` adds the insertions that end a conversation well.
    """
    state, turns = entry, iter(codes)
    for edit in edits:
        code = "" if edit == "I" else next(turns)
        if edit == "D":
            yield edit, None
        elif edit == "K":
            yield edit, None
            state = SYSTEM if code.lower() == "s" else _after_added(state)
        else:
            yield edit, ADDED_ROLE[state]
            state = _after_added(state)
    while ends and END_COSTS[state]:
        yield "I", ADDED_ROLE[state]
        state = _after_added(state)
