"""A run-length index over a block of strings, and the repeats it finds.

The index is the Burrows-Wheeler transform (BWT) of the joined strings, kept as runs of equal
bytes. Common-prefix lengths are measured only at run ends: inside a run, neighbouring suffixes
have the same byte before them, so the match at one text position is the match at the position
before it, less one byte. Streaming over the text from sample to sample therefore gives every
position's matching statistic: the length of the longest match that starts there and also starts
somewhere else. The more repetitive the strings, the fewer runs there are to measure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Byte between strings; UTF-8 text never holds it.
SEPARATOR = 0xFF


@dataclass
class RunIndex:
    """Text, and for each run end of its BWT the text position and the match with its neighbour.

    ``before`` samples compare a suffix with the one before it in suffix order, ``after`` samples
    with the one after it.
    """

    text: np.ndarray
    before: tuple[np.ndarray, np.ndarray]
    after: tuple[np.ndarray, np.ndarray]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    words = padded[: len(text)].copy()
    for i in range(1, 8):
        words <<= np.uint64(8)
        words |= padded[i : i + len(text)]
    return words


def suffix_array(text: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in ascending order.

    Prefix doubling: ranks by the first 8 bytes, then 16, 32, ...; only suffixes that still tie
    are sorted again.
    """
    n = len(text)
    words = _words(text) if words is None else words
    order = np.argsort(words, kind="stable")
    first = np.ones(n, dtype=bool)
    first[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, dtype=np.int64)
    heads = np.flatnonzero(first)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    step = 8
    while True:
        tied = ~first
        tied[:-1] |= ~first[1:]
        at = np.flatnonzero(tied)
        if not len(at) or step > 2 * n:
            return order
        suffixes = order[at]
        follow = suffixes + step
        second = np.where(follow < n, rank[np.minimum(follow, n - 1)], -1)
        group = rank[suffixes]
        resort = np.argsort(group * (n + 1) + second + 1, kind="stable")
        suffixes, second, group = suffixes[resort], second[resort], group[resort]
        order[at] = suffixes
        starts = np.ones(len(at), dtype=bool)
        starts[1:] = (group[1:] != group[:-1]) | (second[1:] != second[:-1])
        first[at] = starts
        rank[suffixes] = at[np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))]
        step *= 2


def common_prefixes(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``left`` and ``right``."""
    n = len(words)
    length = np.zeros(len(left), dtype=np.int64)
    active = np.arange(len(left))
    while len(active):
        a, b = left[active] + length[active], right[active] + length[active]
        inside = (a < n) & (b < n)
        active, a, b = active[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = differ == 0
        part = active[~same]
        leading = differ[~same]
        equal_bytes = np.zeros(len(part), dtype=np.int64)
        for i in range(1, 8):
            equal_bytes += leading < np.uint64(1 << (64 - 8 * i))
        length[part] += equal_bytes
        active = active[same]
        length[active] += 8
    return np.minimum(length, n - np.maximum(left, right))


def build(text: np.ndarray) -> RunIndex:
    """Index ``text``."""
    words = _words(text)
    order = suffix_array(text, words)
    bwt = text[order - 1]
    run_start = np.ones(len(text), dtype=bool)
    run_start[1:] = bwt[1:] != bwt[:-1]
    # The suffix at text position 0 continues no match: it is a sample of its own.
    zero = int(np.flatnonzero(order == 0)[0])
    run_start[zero : zero + 2] = True
    heads = np.flatnonzero(run_start)
    heads = heads[heads > 0]
    match = common_prefixes(words, order[heads - 1], order[heads])
    first, last = order[:1], order[-1:]
    none = np.zeros(1, dtype=np.int64)
    return RunIndex(
        text,
        (np.concatenate((first, order[heads])), np.concatenate((none, match))),
        (np.concatenate((last, order[heads - 1])), np.concatenate((none, match))),
    )


def _stream(n: int, samples: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Match length at every position: that of the sample before it, less the bytes between."""
    positions, lengths = samples
    reach = np.full(n, -1, dtype=np.int64)
    reach[positions] = positions + lengths
    sampled = np.zeros(n, dtype=np.int64)
    sampled[positions] = positions
    latest = np.maximum.accumulate(sampled)
    return np.maximum(reach[latest] - np.arange(n), 0)


def matching_statistics(index: RunIndex) -> np.ndarray:
    """Per position, the longest match that also starts elsewhere."""
    n = len(index.text)
    return np.maximum(_stream(n, index.before), _stream(n, index.after))


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the positions where a substring of ``length`` bytes starts that also starts
    anywhere else in the strings. Matches never cross from one string to the next."""
    pieces, ends = [], []
    at = 0
    for s in strings:
        pieces += [s, bytes([SEPARATOR])]
        at += len(s) + 1
        ends.append(at - 1)
    if not at:
        return []
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    match = matching_statistics(build(text))
    begin = 0
    out = []
    for end in ends:
        last = max(begin, end - length + 1)
        out.append(np.flatnonzero(match[begin:last] >= length))
        begin = end + 1
    return out
