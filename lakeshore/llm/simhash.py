"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Each document gets a 64-bit fingerprint from the hashes of its word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Finding the links takes three steps:

1. Equal fingerprints are merged, so a text copied a million times is one row from here on.
2. Fingerprints are dealt into bins that agree on some bit blocks. With ``max_distance + 2``
   blocks, any two fingerprints within the distance agree on two whole blocks at least, so every
   link shows up in some bin. A bin with many members is cut into parts, and every two parts meet in a
   cell of their own, so no task holds more than two parts.
3. Inside a cell, a table of Hamming distances to reference fingerprints (pivots) discards pairs:
   by the triangle inequality, fingerprints whose distances to one pivot differ by more than
   ``max_distance`` cannot be linked. The rest are compared bit by bit. A cell is searched group by
   group, always against the members not yet reached, so a dense cell of near copies costs about
   one pass, and only group membership leaves the cell, never pairs.

Connected groups are joined across cells by distributed label propagation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored
from lakeshore.operators.incremental import connected_components

HASH_SEED = 42
PIVOTS = 16
#: Fingerprints in one part of a bin.
PART_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of ``text``: a bit is set if over half the shingle hashes have it.

    ASCII letters are lower-cased and words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    set_bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(set_bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, bits`` for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.int64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long"
    return docs.select("doc_id", "text").mapInPandas(apply, schema)


def block_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks; fingerprints within the distance agree under one of them at least."""
    edges = np.linspace(0, 64, max_distance + 3).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def pivot_fingerprints(count: int = PIVOTS) -> np.ndarray:
    """Reference fingerprints, spread at random but the same in every task."""
    return np.random.default_rng(HASH_SEED).integers(0, 1 << 64, count, dtype=np.uint64)


def linked_groups(members: np.ndarray, max_distance: int, pivots: np.ndarray) -> np.ndarray:
    """Group number of each fingerprint: linked ones share a group, directly or through others.

    Groups grow from one member at a time, which is compared with the members not yet reached
    whose pivot distances allow a link.
    """
    table = np.bitwise_count(members[:, None] ^ pivots[None, :]).astype(np.int8)
    group = np.full(len(members), -1, dtype=np.int64)
    rest = np.arange(len(members))
    for first in range(len(members)):
        if group[first] >= 0:
            continue
        group[first] = first
        rest = rest[rest != first]
        frontier = [first]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.arange(len(rest))
            for p in range(len(pivots)):
                if not len(near):
                    break
                near = near[np.abs(table[rest[near], p] - table[at, p]) <= max_distance]
            near = near[np.bitwise_count(members[rest[near]] ^ members[at]) <= max_distance]
            if len(near):
                found = rest[near]
                group[found] = first
                frontier.extend(found.tolist())
                rest = np.delete(rest, near)
    return group


def cells(nodes: DataFrame, max_distance: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``bits, nodes`` per cell, as two arrays; any two fingerprints within the distance share a cell.

    ``nodes`` holds each fingerprint once, as ``bits``, with its ``node``.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(max_distance))])
    binned = nodes.select("node", "bits", F.explode(masks).alias("m")).select(
        "node", "bits", "m.block", F.col("bits").bitwiseAND(F.col("m.mask")).alias("shared")
    )
    large = binned.groupBy("block", "shared").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts")).where(F.col("parts") > 1)
    # Stored, so that its real size decides how it is joined.
    parted = binned.join(stored(large, "large-bins"), ["block", "shared"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: (o != F.col("own")) | (F.col("parts") == 1))
    return (
        parted.withColumn("own", own).withColumn("other", F.explode(others))
        .groupBy("block", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("bits", "node")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.col("members.bits").alias("bits"), F.col("members.node").alias("nodes"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Two documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    NULL and blank texts have the fingerprint 0 and link like any other. Rows that repeat a
    ``doc_id`` each get a result row; a row with a NULL id keeps its fingerprint and joins no
    group by itself. An empty table gives an empty result. Other columns of ``docs`` are ignored.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.
    """
    signed = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(
        signed.groupBy("bits").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull()), "distinct-fingerprints"
    )
    node_type = docs.schema["doc_id"].dataType.simpleString()
    pivots = pivot_fingerprints()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for bits, nodes_ in zip(batch["bits"], batch["nodes"]):
                group = linked_groups(np.asarray(bits, dtype=np.int64).view(np.uint64), max_distance, pivots)
                joined = np.flatnonzero(group != np.arange(len(group)))
                # Most cells hold a few fingerprints that are not close, and link nothing.
                if len(joined):
                    owner = np.asarray(nodes_)
                    found.append((owner[joined], owner[group[joined]]))
            if found:
                node, other = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"node": node, "other": other})

    links = cells(nodes, max_distance).mapInPandas(link, f"node {node_type}, other {node_type}").distinct()
    # A link is the pair of fingerprints that share it as an attribute.
    shared = stored(links, "fingerprint-links").select(
        F.explode(F.array("node", "other")).alias("node"), F.struct("node", "other").alias("link")
    )
    grouped = connected_components(shared, "node", "link")
    labels = nodes.join(grouped, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return signed.join(labels, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    dropped = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__dropped__"))
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped__"], "left_anti")
