"""Nearest vectors by inner product with vantage-point trees.

Vectors are dealt into shards, and each shard is indexed by a vantage-point tree: a node splits its
points by their distance to one of them. If a query is ``d`` away from that point, the split lies
at ``m`` and the worst of its best hits so far is ``t`` away, then by the triangle inequality the
far side holds nothing better unless ``|d - m| < t``. ``factor`` relaxes the test to
``|d - m| < factor * t``: below one it skips more and may miss hits, one is exact.

Trees need a distance. One more coordinate brings all vectors to the length of the longest, and
then the largest inner product is the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

SHARD_ROWS = 20_000
QUERY_ROWS = 5_000
LEAF_ROWS = 512


class VantageTree:
    """A tree over ``points``; ``radius`` is the length of the longest vector of all shards."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, radius: float):
        self.ids, self.points = ids, points
        lift = np.sqrt(np.maximum(radius**2 - np.einsum("ij,ij->i", points, points), 0.0))
        self.lifted = np.column_stack((points, lift))
        self.radius = radius
        self.random = np.random.default_rng(len(ids))
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF_ROWS:
            return members
        centre = self.lifted[self.random.choice(members)]
        distance = np.linalg.norm(self.lifted[members] - centre, axis=1)
        middle = np.median(distance)
        near = distance < middle
        if not near.any():  # copies of one vector
            return members
        return centre, middle, self._build(members[near]), self._build(members[~near])

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` nearest points of each query, but for the query's own id."""
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        lifted = np.column_stack((queries, np.zeros(len(queries))))
        squares = np.einsum("ij,ij->i", queries, queries) + self.radius**2

        def leaf(members: np.ndarray, active: np.ndarray) -> None:
            for at in range(0, len(members), LEAF_ROWS):
                part = members[at : at + LEAF_ROWS]
                rough = queries[active] @ self.points[part].T
                slack = 1e-9 * squares[active]
                better = active[rough.max(axis=1) >= scores[active, -1] - slack]
                if not len(better):
                    continue
                # Summed pair by pair, so that equal vectors get equal scores.
                exact = np.einsum("qd,nd->qn", queries[better], self.points[part])
                exact[own[better][:, None] == self.ids[part][None, :]] = -np.inf
                all_scores = np.concatenate((scores[better], exact), axis=1)
                all_ids = np.concatenate((found[better], np.broadcast_to(self.ids[part], exact.shape)), axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[better] = np.take_along_axis(all_scores, best, axis=1)
                found[better] = np.take_along_axis(all_ids, best, axis=1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                leaf(node, active)
                return
            centre, middle, near, far = node
            distance = np.linalg.norm(lifted[active] - centre, axis=1)
            inside = distance < middle
            visit(near, active[inside])
            visit(far, active[~inside])
            worst = np.sqrt(np.maximum(squares[active] - 2 * scores[active, -1], 0.0))
            across = np.abs(distance - middle) <= factor * worst
            visit(far, active[inside & across])
            visit(near, active[~inside & across])

        visit(self.root, np.arange(len(queries)))
        return scores, found


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 20, factor: float = 0.8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that meets ``queries``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``. Ties go to the smaller id; a row is never its
    own hit, and with fewer than ``k`` other rows all are returned. Only vectors of the same number
    of dimensions are compared.

    Vectors that are NULL, all zero, or hold NULL or non-finite components take no part, nor do rows
    with a NULL id. Rows that repeat an id are kept as hits of other ids. An empty table gives an
    empty result. Other columns are ignored.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), queries.alias("asked")
    ).withColumn("size", F.size("v"))
    usable = stored(usable, "usable-vectors")
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    n, asked, longest = usable.agg(F.count(F.lit(1)), F.count_if("asked"), F.max(length)).first()
    shards, blocks = n // SHARD_ROWS + 1, (asked or 0) // QUERY_ROWS + 1
    radius = float(np.sqrt(longest or 0.0))
    # Each shard meets each block of queries once: the query set against all rows, in blocks.
    points = usable.select(
        "size", "id", "v", F.pmod(F.xxhash64("id"), F.lit(shards).cast("long")).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    questions = usable.where("asked").select(
        "size", "id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
    )

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(shard["id"].to_numpy(), np.stack(shard["v"].to_numpy()), radius)
        own = block["id"].to_numpy()
        scores, found = tree.search(own, np.stack(block["v"].to_numpy()), k, factor)
        hit = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(own, hit.sum(axis=1)), "vec_id": found[hit], "score": scores[hit]})

    key = ["size", "shard", "block"]
    hits = points.groupBy(*key).cogroup(questions.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
