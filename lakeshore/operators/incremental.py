"""Incremental merges by key where the latest version wins, and connected components.

``merge_batches`` upserts load batches into a persistent table stored as delta folders (merge on
read): a merge writes only its own folder, so a rerun changes nothing and the order in which
batches arrive does not matter, because reading keeps the greatest version per key with a
map-side-combined ``max``.

``connected_components`` labels the components of a bipartite entity-attribute graph by
iterated minimum-label propagation with pointer jumping; every iteration is a few distributed
aggregates and joins, and the labels are checkpointed to shared storage to keep the lineage
short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore import session
from lakeshore.operators.marts import latest_version


def merge_batches(batches: DataFrame, target: str, key: str, order_cols: Sequence[str], batch_col: str,
                  columns: Sequence[str] | None = None) -> str:
    """Upsert the load batches in ``batches`` into the table at ``target``; returns the delta id.

    The batches are reduced to the latest version per key and written as one delta folder whose
    name is derived from their rows in any order, so running the same batches again overwrites the
    same folder and other batches never do. Rows whose key is NULL are dropped.
    """
    columns = list(columns or [c for c in batches.columns if c != batch_col])
    row_hash = F.xxhash64(*batches.columns)
    content = batches.agg(
        F.count(F.lit(1)), F.bit_xor(row_hash), F.sum(row_hash.cast("decimal(38,0)")), F.min(batch_col).cast("string")
    ).first()
    delta_id = hashlib.sha1("|".join(map(str, content)).encode()).hexdigest()[:16]
    reduced = latest_version(batches, key, order_cols, columns)
    reduced.write.mode("overwrite").parquet(f"{target.rstrip('/')}/delta={delta_id}")
    return delta_id


def read_merged(spark: SparkSession, target: str, schema: StructType, key: str, order_cols: Sequence[str]) -> DataFrame:
    """The merged table: per key, the greatest version over every delta written so far."""
    full = StructType(list(schema.fields)).add("delta", "string")
    deltas = spark.read.schema(full).parquet(target)
    return latest_version(deltas, key, order_cols, [f.name for f in schema.fields])


def connected_components(edges: DataFrame, node_col: str, attr_col: str, nodes: DataFrame | None = None,
                         checkpoint_every: int = 1) -> DataFrame:
    """Label each node with the smallest node id of its component, where two nodes are linked
    when they share an attribute value. Nodes without edges are their own component.

    Returns ``node_col, component``.
    """
    spark = edges.sparkSession
    session.ensure_checkpoint_dir(spark)
    links = edges.select(node_col, attr_col).where(F.col(node_col).isNotNull() & F.col(attr_col).isNotNull()).distinct()
    if nodes is None:
        nodes = links.select(node_col).distinct()
    # An attribute value held by one node links nothing; only nodes sharing a value take part in
    # the iterations, and every other node is its own component.
    shared = links.groupBy(attr_col).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(attr_col)
    links = links.join(shared, attr_col, "left_semi").checkpoint()
    labels = _propagate(links, node_col, attr_col, checkpoint_every)
    all_nodes = nodes.select(node_col).distinct()
    return all_nodes.join(labels, node_col, "left").select(
        node_col, F.coalesce(F.col("component"), F.col(node_col)).alias("component")
    )


def _propagate(links: DataFrame, node_col: str, attr_col: str, checkpoint_every: int) -> DataFrame:
    """Minimum-label propagation with pointer jumping over the linked nodes.

    Labels only ever fall, so the loop ends when none has changed.
    """
    labels = links.select(node_col).distinct().withColumn("component", F.col(node_col)).checkpoint()
    for i in count():
        attr_label = links.join(labels, node_col).groupBy(attr_col).agg(F.min("component").alias("c"))
        offered = links.join(attr_label, attr_col).groupBy(node_col).agg(F.min("c").alias("offer"))
        hopped = labels.join(offered, node_col, "left").select(
            node_col, F.least("component", F.coalesce("offer", "component")).alias("component")
        )
        # Pointer jumping: also take the label of the node named by one's label, which halves
        # label chains each round instead of advancing them one hop.
        of_label = hopped.select(F.col(node_col).alias("component"), F.col("component").alias("__jump"))
        updated = hopped.join(of_label, "component", "left").select(
            node_col, F.least("component", F.coalesce("__jump", "component")).alias("component")
        )
        updated = updated.checkpoint() if (i + 1) % checkpoint_every == 0 else updated
        changed = updated.alias("n").join(labels.alias("o"), node_col).where(
            F.col("n.component") != F.col("o.component")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels
