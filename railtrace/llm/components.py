"""Connected components of a large graph by joins and aggregates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.llm.texts import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    The large form moves the larger neighbours of each node, the small form the
    smaller ones and the node itself. Neither joins or parts components.
    """
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    pairs = edges.union(flipped) if large else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = pairs.join(smallest, "a")
    if large:
        linked = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", "root"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has two columns of one comparable type; direction, repeats and loops
    do not matter. Nodes that only have loops are left out. Large-star and
    small-star steps alternate until every node is linked to its component's
    smallest; each step's edges are stored in the shared folder.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    edges = stored(edges.where("a <> b").distinct(), "edges")
    while True:
        # done once each node is linked to one other, and none of these is linked further
        ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("links")), F.struct(F.col("b").alias("node"), F.lit(0).alias("links")))
        nodes = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("links").alias("links"), F.min("links").alias("fewest"))
        if not nodes.where("links > 1 OR links = 1 AND fewest = 0").head(1):
            break
        edges = stored(_star(_star(edges, large=True), large=False), "edges")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct().toDF("node", "component"))


def links_to_smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that links ``a``, ``b`` lead to, and the node it is reached from, for each node but the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(apart := np.flatnonzero(root[a] != root[b])):
        x, y = root[a[apart]], root[b[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[root[moved]], nodes[moved]


def merged_links(edges: DataFrame, per_task: int = 1_000_000) -> DataFrame:
    """Links ``a``, ``b`` of longs that connect the same nodes as ``edges`` in fewer steps, and are no more.

    The links are dealt out, about ``per_task`` to a task, and each task links what its
    share connects to the smallest node there. This spares ``connected_components``
    most of its rounds.
    """
    edges = stored(edges, "links")
    parts = max(1, -(-edges.count() // per_task))

    def merge(part: pa.Table) -> pa.Table:
        a, b = links_to_smallest(part.column("a").to_numpy(), part.column("b").to_numpy())
        return pa.table({"a": a, "b": b})

    return edges.withColumn("part", F.pmod(F.xxhash64("a", "b"), F.lit(parts))).groupBy("part").applyInArrow(merge, "a long, b long")
