"""Which conversations begin alike: a prefix tree over all of them, with totals for every node.

Conversations are reduced to the hashes and sizes of their turns. Equal ones are
counted once, and all are sorted, so that conversations with a common beginning lie
next to each other. Every stretch of the sorted table becomes a tree of its own, kept
as a double array: the child of node ``s`` for turn id ``c`` is ``t = base[s] + c`` if
``check[t] == s``. Only nodes on the way to a stretch's first or last conversation can
also lie in another stretch; their totals are merged over all stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.llm.texts import Powers, mixed, stored

NO_MEMBERS = sha256().hexdigest()
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: A node of one tree. ``edge`` names those that other trees may hold too, ``under`` a parent of that kind; ``own`` columns leave out what lies below edge nodes.
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, edge long, under long, size long, own_leaves long, own_saved long, own_children long"


class DoubleArray:
    """A tree whose nodes are places in two arrays; place 0 is the root."""

    def __init__(self, room: int) -> None:
        self.base, self.check = np.zeros(room, np.int64), np.full(room, -1)
        self.check[0] = 0
        self.low = 1  # no place before it is free

    def free(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        while True:
            found = np.flatnonzero(self.check[self.low :] < 0)[:n] + self.low
            if len(found) == n:
                return found
            self.grow(len(self.check) + n)

    def grow(self, room: int) -> None:
        more = max(room, 2 * len(self.check)) - len(self.check)
        self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def place(self, parent: int, codes: np.ndarray) -> None:
        """Give ``parent`` one child for each of its ``codes`` (ascending), at the first base that fits, or behind all others."""
        for first in self.free(64):
            places = first + codes - codes[0]
            if places[-1] >= len(self.check):
                self.grow(places[-1] + 1)
            if (self.check[places] < 0).all():
                break
        else:
            places = int(np.flatnonzero(self.check >= 0)[-1]) + 1 + codes - codes[0]
            if places[-1] >= len(self.check):
                self.grow(places[-1] + 1)
        self.base[parent], self.check[places] = places[0] - codes[0], parent

    def add_level(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add distinct pairs of parent and code, those of a parent side by side; no parent has children yet."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for at, size in sorted(zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()), key=lambda group: -group[1]):
            self.place(int(parents[at]), np.sort(codes[at : at + size]))
        alone = starts[sizes == 1]
        places = self.free(len(alone))
        self.base[parents[alone]], self.check[places] = places - codes[alone], parents[alone]
        if len(alone):
            self.low = int(places[-1]) + 1 if len(alone) == places[-1] + 1 - self.low else int(places[0])


def tree_nodes(keys: list[np.ndarray], sizes: list[np.ndarray], n: np.ndarray, first: np.ndarray, ends: np.ndarray, powers: Powers) -> pa.RecordBatch:
    """The nodes of the tree of some sorted, distinct conversations, given their turns' hashes and sizes.

    ``n`` conversations are equal to each, ``first`` is the smallest of their ids and
    ``ends`` the digest of all.
    """
    lengths = np.array([len(turns) for turns in keys])
    depth = np.concatenate([np.arange(1, length + 1) for length in lengths])
    by_level = np.lexsort((np.repeat(np.arange(len(keys)), lengths), depth))
    codes, size = pd.factorize(np.concatenate(keys)[by_level])[0] + 1, np.concatenate(sizes)[by_level]
    tree, state, levels, at = DoubleArray(len(codes) + 1), np.zeros(len(keys), np.int64), [np.zeros(1, np.int64)], 0
    walked = []
    for level in range(1, int(lengths.max(initial=0)) + 1):
        here = np.flatnonzero(lengths >= level)
        parents, turn = state[here], codes[at : at + len(here)]
        new = (np.diff(parents, prepend=-1) != 0) | (np.diff(turn, prepend=0) != 0)
        tree.add_level(parents[new], turn[new])
        state[here] = tree.base[parents] + turn
        levels.append(state[here][new])
        walked.append((state[here], here, size[at : at + len(here)]))
        at += len(here)

    room = len(tree.check)
    members, smallest, last = np.zeros(room, np.int64), np.full(room, np.iinfo(np.int64).max), np.zeros(room, np.int64)
    members[0], smallest[0] = n.sum(), first.min()
    for places, here, turn_size in walked:
        np.add.at(members, places, n[here])
        np.minimum.at(smallest, places, first[here])
        last[places] = turn_size
    digests = np.full(room, NO_MEMBERS, object)
    digests[state] = ends
    edges, edge = np.zeros(room, np.int64), np.zeros(room, bool)
    edge[0] = True
    for sequence in {0, len(keys) - 1}:
        hashes = mixed(np.cumsum(keys[sequence].view(np.uint64) * powers.first(len(keys[sequence]) + 1)[0][1:], dtype=np.uint64)).view(np.int64)
        place = 0
        for code, name in zip(codes[np.argsort(by_level)[lengths[:sequence].sum() :][: lengths[sequence]]], hashes):
            place = tree.base[place] + code
            edge[place], edges[place] = True, name

    children, leaves, saved = np.zeros(room, np.int64), np.zeros(room, np.int64), (members - 1) * last
    own_children, own_leaves, own_saved = np.zeros(room, np.int64), np.zeros(room, np.int64), np.zeros(room, np.int64)
    for places in reversed(levels):
        leaves[places] += children[places] == 0
        places = places[places > 0]
        up, apart = tree.check[places], ~edge[places]
        for total, own, value in ((children, own_children, 1), (leaves, own_leaves, leaves[places]), (saved, own_saved, saved[places])):
            np.add.at(total, up, value)
            np.add.at(own, up[apart], value if np.isscalar(value) else value[apart])
    nodes, level = np.concatenate(levels), np.repeat(np.arange(len(levels)), [len(places) for places in levels])
    up, root = tree.check[nodes], nodes == 0
    columns = [
        pa.array(smallest[nodes]), pa.array(level), pa.array(smallest[up], mask=root), *(pa.array(total[nodes]) for total in (members, children, leaves, saved)),
        pa.array(digests[nodes], pa.string()), pa.array(edges[nodes], mask=~edge[nodes]), pa.array(edges[up], mask=~edge[up] | root), pa.array(last[nodes]),
        *(pa.array(own[nodes]) for own in (own_leaves, own_saved, own_children)),
    ]
    return pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in NODES.split(", ")])


def build_trees(batches: Iterator[pa.RecordBatch], tree_size: int) -> Iterator[pa.RecordBatch]:
    """Trees of consecutive stretches of sorted conversations (``turns``, ``n``, ``first``, ``ids``); equal ones follow each other.

    A stretch ends at ``tree_size`` distinct conversations or 20 times as many turns.
    """
    powers, waiting, held = Powers(), [], 0

    def finish() -> pa.RecordBatch:
        keys, sizes, n, first, ends = zip(*waiting)
        return tree_nodes(keys, sizes, np.array(n), np.array(first), np.array([digest.hexdigest() for digest in ends], object), powers)

    for batch in batches:
        turns = batch.column("turns")
        offsets, flat = turns.offsets.to_numpy(), turns.values
        key, size = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("key", "size"))
        for i, (n, first, ids) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("n", "first", "ids")))):
            own = key[offsets[i] : offsets[i + 1]]
            if waiting and np.array_equal(waiting[-1][0], own):
                waiting[-1][2] += n
                waiting[-1][3] = min(first, waiting[-1][3])
                waiting[-1][4].update(f",{ids}".encode())
                continue
            if len(waiting) >= tree_size or held >= 20 * tree_size:
                yield finish()
                waiting, held = [], 0
            # copies, so that a waiting conversation does not hold its whole batch
            waiting.append([own.copy(), size[offsets[i] : offsets[i + 1]].copy(), n, first, sha256(ids.encode())])
            held += len(own)
    if waiting:
        yield finish()


def sums_of_subtrees(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``edge``, its parent ``under``, ``leaves``, ``saved``) with both summed over all nodes below and the node itself.

    Every round sends each node's sums twice as far up as the round before.
    """
    while nodes.where("under IS NOT NULL").head(1):
        sent = nodes.where("under IS NOT NULL").groupBy(F.col("under").alias("edge")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = nodes.select(F.col("edge").alias("under"), F.col("under").alias("next"))
        added = nodes.join(sent, "edge", "left").join(above, "under", "left")
        more = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
        nodes = stored(added.select("edge", F.col("next").alias("under"), more("leaves"), more("saved")), "subtree-sums")
    return nodes


def merge_edges(edges: DataFrame) -> DataFrame:
    """One row for each node that lay at the edge of trees, with its totals over all of them."""
    total = lambda name: F.sum(name).alias(name)
    merged = edges.groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), *(F.first(name).alias(name) for name in ("depth", "under", "size")), F.count("*").alias("trees"),
        *map(total, (*TOTALS, "own_leaves", "own_saved", "own_children")), F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))).alias("ends"),
    )
    merged = stored(merged, "edge-nodes")
    # what lies in one tree only is complete there and counts for its parent as a whole
    below = merged.groupBy(F.col("under").alias("edge")).agg(
        F.count("*").alias("below"), *(F.sum(F.when(F.col("trees") == 1, F.col(name)).otherwise(0)).alias(f"below_{name}") for name in ("n_leaves", "saved_tokens"))
    )
    shared = stored(merged.where("trees > 1").join(below.where("edge IS NOT NULL"), "edge", "left").fillna(0, ["below", "below_n_leaves", "below_saved_tokens"]), "shared-nodes")
    leaves, saved = F.expr("own_leaves + below_n_leaves"), F.expr("own_saved + below_saved_tokens + (n_convs - 1) * size")
    sums = sums_of_subtrees(shared.select("edge", "under", leaves.alias("leaves"), saved.alias("saved")))
    known = shared.select("edge", F.expr("own_children + below").alias("children")).join(sums.drop("under"), "edge")
    final = {"n_children": "children", "n_leaves": "leaves", "saved_tokens": "saved"}
    return merged.join(known, "edge", "left").select(
        "edge", "under", "conv_id", "depth", "n_convs", *(F.coalesce(new, old).alias(old) for old, new in final.items()), F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_size: int = 10_000) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), down from the empty one.

    Turns are equal if role and text are; a null role or text counts as empty. They
    are taken by ``turn``, null first, those of equal number by role and then by a hash
    of the text, so a repeated row is a further turn. ``conversations`` names ids
    (``conv_id``) that count even without turns. Rows without ``conv_id`` are left out, and
    without any conversation there is no node.

    A node is named by its ``conv_id`` (the smallest that begins so) and ``depth`` (its
    turns). ``n_convs`` conversations begin so, ``ends_sha256`` is the digest of the ids of
    those that end there (ascending, joined by commas), and ``n_leaves`` and
    ``saved_tokens`` are summed over the node and all below: nodes without children, and
    the bytes of a node's last text for every conversation after the first.

    A task holds the turns of ``tree_size`` distinct conversations, as hash and size, and
    no texts; the result does not depend on that number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    short = whole.select("conv_id", F.transform("turns", lambda x: F.struct(x["key"].alias("key"), x["size"].alias("size"))).alias("turns"))
    # ids of equal conversations are listed in blocks, so that no row grows with their number
    equal = short.groupBy("turns", F.shiftright("conv_id", 12).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    in_order = stored(equal, "conversations").repartitionByRange("turns").sortWithinPartitions("turns", "block")
    nodes = stored(in_order.mapInArrow(lambda batches: build_trees(batches, tree_size), NODES), "tree-nodes")
    edges = stored(merge_edges(nodes.where("edge IS NOT NULL")), "merged-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, "ends_sha256"]
    parents = edges.select(F.col("edge").alias("under"), F.col("conv_id").alias("parent"))
    under_edges = nodes.where("edge IS NULL AND under IS NOT NULL").select("under", *columns).unionByName(edges.where("under IS NOT NULL").drop("edge"), allowMissingColumns=True)
    joined = under_edges.drop("parent_conv_id").join(parents, "under").withColumnRenamed("parent", "parent_conv_id")
    root = edges.where("under IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return nodes.where("edge IS NULL AND under IS NULL").select(columns).unionByName(joined.select(columns)).unionByName(root.select(columns))
