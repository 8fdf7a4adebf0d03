"""Near-duplicate documents by SimHash fingerprints.

Documents link when their 64-bit fingerprints differ in at most ``radius`` bits.
Fingerprints within that distance agree on at least two of ``radius`` + 2 blocks of
bits, so only fingerprints that share two blocks meet. They are compared bit-sliced:
a bit plane holds one bit of 64 fingerprints in each machine word, and counters
kept as planes add up 64 distances at a time.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from railtrace.llm.components import connected_components
from railtrace.llm.texts import per_text, stored, text_bytes

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Shingles hashed at once, and fingerprints of a tile compared in one task.
CHUNK, TILE = 65_536, 4096


def majority_bits(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of the 64-bit ``hashes`` set each bit, lowest bit first, and how many there are."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64), len(hashes)


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    n, counts = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        part = words[start : start + CHUNK + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        counts += majority_bits(np.array([xxh64_intdigest(gram, 42) for gram in grams], np.uint64))[0]
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(shingle: int):
    """The column function that gives a text's fingerprint as a signed long in the struct field ``bits``."""
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    return per_text(lambda: lambda text: (signed(fingerprint(text, shingle)),), T.StructType([T.StructField("bits", T.LongType())]))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit, each with that bit of all ``values`` packed into words."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_radius(values: np.ndarray, planes: np.ndarray, first: int, last: int, radius: int) -> np.ndarray:
    """For each of ``values[first:last]``, packed flags of the values that differ from it in at most ``radius`` bits, itself left out.

    Two difference planes at a time enter a carry-save adder. Counters have just
    the bits that ``radius`` needs; what passes them counts as too far. The block is
    abandoned once every distance in it is too far.
    """
    queries, width, digits = last - first, planes.shape[1], radius.bit_length()
    far = np.zeros((queries, width), np.uint64)
    places = np.arange(first, last)
    far[np.arange(queries), places // 64] = np.uint64(1) << (places % 64).astype(np.uint64)
    far[:, -1] |= ~np.uint64(0) << np.uint64(len(values) % 64) if len(values) % 64 else np.uint64(0)
    counters = [np.zeros_like(far) for _ in range(digits)]
    masks = np.where((values[None, first:last] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1), ~np.uint64(0), np.uint64(0))
    for bit in range(0, 64, 2):
        x, y = (planes[b][None, :] ^ masks[b][:, None] for b in (bit, bit + 1))
        half = counters[0] ^ x
        carry = (counters[0] & x) | (half & y)
        counters[0] = half ^ y
        for digit in range(1, digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        far |= carry
        if bit % 8 == 6 and not (~(far | _over(counters, radius))).any():
            return np.zeros_like(far)
    return ~(far | _over(counters, radius))


def _over(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Packed flags of the counters that stand above ``radius``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for digit in reversed(range(len(counters))):
        if radius >> digit & 1:
            equal &= counters[digit]
        else:
            above |= equal & counters[digit]
            equal &= ~counters[digit]
    return above


def spanning_links(values: np.ndarray, radius: int, queries: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect ``values`` exactly as all pairs within ``radius`` do, one for each value beyond a group's first."""
    planes, n = bit_planes(values), len(values)
    near = np.concatenate([within_radius(values, planes, at, min(n, at + queries), radius) for at in range(0, n, queries)])
    linked = np.flatnonzero(near.any(axis=1))
    waiting = np.zeros(planes.shape[1], np.uint64)
    np.bitwise_or.at(waiting, linked // 64, np.uint64(1) << (linked % 64).astype(np.uint64))
    roots, members = [], []
    for root in linked.tolist():
        if not int(waiting[root // 64]) >> (root % 64) & 1:
            continue
        waiting[root // 64] &= ~(np.uint64(1) << np.uint64(root % 64))
        reached = [root]
        for node in reached:
            new = near[node] & waiting
            if new.any():
                waiting &= ~new
                reached.extend(np.flatnonzero(np.unpackbits(new.view(np.uint8), bitorder="little")).tolist())
        roots += [root] * (len(reached) - 1)
        members += reached[1:]
    return values[roots], values[members]


def cut_into_tiles(keyed: DataFrame, columns: list[str], tile: int = TILE) -> DataFrame:
    """``columns`` of rows that meet by ``block`` and ``value``, with the tiles ``low`` and ``high`` as ``deal_by_blocks`` says."""
    crowded = stored(keyed.groupBy("block", "value").count().where(F.col("count") > tile), "crowded-blocks")
    tiles = F.coalesce(F.ceil(F.col("count") / tile), F.lit(1)).cast("int")
    spread = keyed.join(crowded, ["block", "value"], "left").withColumn("tiles", tiles).withColumn("own", F.pmod(F.xxhash64(*columns), F.col("tiles")))
    met = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return met.select(*columns, "block", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def block_masks(blocks: int, equal: int = 1) -> list[int]:
    """The bits of each choice of ``equal`` of the ``blocks`` blocks that 64 bits are cut into."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [reduce(or_, some) for some in combinations(masks, equal)]


def bit_blocks(rows: DataFrame, blocks: int, equal: int = 1, columns: tuple[str, ...] = ("bits",)) -> DataFrame:
    """``rows`` once for each choice of ``equal`` of the ``blocks`` blocks of each of ``columns``: its number ``block`` and the ``value`` it holds."""
    chosen = block_masks(blocks, equal)
    values = [F.col(name).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)) for name in columns for mask in chosen]
    return rows.select("*", F.posexplode(F.array(*values)).alias("block", "value"))


def deal_by_blocks(rows: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """``rows`` dealt out so that all whose ``bits`` differ in at most ``radius`` places meet.

    Adds ``block`` and ``value`` (two blocks of bits and what they hold) and the tiles
    ``low`` and ``high``: a value that many rows share is cut into tiles, and every
    two tiles meet apart from the others, so no meeting has more than two tiles.
    """
    return cut_into_tiles(bit_blocks(rows, radius + 2, 2), rows.columns, tile)


def whole_meetings(meetings: np.ndarray, at_least: int = 256) -> list[np.ndarray]:
    """Rows of equal ``meetings`` value together, those that are alone left out, in portions of ``at_least`` rows where there are as many."""
    order = np.argsort(meetings, kind="stable")
    first = np.flatnonzero(np.diff(meetings[order], prepend=meetings[order[0]] - 1 if len(order) else 0))
    sizes = np.diff(first, append=len(order))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    ends = np.cumsum(sizes)
    cuts = ends[np.flatnonzero(np.diff(ends // at_least, prepend=0))]
    return [portion for portion in np.split(order, cuts) if len(portion)]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs of column ``bits`` that connect all pairs within ``radius``."""
    meeting = F.xxhash64("block", "value", "low", "high")
    parts = max(1, distinct.count() * (radius + 2) * (radius + 1) // 2 // 50_000)
    met = deal_by_blocks(distinct.select("bits"), radius).select(F.pmod(meeting, F.lit(parts)).alias("part"), meeting.alias("meeting"), "bits")

    def link(part: pa.Table) -> pa.Table:
        bits = part.column("bits").to_numpy().view(np.uint64)
        # two that meet more than once in a portion would count as neighbours of themselves
        found = [spanning_links(np.unique(bits[rows]), radius) for rows in whole_meetings(part.column("meeting").to_numpy())]
        a, b = (np.concatenate([np.empty(0, np.uint64), *side]) for side in (zip(*found) if found else ((), ())))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return met.groupBy("part").applyInArrow(link, "a long, b long")


def grouped_documents(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``bits``, the group's ``component`` and its ``component_id``, one row per document."""
    text = text_bytes("text")
    found = stored(docs.select("doc_id", F.xxhash64(text).alias("text_key"), fingerprints(shingle)(text)["bits"].alias("bits")), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, radius))
    grouped = distinct.join(groups, F.col("bits") == F.col("node"), "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(grouped.join(names, "component").select("bits", "component", "component_id"), "bits")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, one row per document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at
    most ``radius`` differing bits. Null and empty texts have fingerprint zero and are
    linked like others. Documents without an id are grouped, but name a group only
    where no member has an id. Repeated rows are kept.
    """
    grouped = grouped_documents(docs, shingle, radius)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with its own columns.

    It is the document whose id names the group, or one without an id where no member
    has one. Of repeated rows and of different texts with that id, one stays.
    """
    named = grouped_documents(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    copies = named.groupBy("component", "text_key", "doc_id").agg(F.count("*").alias("copies"))
    stay = stored(copies.groupBy("component").agg(F.min(F.struct("text_key", "doc_id", "copies")).alias("kept")).select("kept.*"), "staying")
    row = docs.select(F.struct("*").alias("document"), F.xxhash64(text_bytes("text")).alias("own_key"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key"))
    once = row.join(stay.where("copies = 1"), same, "left_semi").select("document")
    repeated = row.join(stay.where("copies > 1"), same).dropDuplicates(["doc_id", "text_key"]).select("document")
    return once.unionByName(repeated).select("document.*")
