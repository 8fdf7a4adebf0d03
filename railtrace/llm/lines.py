"""Near-duplicate lines: one occurrence of each group of similar lines stays.

Lines are normalised to their words. The SimHash of similar lines differs in few bits,
so some of its blocks are likely to be equal: lines meet by these. Of those that meet,
lengths and whole fingerprints tell nearly all different ones apart. For the others the
words are fetched, and their edit similarity decides. Only links that connect new lines
are written, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from railtrace.llm.components import connected_components, merged_links
from railtrace.llm.simhash import TILE, bit_blocks, block_masks, cut_into_tiles
from railtrace.llm.texts import PLAIN, Powers, WordHashes, mixed, plain_words, stored, text_bytes

#: The fingerprint's columns of 64 bits, the blocks of each, of which similar lines share one, and how many bits may differ in all.
BITS, BLOCKS, RADIUS = ("bits", "more_bits"), 5, 26
MASKS = np.array(block_masks(BLOCKS), np.uint64)[:, None, None]
LINE = T.StructType([T.StructField("line", T.IntegerType()), T.StructField("key", T.LongType()), T.StructField("size", T.IntegerType()), *(T.StructField(name, T.LongType()) for name in BITS)])
LINE_ARROW = to_arrow_type(LINE)
#: As ``plain_words`` reads texts, with line ends kept.
_LINES = PLAIN[:10] + b"\n" + PLAIN[11:]


def split_words(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, ...]:
    """The hash and the line number of each word of the joined texts, and the prefix powers for hashes of lines."""
    data = np.frombuffer(b" " + b"\n".join(texts).translate(_LINES) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(data > 32))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    up, down = powers.first(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(np.flatnonzero(data == 10), starts), up


def slices(texts: list[bytes], at_once: int = 1 << 20) -> list[tuple[int, int]]:
    """Ranges of texts of about ``at_once`` bytes, to be read together."""
    cuts = np.flatnonzero(np.diff(np.cumsum([len(text) for text in texts]) // at_once, prepend=0)).tolist()
    return [(start, end) for start, end in zip([0, *cuts], [*cuts, len(texts)]) if end > start]


def fingerprints(hashes: np.ndarray, first: np.ndarray, sizes: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """The SimHash of each line, a row for each column of ``BITS``: the bits that more than half of its different words set.

    Counting each word once keeps frequent words from making all long lines alike.
    """
    more, cuts = np.zeros((len(first), 64 * len(BITS)), bool), np.unique(np.searchsorted(first, np.arange(0, len(hashes), at_once)))
    cuts = cuts[cuts < len(first)].tolist()
    for start, end in zip(cuts, [*cuts[1:], len(first)]):
        own = hashes[first[start] : first[end] if end < len(first) else len(hashes)]
        lines = np.arange(end - start, dtype=np.uint64) << np.uint64(40)
        words = np.unique(np.repeat(lines, sizes[start:end]) | own >> np.uint64(24))
        begin = np.searchsorted(words, lines)
        different = np.diff(begin, append=len(words))
        words &= np.uint64((1 << 40) - 1)
        spread = np.column_stack([mixed(words + np.uint64(i << 40)) for i in range(1, len(BITS) + 1)])
        bits = np.unpackbits(spread.view(np.uint8), axis=1, bitorder="little")
        # eight counters of one byte are added at a time, which is enough for lines of up to 255 words
        counts = np.add.reduceat(bits.view(np.uint64), begin, axis=0).view(np.uint8)
        more[start:end] = counts > different[:, None] // 2
        for i in np.flatnonzero(different > 255):
            more[start + i] = 2 * bits[begin[i] :][: different[i]].sum(axis=0, dtype=np.int64) > different[i]
    return np.ascontiguousarray(np.packbits(more, axis=1, bitorder="little").view(np.int64).T)


def signatures(lines: list[bytes], width: int = 32) -> np.ndarray:
    """2,048 bits for each line, each telling whether an odd number of its words fall there; an edit changes two at most."""
    hashes, marks = WordHashes(), np.zeros((len(lines), width), np.uint64)
    for row, line in zip(marks, lines):
        own = hashes.of(line.split())
        np.bitwise_xor.at(row, (own >> np.uint64(6) & np.uint64(width - 1)).astype(np.int64), np.uint64(1) << (own & np.uint64(63)))
    return marks


def mark_lines(texts: list[bytes], powers: Powers) -> tuple[np.ndarray, pa.StructArray]:
    """The text of each line that has words, and what ``LINE`` tells of it, for many texts at once; equal lines have equal keys."""
    hashes, line_of, up = split_words(texts, powers)
    first = np.flatnonzero(np.diff(line_of, prepend=-1))
    sizes = np.diff(first, append=len(hashes))
    numbers = line_of[first]
    if not len(sizes):
        return numbers, pa.array([], LINE_ARROW)
    keys = mixed(np.add.reduceat(hashes * up[np.arange(len(hashes)) - np.repeat(first, sizes)], first))
    before = np.cumsum([0] + [text.count(b"\n") + 1 for text in texts])
    text_of = np.searchsorted(before, numbers, side="right") - 1
    columns = [pa.array(numbers - before[text_of], pa.int32()), pa.array(keys.view(np.int64)), pa.array(sizes, pa.int32()), *map(pa.array, fingerprints(hashes, first, sizes))]
    return text_of, pa.StructArray.from_arrays(columns, fields=list(LINE_ARROW))


def line_marks():
    """The column function that lists the marked lines of each text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        powers = Powers()
        for batch in batches:
            texts = batch.to_pylist()
            parts = [(start, *mark_lines(texts[start:end], powers)) for start, end in slices(texts)]
            text_of = np.concatenate([np.empty(0, np.int64)] + [start + own for start, own, _ in parts])
            marks = pa.concat_arrays([pa.array([], LINE_ARROW)] + [found for _, _, found in parts])
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32()), marks)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, T.ArrayType(LINE)).asNondeterministic()


def edit_similarity(a: list, b: list) -> float:
    """1 less the share of words to insert, delete or replace, by a bit-parallel edit distance."""
    longest = max(len(a), len(b))
    # what two lines share at their start and end does not change their distance
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[first:], b[first:]
    last = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - last], b[: len(b) - last]
    if not a or not b:
        return 1 - max(len(a), len(b)) / max(longest, 1)
    full, places = (1 << len(a)) - 1, {}
    for place, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << place
    up, down, distance = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(level | up) & full, up & level
        distance += (rise >> len(a) - 1) - (fall >> len(a) - 1)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
    return 1 - distance / longest


def similar_words(a: list, b: list, min_similarity: float, extra: int | None = None) -> bool:
    """Whether the edit similarity reaches ``min_similarity``; lines that share too few words are told apart first.

    ``extra`` is the number of different words that only ``a`` has, if it is known.
    """
    longest = max(len(a), len(b))
    may_differ = (1 - min_similarity) * longest + 1e-9
    if longest - min(len(a), len(b)) > may_differ or (len(set(a) - set(b)) if extra is None else extra) > may_differ:
        return False
    return edit_similarity(a, b) >= min_similarity


class WordLists(dict):
    """The words of each line of ``texts``, as a list and as a set, split when first asked for."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts

    def __missing__(self, i: int) -> tuple[list[bytes], frozenset[bytes]]:
        words = self.texts[i].split()
        self[i] = words, frozenset(words)
        return self[i]

    def similar(self, i: int, j: int, min_similarity: float) -> bool:
        (a, own), (b, other) = self[i], self[j]
        return similar_words(a, b, min_similarity, len(own - other))


def connect(meetings: np.ndarray, sizes: np.ndarray, bits: np.ndarray, marks: np.ndarray | None, min_similarity: float, similar: Callable[[int, int], bool]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all similar rows of equal ``meetings`` value, each from one row of a group to another.

    In order of length, a row is compared with those 1, 2, ... places on, as far as
    lengths allow. Rows are not similar if more than ``RADIUS`` of their ``bits`` differ, or
    more of their ``marks`` than the allowed edits can change, or if their ``bits`` share no
    block, so it does not matter by what they meet. Rows that are connected already are not
    compared again.
    """
    order = np.lexsort((sizes, meetings))
    _, meetings = np.unique(meetings[order], return_inverse=True)
    sizes, bits, marks = sizes[order].astype(np.int64), bits[:, order], None if marks is None else marks[order]
    span = int(sizes.max(initial=0)) * 2 + 2
    longest = np.minimum(np.floor(sizes / min_similarity + 1e-9).astype(np.int64), span - 1)
    partners = np.searchsorted(meetings * span + sizes, meetings * span + longest, side="right") - np.arange(len(order)) - 1
    edits = np.floor((1 - min_similarity) * sizes + 1e-9).astype(np.int64)
    group, active, step = np.arange(len(order)), np.flatnonzero(partners), 1

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return int(i)

    while len(active):
        if 2 * len(active) > len(order):
            # comparing all neighbours in place is faster than picking out most of them
            near = np.flatnonzero((np.bitwise_count(bits[:, :-step] ^ bits[:, step:]).sum(axis=0, dtype=np.uint8) <= RADIUS) & (partners[:-step] >= step))
        else:
            near = active[np.bitwise_count(bits[:, active] ^ bits[:, active + step]).sum(axis=0, dtype=np.uint8) <= RADIUS]
        near = near[group[near] != group[near + step]]
        if marks is not None and len(near):
            near = near[((bits[:, near] ^ bits[:, near + step]) & MASKS == 0).any(axis=(0, 1))]
            near = near[np.bitwise_count(marks[near] ^ marks[near + step]).sum(axis=1, dtype=np.int64) <= 2 * edits[near + step]]
        for i in near.tolist():
            a, b = root(i), root(i + step)
            if a != b and similar(int(order[i]), int(order[i + step])):
                group[max(a, b)] = min(a, b)
        if len(near):
            while (group != group[group]).any():
                group = group[group]
        step += 1
        active = active[partners[active] >= step]
    linked = np.flatnonzero(group != np.arange(len(order)))
    return order[group[linked]], order[linked]


def near_lines(rows: DataFrame, min_similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between the keys of lines that meet by an equal ``block`` and ``value`` and may reach ``min_similarity`` by their lengths and fingerprints.

    Where ``rows`` also has ``words``, links reach that edit similarity.
    """
    columns = ["key", "size", *BITS] + ["words"] * ("words" in rows.columns)
    meeting = F.xxhash64("block", "value", "low", "high")
    # comparing words takes longer than comparing fingerprints
    parts = max(1, rows.count() // (2_000 if "words" in rows.columns else 50_000))
    met = cut_into_tiles(rows, columns).select(F.pmod(meeting, F.lit(parts)).alias("part"), meeting.alias("meeting"), *columns)

    def link(part: pa.Table) -> pa.Table:
        keys, sizes, meetings, *bits = (part.column(name).to_numpy() for name in ("key", "size", "meeting", *BITS))
        words = WordLists(part.column("words").to_pylist()) if "words" in part.column_names else None
        marks = None if words is None else signatures(words.texts)
        similar = (lambda i, j: words.similar(i, j, min_similarity)) if words is not None else lambda i, j: True
        a, b = connect(meetings, sizes, np.stack(bits).view(np.uint64), marks, min_similarity, similar)
        return pa.table({"a": keys[a], "b": keys[b]})

    return met.groupBy("part").applyInArrow(link, "a long, b long")


def fetch_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` lines (``doc_id``, ``text_key``, ``line``, ``key``): each ``key`` with its ``words``."""

    def pick(text: bytes, numbers: list[int]) -> list[bytes]:
        lines = text.split(b"\n")
        return [b" ".join(plain_words(lines[number])) for number in numbers]

    def run(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([pick(text.as_py(), wanted.as_py()) for text, wanted in zip(texts, numbers)], pa.list_(pa.binary()))

    run.__annotations__ = {"texts": pa.Array, "numbers": pa.Array, "return": pa.Array}
    by_text = wanted.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("line", "key"))).alias("lines"))
    text = text_bytes("text")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("bytes"))
    joined = by_text.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("text_hash")))
    picked = joined.withColumn("words", F.arrow_udf(run, "array<binary>")("bytes", "lines.line"))
    return picked.select(F.explode(F.arrays_zip("lines", "words")).alias("found")).select("found.lines.key", "found.words").dropDuplicates(["key"])


def repeated_lines(docs: DataFrame, min_words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``text_key`` and the numbers of the ``lines`` to remove, for each text that has any."""
    text = text_bytes("text")
    marked = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.explode(line_marks()(text)).alias("found"))
    occurrences = stored(marked.select("doc_id", "text_key", "found.*"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line")
    distinct = stored(occurrences.groupBy("key").agg(F.min(place).alias("first"), *(F.first(name).alias(name) for name in ("size", *BITS))), "distinct-lines")
    longer = distinct.where(F.col("size") >= min_words).drop("first")
    members = stored(connected_components(merged_links(near_lines(bit_blocks(longer, BLOCKS, columns=BITS), min_similarity))).withColumnRenamed("node", "key"), "near-lines")
    # similar lines lie in one group of lines that their fingerprints connect, so the words go to one place, unless the group is large
    large = members.groupBy("component").count().where(F.col("count") > TILE).select("component")
    near = distinct.join(members, "key")
    worded = near.drop("first").join(fetch_words(docs, near.select("first.doc_id", "first.text_key", "first.line", "key")), "key")
    worded = stored(worded, "near-line-words")
    together = worded.join(large, "component", "left_anti").select(*worded.columns, F.lit(-1).alias("block"), F.col("component").alias("value"))
    apart = bit_blocks(worded.join(large, "component", "left_semi"), BLOCKS, columns=BITS)
    groups = connected_components(merged_links(near_lines(together.unionByName(apart), min_similarity)))
    firsts = distinct.join(groups, F.col("key") == F.col("node"), "left").select("key", "first", F.coalesce("component", "key").alias("component"))
    kept = firsts.groupBy("component").agg(F.min("first").alias("kept"))
    keeping = firsts.join(kept, "component").select("key", "kept")
    extra = occurrences.join(keeping, "key").where(~place.eqNullSafe(F.col("kept")))
    return extra.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, its text without repeated lines, and ``n_removed_lines``.

    Of each group of lines that are connected by an edit similarity of
    ``min_similarity`` or more, the one in the smallest ``doc_id`` stays (the earliest
    there). Similar lines are found if they share a block of their fingerprint, as about
    11 of 12 similar pairs do; equal ones always are. Lines of fewer than ``min_words``
    words are grouped only where their words are equal; at a similarity of 0.8, one edit
    is too much for them anyway. Lines without words stay, and no document goes: one that
    only repeats others keeps an empty text. A null text stays null.
    Documents without an id come last; repeated rows count as one document and are
    treated alike.
    """
    removed = stored(repeated_lines(docs, min_words, min_similarity), "repeated-lines")
    rows = docs.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text_bytes("document.text")) == F.col("text_key"))
    joined = rows.join(removed, same, "left")
    staying = F.filter(F.split("document.text", "\n", -1), lambda line, number: ~F.array_contains("lines", number))
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(F.array_join(staying, "\n"))
    return joined.select(F.col("document").withField("text", text).alias("document"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed_lines"))
