"""Best-fit packing of documents into training sequences of several permitted lengths.

How documents are packed depends on their lengths alone, so the plan is made from
the histogram of lengths: at most one entry per length up to the longest
permitted sequence, however large the corpus. Spark then ranks the pieces of each
length and joins each rank to its place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.llm.texts import stored, text_bytes

#: Permitted sequence lengths in tokens of a byte-level model.
CAPACITIES = (2048, 4096, 8192, 16384)


@dataclass(frozen=True)
class Placement:
    """Pieces of ``length`` ranked from ``rank`` on, ``per_sequence`` to each of the sequences from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    count: int
    per_sequence: int
    sequence: int
    offset: int


def sequence_cost(size: int, attention_window: int) -> float:
    """Relative cost of training on one sequence: a linear part, and attention that grows with the square."""
    return size + size * size / attention_window


def opened_size(length: int, left: dict[int, int], lengths: list[int], capacities: tuple[int, ...], attention_window: int) -> int:
    """The permitted size that costs least per token for a new sequence that starts with ``length``.

    What a sequence will hold is foreseen by filling it with the longest pieces
    left that fit, and it is priced at the size that its contents will need.
    """

    def filled(size: int) -> int:
        room = size - length
        at = bisect_left(lengths, room + 1)
        while room and at:
            piece = lengths[at - 1]
            fitting = min(room // piece, left[piece] - (piece == length))
            room -= fitting * piece
            at = min(at - 1, bisect_left(lengths, room + 1))
        return size - room

    fitted = lambda used: next(size for size in capacities if size >= used)
    used = {size: filled(size) for size in capacities if size >= length}
    return min(used, key=lambda size: (sequence_cost(fitted(used[size]), attention_window) / used[size], -size))


def plan_sequences(histogram: dict[int, int], capacities: tuple[int, ...] = CAPACITIES, attention_window: int = 65_536) -> list[Placement]:
    """Place all pieces, longest first, each where it leaves the least room.

    Sequences with the same contents are handled as one run, so the work follows
    the number of different lengths and not the number of pieces.
    """
    left, lengths = dict(histogram), sorted(histogram)
    open_runs: list[tuple[int, int, int, int]] = []  # room, first sequence, sequences, size
    placements, sequences = [], 0
    while lengths:
        length, rank = lengths[-1], 0
        while left[length]:
            at = bisect_left(open_runs, (length,))
            if at == len(open_runs):
                size = opened_size(length, left, lengths, capacities, attention_window)
                needed = -(-left[length] // (size // length))
                open_runs.append((size, sequences, needed, size))
                sequences += needed
                at = len(open_runs) - 1
            room, first, n, size = open_runs.pop(at)
            each = room // length
            full, rest = divmod(min(left[length], each * n), each)
            parts = [(each, first, full)] * bool(full) + [(rest, first + full, 1)] * bool(rest)
            for per_sequence, start, count in parts:
                placements.append(Placement(length, rank, per_sequence * count, per_sequence, start, size - room))
                if room > per_sequence * length:
                    insort(open_runs, (room - per_sequence * length, start, count, size))
                rank += per_sequence * count
                left[length] -= per_sequence * count
            if untouched := n - full - bool(rest):
                insort(open_runs, (room, first + n - untouched, untouched, size))
        lengths.pop()
    return placements


def text_pieces(docs: DataFrame, longest: int) -> DataFrame:
    """Cut each text into pieces of at most ``longest`` bytes: ``doc_id``, ``start``, ``length`` and ``text_key``."""
    text = text_bytes("text")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(longest).cast("long")))
    sized = docs.select("doc_id", F.octet_length(text).cast("long").alias("size"), F.xxhash64(text).alias("text_key")).where("size > 0")
    return sized.select("doc_id", "text_key", "size", starts.alias("start")).select(
        "doc_id", "text_key", "start", F.least(F.lit(longest), F.col("size") - F.col("start")).alias("length")
    )


def place_pieces(pieces: DataFrame, capacities: tuple[int, ...] = CAPACITIES, attention_window: int = 65_536) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``text_key``, ``start``, ``length``) with their ``sequence_id`` and ``offset``.

    Ranks are counted in groups of a length and a hash of the piece, so a length
    that many pieces share is spread over tasks.
    """
    spark = pieces.sparkSession
    sizes = tuple(sorted(capacities))
    pieces = stored(pieces, "pieces")
    salts = max(1, pieces.count() // 100_000)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "text_key", "start"), F.lit(salts)))
    groups = stored(salted.groupBy("length", "salt").count(), "piece-counts")
    histogram = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        [(p.length, p.rank, p.rank + p.count, p.per_sequence, p.sequence, p.offset) for p in plan_sequences(histogram, sizes, attention_window)],
        "length long, from_rank long, to_rank long, per_sequence long, sequence long, at long",
    )
    before = F.expr("sum(count) OVER (PARTITION BY length ORDER BY salt) - count")
    ranked = salted.join(groups.select("length", "salt", before.alias("before")), ["length", "salt"]).withColumn(
        "rank", F.expr("before + row_number() OVER (PARTITION BY length, salt ORDER BY doc_id, text_key, start) - 1")
    )
    # the plan has a few rows for each length up to the longest permitted one
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= from_rank AND rank < to_rank")
    nth = F.col("rank") - F.col("from_rank")
    return placed.select(
        "doc_id",
        "text_key",
        "start",
        "length",
        (F.col("sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def downsized(used: Column, capacities: tuple[int, ...]) -> Column:
    """The smallest permitted length that holds ``used`` tokens."""
    return F.coalesce(*(F.when(used <= size, F.lit(size)) for size in sorted(capacities))).cast("long")


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, attention_window: int = 65_536) -> DataFrame:
    """One row per training sequence: ``sequence_id``, ``capacity``, ``n_tokens`` and ``spans``.

    Tokens are the UTF-8 bytes of the texts. ``spans`` lists, in order, the pieces
    (``doc_id``, ``start``, ``length``) that fill the sequence; every byte of every
    text is in exactly one span. A text longer than the longest permitted sequence
    is cut. Null and empty texts hold no tokens and take no place. Repeated rows
    are packed once each; an empty table gives no sequences.
    """
    placed = place_pieces(text_pieces(docs, max(capacities)), capacities, attention_window)
    spans = F.transform(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length"))), lambda s: F.struct(s["doc_id"], s["start"], s["length"]))
    packed = placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), spans.alias("spans"))
    return packed.select("sequence_id", downsized(F.col("n_tokens"), capacities).alias("capacity"), "n_tokens", "spans")


def packed_sequences(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, attention_window: int = 65_536) -> DataFrame:
    """As ``pack_documents``, with the sequence's bytes in ``tokens`` and its documents in ``doc_ids``."""
    placed = place_pieces(text_pieces(docs, max(capacities)), capacities, attention_window)
    text = text_bytes("text")
    places = placed.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("places"))
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("key"), text.alias("bytes")).dropDuplicates(["id", "key"])
    joined = texts.join(places, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    pieces = joined.select("doc_id", "bytes", F.explode("places").alias("p")).select(
        "p.sequence_id", "p.offset", "doc_id", "p.length", F.expr("substring(bytes, int(p.start) + 1, int(p.length))").alias("piece")
    )
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece"))).alias("parts"))
    return filled.select(
        "sequence_id",
        downsized(F.col("n_tokens"), capacities).alias("capacity"),
        "n_tokens",
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"),
        F.aggregate("parts", F.lit(b""), lambda joined, p: F.concat(joined, p["piece"])).alias("tokens"),
    )
