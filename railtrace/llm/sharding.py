"""Balanced sharding of linked documents by label propagation.

Documents that share a link key belong together. Every document starts in a
shard drawn from its id. In each round the waiting link keys draw their documents to the
shard that holds most of them, among those with room for all; at the end surplus
documents, unlinked ones and those of groups that fit nowhere, move to shards with free places, so that shards
differ by at most one document. All steps are joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.llm.texts import stored

MILLION = 1_000_000
#: Groups that fill more than one part in so many of a shard are placed one by one, as they could block each other.
FEW = 8


def hashed(n: int | Column, *columns: str) -> Column:
    """A number from 0 to ``n`` - 1 drawn from the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(n) if isinstance(n, int) else n)


def place_each(groups: list[tuple[int, int, list[int]]], free: list[int], room: int) -> list[tuple[int, int, int, int]]:
    """Places for a few groups of ``link``, size and documents by shard: the link, its range of parts per million, the shard.

    The largest comes first, and each goes to the fullest shard that has room for all of
    it, of equal ones to that with most of its documents. Groups larger than a
    shard's ``room`` are cut to fill shards. ``free`` is brought up to date.
    """
    pieces = [(min(room, n - start), link, start, n, votes) for link, n, votes in groups for start in range(0, n, room)]
    placed = []
    for size, link, start, n, votes in sorted(pieces, key=lambda piece: (-piece[0], piece[1:3])):
        fitting = [shard for shard, places in enumerate(free) if places >= size]
        if fitting:
            shard = min(fitting, key=lambda shard: (free[shard], -votes[shard], shard))
            free[shard] -= size
            placed.append((link, start * MILLION // n, (start + size) * MILLION // n, shard))
    return placed


def propagate_once(waiting: DataFrame, free: list[int]) -> DataFrame:
    """The ``waiting`` groups with the ``target`` shard that draws them, and whether they are ``served``.

    Of the shards with room for all of a group, that with most of its documents
    draws it, weighed by free places; ties are broken by a hash. Small groups are served
    first, and what finds its shard full may choose again.
    """
    choices = [F.when(F.col("n") <= places, F.struct(((F.col("votes")[shard] + 1) * F.lit(places)).alias("pull"), F.xxhash64("link", F.lit(shard)).alias("tie"), F.lit(shard).alias("shard"))) for shard, places in enumerate(free)]
    queue = waiting.withColumn("target", F.array_max(F.array(*choices))["shard"]).withColumn("bucket", F.floor(F.log2("n")) * 256 + hashed(256, "link"))
    totals = queue.groupBy("target", "bucket").agg(F.sum("n").alias("total"))
    before = totals.selectExpr("target", "bucket", "sum(total) OVER (PARTITION BY target ORDER BY bucket) - total AS earlier")
    end = F.expr("earlier + sum(n) OVER (PARTITION BY target, bucket ORDER BY link ROWS UNBOUNDED PRECEDING)")
    room = F.array(*map(F.lit, free))[F.col("target")]
    return queue.join(before, ["target", "bucket"]).select("link", "n", "votes", "target", (end <= room).alias("served"))


def place_groups(groups: DataFrame, room: int, shards: int) -> DataFrame:
    """``link``, a range ``low`` to ``high`` of its documents in parts per million, and their ``target`` shard.

    Groups that are large for a shard are few, so they are placed one by one before
    the others. These are drawn to shards in rounds, until none is waiting or none of
    them fits anywhere.
    """
    spark, large = groups.sparkSession, F.col("n") * FEW > room
    free = [room] * shards
    placed = place_each([(row["link"], row["n"], row["votes"]) for row in groups.where(large).select("link", "n", "votes").collect()], free, room)
    drawn, waiting = [], groups.where(~large)
    while waiting.head(1):
        queue = stored(propagate_once(waiting, free), "shard-queue")
        served = queue.where("served").groupBy("target").agg(F.sum("n").alias("n")).collect()
        if not served:
            break
        drawn.append(queue.where("served").select("link", F.lit(0).alias("low"), F.lit(MILLION).alias("high"), "target"))
        for row in served:
            free[row["target"]] -= row["n"]
        waiting = queue.where("NOT served").select("link", "n", "votes")
    return reduce(DataFrame.union, drawn, spark.createDataFrame(placed, "link long, low int, high int, target int"))


def level_shards(placed: DataFrame, shards: int) -> DataFrame:
    """Give each row its final ``shard`` and a gapless ``slot``, with counts at most one apart.

    Rows keep their shard while it has places, settled ones first. The surplus is
    numbered over all shards and fills the free places in order. Ranks are counted
    in hashed buckets, so no task holds a whole shard.
    """
    spread = max(1, placed.count() // 50_000)
    keyed = placed.withColumn("bucket", F.when(F.col("settled"), hashed(spread, "row_key")).otherwise(spread + hashed(spread, "row_key")))
    sizes = stored(keyed.groupBy("shard", "bucket").count(), "shard-buckets")
    before = sizes.selectExpr("shard", "bucket", "sum(count) OVER (PARTITION BY shard ORDER BY bucket) - count AS earlier")
    counts = {row["shard"]: row["n"] for row in sizes.groupBy("shard").agg(F.sum("count").alias("n")).collect()}
    total, surplus, free, moves = sum(counts.values()), 0, 0, []
    for shard in range(shards):
        have, quota = counts.get(shard, 0), total // shards + (shard < total % shards)
        moves.append((shard, have, quota, surplus, free))
        surplus += max(0, have - quota)
        free += max(0, quota - have)
    spark = placed.sparkSession
    quotas = F.broadcast(spark.createDataFrame([(s, q, a) for s, _, q, a, _ in moves], "shard int, quota long, surplus_before long"))
    gaps = F.broadcast(spark.createDataFrame([(f, f + q - h, s, h) for s, h, q, _, f in moves if q > h], "gap_from long, gap_to long, new_shard int, filled long"))
    ranked = keyed.join(before, ["shard", "bucket"]).withColumn(
        "rank", F.expr("earlier + row_number() OVER (PARTITION BY shard, bucket ORDER BY row_key, doc_id, size) - 1")
    )
    queued = ranked.join(quotas, "shard").withColumn("place", F.expr("CASE WHEN rank >= quota THEN surplus_before + rank - quota END"))
    # at most one gap for each shard
    final = queued.join(gaps, (F.col("place") >= F.col("gap_from")) & (F.col("place") < F.col("gap_to")), "left")
    return final.withColumn("slot", F.expr("coalesce(filled + place - gap_from, rank)")).withColumn("shard", F.expr("coalesce(new_shard, shard)"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards, equal texts together where they fit.

    Gives ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (always ``rows``: shard counts are at most one apart), ``shard``, ``slot``
    (0, 1, ... within the shard) and ``grown_shard`` (null: this law does not say
    where a document goes with one more shard). A null text counts as empty.
    Repeated rows each take a place; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
    rows = stored(read.withColumn("row_key", F.xxhash64("doc_id", "link")).withColumn("shard", hashed(shards, "row_key").cast("int")), "shard-rows")
    votes = F.array(*(F.count_if(F.col("shard") == shard) for shard in range(shards)))
    groups = stored(rows.groupBy("link").agg(F.count("*").alias("n"), votes.alias("votes")).where("n > 1"), "shard-links")
    places = stored(place_groups(groups, max(1, rows.count() // shards), shards), "shard-places")
    part = hashed(MILLION, "row_key")
    drawn = rows.join(places.withColumnRenamed("link", "group"), (F.col("link") == F.col("group")) & (part >= F.col("low")) & (part < F.col("high")), "left")
    placed = stored(drawn.select("doc_id", "size", "text_crc32", "link", "row_key", F.coalesce("target", "shard").alias("shard"), F.col("target").isNotNull().alias("settled")), "shard-placed")
    return level_shards(placed, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
