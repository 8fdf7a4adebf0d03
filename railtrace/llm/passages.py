"""Removal of long passages that repeat across documents.

Repeats are found level by level. At the first level, half the wanted length, each
text marks a sparse choice of its windows: the one with the smallest hash among any
run of neighbours, so that equal passages mark equal windows. Only places where a
mark repeats are looked at again with windows of twice the length, until the
wanted length is reached or nothing repeats.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.llm.texts import Powers, WordHashes, per_text, stored, text_bytes

FACTS = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("words_sha256", T.BinaryType())]
    + [T.StructField("places", T.ArrayType(T.IntegerType())), T.StructField("hashes", T.ArrayType(T.LongType()))]
)

class WindowHashes:
    """Hashes of all windows of a word list: a polynomial in the words' hashes modulo 2^64, from prefix sums."""

    def __init__(self) -> None:
        self.words, self.powers = WordHashes(), Powers()

    def of(self, words: list[bytes], size: int) -> np.ndarray:
        n = len(words)
        if n < size:
            return np.empty(0, np.uint64)
        up, down = self.powers.first(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words.of(words) * up, dtype=np.uint64)])
        hashes = (sums[size:] - sums[:-size]) * down[: n - size + 1]
        return hashes ^ (hashes >> np.uint64(29))


def smallest_of_runs(hashes: np.ndarray, run: int) -> np.ndarray:
    """The places that hold the smallest hash of any ``run`` neighbours, the first of equals."""
    if len(hashes) < run:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, run)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def text_facts(window: int, first: int):
    """The column function that gives a text's word count, digest and marked windows of ``first`` words."""

    def start():
        hashes = WindowHashes()

        def measure(text: bytes) -> tuple:
            words = text.split()
            found = hashes.of(words, first) if len(words) >= window else np.empty(0, np.uint64)
            places = smallest_of_runs(found, window - first + 1)
            return len(words), sha256(b" ".join(words)).digest(), places.tolist(), found[places].view(np.int64).tolist()

        return measure

    return per_text(start, FACTS)


def longer_windows(length: int, before: int):
    """The column function that hashes the windows of ``length`` words that start up to ``before`` words ahead of given places."""
    kind = pa.struct([("places", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))])

    def run(texts: pa.Array, places: pa.Array) -> pa.Array:
        hashes, rows = WindowHashes(), []
        for text, known in zip(texts, places):
            found = hashes.of(text.as_py().split(), length)
            steps = np.zeros(len(found) + before + 2, np.int64)
            at = known.values.to_numpy()
            np.add.at(steps, np.minimum(np.maximum(at - before, 0), len(found)), 1)
            np.add.at(steps, np.minimum(at + 1, len(found)), -1)
            starts = np.flatnonzero(np.cumsum(steps)[: len(found)] > 0)
            rows.append({"places": starts.astype(np.int32), "hashes": found[starts].view(np.int64)})
        return pa.array(rows, kind)

    run.__annotations__ = {"texts": pa.Array, "places": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "places array<int>, hashes array<long>")


def repeated_places(marked: DataFrame, later_only: bool, at_once: int = 5_000) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``places`` whose hash is also in another document (with ``later_only``, in a smaller ``doc_id``).

    The windows of a very common passage are looked up in parts of ``at_once``, so that no task gets them all.
    """
    windows = marked.select("doc_id", "text_key", F.explode(F.arrays_zip("places", "hashes")).alias("w")).select("doc_id", "text_key", "w.places", "w.hashes")
    counts = windows.groupBy("hashes").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.ceil(F.count("*") / at_once).cast("int").alias("parts"))
    shared = stored(counts.where("first_id < last_id").drop("last_id"), "shared-windows")
    common = stored(shared.where("parts > 1").select("hashes", "parts"), "common-windows")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", "text_key", "places"), "parts"), F.lit(0)).cast("int")
    dealt = windows.join(common, "hashes", "left").select(*windows.columns, part.alias("part"))
    met = dealt.join(shared.select("hashes", "first_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")), ["hashes", "part"])
    met = met.where("doc_id > first_id") if later_only else met
    return met.groupBy("doc_id", "text_key").agg(F.collect_list("places").alias("places"))


def kept_words(window: int):
    """The column function that removes the windows at the given places and gives the number of removed words and the digest of the others."""

    def run(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, starts in zip(texts, places):
            words = text.as_py().split()
            steps = np.zeros(len(words) + 1, np.int64)
            at = starts.values.to_numpy()
            np.add.at(steps, at, 1)
            np.add.at(steps, at + window, -1)
            staying = np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()
            rows.append({"n_removed": len(words) - len(staying), "text": b" ".join([words[i] for i in staying])})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("text", pa.binary())]))

    run.__annotations__ = {"texts": pa.Array, "places": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "n_removed long, text binary")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, one row per document.

    A word goes when it lies in a run of ``window`` words (an even number) that also
    starts in a document with a smaller ``doc_id``; what is left is joined by single
    spaces. Null and empty texts have no words. Documents without an id lose
    nothing and take nothing from others. Repeated rows are treated alike.
    """
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] > 25:
        lengths.insert(0, lengths[0] // 2)
    text = text_bytes("text")
    measured = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text_facts(window, lengths[0])(text).alias("f")).select("doc_id", "text_key", "f.*")
    facts = stored(measured, "passage-facts")
    # a text that repeats a whole earlier one goes as a whole and has no window that the earlier one lacks
    wholes = facts.where(F.col("n_words") >= window).groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    joined = facts.join(wholes.select("words_sha256", "first_id"), "words_sha256", "left")
    whole = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("is_repeat")
    judged = stored(joined.select(*facts.columns, whole), "passage-texts")

    places = repeated_places(judged.where("NOT is_repeat AND doc_id IS NOT NULL"), later_only=False)
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("bytes"))
    for shorter, length in zip(lengths, lengths[1:]):
        reached = places.join(texts, (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("text_hash"))).dropDuplicates(["doc_id", "text_key"])
        # a mark stands anywhere in its window; later levels know the start of one half
        windows = longer_windows(length, window - lengths[0] if shorter == lengths[0] else shorter)("bytes", "places")
        candidates = stored(reached.select("doc_id", "text_key", "bytes", windows.alias("w")).select("doc_id", "text_key", "bytes", "w.*"), "passage-windows")
        places = repeated_places(candidates.drop("bytes"), later_only=length == window)
        texts = candidates.select(F.col("doc_id").alias("id"), F.col("text_key").alias("text_hash"), "bytes")
    cut = places.join(texts, (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("text_hash")))
    shortened = cut.select("id", "text_hash", kept_words(window)("bytes", "places").alias("kept")).select("id", "text_hash", "kept.n_removed", F.sha2("kept.text", 256).alias("sha"))
    result = judged.join(shortened, (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("text_hash")), "left")
    removed = F.when(F.col("is_repeat"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    digest = F.when(F.col("is_repeat"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("sha", F.lower(F.hex("words_sha256"))))
    return result.select("doc_id", "n_words", removed.cast("long").alias("n_removed"), digest.alias("kept_sha256"))
