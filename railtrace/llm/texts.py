"""Whole texts in Python workers: one Arrow column in, one struct per text out."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from railtrace.session import run_dir


PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(PLAIN).split()


class WordHashes(dict):
    """64-bit hashes of words, remembered by a worker until there are ``size`` of them."""

    size = 500_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.size:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Powers:
    """Powers of an odd number modulo 2^64 and of its inverse, for hashes of all stretches of a sequence.

    With prefix sums of each element times its power, the difference of two sums
    times the inverse power of the start hashes what lies between them.
    """

    base = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            grown = np.ones((2, max(n, 2 * len(self.up))), np.uint64)
            grown[:, 1:] = np.array([[self.base], [pow(self.base, -1, 1 << 64)]], np.uint64)
            self.up, self.down = np.cumprod(grown, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit of each hash over all its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


def text_bytes(column: Column | str) -> Column:
    """A text column as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def per_text(start: Callable[[], Callable[[bytes], tuple]], returns: T.StructType):
    """A column function that measures each text once.

    ``start`` runs once in each task and gives the function that turns a text's
    bytes into the fields of ``returns``, so tables and caches are built once.
    """
    arrow = to_arrow_type(returns)
    names = returns.fieldNames()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = start()
        for texts in batches:
            yield pa.array([dict(zip(names, measure(text.as_py()))) for text in texts], type=arrow)

    # Spark may compute a deterministic function again for each filter on its result
    return F.arrow_udf(run, returns).asNondeterministic()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many of all texts each word of ``vocabulary`` occurs, words without any left out.

    Each Arrow batch sends one count per word, and the result is no larger than the
    vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(word for text in batch.column(0) for word in vocabulary.intersection(plain_words(text.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())], ["word", "n"])

    found = docs.select(text_bytes("text").alias("text")).mapInArrow(count, "word binary, n long")
    return {bytes(row["word"]): row["n"] for row in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    This ends its lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = frame.sparkSession
    path = run_dir(spark, f"llm-{name}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
