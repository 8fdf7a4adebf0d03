"""Exact token counts of whole texts by looking up pre-token lengths.

A tokenizer treats each word on its own, so a text has the sum of its words'
tokens. Frequent words and their lengths are broadcast as one compact table;
other words are encoded once by each worker and remembered there, from one task to
the next. Words never leave the task that reads them: for the table, each task sends
only a bounded list of its most frequent words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railtrace.llm.texts import text_bytes

COUNTS = "n_bytes long, n_tokens long"


def frequent_words(docs: DataFrame, table_size: int = 50_000, per_task: int = 2_000, at_once: int = 200_000) -> list[bytes]:
    """The words that stand out in all texts, at most ``table_size``.

    Every task sends its ``per_task`` most frequent words and counts about ``at_once``
    different ones at a time, the frequent half of which it carries on. The choice only
    decides which words are looked up in the shared table, not any count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(text.as_py().split())
                if len(counts) > at_once:
                    counts = Counter(dict(counts.most_common(at_once // 2)))
        top = [(word, n) for word, n in counts.most_common(per_task) if len(word) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    found = docs.select(text_bytes("text").alias("text")).mapInArrow(count, "word binary, n long")
    totals = found.groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row["word"]) for row in totals.orderBy(F.desc("n"), "word").limit(table_size).collect()]


def word_lengths(tokenizer: Tokenizer, words: list[bytes], at_once: int = 10_000) -> dict[bytes, int]:
    """How many tokens each of ``words`` has."""
    lengths, words = {}, iter(words)
    while part := list(islice(words, at_once)):
        encoded = tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in part], add_special_tokens=False)
        lengths.update(zip(part, map(len, encoded)))
    return lengths


def plain_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCounter:
    """Counts tokens from the lengths of words.

    Words outside the table of ``frequent`` ones are encoded when they first occur and
    then kept in ``own``, until they take about ``room`` bytes.
    """

    def __init__(self, definition: str, frequent: dict[bytes, int], own: dict[bytes, int], room: int) -> None:
        self.tokenizer, self.frequent, self.own, self.room = plain_tokenizer(definition), frequent, own, room
        self.held = self.size(own)

    @staticmethod
    def size(words: Collection[bytes]) -> int:
        return sum(map(len, words)) + 150 * len(words)

    def count(self, words: list[bytes]) -> int:
        frequent, own = self.frequent, self.own
        if self.held > self.room:
            own.clear()
            self.held = 0
        new = [word for word in set(words).difference(frequent) if word not in own]
        if new:
            own.update(word_lengths(self.tokenizer, new))
            self.held += self.size(new)
        return sum([frequent[word] if word in frequent else own[word] for word in words])


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, cache_bytes: int = 100_000_000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), one row per document.

    Counts equal those of the tokenizer on the whole text, without added special
    tokens. It must be one whose pre-tokenizer splits at ASCII white space and
    drops it. A worker forgets its own words once they take about ``cache_bytes`` and
    encodes them anew. Null and empty texts have no tokens; repeated rows are
    counted alike.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    table = word_lengths(plain_tokenizer(definition), frequent_words(docs))
    # a worker reads a broadcast value once and keeps it, and what it has learned, for its later tasks
    shared = docs.sparkSession.sparkContext.broadcast((definition, table, {}))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = WordCounter(*shared.value, cache_bytes)
        for texts in batches:
            found = [(len(data), counter.count(data.split())) for data in (text.as_py() for text in texts)]
            yield pa.StructArray.from_arrays([pa.array([n[i] for n in found], pa.int64()) for i in (0, 1)], ["n_bytes", "n_tokens"])

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    counts = F.arrow_udf(count, COUNTS)(text_bytes("text"))
    return docs.select("doc_id", counts.alias("found")).select("doc_id", "found.*", (F.col("found.n_tokens") > limit).alias("over_limit"))
