"""Benchmark decontamination with a BM25 index of the test items.

Every passage of every text is a query against an inverted index of the test
items. A posting's weight is the item's BM25 weight for the word as a share of the
item's total, so a passage that holds all words of an item scores 1. Block-max WAND
skips items whose best possible score stays under the threshold. An item found
this way counts as leaked where the passage holds most of its word sequences, or
most of those of its question and of its answer apart from each other.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.llm.texts import document_frequencies, per_text, plain_words, text_bytes

LEAK = T.StructType(
    [T.StructField("item", T.LongType()), T.StructField("first_word", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in ("score", "question_overlap", "answer_overlap")]
)
BLOCK = 32


@dataclass
class PostingList:
    """Items that hold a word, ascending, with the largest weight of the list and of each block of it."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)

    def close(self) -> None:
        self.block_max = [max(self.weights[at : at + BLOCK]) for at in range(0, len(self.weights), BLOCK)]
        self.largest = max(self.block_max)


@dataclass
class ItemIndex:
    """Postings of every word of the test items, and the words that a passage needs to reach the threshold.

    ``holders`` tells how many of the ``n_docs`` searched texts hold a word, ``mean`` is
    the usual length of all items, of which these may be a part.
    """

    texts: list[tuple[list[bytes], int]]
    holders: dict[bytes, int]
    n_docs: int
    threshold: float
    mean: float
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        counts = [Counter(words) for words, _ in self.texts]
        self.postings, self.needed = defaultdict(PostingList), set()
        for item, ((words, _), count) in enumerate(zip(self.texts, counts)):
            if not words:
                continue
            norm = self.k1 * (1 - self.b + self.b * len(words) / self.mean)
            idf = {word: math.log(1 + (self.n_docs - self.holders.get(word, 0) + 0.5) / (self.holders.get(word, 0) + 0.5)) for word in count}
            weight = {word: idf[word] * n * (self.k1 + 1) / (n + norm) for word, n in count.items()}
            total = sum(weight.values())
            rest = 1.0
            # without any of its weightiest words, an item cannot reach the threshold
            for word in sorted(count, key=lambda word: (-weight[word], word)):
                self.postings[word].items.append(item)
                self.postings[word].weights.append(weight[word] / total)
                if rest >= self.threshold - 1e-9:
                    self.needed.add(word)
                rest -= weight[word] / total
        for posting in self.postings.values():
            posting.close()

    def search(self, words: set[bytes]) -> dict[int, float]:
        """All items whose score for the passage's ``words`` reaches the threshold, by block-max WAND.

        Only items that a needed word names can be pivots, so the lists are moved
        from one of these to the next.
        """
        targets = sorted({item for word in words & self.needed for item in self.postings[word].items})
        lists = [self.postings[word] for word in words if word in self.postings]
        at, found, least, target = [0] * len(lists), {}, self.threshold - 1e-9, 0
        while target < len(targets):
            for i, posting in enumerate(lists):
                at[i] = bisect_left(posting.items, targets[target], at[i])
            ahead = sorted((posting.items[place], i) for i, (posting, place) in enumerate(zip(lists, at)) if place < len(posting.items))
            bound = 0.0
            for pivot, i in ahead:
                bound += lists[i].largest
                if bound >= least:
                    break
            else:
                break
            here = [i for item, i in ahead if item <= pivot]
            if pivot > targets[target]:
                following = pivot
            elif sum(lists[i].block_max[at[i] // BLOCK] for i in here) >= least:
                score = sum(lists[i].weights[at[i]] for i in here)
                if score >= least:
                    found[pivot] = score
                following = pivot + 1
            else:
                # no item can reach the threshold before one of these blocks ends or another list begins
                ends = [lists[i].items[min(at[i] // BLOCK * BLOCK + BLOCK, len(lists[i].items)) - 1] + 1 for i in here]
                following = min(ends + [item for item, _ in ahead if item > pivot])
            target = bisect_left(targets, following, target)
        return found


def split_item(text: str) -> tuple[list[bytes], int]:
    """An item's words and how many of them are its question; its last sentence is the answer."""
    words = plain_words(text.encode())
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text) if plain_words(s.encode())]
    answer = len(plain_words(sentences[-1].encode())) if len(sentences) > 1 else 0
    return words, len(words) - answer


def overlap(part: list[bytes], passage: list[bytes], shingle: int) -> float:
    """The share of the word shingles of ``part`` that the passage holds; shorter parts are one shingle; 1 for no words."""
    size = min(shingle, len(part))
    grams = lambda words: set(zip(*(words[i:] for i in range(size))))
    return len(grams(part) & grams(passage)) / len(grams(part)) if part else 1.0


def mostly_held(part: list[bytes], held: set[bytes]) -> bool:
    """Whether the passage's words ``held`` include half of the part's different words, or all but one."""
    words = set(part)
    return len(words - held) <= max(1, len(words) // 2)


def first_shared(item: list[bytes], passage: list[bytes], shingle: int) -> int:
    """The first place of the passage where one of the item's word shingles stands."""
    size = min(shingle, len(item))
    own = set(zip(*(item[i:] for i in range(size))))
    return next((place for place, gram in enumerate(zip(*(passage[i:] for i in range(size)))) if gram in own), 0)


def leak_finder(ids: list[int | None], index: ItemIndex, stride: int, min_overlap: float, shingle: int):
    """The column function that lists the test items leaked into a text, searched in passages of twice ``stride`` words."""

    def start():

        def find(text: bytes) -> tuple:
            words = plain_words(text)
            # passages overlap by half, so each stretch as long as an item lies whole in one
            passages = sorted({max(0, place // stride + back) for place, word in enumerate(words) if word in index.needed for back in (-1, 0)})
            leaks = {}
            for number in passages:
                passage = words[number * stride : (number + 2) * stride]
                held = set(passage)
                for item, score in index.search(held).items():
                    item_words, question = index.texts[item]
                    shares = overlap(item_words[:question], passage, shingle), overlap(item_words[question:], passage, min(shingle, 2))
                    # an edit in a short part breaks many of its shingles, but few of the whole item's
                    whole = mostly_held(item_words[:question], held) and mostly_held(item_words[question:], held) and overlap(item_words, passage, shingle) >= min_overlap
                    if (whole or min(shares) >= min_overlap) and score > leaks.get(item, (0,) * 3)[2]:
                        leaks[item] = (ids[item], number * stride + first_shared(item_words, passage, shingle), score, *shares)
            return ([dict(zip(LEAK.fieldNames(), leak)) for leak in leaks.values()],)

        return find

    return per_text(start, T.StructType([T.StructField("leaks", T.ArrayType(LEAK))]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.7, min_overlap: float = 0.8, shingle: int = 5, items_at_once: int = 20_000) -> DataFrame:
    """Every row of ``docs`` as the struct ``document`` with its ``leaks``: the benchmark items that its text holds.

    ``benchmark`` has ``item_id`` and ``text``. Items of fewer than ``shingle`` words, such as
    "Yes.", occur in ordinary prose and are not searched for. An item without an id is
    reported with a null one. The index is held by every worker, so larger benchmarks are
    searched in slices of ``items_at_once`` items, each over all texts; the slices do not
    change the result. Null and empty texts and items leak nothing, repeated rows are
    searched alike, and repeated items count as one. ``first_word`` is where the item
    begins in the text, in words from 0.
    """
    found = docs.select(F.struct("*").alias("document"), F.array().cast(T.ArrayType(LEAK)).alias("leaks"))
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    tests = benchmark.select(F.col("item_id").cast("long"), "text").distinct().withColumn("n_words", n_words).where(F.col("n_words") >= shingle)
    n_items, mean, longest = tests.agg(F.count("*"), F.avg("n_words"), F.max("n_words")).first()
    slices, n_docs = -(-n_items // items_at_once), docs.count()
    for part in range(slices):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()
        items = [split_item(row["text"]) for row in rows]
        holders = document_frequencies(docs, {word for words, _ in items for word in words})
        finder = leak_finder([row["item_id"] for row in rows], ItemIndex(items, holders, n_docs, threshold, mean), longest, min_overlap, shingle)
        found = found.withColumn("leaks", F.concat("leaks", finder(text_bytes("document.text"))["leaks"]))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any leaked benchmark item, with their own columns."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select("document.*")
