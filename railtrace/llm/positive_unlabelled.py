"""A text quality classifier learned from trusted good documents and unlabelled ones.

No document has to be labelled bad. With the share of good documents among all (the
class prior), the risk of taking an unlabelled bad document for good follows from the
unlabelled documents less what the good ones contribute to them. That part of the risk
can't be negative, so it is held at zero where the estimate falls below. The prior
itself is estimated from the scores: where hardly any bad document scores that high,
the unlabelled documents are as many times rarer than the good ones as the prior says.

Each fitting step is one pass over all distinct texts' measures, summed by Spark; only
the sums, whose number depends on the measures alone, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.llm.texts import per_text, stored, text_bytes

#: Kinds of characters: blank, line end, digit, capital, sentence mark, symbol, all others.
KINDS = 7
_KIND = bytes(
    0 if c in b" \t\v\f\r" else 1 if c == 10 else 2 if 48 <= c <= 57 else 3 if 65 <= c <= 90 else 4 if c in b".,;:!?'\"-()" else 6 if c >= 128 or 97 <= c <= 122 else 5 for c in range(256)
)
#: Measures of a text: a constant, its length, repeats among its words, and how kinds of characters follow each other.
WIDTH = 6 + KINDS * KINDS
CHUNK = 1 << 20
#: Score bins in which good and unlabelled documents are counted to estimate the prior.
BINS = 400


def text_measures(text: bytes) -> list[float]:
    """The ``WIDTH`` measures of a text, each about 0 to 1 whatever its length."""
    words = text.split()
    n = max(len(words), 1)
    pairs = np.zeros(KINDS * KINDS, np.int64)
    for start in range(0, len(text), CHUNK):
        kinds = np.frombuffer(text[start : start + CHUNK + 1].translate(_KIND), np.uint8)
        pairs += np.bincount(kinds[:-1] * np.uint8(KINDS) + kinds[1:], minlength=KINDS * KINDS)
    stutter = sum(map(bytes.__eq__, words, words[1:])) / n
    repeated = 1 - len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1) if len(words) > 2 else 0.0
    length = min(np.log2(n) / 16, 1.0)
    return [1.0, length, 1 / np.sqrt(n), np.sqrt(stutter), stutter, repeated, *np.sqrt(pairs / max(pairs.sum(), 1)).tolist()]


measures = per_text(lambda: lambda text: (text_measures(text),), T.StructType([T.StructField("x", T.ArrayType(T.FloatType()))]))


@dataclass(frozen=True)
class Scorer:
    """Weights of the measures and the class prior that they were fitted with."""

    weights: np.ndarray
    prior: float

    def score(self, measured: Column) -> Column:
        """The probability that a text with these measures is good."""
        products = F.zip_with(measured, F.array(*map(F.lit, self.weights.tolist())), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda total, x: total + x)))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH).astype(np.float64)


def risk_sums(training: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sums over all rows of ``training`` (``x``, ``positive``) that give the risk, its slope and its curvature.

    Row 0 sums over the positives, row 1 over all texts. Each holds the number of
    texts, their logistic loss as negatives, and the sums of x, p*x and p*(1-p)*x*x'
    for p the score.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2 + 2 * WIDTH + WIDTH * WIDTH))
        for batch in batches:
            x, positive = matrix(batch), batch.column("positive").to_numpy(zero_copy_only=False)
            for row, part in enumerate((x[positive], x)):
                margin = part @ weights
                p = 1 / (1 + np.exp(-margin))
                curvature = (part * (p * (1 - p))[:, None]).T @ part
                total[row] += np.concatenate([[len(part), np.logaddexp(0, margin).sum()], part.sum(axis=0), p @ part, curvature.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = training.select("x", "positive").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(found.collect())]).reshape(2, -1)


def fit_weights(training: DataFrame, prior: float, weights: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    """Weights that minimise the non-negative risk for a given ``prior``, by Newton steps from ``weights``."""

    def evaluate(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        good, every = risk_sums(training, at)
        good, every = good / good[0], every / every[0]
        x, px = slice(2, 2 + WIDTH), slice(2 + WIDTH, 2 + 2 * WIDTH)
        curved = lambda sums: sums[2 + 2 * WIDTH :].reshape(WIDTH, WIDTH)
        missed = prior * (good[1] - good[x] @ at)  # good documents taken for bad
        taken = every[1] - prior * good[1]  # bad documents taken for good
        slope, curvature = prior * (good[px] - good[x]), prior * curved(good)
        if taken > 0:
            slope, curvature = slope + every[px] - prior * good[px], curvature + curved(every) - prior * curved(good)
        return missed + max(taken, 0.0) + ridge / 2 * at @ at, slope + ridge * at, curvature + ridge * np.eye(WIDTH)

    risk, slope, curvature = evaluate(weights)
    for _ in range(steps):
        step = np.linalg.solve(curvature, slope)
        for _ in range(6):
            moved = weights - step
            found = evaluate(moved)
            if found[0] <= risk:
                break
            step = step / 4
        else:
            break
        gained, weights = risk - found[0], moved
        risk, slope, curvature = found
        if gained < 1e-5:
            break
    return weights


def estimate_prior(training: DataFrame, scorer: Scorer) -> float:
    """The share of good texts among all, from the score above which bad ones are rarest.

    Above any score, the unlabelled texts' share is at least the prior times that of
    the positives. The smallest quotient of the two, each with its sampling error, is
    the closest bound.
    """
    binned = training.select("positive", F.least(F.floor(scorer.score(F.col("x")) * BINS), F.lit(BINS - 1)).cast("int").alias("bin"))
    counts = np.zeros((2, BINS))
    for row in binned.groupBy("bin").agg(F.count_if("positive").alias("good"), F.count("*").alias("every")).collect():
        counts[:, row["bin"]] = row["good"], row["every"]
    above = np.cumsum(counts[:, ::-1], axis=1)
    good, every = above / above[:, -1:]
    error = np.sqrt(good * (1 - good) / above[0, -1]) + np.sqrt(every * (1 - every) / above[1, -1])
    known = good >= 0.05
    return float(np.clip(((every + error) / np.maximum(good, 1e-9))[known].min(), 0.01, 0.99))


def fit_scorer(training: DataFrame, prior: float | None = None, ridge: float = 1e-4, steps: int = 8, rounds: int = 3) -> Scorer:
    """A scorer for ``training`` rows of ``x`` (measures) and ``positive`` (trusted as good).

    All rows count as the unlabelled texts, positives among them. Without a ``prior``
    it starts at one half, and fitting and estimating take turns. Without any positive
    all texts score one half.
    """
    scorer = Scorer(np.zeros(WIDTH), prior or 0.5)
    if not training.where("positive").head(1):
        return scorer
    for _ in range(1 if prior else rounds):
        before = scorer.prior
        scorer = Scorer(fit_weights(training, scorer.prior, scorer.weights, ridge, steps), scorer.prior)
        if prior:
            break
        scorer = Scorer(scorer.weights, estimate_prior(training, scorer))
        if abs(scorer.prior - before) < 0.01:
            return scorer
    return Scorer(fit_weights(training, scorer.prior, scorer.weights, ridge, steps), scorer.prior)


def score_quality(docs: DataFrame, trusted: DataFrame, held_out: Column, good_from: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``trusted`` lists ids (``doc_id``) of good documents. Rows for which ``held_out`` is
    true are scored, but neither their texts nor their labels are learned from. Each
    distinct text counts once in learning, however many copies there are, and is
    trusted if any copy is. ``predicted`` is 1 from a score of ``good_from``. Null and
    empty texts are scored like others of no words; documents without an id are never
    trusted; repeated rows are scored alike.
    """
    text = text_bytes("text")
    measured = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), measures(text)["x"].alias("x"))
    rows = stored(measured, "text-measures")
    good = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("good", F.lit(True))
    learned = rows.where("NOT held_out").join(good, "doc_id", "left")
    distinct = learned.groupBy("text_key").agg(F.first("x").alias("x"), F.coalesce(F.bool_or("good"), F.lit(False)).alias("positive"))
    scorer = fit_scorer(stored(distinct, "training-measures"))
    score = scorer.score(F.col("x"))
    return rows.select("doc_id", "held_out", score.alias("score"), (score >= good_from).cast("int").alias("predicted"))
