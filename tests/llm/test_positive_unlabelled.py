"""The quality classifier on made-up texts: prose is good, shouting and symbol junk is not."""

import random

import pytest
from pyspark.sql import functions as F

from railtrace.llm import positive_unlabelled as pu

SCHEMA = "doc_id long, text string, held_out string, score int, x string"


def text(seed: int, good: bool) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
    if good:
        return " ".join(word + "." * (rng.random() < 0.1) for word in words)
    return " ".join(word.upper() + "!!" for word in words) if seed % 2 else " ".join(f"{word}$$%" for word in words)


@pytest.fixture(scope="module")
def scored(spark):
    """A quarter of 800 documents is bad, 150 good ones are trusted; 400 copies of one bad text and odd rows come on top."""
    rows = [(i, text(i, i % 4 > 0)) for i in range(800)] + [(1000 + i, text(9999, False)) for i in range(400)]
    rows += [(2000, None), (2001, ""), (2002, "x" * 3_000_000), (None, text(1, True)), (1, text(1, True))]
    docs = spark.createDataFrame([(*row, "a", 1, "b") for row in rows], SCHEMA).repartition(7)
    trusted = spark.createDataFrame([(i,) for i in range(1, 200) if i % 4] + [(None,), (7,)], "doc_id long")
    return rows, pu.score_quality(docs, trusted, F.col("doc_id") % 5 == 0).collect()


def test_held_out_texts_are_told_apart(scored):
    rows, got = scored
    assert len(got) == len(rows)
    held = [row for row in got if row["held_out"] and row["doc_id"] < 800]
    assert len(held) == 160 and all(row["predicted"] == (row["doc_id"] % 4 > 0) for row in held)
    assert all(row["predicted"] == (row["score"] >= 0.7) and 0 <= row["score"] <= 1 for row in got)


def test_prior_is_estimated_from_distinct_texts(spark):
    rows = [(i, text(i, i % 4 > 0)) for i in range(2000)]
    measured = spark.createDataFrame([([*map(float, pu.text_measures(body.encode()))], i % 4 > 0 and i < 1000) for i, body in rows], "x array<double>, positive boolean")
    assert abs(pu.fit_scorer(measured).prior - 0.75) < 0.08


def test_nothing_trusted_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "one text", "a", 1, "b")], SCHEMA)
    nobody = spark.createDataFrame([], "doc_id long")
    assert [row["score"] for row in pu.score_quality(docs, nobody, F.lit(False)).collect()] == [0.5]
    assert pu.score_quality(docs.limit(0), nobody, F.lit(False)).count() == 0
