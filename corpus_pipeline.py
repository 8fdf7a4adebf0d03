"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written
and read again as the next stage's ``docs``, so a lost executor costs no more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm import decontaminate, divergence, lines, packing, simhash
from railtrace.llm.texts import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return divergence.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that repeat or resemble an earlier one; ``n_chars`` follows the text."""
    shorter = lines.drop_repeated_lines(docs).select("document.*")
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, radius=4)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their bytes and the documents they come from."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicate documents", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the result is the last stage's table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
