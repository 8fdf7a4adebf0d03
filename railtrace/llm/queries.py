"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.llm import decontaminate, divergence, language, licenses, lines, packing, passages, positive_unlabelled, sharding, simhash, tokens


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = divergence.judge_documents(documents(spark, data_dir))
    return judged.select("document.doc_id", *judged.columns[1:])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts found in every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of several lengths and the spans of documents that fill them."""
    return packing.pack_documents(documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, equal texts together, shard counts at most one apart."""
    return sharding.shard_documents(documents(spark, data_dir), shards=16)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    return tokens.count_tokens(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with its score and overlaps."""
    found = decontaminate.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leak = found.select("document.doc_id", F.explode("leaks").alias("leak"))
    return leak.select("doc_id", F.col("leak.item").alias("item_id"), "leak.first_word", "leak.score", "leak.question_overlap", "leak.answer_overlap")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return simhash.group_near_duplicates(documents(spark, data_dir), shingle=4, radius=4)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat or resemble an earlier one."""
    return lines.drop_repeated_lines(documents(spark, data_dir)).select("document.doc_id", "document.text", "n_removed_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that an earlier document holds."""
    return passages.remove_repeated_passages(documents(spark, data_dir), window=50)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's language; the letter model is fitted on labelled documents."""
    return language.identify_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is good, learned from good documents and unlabelled ones; a quarter of all ids is held out."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return positive_unlabelled.score_quality(documents(spark, data_dir), good, held_out)
