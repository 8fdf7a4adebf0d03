"""Streaming jobs run to completion over the data available now.

Each job streams its table from ``data_dir`` with a fresh checkpoint and state
folder under the shared folder, processes everything available, closes the
input where buckets are involved, and returns what it emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.session import run_dir
from railtrace.streaming import jobs


def streaming_minute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.minute_features(spark, data_dir, run_dir(spark, "streaming_minute_features"))


def streaming_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.rule_alerts(spark, data_dir, run_dir(spark, "streaming_rule_alerts"))


def streaming_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.fault_counts(spark, data_dir, run_dir(spark, "streaming_fault_counts"))


def streaming_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.latest_positions(spark, data_dir, run_dir(spark, "streaming_latest_positions"))


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.csv_ingest(spark, data_dir, run_dir(spark, "streaming_csv_ingest"))


def streaming_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.anomaly_scoring(spark, data_dir, run_dir(spark, "streaming_anomaly_scoring"))
