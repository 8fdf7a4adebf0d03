"""Batch jobs over the raw telemetry table.

Every job takes a session and the folder holding the tables and returns a lazy
DataFrame. Jobs start from ``loco_samples``; the feature table and scored
table are formed on the way, so each job's work grows with the samples.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_DETECTION, DEFAULT_FEATURES, FeatureConfig
from railtrace.operators import features as feat
from railtrace.operators import forest, history, reports, robust, rules, scoring
from railtrace.schema import SCORED_NAMES
from railtrace.session import run_dir
from railtrace.sources.telemetry import clean_gps, clean_samples, nan_as_null, read_samples

LOG = logging.getLogger(__name__)


def features_from_samples(samples: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Clean raw samples and roll them up into the feature table."""
    return feat.build_features(clean_samples(samples), cfg)


def feature_table(spark: SparkSession, data_dir: str, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """The 58-column feature table from ``loco_samples`` (lazy, not stored)."""
    return features_from_samples(read_samples(spark, data_dir), cfg)


def scored_table(spark: SparkSession, data_dir: str, with_forest: bool = True) -> DataFrame:
    """The 65-column scored table from ``loco_samples``.

    The rule/MAD branch and the forest branch both read the feature table,
    and Catalyst would prune each branch's copy differently, scanning the raw
    samples twice. The feature table is therefore written once to the shared
    folder (which also cuts its lineage), and both branches read that much
    smaller stored copy.
    """
    if not with_forest:
        return scoring.detect_anomalies(feature_table(spark, data_dir), DEFAULT_DETECTION, False)
    return scoring.detect_anomalies(stored_features(spark, data_dir), DEFAULT_DETECTION, True)


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, written to the shared folder and read back."""
    path = run_dir(spark, "features")
    write_table(feature_table(spark, data_dir), path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write zstd Parquet, replacing what is at ``path``."""
    if partition_by:
        # rebalance on the partition columns: few files per partition, skew split by AQE
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# --- feature table -----------------------------------------------------------


def minute_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the one-minute feature table; return it read back from storage.

    The stored copy is the hand-over point for later stages and cuts the
    lineage back to the raw samples.
    """
    path = run_dir(spark, "minute_feature_table")
    write_table(feature_table(spark, data_dir), path)
    stored = spark.read.parquet(path)
    summary = feat.feature_summary(stored)
    # the totals are stored beside the table (readers skip "_" folders) and logged
    write_table(summary, f"{path}/_summary")
    totals = spark.read.parquet(f"{path}/_summary").first()
    LOG.info(
        "feature table %s: %s rows, %s locomotives, %s to %s",
        path, totals["total_rows"], totals["unique_locos"], totals["start_time"], totals["end_time"],
    )
    return stored


def feature_table_five_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same 58 columns over five-minute buckets."""
    return feature_table(spark, data_dir, FeatureConfig(bucket="5 minutes"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct locomotives and first and last bucket of the feature table."""
    return feat.feature_summary(feature_table(spark, data_dir))


def gps_fix_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with positions lacking a GPS fix nulled out."""
    cols = ["locoid", "devicetime", "source_file", "received_at", "latitude", "longitude", "altitude"]
    return clean_gps(nan_as_null(read_samples(spark, data_dir).select(*cols)))


# --- detection layers --------------------------------------------------------


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature bucket: speed change, one boolean per rule, any-rule flag and fired names."""
    flagged = rules.apply_rules(rules.add_speed_change(feature_table(spark, data_dir)))
    return flagged.select(
        "locoid", "ts", "speed_change",
        *[rules.flag_column(r) for r in DEFAULT_DETECTION.rules],
        "anomaly_rule", "rule_types",
    )


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets hit by each rule, one row per rule, zeros included."""
    flagged = rules.apply_rules(rules.add_speed_change(feature_table(spark, data_dir)))
    return rules.rule_hit_counts(flagged)


def rule_breach_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locomotives ranked by buckets with any rule hit; every locomotive listed."""
    from pyspark.sql import Window

    flagged = rules.apply_rules(rules.add_speed_change(feature_table(spark, data_dir)))
    per = flagged.groupBy("locoid").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum("anomaly_rule").cast("bigint").alias("rule_buckets"),
    )
    # one row per locomotive: a small table, numbered in one partition
    order = [F.desc("rule_buckets"), F.col("locoid")]
    return per.withColumns(
        {
            "rule_pct": F.col("rule_buckets") * 100.0 / F.col("buckets"),
            "rank": F.row_number().over(Window.orderBy(*order)),
        }
    ).select("locoid", "buckets", "rule_buckets", "rule_pct", "rank")


def rule_hits_by_loco_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per locomotive and day: buckets, hits per rule and buckets with any hit."""
    flagged = rules.apply_rules(rules.add_speed_change(feature_table(spark, data_dir)))
    names = [rules.flag_column(r) for r in DEFAULT_DETECTION.rules]
    return (
        flagged.withColumn("date", F.to_date("ts"))
        .groupBy("locoid", "date")
        .agg(
            F.count(F.lit(1)).alias("buckets"),
            *[F.count_if(F.col(n)).alias(n) for n in names],
            F.sum("anomaly_rule").cast("bigint").alias("rule_buckets"),
        )
        .orderBy("locoid", "date")
    )


def median_mad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and MAD per locomotive of the three robust-outlier features."""
    return robust.median_mad_stats(feature_table(spark, data_dir))


def mad_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets lying more than 3.5 robust deviations from their locomotive's median."""
    return robust.mad_outlier_rows(feature_table(spark, data_dir))


def mad_hits_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAD firings per locomotive and feature, and whether the feature was evaluated."""
    return robust.mad_hits_by_feature(feature_table(spark, data_dir))


def forest_eligible_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving buckets of locomotives with enough of them to train a forest."""
    cfg = DEFAULT_DETECTION.forest
    return forest.eligible_buckets(feature_table(spark, data_dir), cfg=cfg).select(
        "locoid", "ts", *cfg.features
    )


def forest_standardized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-filled, per-locomotive z-scores of the ten forest features."""
    cfg = DEFAULT_DETECTION.forest
    return forest.standardized_inputs(forest.eligible_buckets(feature_table(spark, data_dir), cfg=cfg), cfg=cfg)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation score of every eligible bucket from its locomotive's forest."""
    return scoring.forest_flags(feature_table(spark, data_dir)).select("locoid", "ts", "score")


def isolation_forest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``anomaly_ml`` for every feature bucket: each locomotive's most isolated 1%."""
    features = stored_features(spark, data_dir)
    ml = scoring.forest_flags(features).select("locoid", "ts", "anomaly_ml")
    return (
        features.select("locoid", "ts")
        .join(ml, ["locoid", "ts"], "left")
        .select("locoid", "ts", F.coalesce(F.col("anomaly_ml"), F.lit(0)).cast("int").alias("anomaly_ml"))
    )


def deterministic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and MAD layers only, the forest layer held at zero."""
    return scoring.deterministic_scores(feature_table(spark, data_dir))


def store_scores(spark: SparkSession, data_dir: str) -> str:
    """Store the scored table partitioned by date, so that date filters skip files; return its path."""
    path = run_dir(spark, "scored_feature_table")
    write_table(scored_table(spark, data_dir).withColumn("date", F.to_date("ts")), path, ["date"])
    return path


def scored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the scored table; return it read back."""
    return spark.read.parquet(store_scores(spark, data_dir)).select(*SCORED_NAMES)


def score_against_history(spark: SparkSession, data_dir: str, cut: str = "2025-03-17 00:00:00") -> DataFrame:
    """Learn each locomotive's normal behaviour from the buckets before ``cut``, store it, and score the later ones by it."""
    features, folder, start = stored_features(spark, data_dir), run_dir(spark, "learned"), F.lit(cut).cast("timestamp_ntz")
    past = features.where(F.col("ts") < start)
    write_table(history.learn_levels(past), f"{folder}/levels")
    write_table(forest.learn_forests(past), f"{folder}/forests")
    # a new bucket's changes count from the one before it, which may lie in the past
    new = rules.apply_rules(rules.add_speed_change(features)).where(F.col("ts") >= start)
    return history.score_new(new, spark.read.parquet(f"{folder}/levels"), spark.read.parquet(f"{folder}/forests"))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a detection run: rows, anomalies, rows per layer and MAD firings."""
    return scoring.anomaly_summary(scored_table(spark, data_dir))


# --- descriptive reports -----------------------------------------------------


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.coverage(feature_table(spark, data_dir))


def sensor_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sensor_ranges(feature_table(spark, data_dir))


def sensor_ranges_by_loco(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sensor_ranges_by_loco(feature_table(spark, data_dir))


def fault_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fault_summary(feature_table(spark, data_dir))


def operating_regime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regime_analysis(feature_table(spark, data_dir))


def temp_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.temp_distribution(feature_table(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_quality(feature_table(spark, data_dir))


def data_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_quality_by_day(feature_table(spark, data_dir))


def loco_daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_operations(feature_table(spark, data_dir))


def descriptive_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table once, store all six reports, and list what was stored.

    The feature table is written first and every report reads the stored
    copy, so the raw samples are aggregated once. Returns one row per report
    with its name, path and row count.
    """
    base = run_dir(spark, "descriptive_reports")
    write_table(feature_table(spark, data_dir), f"{base}/features")
    stored = spark.read.parquet(f"{base}/features")
    rows = []
    for name, df in reports.all_reports(stored).items():
        path = f"{base}/{name}"
        write_table(df, path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = None
    for name, path in rows:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).withColumn("report", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "report").select("report", "path", "rows").orderBy("report")


def late_sample_report(spark: SparkSession, data_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Per locomotive and day: samples, samples too late for the streaming jobs, largest delay.

    A sample is late when it arrives at or after the end of its device-time
    minute plus the allowed lateness; delay is arrival minus device time in
    seconds (negative when the device clock runs ahead).
    """
    s = read_samples(spark, data_dir).where(F.col("devicetime").isNotNull())
    deadline = F.window("devicetime", "1 minute").end + F.expr(f"INTERVAL {lateness}")
    delay = F.timestamp_diff("MICROSECOND", F.col("devicetime"), F.col("received_at")) / 1e6
    return (
        s.select("locoid", F.to_date("devicetime").alias("date"), (F.col("received_at") >= deadline).alias("late"), delay.alias("delay"))
        .groupBy("locoid", "date")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if("late").alias("late_samples"),
            F.max("delay").alias("max_delay_s"),
        )
        .orderBy("locoid", "date")
    )


# --- approximate quantiles ---------------------------------------------------


def approx_temp_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-locomotive temperature quartiles with bounded rank error."""
    from railtrace.operators import approx

    return approx.temp_distribution(feature_table(spark, data_dir))


def approx_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-locomotive median and MAD of the robust-outlier features with bounded rank error."""
    from railtrace.operators import approx

    return approx.median_mad(feature_table(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics with approximate quartiles and exact whiskers given them."""
    from railtrace.operators import approx

    return approx.box_stats(feature_table(spark, data_dir))


# --- incremental maintenance -------------------------------------------------

UPSERT_CUT = "2025-03-17 00:00:00"


def feature_table_upsert(spark: SparkSession, data_dir: str, cut: str = UPSERT_CUT) -> DataFrame:
    """Store the feature table of samples received before ``cut``, then merge the rest in.

    The merge touches only buckets the later samples reach (and their
    successors' rates); the merged table equals a full rebuild.
    """
    from railtrace.operators import upsert

    samples = read_samples(spark, data_dir)
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    path = run_dir(spark, "feature_table_upsert")
    upsert.write_version(features_from_samples(samples.where(F.col("received_at") < cut_ts)), path, 0, "overwrite")
    upsert.merge_samples(spark, path, samples, samples.where(F.col("received_at") >= cut_ts))
    return upsert.current(spark, path)
