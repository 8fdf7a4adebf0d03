"""Streaming jobs over the sample stream and the delivery stream.

Bucketed jobs (minute features, rule alerts, hourly fault counts) use
:class:`railtrace.streaming.buckets.BucketStream`; each final bucket is
aggregated by the same operators as the batch feature table. The latest
positions job is a plain streaming aggregation (one row of state per
locomotive). Delivery ingestion runs the shared ingestion step on each
micro-batch of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_FEATURES
from railtrace.operators import features as feat
from railtrace.operators import rules
from railtrace.schema import FEATURE_COLUMNS, FEATURE_NAMES, SCORE_COLUMNS, SCORED_NAMES, ddl
from railtrace.sources.lake import _exists
from railtrace.sources.telemetry import clean_gps, clean_samples, nan_as_null, table_path

LATENESS = "10 minutes"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table as a file stream: a folder of files, or one file within ``data_dir``.

    All files that are there when a run starts make one micro-batch, so their order
    and number do not matter.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))


def finalize_features(rows: DataFrame, last: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Feature rows of final buckets, with rate and speed change against the previous emitted bucket."""
    buckets = feat.bucket_aggregate(clean_samples(rows), cfg=DEFAULT_FEATURES).withColumn("_prev", F.lit(False))
    if last is not None:
        buckets = buckets.unionByName(last.withColumn("_prev", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy("locoid").orderBy("ts")
    with_diff = buckets.withColumns(
        {
            "energy_efficiency": feat.guarded_ratio("energy_consumption", "distance_km", DEFAULT_FEATURES.min_distance_km),
            "temp_motor1_1_rate": F.col("temp_motor1_1_mean") - F.lag("temp_motor1_1_mean").over(w),
            "speed_change": F.abs(F.col("avg_speed") - F.lag("avg_speed").over(w)),
        }
    )
    out = with_diff.where(~F.col("_prev")).select(*FEATURE_NAMES, "speed_change")
    latest = F.max_by(F.struct("ts", "temp_motor1_1_mean", "avg_speed"), "ts")
    new_last = with_diff.groupBy("locoid").agg(latest.alias("s")).select("locoid", "s.*")
    return out, new_last


def finalize_alerts(rows: DataFrame, last: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Alerts of final buckets where at least one operating rule fires."""
    out, new_last = finalize_features(rows, last)
    alerts = rules.apply_rules(out).where(F.col("anomaly_rule") == 1).select("locoid", "ts", "rule_types")
    return alerts, new_last


def finalize_faults(rows: DataFrame, last: DataFrame | None) -> tuple[DataFrame, None]:
    """Hourly sample and fault counts of final hours."""
    out = rows.groupBy("locoid", F.window("devicetime", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("faultnum") > 0).alias("fault_samples"),
        F.max("faultnum").alias("highest_fault_code"),
    )
    return out, None


def _run(spark: SparkSession, data_dir: str, state: str, bucket: str, finalize, on_emit=None) -> "BucketStream":
    from railtrace.streaming.buckets import BucketStream

    bs = BucketStream(spark, f"{state}/state", bucket, LATENESS, finalize, on_emit)
    bs.run(stream_table(spark, data_dir, "loco_samples"), f"{state}/checkpoint")
    return bs


def minute_features(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    return _run(spark, data_dir, state, "1 minute", finalize_features).emitted().select(*FEATURE_NAMES)


def rule_alerts(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    return _run(spark, data_dir, state, "1 minute", finalize_alerts).emitted().select("locoid", "ts", "rule_types")


def fault_counts(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    return _run(spark, data_dir, state, "1 hour", finalize_faults).emitted().select(
        "locoid", "hour", "samples", "fault_samples", "highest_fault_code"
    )


def latest_positions(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Keep each locomotive's latest valid fix: a streaming max over a struct ordered by time.

    State is one struct per locomotive. Each micro-batch overwrites a small
    snapshot table with the full result (complete mode), so a replayed batch
    writes the same snapshot.
    """
    s = clean_gps(nan_as_null(stream_table(spark, data_dir, "loco_samples")))
    candidates = s.where(
        F.col("devicetime").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    best = F.max(F.struct("devicetime", "received_at", "latitude", "longitude", "altitude"))
    agg = candidates.groupBy("locoid").agg(best.alias("p"))
    snapshot = f"{state}/snapshot"

    def write(df: DataFrame, batch: int) -> None:
        df.select("locoid", "p.*").write.mode("overwrite").parquet(snapshot)

    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not _exists(spark, snapshot):
        return spark.createDataFrame([], "locoid int, devicetime timestamp_ntz, latitude float, longitude float, altitude float, received_at timestamp_ntz")
    return spark.read.parquet(snapshot).select("locoid", "devicetime", "latitude", "longitude", "altitude", "received_at")


def csv_ingest(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Ingest deliveries as they arrive: each micro-batch of ``export_files`` runs the ingestion step.

    Within a micro-batch the latest delivery of each file name wins, as if the
    deliveries had been processed one by one in arrival order; the ingest log
    makes a replayed batch skip what it already wrote.
    """
    from railtrace.plans.ingest import ingest_deliveries, lake_file_summary
    from railtrace.sources.telemetry import read_table

    lake = f"{state}/lake"
    lines = read_table(spark, data_dir, "csv_lines")

    def each(df: DataFrame, batch: int) -> None:
        ingest_deliveries(spark, df, lines, lake)

    q = (
        stream_table(spark, data_dir, "export_files")
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return lake_file_summary(spark, read_table(spark, data_dir, "export_files"), lake)


def anomaly_scoring(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Keep the scored table current while minute buckets become final.

    After each micro-batch the locomotives that gained buckets are rescored
    over all their emitted buckets (rules, MAD and forest all depend on a
    locomotive's history), and only their partitions of the scored table,
    partitioned by locomotive, are replaced.
    """
    from railtrace.operators.scoring import detect_anomalies

    scored_path = f"{state}/scored"
    features_path = f"{state}/state/sink"

    def rescore(emitted: DataFrame, batch: int) -> None:
        touched = emitted.select("locoid").distinct()
        history = spark.read.parquet(features_path).join(touched, "locoid", "left_semi").select(*FEATURE_NAMES)
        (
            detect_anomalies(history)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("locoid")
            .parquet(scored_path)
        )

    _run(spark, data_dir, state, "1 minute", finalize_features, rescore)
    if not _exists(spark, scored_path):
        return spark.createDataFrame([], ddl(FEATURE_COLUMNS + SCORE_COLUMNS))
    return spark.read.parquet(scored_path).select(*SCORED_NAMES)
