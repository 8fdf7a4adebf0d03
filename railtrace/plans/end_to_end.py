"""The whole batch flow in stages, each stored so any stage can rerun alone.

1. ingest: delivered CSV exports into the date-partitioned lake;
2. features: the one-minute feature table from the lake;
3. scores: rules, MAD and forest over the stored features;
4. reports: the six descriptive reports over the stored features.

Every stage reads the previous stage's stored output, so a failed run resumes
at the failed stage with ``run_stage``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.operators import reports, scoring
from railtrace.plans.batch import features_from_samples, write_table
from railtrace.plans.ingest import ingest_deliveries, read_exports
from railtrace.session import run_dir
from railtrace.sources import lake as lk

STAGES = ("ingest", "features", "scores", "reports")


def stage_paths(base: str) -> dict[str, str]:
    return {s: f"{base}/{s}" for s in STAGES}


def run_stage(spark: SparkSession, stage: str, data_dir: str, base: str) -> list[tuple[str, str]]:
    """Run one stage from the stored output of the one before; returns (name, path) of what it stored."""
    p = stage_paths(base)
    if stage == "ingest":
        files, lines = read_exports(spark, data_dir)
        ingest_deliveries(spark, files, lines, p["ingest"])
        return [("lake", p["ingest"])]
    if stage == "features":
        write_table(features_from_samples(lk.read_lake(spark, p["ingest"])), p["features"])
        return [("features", p["features"])]
    if stage == "scores":
        scored = scoring.detect_anomalies(spark.read.parquet(p["features"])).withColumn("date", F.to_date("ts"))
        write_table(scored, p["scores"], ["date"])
        return [("scores", p["scores"])]
    if stage == "reports":
        stored = spark.read.parquet(p["features"])
        out = []
        for name, df in reports.all_reports(stored).items():
            write_table(df, f"{p['reports']}/{name}")
            out.append((f"report {name}", f"{p['reports']}/{name}"))
        return out
    raise ValueError(f"unknown stage {stage!r}")


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order and list every stored table with its row count."""
    base = run_dir(spark, "end_to_end")
    stored = []
    for stage in STAGES:
        stored += [(stage, name, path) for name, path in run_stage(spark, stage, data_dir, base)]
    counted = None
    for stage, name, path in stored:
        df = lk.read_lake(spark, path) if name == "lake" else spark.read.parquet(path)
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"
        )
        counted = c if counted is None else counted.unionByName(c)
    return counted
