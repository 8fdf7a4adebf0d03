"""Merging late and new samples into a stored feature table.

The stored table is Parquet partitioned by ``date`` with a ``version`` column;
readers keep the newest version of each ``(locoid, ts)``. A merge appends
new versions only for the buckets that change, so untouched buckets are never
rewritten (merge on read). The changed buckets are:

* every bucket the new samples touch, recomputed from all of its samples, old
  and new (late samples reopen old buckets);
* the next bucket of each locomotive after a touched one, whose
  ``temp_motor1_1_rate`` refers to its predecessor.

Merging the same samples again appends identical values, so the table read
back does not change.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_FEATURES, FeatureConfig
from railtrace.operators import features as feat
from railtrace.schema import FEATURE_NAMES
from railtrace.session import run_dir
from railtrace.sources.telemetry import clean_samples

VERSION = "version"


def write_version(features: DataFrame, path: str, version: int, mode: str = "append") -> None:
    (
        features.select(*FEATURE_NAMES)
        .withColumns({VERSION: F.lit(version).cast("bigint"), "date": F.to_date("ts")})
        .hint("rebalance", "date")
        .write.mode(mode)
        .option("compression", "zstd")
        .partitionBy("date")
        .parquet(path)
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current(spark: SparkSession, path: str, dates: list[date] | None = None) -> DataFrame:
    """The stored feature table, or only its ``dates``: newest version of each ``(locoid, ts)``."""
    w = Window.partitionBy("locoid", "ts").orderBy(F.desc(VERSION))
    versions = read_versions(spark, path)
    if dates is not None:
        versions = versions.where(F.col("date").isin(dates))
    return versions.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*FEATURE_NAMES)


def compact(spark: SparkSession, path: str, into: str) -> None:
    """Write the newest version of every bucket to the new folder ``into``, which then takes the merges."""
    write_version(current(spark, path), into, 0, "errorifexists")


def on_dates(timestamp: Column, dates: list[date], max_ranges: int = 50) -> Column:
    """Whether ``timestamp`` may lie on one of ``dates``, as ranges that a scan can use to skip data.

    Neighbouring dates share a range. Beyond ``max_ranges``, the ranges with the smallest
    gaps are joined, so further dates may pass but none is lost.
    """
    days = sorted(set(dates))
    gaps = sorted(((later - day).days, i) for i, (day, later) in enumerate(zip(days, days[1:]), 1))
    cuts = sorted(i for days_apart, i in gaps[-(max_ranges - 1) :] if days_apart > 1)
    found = F.lit(False)
    for start, end in zip([0, *cuts], [*cuts, len(days)]) if days else ():
        first, after = (datetime.combine(day, time()) for day in (days[start], days[end - 1] + timedelta(days=1)))
        found |= (timestamp >= F.lit(str(first)).cast("timestamp_ntz")) & (timestamp < F.lit(str(after)).cast("timestamp_ntz"))
    return found


def merge_samples(spark: SparkSession, path: str, all_samples: DataFrame, new_samples: DataFrame,
                  cfg: FeatureConfig = DEFAULT_FEATURES) -> int:
    """Merge ``new_samples`` into the stored table at ``path``; returns the version written.

    ``all_samples`` is every sample received so far, the new ones included; it
    supplies the old samples of reopened buckets and is read only on the dates of the
    new ones. Of the stored table, only keys and
    temperatures are read to find the changed rates, and whole rows only from the
    dates that hold one.
    """
    version = int(read_versions(spark, path).agg(F.max(VERSION)).first()[0]) + 1
    bucket = feat.bucket_start("devicetime", cfg.bucket)
    timed = lambda samples: clean_samples(samples).where(F.col("devicetime").isNotNull()).withColumn("_ts", bucket)
    folder = run_dir(spark, "feature_table_merge")
    timed(new_samples).select("locoid", "_ts").distinct().write.parquet(f"{folder}/touched")
    touched = spark.read.parquet(f"{folder}/touched")
    # a bucket may end on the next day; one value per calendar date to the driver
    ends = F.array(F.to_date("_ts"), F.to_date(F.col("_ts") + F.expr(f"INTERVAL {cfg.bucket}")))
    reopened = on_dates(F.col("devicetime"), [row["date"] for row in touched.select(F.explode(ends).alias("date")).distinct().collect()])
    feat.bucket_aggregate(timed(all_samples).where(reopened).join(touched, ["locoid", "_ts"], "left_semi"), cfg=cfg).write.parquet(f"{folder}/rebuilt")
    rebuilt = spark.read.parquet(f"{folder}/rebuilt")

    temperature = ["locoid", "ts", "temp_motor1_1_mean"]
    kept = current(spark, path).select(*temperature, F.col("temp_motor1_1_rate").alias("old_rate"))
    kept = kept.join(rebuilt.select("locoid").distinct(), "locoid", "left_semi").join(rebuilt, ["locoid", "ts"], "left_anti")
    both = rebuilt.select(*temperature, F.lit(True).alias("is_rebuilt")).unionByName(kept.withColumn("is_rebuilt", F.lit(False)), allowMissingColumns=True)
    rates = both.withColumn("temp_motor1_1_rate", feat.lag_diff("temp_motor1_1_mean"))
    changed = F.col("is_rebuilt") | ~F.col("temp_motor1_1_rate").eqNullSafe(F.col("old_rate"))
    rates.where(changed).select("locoid", "ts", "temp_motor1_1_rate", "is_rebuilt").write.parquet(f"{folder}/rates")
    rates = spark.read.parquet(f"{folder}/rates")

    followers = rates.where("NOT is_rebuilt")
    # one value per calendar date to the driver
    dates = [row["date"] for row in followers.select(F.to_date("ts").alias("date")).distinct().collect()]
    whole = feat.add_derived(rebuilt, cfg).unionByName(current(spark, path, dates).join(followers, ["locoid", "ts"], "left_semi"))
    write_version(whole.drop("temp_motor1_1_rate").join(rates, ["locoid", "ts"]), path, version)
    return version
