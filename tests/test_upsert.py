"""Merging samples rewrites what they change and nothing else."""

import datetime as dt

from pyspark.sql import functions as F

from railtrace.operators import upsert
from railtrace.plans.batch import features_from_samples
from railtrace.session import run_dir
from railtrace.sources.telemetry import read_samples
from tests.conftest import data_root


def test_merge_rewrites_only_changed_buckets(spark):
    samples = read_samples(spark, f"{data_root()}/sf0.001").limit(0)
    day = dt.datetime(2025, 3, 10, 8)

    def at(*readings):
        rows = [(7, day + dt.timedelta(minutes=minute), temp) for minute, temp in readings]
        return samples.unionByName(spark.createDataFrame(rows, "locoid int, devicetime timestamp_ntz, xtempmotor1_1 float"), allowMissingColumns=True)

    old, new = at((0, 50.0), (1, 52.0), (2, 55.0), (1440, 60.0)), at((1, 54.0), (3, 58.0))
    everything, path = old.unionByName(new), run_dir(spark, "upsert_test")
    upsert.write_version(features_from_samples(old), path, 0, "overwrite")
    upsert.merge_samples(spark, path, everything, new)
    minutes = lambda version: sorted((r.ts - day).total_seconds() / 60 for r in upsert.read_versions(spark, path).where(F.col("version") == version).collect())
    # rebuilt: 1 and 3; their followers 2 and 1440 have another rate
    assert minutes(1) == [1, 2, 3, 1440]
    table = lambda folder: sorted(map(str, upsert.current(spark, folder).collect()))
    merged = table(path)
    assert merged == sorted(map(str, features_from_samples(everything).collect()))
    upsert.merge_samples(spark, path, everything, new)
    assert minutes(2) == [1, 3] and table(path) == merged
    smaller = run_dir(spark, "upsert_compacted")
    upsert.compact(spark, path, smaller)
    assert table(smaller) == merged and upsert.read_versions(spark, smaller).count() == len(merged)
    plan = upsert.current(spark, path, [day.date()])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(date" in plan or "PartitionFilters: [isnotnull(date" in plan


def test_date_ranges_lose_no_date(spark):
    start = dt.date(2025, 1, 1)
    times = spark.range(0, 24 * 60).select(F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, int(id))").alias("t"))
    on = lambda numbers, most: {row["d"] for row in times.where(upsert.on_dates(F.col("t"), [start + dt.timedelta(days=n) for n in numbers], most)).select(F.to_date("t").alias("d")).distinct().collect()}
    days = lambda numbers: {start + dt.timedelta(days=n) for n in numbers}
    assert on([5, 3, 4, 9, 9, 20], 50) == days([3, 4, 5, 9, 20])
    assert on([3, 5, 20], 2) == days([3, 4, 5, 20])
    assert on([], 50) == set()
