"""Approximate quantiles stay within their rank bound; the bucket stream survives a restart."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railtrace.operators import approx
from railtrace.plans.batch import feature_table
from railtrace.schema import FEATURE_NAMES
from railtrace.session import run_dir
from railtrace.sources.telemetry import read_samples
from railtrace.streaming.buckets import BucketStream
from railtrace.streaming.jobs import LATENESS, finalize_features
from tests.conftest import data_root


def _rank_ok(values, q, p, slack=0.01):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    if q not in set(v):
        return False
    lo = np.searchsorted(v, q, side="left") + 1
    hi = np.searchsorted(v, q, side="right")
    target = p * n
    return (lo - slack * n - 1 <= target <= hi + slack * n + 1)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, sf):
    d = f"{data_root()}/{sf}"
    if not os.path.isdir(d):
        pytest.skip("no data")
    f = feature_table(spark, d).cache()
    pdf = f.select("locoid", "temp_motor1_1_mean").toPandas().dropna()
    out = approx.temp_distribution(f).toPandas().set_index("locoid")
    box = approx.box_stats(f).toPandas().set_index("locoid")
    for loco, g in pdf.groupby("locoid"):
        vals = g["temp_motor1_1_mean"].to_numpy()
        r = out.loc[loco]
        assert r["n"] == len(vals)
        for col, p in (("q25_temp", 0.25), ("median_temp", 0.5), ("q75_temp", 0.75)):
            assert _rank_ok(vals, r[col], p), (loco, col)
        b = box.loc[loco]
        lo = b["q1"] - 1.5 * (b["q3"] - b["q1"])
        hi = b["q3"] + 1.5 * (b["q3"] - b["q1"])
        assert b["lower_whisker"] == vals[vals >= lo].min() and b["upper_whisker"] == vals[vals <= hi].max()
        assert b["outliers"] == ((vals < lo) | (vals > hi)).sum()
    mm = approx.median_mad(f).toPandas()
    for row in mm.itertuples():
        vals = pdf[pdf["locoid"] == row.locoid]["temp_motor1_1_mean"].to_numpy() if row.feature == "temp_motor1_1_mean" else None
        if vals is not None:
            assert _rank_ok(vals, row.median, 0.5)
            assert _rank_ok(np.abs(vals - row.median), row.mad, 0.5)
    f.unpersist()


def test_bucket_stream_restart_neither_loses_nor_repeats(spark, scratch):
    d = f"{data_root()}/sf0.01"
    samples = read_samples(spark, d)
    # the stream's source folder receives the samples in two files, by arrival time
    cut = samples.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    src = f"{scratch}/source"
    samples.where(F.col("received_at") < F.lit(cut)).coalesce(1).write.parquet(f"{src}/part1")
    state = run_dir(spark, "stream_restart_test")

    def stream():
        return spark.readStream.schema(samples.schema).option("recursiveFileLookup", "true").parquet(src)

    first = BucketStream(spark, f"{state}/state", "1 minute", LATENESS, finalize_features)
    first.run(stream(), f"{state}/checkpoint", drain=False)
    emitted_early = first.emitted().count()
    samples.where(F.col("received_at") >= F.lit(cut)).coalesce(1).write.parquet(f"{src}/part2")
    second = BucketStream(spark, f"{state}/state", "1 minute", LATENESS, finalize_features)
    second.run(stream(), f"{state}/checkpoint", drain=True)
    got = second.emitted().select(*FEATURE_NAMES)
    assert emitted_early > 0
    assert got.count() == got.select("locoid", "ts").distinct().count()

    counted = samples.where(
        F.col("devicetime").isNotNull()
        & (F.col("received_at") < F.window("devicetime", "1 minute").end + F.expr(f"INTERVAL {LATENESS}"))
    )
    from railtrace.plans.batch import features_from_samples

    want = features_from_samples(counted)
    g = got.toPandas().sort_values(["locoid", "ts"]).reset_index(drop=True)
    w = want.toPandas().sort_values(["locoid", "ts"]).reset_index(drop=True)
    assert len(g) == len(w)
    pd.testing.assert_frame_equal(g[w.columns], w, check_dtype=False, rtol=1e-9, atol=1e-9)


def test_bucket_stream_keeps_samples_of_emitted_buckets_aside(spark):
    samples = read_samples(spark, f"{data_root()}/sf0.001").where("devicetime IS NOT NULL")
    stream = BucketStream(spark, run_dir(spark, "stream_order_test"), "1 minute", LATENESS, finalize_features)
    in_time = stream.counted(samples).drop("_deadline")
    cut = in_time.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    newer = in_time.where(F.col("received_at") >= F.lit(cut))
    stream.process(newer, 0)
    emitted = stream.emitted().count()
    older = in_time.where(F.col("received_at") < F.lit(cut))
    stream.process(older, 1)
    stream.process(in_time.limit(0), 2, drain=True)
    late = spark.read.parquet(f"{stream.state}/late").count()
    assert emitted > 0 and 0 < late <= older.count()
    assert stream.emitted().count() == stream.emitted().select("locoid", "ts").distinct().count()
