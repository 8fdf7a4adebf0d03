"""Robust-outlier layer: exact median and median absolute deviation (MAD).

Medians are exact (``percentile`` with linear interpolation), never sketches.
They are computed per locomotive over its bucket rows: a window partitioned by
locomotive, so the lag windows of the feature table and both median passes
share one exchange. A locomotive's partition holds one row per bucket, which
the bucket grain bounds (1,440 per locomotive and day at one-minute buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import MadConfig


def mad_label(feature: str) -> str:
    return f"MAD_{feature.upper()}"


def to_long(df: DataFrame, key: str, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``features`` into ``(key, *extra, feature, value)`` rows."""
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    )
    return df.select(F.col(key), *[F.col(c) for c in extra], F.inline(entries))


def with_median_mad(long: DataFrame, key: str = "locoid") -> DataFrame:
    """Add ``n``, ``median`` and ``mad`` over each ``(key, feature)``'s non-NULL values."""
    w = Window.partitionBy(key, "feature")
    with_med = long.withColumns(
        {"n": F.count("value").over(w), "median": F.median("value").over(w)}
    )
    return with_med.withColumn("mad", F.median(F.abs(F.col("value") - F.col("median"))).over(w))


def median_mad_stats(features: DataFrame, key: str = "locoid", cfg: MadConfig = MadConfig()) -> DataFrame:
    """One row per key and feature with ``n >= 1``: ``n``, exact ``median`` and ``mad``.

    A grouped aggregate: the first ``groupBy`` finds each median, a join on the
    small per-key result brings it back and a second ``groupBy`` finds the MAD.
    """
    long = to_long(features, key, cfg.features).where(F.col("value").isNotNull())
    med = long.groupBy(key, "feature").agg(
        F.count("value").alias("n"), F.median("value").alias("median")
    )
    dev = long.join(med, [key, "feature"]).groupBy(key, "feature", "n", "median").agg(
        F.median(F.abs(F.col("value") - F.col("median"))).alias("mad")
    )
    return dev.select(key, "feature", "n", "median", "mad")


def robust_z(value: Column, median: Column, mad: Column, scale: float) -> Column:
    return F.abs(value - median) / (F.lit(scale) * mad)


def mad_outlier_rows(features: DataFrame, key: str = "locoid", cfg: MadConfig = MadConfig()) -> DataFrame:
    """One row per firing ``(key, ts, feature)`` with value, median, mad, robust_z and label."""
    long = to_long(features, key, cfg.features, extra=["ts"])
    stats = with_median_mad(long, key)
    evaluated = (F.col("n") > cfg.min_values) & (F.col("mad") > 0)
    z = robust_z(F.col("value"), F.col("median"), F.col("mad"), cfg.scale)
    return (
        stats.where(evaluated & F.col("value").isNotNull())
        .withColumn("robust_z", z)
        .where(F.col("robust_z") > cfg.threshold)
        .select(
            key, "ts", "feature", "value", "median", "mad", "robust_z",
            F.concat(F.lit("MAD_"), F.upper("feature")).alias("label"),
        )
    )


def mad_hits_by_feature(features: DataFrame, key: str = "locoid", cfg: MadConfig = MadConfig()) -> DataFrame:
    """Per key and feature: ``n``, whether it was ``evaluated`` and the number of ``hits``."""
    long = to_long(features, key, cfg.features, extra=["ts"])
    stats = with_median_mad(long, key)
    evaluated = (F.col("n") > cfg.min_values) & F.coalesce(F.col("mad") > 0, F.lit(False))
    z = robust_z(F.col("value"), F.col("median"), F.col("mad"), cfg.scale)
    fired = evaluated & F.coalesce(z > cfg.threshold, F.lit(False))
    return stats.groupBy(key, "feature").agg(
        F.max("n").alias("n"),
        F.bool_or(evaluated).alias("evaluated"),
        F.count_if(fired).alias("hits"),
    )


def add_mad_flags(scored: DataFrame, key: str = "locoid", cfg: MadConfig = MadConfig()) -> DataFrame:
    """Add ``mad_<feature>`` booleans and ``anomaly_mad`` to a wide bucket table."""
    w = Window.partitionBy(key)
    meds = {f"_med_{f}": F.median(f).over(w) for f in cfg.features}
    counts = {f"_n_{f}": F.count(f).over(w) for f in cfg.features}
    out = scored.withColumns({**meds, **counts})
    mads = {f"_mad_{f}": F.median(F.abs(F.col(f) - F.col(f"_med_{f}"))).over(w) for f in cfg.features}
    out = out.withColumns(mads)
    flags = {}
    for f in cfg.features:
        evaluated = (F.col(f"_n_{f}") > cfg.min_values) & (F.col(f"_mad_{f}") > 0)
        z = robust_z(F.col(f), F.col(f"_med_{f}"), F.col(f"_mad_{f}"), cfg.scale)
        flags[f"mad_{f}"] = F.coalesce(evaluated & (z > cfg.threshold), F.lit(False))
    out = out.withColumns(flags)
    out = out.withColumn(
        "anomaly_mad", F.greatest(*[F.col(c) for c in flags]).cast("int")
    )
    return out.drop(*meds, *counts, *mads)
