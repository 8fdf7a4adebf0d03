"""Approximate per-locomotive quantiles for very large feature tables.

``percentile_approx`` keeps a Greenwald-Khanna summary per group, merged from
map-side partial aggregates, so no group's values are ever gathered in one
place. With accuracy ``a`` the rank error is at most ``n / a``; the default of
10,000 keeps it far inside 1% of ``n``. Returned quantiles are values present
in the data, and the result is deterministic for the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import MadConfig
from railtrace.operators.robust import to_long

ACCURACY = 10_000


def _quartiles(x, accuracy: int):
    return F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)


def temp_distribution(features: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per locomotive over non-NULL mean temperature: n, exact min/max/std, approximate quartiles."""
    x = F.col("temp_motor1_1_mean")
    return (
        features.where(x.isNotNull())
        .groupBy("locoid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(x).alias("min_temp"),
            _quartiles(x, accuracy).alias("_q"),
            F.max("temp_motor1_1_max").alias("max_temp"),
            F.stddev_samp(x).alias("std_temp"),
        )
        .select(
            "locoid", "n", "min_temp",
            F.col("_q")[0].alias("q25_temp"), F.col("_q")[1].alias("median_temp"), F.col("_q")[2].alias("q75_temp"),
            "max_temp", "std_temp",
        )
        .orderBy("locoid")
    )


def median_mad(features: DataFrame, key: str = "locoid", cfg: MadConfig = MadConfig(), accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and MAD per key and feature; ``n`` exact.

    The MAD is the approximate median of ``|x - median|`` around the returned
    median, joined back from the small per-key table.
    """
    long = to_long(features, key, cfg.features).where(F.col("value").isNotNull())
    med = long.groupBy(key, "feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    return (
        long.join(med, [key, "feature"])
        .groupBy(key, "feature", "n", "median")
        .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, accuracy).alias("mad"))
        .select(key, "feature", "n", "median", "mad")
    )


def box_stats(rows: DataFrame, col: str = "temp_motor1_1_mean", key: str = "locoid", accuracy: int = ACCURACY) -> DataFrame:
    """Box statistics with approximate quartiles; whiskers and outliers exact given those quartiles."""
    x = F.col(col)
    q = _quartiles(x, accuracy).over(Window.partitionBy(key))
    with_q = rows.where(x.isNotNull()).select(key, x.alias("x"), q.alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    lo = q1 - (q3 - q1) * 1.5
    hi = q3 + (q3 - q1) * 1.5
    return (
        with_q.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first(q1).alias("q1"),
            F.first(F.col("q")[1]).alias("median"),
            F.first(q3).alias("q3"),
            F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("lower_whisker"),
            F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("upper_whisker"),
            F.first(lo).alias("_lo"),
            F.first(hi).alias("_hi"),
            F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("_out"),
        )
        .select(key, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("_out").alias("outliers"))
        .orderBy(key)
    )
