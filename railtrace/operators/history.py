"""Scoring new buckets against what was learned from each locomotive's past.

The full detection run compares every bucket with its locomotive's whole record, so
each new day changes old verdicts. Here the past is learned once and stored: medians
and deviations for the robust layer, and a forest with its scaling and score limit.
New buckets are judged by that alone, and never change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_DETECTION, DetectionConfig, MadConfig
from railtrace.operators.forest import flag_with_learned
from railtrace.operators.robust import median_mad_stats, robust_z
from railtrace.operators.scoring import combine_scores


def learn_levels(history: DataFrame, cfg: MadConfig = MadConfig()) -> DataFrame:
    """One row per locomotive: ``median_<feature>`` and ``mad_<feature>``, null where there is too little to judge by."""
    stats = median_mad_stats(history, cfg=cfg).where((F.col("n") > cfg.min_values) & (F.col("mad") > 0))
    return stats.groupBy("locoid").agg(
        *[F.max(F.when(F.col("feature") == f, F.col(c))).alias(f"{c}_{f}") for f in cfg.features for c in ("median", "mad")]
    )


def score_new(ruled: DataFrame, levels: DataFrame, forests: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """The layer flags, score and ``is_anomaly`` of new buckets that have their rule flags.

    ``levels`` comes from :func:`learn_levels`, ``forests`` from
    :func:`railtrace.operators.forest.learn_forests`. A layer that learned nothing
    about a locomotive gives it 0.
    """
    far = [robust_z(F.col(f), F.col(f"median_{f}"), F.col(f"mad_{f}"), cfg.mad.scale) > cfg.mad.threshold for f in cfg.mad.features]
    any_far = F.greatest(*[F.coalesce(f, F.lit(False)) for f in far]).cast("int")
    judged = ruled.join(levels, "locoid", "left").withColumn("anomaly_mad", any_far)
    flagged = flag_with_learned(judged, forests, ["ts", "anomaly_rule", "anomaly_mad"], cfg=cfg.forest)
    return combine_scores(flagged, cfg)
