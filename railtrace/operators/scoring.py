"""Combining the three detection layers into the scored table.

Rule flags and MAD flags are column expressions and windows over the feature
table; forest flags come from the per-locomotive forest and are joined back on
``(locoid, ts)``. Buckets the forest never saw get ``anomaly_ml = 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_DETECTION, DetectionConfig
from railtrace.operators.forest import eligible_buckets, forest_scores, standardized_inputs
from railtrace.operators.robust import add_mad_flags, mad_label
from railtrace.operators.rules import add_speed_change, apply_rules, flag_column
from railtrace.schema import SCORED_NAMES


def deterministic_layers(features: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Feature table plus ``speed_change``, rule flags, MAD flags, ``anomaly_rule``, ``anomaly_mad``."""
    with_speed = add_speed_change(features)
    return add_mad_flags(apply_rules(with_speed, cfg.rules), cfg=cfg.mad)


def forest_flags(features: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """``(locoid, ts, score, anomaly_ml)`` for every eligible moving bucket."""
    eligible = eligible_buckets(features, cfg=cfg.forest)
    return forest_scores(standardized_inputs(eligible, cfg=cfg.forest), cfg=cfg.forest)


def anomaly_types(cfg: DetectionConfig = DEFAULT_DETECTION, with_ml: bool = True):
    """Labels of all fired layers joined by ``;``: rules, MAD features, then the forest."""
    parts = [F.when(F.col(flag_column(r)), F.lit(r.name)) for r in cfg.rules]
    parts += [F.when(F.col(f"mad_{f}"), F.lit(mad_label(f))) for f in cfg.mad.features]
    if with_ml:
        parts.append(F.when(F.col("anomaly_ml") == 1, F.lit("ML_ISOLATION")))
    return F.concat_ws(";", *parts)


def combine_scores(df: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Add ``anomaly_score`` (weighted layer sum) and ``is_anomaly`` (score at or above the cutoff)."""
    s = cfg.score
    score = (
        F.col("anomaly_rule") * s.rule_weight
        + F.col("anomaly_mad") * s.mad_weight
        + F.col("anomaly_ml") * s.ml_weight
    ).cast("int")
    return df.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", (F.col("anomaly_score") >= s.cutoff).cast("int")
    )


def detect_anomalies(
    features: DataFrame,
    cfg: DetectionConfig = DEFAULT_DETECTION,
    with_forest: bool = True,
) -> DataFrame:
    """The 65-column scored table: every feature bucket with its layer flags and score.

    ``with_forest=False`` holds the forest layer at 0, which leaves
    ``is_anomaly`` unchanged under the default weights and cutoff.
    """
    det = deterministic_layers(features, cfg)
    if with_forest:
        ml = forest_flags(features, cfg).select("locoid", "ts", "anomaly_ml")
        det = det.join(ml, ["locoid", "ts"], "left").withColumn(
            "anomaly_ml", F.coalesce(F.col("anomaly_ml"), F.lit(0)).cast("int")
        )
    else:
        det = det.withColumn("anomaly_ml", F.lit(0))
    labelled = det.withColumn("anomaly_types", anomaly_types(cfg))
    return combine_scores(labelled, cfg).select(*SCORED_NAMES)


def deterministic_scores(features: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Rule and MAD layers only: ``anomaly_rule``, ``anomaly_mad``, types, score, ``is_anomaly``."""
    det = deterministic_layers(features, cfg).withColumn("anomaly_ml", F.lit(0))
    labelled = det.withColumn("anomaly_types", anomaly_types(cfg, with_ml=False))
    return combine_scores(labelled, cfg).select(
        "locoid", "ts", "anomaly_rule", "anomaly_mad", "anomaly_types", "anomaly_score", "is_anomaly"
    )


def _total(c: str):
    """Sum of a 0/1 column as bigint, 0 on no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def anomaly_summary(scored: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Headline totals of a detection run, in one row.

    ``mad_hits`` counts MAD firings over all features; it is recomputed from
    the labels, so a row counts once per firing feature.
    """
    mad_labels = [mad_label(f) for f in cfg.mad.features]
    labels = F.split(F.col("anomaly_types"), ";")
    mad_hits = sum(
        (F.array_contains(labels, lbl).cast("int") for lbl in mad_labels), F.lit(0)
    )
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _total("is_anomaly").alias("anomalies"),
        F.try_divide(F.sum("is_anomaly") * 100.0, F.count(F.lit(1)).cast("double")).alias("anomaly_pct"),
        _total("anomaly_rule").alias("rule_rows"),
        _total("anomaly_mad").alias("mad_rows"),
        _total("anomaly_ml").alias("ml_rows"),
        F.coalesce(F.sum(mad_hits), F.lit(0)).cast("bigint").alias("mad_hits"),
    )
