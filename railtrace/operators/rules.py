"""Operating-rule layer: fixed thresholds on bucket features.

Rules are data (:class:`railtrace.config.Rule`); this module turns them into
column expressions. Every comparison is strict and a NULL never fires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_RULES, Rule
from railtrace.operators.features import lag_diff


def rule_fires(rule: Rule) -> Column:
    """Boolean column, never NULL: does ``rule`` fire on this row."""
    x = F.abs(F.col(rule.column)) if rule.absolute else F.col(rule.column)
    if rule.op == ">":
        cond = x > F.lit(rule.limit)
    elif rule.op == "<":
        cond = x < F.lit(rule.limit)
    else:
        raise ValueError(f"unsupported rule operator {rule.op!r}")
    return F.coalesce(cond, F.lit(False))


def flag_column(rule: Rule) -> str:
    return rule.name.lower()


def add_speed_change(features: DataFrame) -> DataFrame:
    """``speed_change`` = |avg_speed minus the locomotive's previous bucket's|."""
    return features.withColumn("speed_change", lag_diff("avg_speed", absolute=True))


def apply_rules(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add one boolean per rule, ``anomaly_rule`` (0/1) and ``rule_types``.

    ``rule_types`` joins the names of the fired rules with ``;`` in rule order,
    ``''`` if none fires.
    """
    flags = {flag_column(r): rule_fires(r) for r in rules}
    out = df.withColumns(flags)
    any_fired = F.greatest(*[F.col(c) for c in flags]) if len(flags) > 1 else F.col(next(iter(flags)))
    return out.withColumns(
        {
            "anomaly_rule": any_fired.cast("int"),
            "rule_types": F.concat_ws(
                ";", *[F.when(F.col(flag_column(r)), F.lit(r.name)) for r in rules]
            ),
        }
    )


def rule_hit_counts(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Exactly one row per rule: ``rule``, ``rule_order`` and ``hits`` (zeros kept).

    One pass of conditional counts, then an unpivot of that single row.
    """
    counts = flagged.agg(
        *[F.count_if(F.col(flag_column(r))).alias(f"h{i}") for i, r in enumerate(rules)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(i + 1).alias("rule_order"),
                F.col(f"h{i}").alias("hits"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(entries))


def rule_hits_by_hour(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row for each of the 24 hours of the day: buckets, those each rule hits and those any rule hits."""
    names = [flag_column(r) for r in rules]
    counts = flagged.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("buckets"),
        *[F.count_if(F.col(n)).alias(n) for n in names],
        F.count_if(F.col("anomaly_rule") == 1).alias("rule_buckets"),
    )
    hours = flagged.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").na.fill(0)
