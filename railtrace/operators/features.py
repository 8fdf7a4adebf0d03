"""Time-bucketed features per locomotive.

Raw samples are rolled up into one row per locomotive and time bucket. All 54
aggregates come from a single ``groupBy``; Spark runs it as a partial
(map-side) aggregate, one exchange on ``(locoid, bucket)`` and a final
aggregate, so the shuffle carries at most one row per bucket and map task, no
matter how many samples a locomotive sends. The bucket key also spreads a
locomotive that sends a large share of all rows over many reducers.

Two derived columns follow: a guarded energy-per-distance ratio and the change
of the mean motor temperature from the locomotive's previous bucket. The
latter is a ``lag`` window partitioned by locomotive. Its partitions hold one
row per bucket, at most 1,440 per locomotive and day at the default width, so
even the busiest locomotive's partition stays small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_FEATURES, FeatureConfig
from railtrace.functions.expr import guarded_ratio
from railtrace.schema import FEATURE_NAMES


@dataclass(frozen=True)
class Agg:
    """One feature column: ``stat`` of raw column ``source`` named ``name``."""

    name: str
    stat: str
    source: str


# The bucket aggregates in output order: (feature name, statistic, raw column).
BUCKET_AGGS: tuple[Agg, ...] = (
    Agg("avg_speed", "mean", "gpsspeed"),
    Agg("max_speed", "max", "gpsspeed"),
    Agg("avg_speed_loco", "mean", "xspeedloco"),
    Agg("max_speed_loco", "max", "xspeedloco"),
    Agg("pct_moving", "moving_share", "gpsspeed"),
    Agg("avg_lat", "mean", "latitude"),
    Agg("avg_lon", "mean", "longitude"),
    Agg("gps_availability", "present_share", "latitude"),
    Agg("temp_motor1_1_mean", "mean", "xtempmotor1_1"),
    Agg("temp_motor1_1_max", "max", "xtempmotor1_1"),
    Agg("temp_motor1_1_std", "std", "xtempmotor1_1"),
    Agg("temp_motor1_2_mean", "mean", "xtempmotor1_2"),
    Agg("temp_motor1_2_max", "max", "xtempmotor1_2"),
    Agg("temp_motor2_1_mean", "mean", "xtempmotor2_1"),
    Agg("temp_motor2_1_max", "max", "xtempmotor2_1"),
    Agg("temp_motor2_2_mean", "mean", "xtempmotor2_2"),
    Agg("temp_motor2_2_max", "max", "xtempmotor2_2"),
    Agg("temp_motor3_1_mean", "mean", "xtempmotor3_1"),
    Agg("temp_motor3_1_max", "max", "xtempmotor3_1"),
    Agg("temp_motor3_2_mean", "mean", "xtempmotor3_2"),
    Agg("temp_motor3_2_max", "max", "xtempmotor3_2"),
    Agg("temp_trans1_1_mean", "mean", "xatmp1oeltr_1"),
    Agg("temp_trans1_1_max", "max", "xatmp1oeltr_1"),
    Agg("temp_trans1_2_mean", "mean", "xatmp1oeltr_2"),
    Agg("temp_trans1_2_max", "max", "xatmp1oeltr_2"),
    Agg("temp_trans2_1_mean", "mean", "xatmp2oeltr_1"),
    Agg("temp_trans2_1_max", "max", "xatmp2oeltr_1"),
    Agg("temp_trans2_2_mean", "mean", "xatmp2oeltr_2"),
    Agg("temp_trans2_2_max", "max", "xatmp2oeltr_2"),
    Agg("current_u_mean", "mean", "xuprim_1"),
    Agg("current_u_max", "max", "xuprim_1"),
    Agg("current_u_std", "std", "xuprim_1"),
    Agg("current_i_mean", "mean", "xiprim_1"),
    Agg("current_i_max", "max", "xiprim_1"),
    Agg("current_bur_mean", "mean", "xaibur"),
    Agg("current_bur_max", "max", "xaibur"),
    Agg("pressure_tr1_mean", "mean", "xadrucktr_1"),
    Agg("pressure_tr1_min", "min", "xadrucktr_1"),
    Agg("pressure_tr1_std", "std", "xadrucktr_1"),
    Agg("pressure_tr2_mean", "mean", "xadrucktr_2"),
    Agg("pressure_tr2_min", "min", "xadrucktr_2"),
    Agg("pressure_sr1_mean", "mean", "xadrucksr_1"),
    Agg("pressure_sr2_mean", "mean", "xadrucksr_2"),
    Agg("pressure_brake_mean", "mean", "xprautobkln"),
    Agg("pressure_cv1_mean", "mean", "xpressurecv_1"),
    Agg("pressure_cv2_mean", "mean", "xpressurecv_2"),
    Agg("energy_consumption", "range", "xenergkwh_plus"),
    Agg("distance_km", "range", "odometerK"),
    Agg("battery_volt_mean", "mean", "xu_battery"),
    Agg("battery_volt_min", "min", "xu_battery"),
    Agg("temp_be_loco_mean", "mean", "xte_be_loco"),
    Agg("fault_count", "count_positive", "faultnum"),
    Agg("max_faultnum", "max_raw", "faultnum"),
    Agg("sample_count", "rows", "*"),
)

SOURCE_COLUMNS: tuple[str, ...] = tuple(
    sorted({a.source for a in BUCKET_AGGS if a.source != "*"})
)


def _agg_expr(a: Agg, cfg: FeatureConfig) -> Column:
    x = F.col(a.source).cast("double") if a.source != "*" else None
    if a.stat == "mean":
        e = F.avg(x)
    elif a.stat == "max":
        e = F.max(x)
    elif a.stat == "min":
        e = F.min(x)
    elif a.stat == "std":
        e = F.stddev_samp(x)
    elif a.stat == "range":
        e = F.max(x) - F.min(x)
    elif a.stat == "moving_share":
        # a NULL speed counts as stopped
        e = F.avg(F.when(x > F.lit(cfg.moving_speed_kmh), F.lit(1.0)).otherwise(F.lit(0.0)))
    elif a.stat == "present_share":
        e = F.count(F.col(a.source)).cast("double") / F.count(F.lit(1)).cast("double")
    elif a.stat == "count_positive":
        e = F.count_if(F.col(a.source) > 0)
    elif a.stat == "max_raw":
        e = F.max(F.col(a.source))
    elif a.stat == "rows":
        e = F.count(F.lit(1))
    else:
        raise ValueError(f"unknown statistic {a.stat!r}")
    return e.alias(a.name)


def bucket_start(time_col: str, interval: str) -> Column:
    """Start of the tumbling bucket holding ``time_col``.

    ``F.window`` keeps ``timestamp_ntz`` and counts buckets from 1970-01-01
    00:00, so widths that divide a day start at midnight.
    """
    return F.window(F.col(time_col), interval).start


def bucket_aggregate(
    samples: DataFrame,
    key: str = "locoid",
    time: str = "devicetime",
    cfg: FeatureConfig = DEFAULT_FEATURES,
) -> DataFrame:
    """One row per ``(key, bucket)`` with the 54 bucket aggregates; ``ts`` is the bucket start.

    ``samples`` must already be cleaned (NaN as NULL, GPS cleaned). Rows with a
    NULL time are dropped; empty buckets are absent.
    """
    return (
        samples.where(F.col(time).isNotNull())
        .groupBy(F.col(key), bucket_start(time, cfg.bucket).alias("ts"))
        .agg(*[_agg_expr(a, cfg) for a in BUCKET_AGGS])
    )


def lag_diff(col: str, key: str = "locoid", order: str = "ts", absolute: bool = False) -> Column:
    """``col`` minus its value in the key's previous row by ``order``; NULL on the first."""
    w = Window.partitionBy(key).orderBy(order)
    d = F.col(col) - F.lag(col).over(w)
    return F.abs(d) if absolute else d


def add_derived(buckets: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Add ``energy_efficiency`` and ``temp_motor1_1_rate`` to bucket aggregates."""
    return buckets.withColumns(
        {
            "energy_efficiency": guarded_ratio(
                "energy_consumption", "distance_km", cfg.min_distance_km
            ),
            "temp_motor1_1_rate": lag_diff("temp_motor1_1_mean"),
        }
    )


def build_features(samples: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """The 58-column feature table from cleaned samples, unique on ``(locoid, ts)``."""
    return add_derived(bucket_aggregate(samples, cfg=cfg), cfg).select(*FEATURE_NAMES)


def feature_summary(features: DataFrame) -> DataFrame:
    """Bucket rows, distinct locomotives, first and last bucket, in one row."""
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("locoid").alias("unique_locos"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
    )
