"""Figures for fleet maintenance: incidents, runs between stops, sensor drift, fault warnings and counters.

Buckets are joined into longer cases by windows over a locomotive's buckets, at most
one per minute of the time span.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_DETECTION, DetectionConfig
from railtrace.functions.expr import guarded_ratio
from railtrace.operators.robust import mad_label
from railtrace.schema import FEATURE_NAMES
from railtrace.sources.telemetry import nan_as_null

SENSORS = tuple(name for name in FEATURE_NAMES if name.endswith("_mean"))

#: Cumulative counters and the daily figure each gives.
COUNTERS = {"xenergkwh_plus": "energy_plus_kwh", "xenergkwh_minus": "energy_minus_kwh", "odometerK": "distance_km"}


def minute_series(buckets: DataFrame, *keys: str) -> DataFrame:
    """Add ``series``, equal for buckets of a locomotive (and of equal ``keys``) that follow one another minute by minute.

    A bucket's time less its rank in minutes does not change within such a series.
    """
    rank = F.row_number().over(Window.partitionBy("locoid", *keys).orderBy("ts"))
    return buckets.withColumn("series", F.col("ts") - F.make_dt_interval(mins=rank))


def incidents(scored: DataFrame, cfg: DetectionConfig = DEFAULT_DETECTION) -> DataFrame:
    """Anomalous minutes in a row as one incident, with its rule and MAD labels in their usual order."""
    fired = F.split("anomaly_types", ";")
    names = [rule.name for rule in cfg.rules] + [mad_label(feature) for feature in cfg.mad.features]
    labels = F.concat_ws(";", *(F.when(F.bool_or(F.array_contains(fired, name)), F.lit(name)) for name in names))
    return (
        minute_series(scored.where("is_anomaly = 1"))
        .groupBy("locoid", "series")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("minutes"),
            F.max("anomaly_score").alias("peak_score"),
            labels.alias("labels"),
            F.sum("fault_count").alias("fault_count"),
            F.max("temp_motor1_1_max").alias("max_temp"),
        )
        .drop("series")
    )


def stop_to_stop(features: DataFrame, moving_share: float = 0.5, min_distance_km: float = 0.1) -> DataFrame:
    """Moving minutes in a row as one run, with its ends, distance and energy.

    The ends are the first and the last position known within the run.
    """
    position = F.struct("avg_lat", "avg_lon")
    located = F.when(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull(), F.col("ts"))
    runs = (
        minute_series(features.where(F.col("pct_moving") > moving_share))
        .groupBy("locoid", "series")
        .agg(
            F.min("ts").alias("departed_at"),
            F.max("ts").alias("arrived_at"),
            F.count("*").alias("minutes"),
            F.min_by(position, located).alias("origin"),
            F.max_by(position, located).alias("goal"),
            F.sum("distance_km").alias("distance_km"),
            F.sum("energy_consumption").alias("energy_kwh"),
            F.max("max_speed").alias("max_speed"),
        )
    )
    return runs.select(
        "locoid", "departed_at", "arrived_at", "minutes",
        F.col("origin.avg_lat").alias("from_lat"), F.col("origin.avg_lon").alias("from_lon"),
        F.col("goal.avg_lat").alias("to_lat"), F.col("goal.avg_lon").alias("to_lon"),
        "distance_km", "energy_kwh",
        guarded_ratio("energy_kwh", "distance_km", min_distance_km).alias("energy_efficiency"),
        "max_speed",
    )


def arrival_dates(samples: DataFrame) -> tuple[Column, Column]:
    """The first and the last date on which samples arrived; device times beyond them come from wrong clocks."""
    return tuple(samples.agg(F.to_date(end("received_at"))).scalar() for end in (F.min, F.max))


def sensor_drift(features: DataFrame, first_date: Column, last_date: Column) -> DataFrame:
    """Each locomotive's weekly sensor levels against those of its first week.

    Weeks start on Monday; those wholly outside the two dates are left out.
    """
    monday = lambda date: F.trunc(date, "week").cast("date")
    levels = F.array(*(F.struct(F.lit(s).alias("sensor"), F.count(s).alias("buckets"), F.avg(s).alias("level")) for s in SENSORS))
    weeks = (
        features.withColumn("week", monday(F.to_date("ts")))
        .where(F.col("week").between(monday(first_date), monday(last_date)))
        .groupBy("locoid", "week")
        .agg(levels.alias("levels"))
    )
    first = F.first("levels").over(Window.partitionBy("locoid").orderBy("week"))
    compared = F.zip_with(
        "levels", "first",
        lambda now, then: F.struct(
            now["sensor"].alias("sensor"), now["buckets"].alias("buckets"), now["level"].alias("level"),
            then["level"].alias("first_level"), (now["level"] - then["level"]).alias("change"),
        ),
    )
    return weeks.withColumn("first", first).select("locoid", "week", F.inline(compared))


def fault_warnings(scored: DataFrame, horizon: str = "60 minutes") -> DataFrame:
    """Per locomotive, how many buckets are followed by a fault within ``horizon``: all, and those each layer flags."""
    later = Window.partitionBy("locoid").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    next_fault = F.last(F.when(F.col("fault_count") > 0, F.col("ts")), ignorenulls=True).over(later)
    followed = F.coalesce(next_fault <= F.col("ts") + F.expr(f"INTERVAL {horizon}"), F.lit(False))
    layers = {"": F.lit(True)} | {f"{name}_": F.col(f"anomaly_{name}") == 1 for name in ("rule", "mad", "ml")}
    counts = []
    for prefix, flagged in layers.items():
        counts += [F.count_if(flagged).alias(f"{prefix}buckets"), F.count_if(flagged & F.col("followed")).alias(f"{prefix}followed")]
    return scored.withColumn("followed", followed).groupBy("locoid").agg(*counts)


def counter_ledger(samples: DataFrame, first_date: Column, last_date: Column, counters: Mapping[str, str] = COUNTERS) -> DataFrame:
    """What each cumulative counter gained per locomotive and date, free of dropouts and restarts.

    A reading that exceeds all later ones is the last before a restart. Between
    restarts a counter gains whenever it passes its highest value so far, and
    readings below that are dropouts. Readings at the same time are merged first.
    Windows over readings hold one day of a locomotive's counter; what other days
    add comes from windows over one row per day.
    """
    moments = (
        nan_as_null(samples.select("locoid", "devicetime", *counters))
        .withColumn("date", F.to_date("devicetime"))
        .where(F.col("date").between(first_date, last_date))
        .groupBy("locoid", "date", "devicetime")
        .agg(*(F.max(name).cast("double").alias(name) for name in counters))
    )
    readings = moments.select(
        "locoid", "date", "devicetime", F.inline(F.array(*(F.struct(F.lit(name).alias("counter"), F.col(name).alias("value")) for name in counters)))
    )
    value, before = F.col("value"), (Window.unboundedPreceding, -1)
    series, within_day = ["locoid", "counter"], ["locoid", "counter", "date"]

    def with_other_days(rows: DataFrame, figure: Column, over_days, order: Column, *more: str) -> DataFrame:
        """Add ``others``: ``over_days`` of each day's ``figure``, over the days that come first in ``order``."""
        days = rows.groupBy(*within_day, *more).agg(figure.alias("figure"))
        others = over_days("figure").over(Window.partitionBy(*series, *more).orderBy(order).rowsBetween(*before))
        return rows.join(days.select(*within_day, *more, others.alias("others")), [*within_day, *more])

    later = F.max("value").over(Window.partitionBy(*within_day).orderBy(F.desc("devicetime")).rowsBetween(*before))
    last_ones = (
        with_other_days(readings, F.max("value"), F.max, F.desc("date"))
        .withColumn("is_last", F.coalesce(value > F.greatest(later, "others"), value.isNotNull()).cast("int"))
        .drop("others")
    )
    today = F.sum("is_last").over(Window.partitionBy(*within_day).orderBy("devicetime").rowsBetween(*before))
    parts = with_other_days(last_ones, F.sum("is_last"), F.sum, F.col("date")).withColumn("restarts", F.coalesce(today, F.lit(0)) + F.coalesce("others", F.lit(0))).drop("others")
    highest = F.max("value").over(Window.partitionBy(*within_day, "restarts").orderBy("devicetime").rowsBetween(*before))
    gains = (
        with_other_days(parts, F.max("value"), F.max, F.col("date"), "restarts")
        .withColumn("highest", F.coalesce(F.greatest(highest, "others"), value))
        .withColumn("gain", F.when(value >= F.col("highest"), value - F.col("highest")))
    )
    return gains.groupBy("locoid", "date").agg(*(F.sum(F.when(F.col("counter") == name, F.col("gain"))).alias(figure) for name, figure in counters.items()))
