"""What the detection layers do not see: lasting faults, silence, dead sensors, odd locomotives and places.

Each check condenses samples or buckets to one row per minute, day or locomotive
before any window or median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_RULES, Rule
from railtrace.functions.expr import nan_to_null
from railtrace.operators.features import bucket_start
from railtrace.operators.maintenance import SENSORS, minute_series
from railtrace.operators.rules import rule_fires
from railtrace.schema import DECLARED_NAMES
from railtrace.sources.telemetry import nan_as_null

#: Raw sensors that should neither vanish nor stand still on a moving locomotive.
RAW_SENSORS = (*DECLARED_NAMES[DECLARED_NAMES.index("xtempmotor1_1") : DECLARED_NAMES.index("xpressurecv_2") + 1], "xu_battery", "xte_be_loco")


def fault_episodes(samples: DataFrame) -> DataFrame:
    """Each fault code of a locomotive as episodes of directly consecutive minutes that show it."""
    minutes = (
        samples.where("devicetime IS NOT NULL AND faultnum > 0")
        .groupBy("locoid", F.col("faultnum").alias("fault_code"), bucket_start("devicetime", "1 minute").alias("ts"))
        .agg(
            F.min("devicetime").alias("started_at"), F.max("devicetime").alias("ended_at"),
            F.max(nan_to_null("gpsspeed")).alias("max_speed"), F.max(nan_to_null("xtempmotor1_1")).alias("max_temp"),
        )
    )
    return (
        minute_series(minutes, "fault_code")
        .groupBy("locoid", "fault_code", "series")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.count("*").alias("minutes"),
            F.max("max_speed").cast("double").alias("max_speed"), F.max("max_temp").cast("double").alias("max_temp"),
        )
        .drop("series")
    )


def silent_periods(samples: DataFrame, silence: str = "60 minutes") -> DataFrame:
    """When each locomotive sent nothing for longer than ``silence``, and how far it drove meanwhile.

    Device times outside the dates on which samples arrived come from wrong clocks and
    don't count. A last period without end is open until the latest arrival. No period
    fits between two samples of one time slot of that length, so windows hold one row per slot.
    """
    arrived = samples.agg(F.min("received_at").alias("first_arrival"), F.max("received_at").alias("last_arrival"))
    timed = samples.select("locoid", "devicetime", nan_to_null("odometerK").cast("double").alias("km"))
    # one row
    moments = timed.join(F.broadcast(arrived)).where("to_date(devicetime) BETWEEN to_date(first_arrival) AND to_date(last_arrival)")
    # of several readings at one time the highest counts
    reading = lambda km: F.when(F.col("km").isNotNull(), F.struct("devicetime", km.alias("order"), "km"))
    slots = moments.groupBy("locoid", bucket_start("devicetime", silence).alias("slot"), "last_arrival").agg(
        F.min("devicetime").alias("begins"), F.max("devicetime").alias("ends"), F.min(reading(-F.col("km")))["km"].alias("first_km"), F.max(reading(F.col("km")))["km"].alias("last_km")
    )
    by_slot, backwards = (Window.partitionBy("locoid").orderBy(order) for order in (F.asc("slot"), F.desc("slot")))
    periods = slots.select(
        "locoid", F.col("ends").alias("silent_from"), F.lead("begins").over(by_slot).alias("silent_until"), "last_arrival",
        F.last("last_km", True).over(by_slot.rowsBetween(Window.unboundedPreceding, 0)).alias("km_from"),
        F.last("first_km", True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("km_until"),
    )
    until, driven = F.coalesce("silent_until", "last_arrival"), F.col("km_until") - F.col("km_from")
    return periods.where(until - F.col("silent_from") > F.expr(f"INTERVAL {silence}")).select(
        "locoid", "silent_from", "silent_until",
        (F.timestamp_diff("MICROSECOND", F.col("silent_from"), until) / 3.6e9).alias("hours"),
        F.when(driven >= 0, driven).alias("distance_km"),
    )


def sensor_failures(samples: DataFrame, min_speed: float = 5.0, min_samples: int = 10, sensors: Sequence[str] = RAW_SENSORS) -> DataFrame:
    """Sensors without any reading, or with one value only, on a day on which the locomotive moved in more than ``min_samples`` samples."""
    moving = nan_as_null(samples.select("locoid", "devicetime", "gpsspeed", *sensors)).where((F.col("gpsspeed") > min_speed) & F.col("devicetime").isNotNull())
    found = F.array(*(
        F.struct(F.lit(name).alias("sensor"), F.count(name).alias("readings"), F.min(name).cast("double").alias("lowest"), F.max(name).cast("double").alias("highest"))
        for name in sensors
    ))
    days = moving.groupBy("locoid", F.to_date("devicetime").alias("date")).agg(F.count("*").alias("samples"), found.alias("found")).where(F.col("samples") > min_samples)
    state = F.when(F.col("readings") == 0, "dead").when((F.col("readings") > min_samples) & (F.col("lowest") == F.col("highest")), "frozen")
    judged = days.select("locoid", "date", "samples", F.inline("found")).withColumn("state", state)
    return judged.where("state IS NOT NULL").select("locoid", "date", "sensor", "samples", "readings", "state", F.col("lowest").alias("value"))


def fleet_outliers(features: DataFrame, limit: float = 3.5, min_buckets: int = 10) -> DataFrame:
    """Each locomotive's usual level of every sensor against the fleet's median, in robust standard deviations."""
    median = lambda name: F.percentile(name, F.lit(0.5))
    usual = F.array(*(F.struct(F.lit(name).alias("sensor"), F.when(F.count(name) > min_buckets, median(name)).alias("level")) for name in SENSORS))
    levels = features.groupBy("locoid").agg(usual.alias("usual")).select("locoid", F.inline("usual")).where("level IS NOT NULL")
    compared = levels.join(levels.groupBy("sensor").agg(median("level").alias("fleet_level")), "sensor")
    spread = compared.groupBy("sensor").agg(median(F.abs(F.col("level") - F.col("fleet_level"))).alias("fleet_mad"))
    deviation = F.try_divide(F.col("level") - F.col("fleet_level"), 1.4826 * F.col("fleet_mad"))
    return compared.join(spread, "sensor").select(
        "sensor", "locoid", "level", "fleet_level", "fleet_mad", deviation.alias("deviation"), F.coalesce(F.abs(deviation) > limit, F.lit(False)).alias("outlier")
    )


def hotspots(scored: DataFrame, cell: float = 0.125) -> DataFrame:
    """Anomalies and the locomotives they hit in each square of the map, ``cell`` degrees wide."""
    corner = lambda name: F.floor(F.col(name) / cell) * cell
    located = scored.where("avg_lat IS NOT NULL AND avg_lon IS NOT NULL")
    each = located.groupBy(corner("avg_lat").alias("lat"), corner("avg_lon").alias("lon"), "locoid").agg(F.count("*").alias("buckets"), F.count_if(F.col("is_anomaly") == 1).alias("anomalies"))
    squares = each.groupBy("lat", "lon").agg(
        F.sum("buckets").alias("buckets"), F.sum("anomalies").alias("anomalies"), F.count("*").alias("locomotives"), F.count_if(F.col("anomalies") > 0).alias("anomalous_locomotives")
    )
    return squares.select("lat", "lon", "buckets", "anomalies", (100.0 * F.col("anomalies") / F.col("buckets")).alias("anomaly_pct"), "locomotives", "anomalous_locomotives")


def calibrated_limits(features: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, share: float = 0.01) -> DataFrame:
    """For each rule its limit, how often it fires, and the limit that about ``share`` of the checked buckets break.

    ``features`` has ``speed_change`` and is read three times. Exact percentiles of a whole
    fleet do not fit one task, so approximate ones bound the values among which the exact
    one is then counted out.
    """
    precision = 100_000
    quantity = {rule.name: F.abs(F.col(rule.column)) if rule.absolute else F.col(rule.column) for rule in rules}
    at = {rule.name: 1 - share if rule.op == ">" else share for rule in rules}
    # one row each
    measured = features.agg(*(F.struct(F.count(quantity[rule.name]).alias("checked"), F.count_if(rule_fires(rule)).alias("hits")).alias(rule.name) for rule in rules)).first()

    def around(name: str) -> Column:
        """The values some places before and after the wanted one."""
        away = 3 / precision + 3 / max(measured[name]["checked"], 1)
        places = (F.lit(min(max(at[name] + step, 0.0), 1.0)) for step in (-away, away))
        return F.percentile_approx(quantity[name], F.array(*places), F.lit(precision)).alias(name)

    bounds = features.agg(*map(around, quantity)).first()
    span = lambda name: bounds[name] or (0.0, 0.0)
    # all values below the bounds count as one
    values = F.array(*(F.struct(F.lit(name).alias("rule"), F.when(column < span(name)[0], float("-inf")).otherwise(column).alias("value"), F.lit(span(name)[1]).alias("highest")) for name, column in quantity.items()))
    counts = features.select(F.inline(values)).where("value IS NOT NULL").withColumn("value", F.least("value", F.col("highest") + 1)).groupBy("rule", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("rule").orderBy("value"))
    table = features.sparkSession.createDataFrame(
        [(order, rule.name, float(rule.limit), measured[rule.name]["checked"], measured[rule.name]["hits"], at[rule.name] * max(measured[rule.name]["checked"] - 1, 0)) for order, rule in enumerate(rules)],
        "place int, rule string, current_limit double, checked long, hits long, position double",
    )
    ranked = table.join(counts.withColumn("upto", upto), "rule", "left")
    nth = lambda position: F.min(F.when(F.col("upto") > position, F.col("value")))
    low, high = nth(F.floor("position")), nth(F.ceil("position"))
    part: Column = F.first(F.col("position") - F.floor("position"))
    limits = ranked.groupBy("place", "rule", "current_limit", "checked", "hits").agg((low + (high - low) * part).alias("suggested_limit"))
    return limits.orderBy("place").drop("place")
