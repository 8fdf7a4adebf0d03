"""Descriptive reports over the feature table.

Each report is one ``groupBy`` (or one global aggregate) over bucket rows, so
Spark pre-aggregates on the map side and shuffles at most one partial row per
locomotive and map task. Averages are unweighted means of bucket values;
measures are rounded half away from zero to the decimals each report states.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtrace.functions.expr import calendar_date, round_half_away


def _moving(moving_share: float = 0.5) -> Column:
    return F.col("pct_moving") > F.lit(moving_share)


def _missing_pct(c: str) -> Column:
    return F.avg(F.when(F.col(c).isNull(), F.lit(1.0)).otherwise(F.lit(0.0))) * 100.0


def coverage(features: DataFrame) -> DataFrame:
    """Per locomotive: bucket count, first and last bucket, mean samples per minute, GPS percent."""
    return (
        features.groupBy("locoid")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            round_half_away(F.avg("sample_count"), 1).alias("avg_samples_per_min"),
            round_half_away(F.avg("gps_availability") * 100.0, 1).alias("gps_availability_pct"),
        )
        .orderBy("locoid")
    )


@dataclass(frozen=True)
class SensorRange:
    """One row of the sensor range report."""

    sensor: str
    present: str  # the row covers buckets where this column is not NULL
    min_of: str
    avg_of: str
    max_of: str
    unit: str
    decimals: int


# The six key sensors of the range report, in report order.
SENSOR_RANGES: tuple[SensorRange, ...] = (
    SensorRange("Motor Temp 1-1", "temp_motor1_1_mean", "temp_motor1_1_mean", "temp_motor1_1_mean", "temp_motor1_1_max", "°C", 1),
    SensorRange("Motor Temp 2-1", "temp_motor2_1_mean", "temp_motor2_1_mean", "temp_motor2_1_mean", "temp_motor2_1_max", "°C", 1),
    SensorRange("Current U", "current_u_mean", "current_u_mean", "current_u_mean", "current_u_max", "A", 1),
    SensorRange("Pressure TR1", "pressure_tr1_mean", "pressure_tr1_min", "pressure_tr1_mean", "pressure_tr1_mean", "bar", 2),
    SensorRange("Battery Voltage", "battery_volt_mean", "battery_volt_min", "battery_volt_mean", "battery_volt_mean", "V", 1),
    SensorRange("Speed", "avg_speed", "avg_speed", "avg_speed", "max_speed", "km/h", 1),
)


def _range_aggs(ranges: tuple[SensorRange, ...]) -> list[Column]:
    aggs = []
    for i, r in enumerate(ranges):
        present = F.col(r.present).isNotNull()
        aggs += [
            round_half_away(F.min(F.when(present, F.col(r.min_of))), r.decimals).alias(f"min{i}"),
            round_half_away(F.avg(F.when(present, F.col(r.avg_of))), r.decimals).alias(f"avg{i}"),
            round_half_away(F.max(F.when(present, F.col(r.max_of))), r.decimals).alias(f"max{i}"),
        ]
    return aggs


def _range_rows(ranges: tuple[SensorRange, ...]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("sensor_order"),
                    F.lit(r.sensor).alias("sensor"),
                    F.col(f"min{i}").cast("double").alias("min_val"),
                    F.col(f"avg{i}").cast("double").alias("avg_val"),
                    F.col(f"max{i}").cast("double").alias("max_val"),
                    F.lit(r.unit).alias("unit"),
                )
                for i, r in enumerate(ranges)
            ]
        )
    )


def sensor_ranges(features: DataFrame, ranges: tuple[SensorRange, ...] = SENSOR_RANGES) -> DataFrame:
    """Fleet-wide min, mean and max of each key sensor, one row per sensor in report order.

    One pass of conditional aggregates replaces a union of per-sensor scans.
    """
    one = features.agg(*_range_aggs(ranges))
    return (
        one.select(_range_rows(ranges))
        .orderBy("sensor_order")
        .select("sensor", "min_val", "avg_val", "max_val", "unit")
    )


def sensor_ranges_by_loco(features: DataFrame, ranges: tuple[SensorRange, ...] = SENSOR_RANGES) -> DataFrame:
    """The sensor range report per locomotive: six rows for each locomotive."""
    per = features.groupBy("locoid").agg(*_range_aggs(ranges))
    return (
        per.select("locoid", _range_rows(ranges))
        .orderBy("locoid", "sensor_order")
        .select("locoid", "sensor", "min_val", "avg_val", "max_val", "unit")
    )


def fault_summary(features: DataFrame) -> DataFrame:
    """Locomotives with any fault: faulted samples, faulted buckets, highest code; most faults first."""
    return (
        features.groupBy("locoid")
        .agg(
            F.sum("fault_count").cast("bigint").alias("total_faults"),
            F.count_if(F.col("fault_count") > 0).alias("intervals_with_faults"),
            F.max("max_faultnum").alias("highest_fault_code"),
        )
        .where(F.col("total_faults") > 0)
        .orderBy(F.desc("total_faults"), "locoid")
    )


def regime_analysis(features: DataFrame, moving_share: float = 0.5) -> DataFrame:
    """Per locomotive: moving share, speeds overall and when moving, energy, distance, efficiency."""
    moving = _moving(moving_share)
    return (
        features.groupBy("locoid")
        .agg(
            F.count(F.lit(1)).alias("total_intervals"),
            round_half_away(F.avg(F.when(moving, F.lit(1.0)).otherwise(F.lit(0.0))) * 100.0, 1).alias("pct_time_moving"),
            round_half_away(F.avg("avg_speed"), 1).alias("avg_speed_overall"),
            round_half_away(F.avg(F.when(moving, F.col("avg_speed"))), 1).alias("avg_speed_when_moving"),
            round_half_away(F.sum("energy_consumption"), 1).alias("total_energy_kwh"),
            round_half_away(F.sum("distance_km"), 1).alias("total_distance_km"),
            round_half_away(F.avg("energy_efficiency"), 3).alias("avg_energy_efficiency"),
        )
        .orderBy("locoid")
    )


def temp_distribution(features: DataFrame) -> DataFrame:
    """Per locomotive over non-NULL mean motor temperature: min, exact quartiles, max, deviation."""
    x = F.col("temp_motor1_1_mean")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        features.where(x.isNotNull())
        .groupBy("locoid")
        .agg(
            round_half_away(F.min(x), 1).alias("min_temp"),
            q.alias("_q"),
            round_half_away(F.max("temp_motor1_1_max"), 1).alias("max_temp"),
            round_half_away(F.stddev_samp(x), 1).alias("std_temp"),
        )
        .select(
            "locoid", "min_temp",
            round_half_away(F.col("_q")[0], 1).alias("q25_temp"),
            round_half_away(F.col("_q")[1], 1).alias("median_temp"),
            round_half_away(F.col("_q")[2], 1).alias("q75_temp"),
            "max_temp", "std_temp",
        )
        .orderBy("locoid")
    )


def _quality_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        round_half_away(_missing_pct("temp_motor1_1_mean"), 1).alias("pct_missing_temp"),
        round_half_away(_missing_pct("current_u_mean"), 1).alias("pct_missing_current"),
        round_half_away(_missing_pct("pressure_tr1_mean"), 1).alias("pct_missing_pressure"),
        round_half_away(F.avg("gps_availability") * 100.0, 1).alias("avg_gps_availability"),
    ]


def data_quality(features: DataFrame) -> DataFrame:
    """Per locomotive: bucket count, percent of buckets missing key sensors, GPS availability."""
    return features.groupBy("locoid").agg(*_quality_aggs()).orderBy("locoid")


def data_quality_by_day(features: DataFrame) -> DataFrame:
    """The data quality report per locomotive and calendar day."""
    return (
        features.withColumn("date", calendar_date("ts"))
        .groupBy("locoid", "date")
        .agg(*_quality_aggs())
        .orderBy("locoid", "date")
    )


def daily_operations(features: DataFrame, moving_share: float = 0.5) -> DataFrame:
    """Per locomotive and day, unrounded: buckets, moving buckets, distance, energy and faults."""
    return (
        features.withColumn("date", calendar_date("ts"))
        .groupBy("locoid", "date")
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.count_if(_moving(moving_share)).alias("moving_intervals"),
            F.sum("distance_km").alias("distance_km"),
            F.sum("energy_consumption").alias("energy_kwh"),
            F.sum("fault_count").cast("bigint").alias("total_faults"),
            F.count_if(F.col("fault_count") > 0).alias("fault_intervals"),
            F.max("max_faultnum").alias("highest_fault_code"),
        )
        .orderBy("locoid", "date")
    )


def all_reports(features: DataFrame) -> dict[str, DataFrame]:
    """The six descriptive reports, lazily, keyed by report name."""
    return {
        "coverage": coverage(features),
        "sensor_ranges": sensor_ranges(features),
        "fault_summary": fault_summary(features),
        "regime_analysis": regime_analysis(features),
        "temp_distribution": temp_distribution(features),
        "data_quality": data_quality(features),
    }
