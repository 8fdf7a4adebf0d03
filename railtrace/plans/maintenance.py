"""Maintenance jobs over the raw telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.operators import cleanup, fleet_checks, maintenance, rules
from railtrace.plans.batch import feature_table, scored_table, stored_features, write_table
from railtrace.session import run_dir
from railtrace.sources.telemetry import read_samples, read_table


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous minutes joined into incidents; the forest cannot change which minutes are anomalous."""
    return maintenance.incidents(scored_table(spark, data_dir, with_forest=False))


def stop_to_stop_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of a locomotive between two stops."""
    return maintenance.stop_to_stop(feature_table(spark, data_dir))


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sensor levels against each locomotive's first week."""
    return maintenance.sensor_drift(feature_table(spark, data_dir), *maintenance.arrival_dates(read_samples(spark, data_dir)))


def rule_hits_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-rule hits by hour of day across the fleet."""
    return rules.rule_hits_by_hour(rules.apply_rules(rules.add_speed_change(feature_table(spark, data_dir))))


def energy_distance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy and distance of each locomotive from its cumulative counters."""
    samples = read_samples(spark, data_dir)
    return maintenance.counter_ledger(samples, *maintenance.arrival_dates(samples))


def fault_warning_check(spark: SparkSession, data_dir: str, horizon: str = "60 minutes") -> DataFrame:
    """How often a fault follows a flagged minute, compared with any minute."""
    return maintenance.fault_warnings(scored_table(spark, data_dir), horizon)


def fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault code of a locomotive as episodes with start and end."""
    return fleet_checks.fault_episodes(read_samples(spark, data_dir))


def silent_periods(spark: SparkSession, data_dir: str, silence: str = "60 minutes") -> DataFrame:
    """When each locomotive sent nothing and how far it drove meanwhile."""
    return fleet_checks.silent_periods(read_samples(spark, data_dir), silence)


def sensor_failure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that were dead or frozen on a day although the locomotive was moving."""
    return fleet_checks.sensor_failures(read_samples(spark, data_dir))


def fleet_outlier_locomotives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locomotives whose usual sensor level is far from the fleet's."""
    return fleet_checks.fleet_outliers(feature_table(spark, data_dir))


def anomaly_hotspots(spark: SparkSession, data_dir: str, cell: float = 0.125) -> DataFrame:
    """Where on the network anomalies occur and how many locomotives they hit; the forest cannot change which minutes are anomalous."""
    return fleet_checks.hotspots(scored_table(spark, data_dir, with_forest=False), cell)


def rule_limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits for the operating rules that follow from the fleet's own data."""
    return fleet_checks.calibrated_limits(rules.add_speed_change(stored_features(spark, data_dir)))


def lake_overlap_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lake that holds every sample once, and apart from it those without a believable time; count both by locomotive."""
    base = run_dir(spark, "clean_lake")
    write_table(cleanup.distinct_samples(read_samples(spark, data_dir)), f"{base}/distinct")
    distinct = spark.read.parquet(f"{base}/distinct")
    write_table(cleanup.clean_lake_rows(distinct), f"{base}/lake", ["date"])
    write_table(distinct.where("reason IS NOT NULL").drop("copies"), f"{base}/set_aside")
    return cleanup.cleanup_counts(distinct)


def delivery_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery against its manifest; those to keep out of the lake are also written as a list."""
    base = run_dir(spark, "deliveries")
    checked = cleanup.check_deliveries(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "csv_lines"))
    write_table(checked, f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    write_table(checked.where("state <> 'intact'").select("file_id", "file_name", "state"), f"{base}/keep_out")
    return cleanup.name_repeats(checked)
