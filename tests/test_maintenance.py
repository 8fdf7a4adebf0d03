"""Maintenance figures against a plain reading of their definitions, on small made-up telemetry."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railtrace.operators import fleet_checks, maintenance, views
from railtrace.plans import batch, dashboard
from railtrace.sources.telemetry import read_samples
from railtrace.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root

START = dt.datetime(2025, 3, 10, 23, 0)


def daily_gains(readings):
    """Gains by date, deciding about each reading in turn with all later ones in view."""
    gains, valid = defaultdict(float), None
    for i, (time, value) in enumerate(readings):
        if valid is not None and value < valid and any(later >= valid for _, later in readings[i + 1 :]):
            continue
        gains[time.date()] += value - valid if valid is not None and value >= valid else 0
        valid = value
    return dict(gains)


@pytest.mark.parametrize("seed", range(3))
def test_counter_ledger_equals_reading_by_reading(spark, seed):
    rng, rows, want = random.Random(seed), [], {}
    for loco in range(8):
        level, readings = 100, []
        for i in range(60):
            level = rng.choice([level + rng.randrange(3)] * 8 + [rng.randrange(5)])
            readings.append((START + dt.timedelta(minutes=2 * i), float(rng.choice([level] * 6 + [0]))))
        want |= {(loco, date): gain for date, gain in daily_gains(readings).items()}
        rows += [(loco, time, value, None, float("nan")) for time, value in readings]
    rows += rows[::7] + [(1, None, 9e9, None, None), (1, dt.datetime(1999, 1, 1), 9e9, None, None), (99, START, None, None, None)]
    samples = spark.createDataFrame(rows, "locoid int, devicetime timestamp_ntz, xenergkwh_plus float, xenergkwh_minus float, odometerK float")
    day = lambda text: F.lit(text).cast("date")
    got = {(r["locoid"], r["date"]): r for r in maintenance.counter_ledger(samples.repartition(5), day("2025-03-10"), day("2025-03-12")).collect()}
    assert {key: r["energy_plus_kwh"] for key, r in got.items()} == want | {(99, START.date()): None}
    assert all(r["energy_minus_kwh"] is None and r["distance_km"] is None for r in got.values())


def test_fault_warnings(spark):
    minute = lambda n: START + dt.timedelta(minutes=n)
    rows = [(1, minute(0), 0, 1, 0, 0), (1, minute(30), 0, 0, 1, 0), (1, minute(61), 2, 1, 0, 1), (1, minute(200), 0, 1, 1, 1), (2, minute(0), 5, 0, 0, 0)]
    scored = spark.createDataFrame(rows, "locoid int, ts timestamp_ntz, fault_count long, anomaly_rule int, anomaly_mad int, anomaly_ml int")
    assert sorted(map(tuple, maintenance.fault_warnings(scored).collect())) == [(1, 4, 1, 3, 0, 2, 1, 2, 0), (2, 1, 0, 0, 0, 0, 0, 0, 0)]
    assert sorted(map(tuple, maintenance.fault_warnings(scored, "61 minutes").collect()))[0] == (1, 4, 2, 3, 1, 2, 1, 2, 0)


def test_stored_dashboard_equals_views_over_raw_samples(spark):
    folder = f"{data_root()}/sf0.001"
    pages = dashboard.pages_from_storage(spark, batch.store_scores(spark, folder), ids=[31000, 31001])
    scored = batch.scored_table(spark, folder, with_forest=False)
    fresh = views.dashboard_pages(scored, ids=[31000, 31001])
    got, want = views.page_figures(pages), views.page_figures(fresh)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), got.columns)
    for name in ("sensor_timeseries", "latest_positions"):
        known = [c for c in fresh[name].columns if c != "anomaly_score"]
        assert_same_rows(rows_of_spark(pages[name].select(known)), rows_of_spark(fresh[name].select(known)), known)


def test_streams_do_not_depend_on_files(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    read_samples(spark, folder).orderBy(F.rand(5)).repartition(4).write.parquet(f"{scratch}/loco_samples.parquet")
    for i, job in enumerate((jobs.minute_features, jobs.rule_alerts, jobs.fault_counts)):
        one, many = job(spark, folder, f"{scratch}/one{i}"), job(spark, scratch, f"{scratch}/many{i}")
        assert_same_rows(rows_of_spark(many), rows_of_spark(one), one.columns)


def test_silence_is_found_between_time_slots(spark):
    """Made-up samples: readings at one time, a reading missing around the silence, and one more silence without end."""
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rows = [(0, 10.0), (5, 12.0), (5, 14.0), (6, None), (67, float("nan")), (70, 21.0), (70, 20.0), (129, 30.0), (189, 31.0)]
    samples = spark.createDataFrame([(1, at(m), km, at(300 if m else 0)) for m, km in rows], "locoid int, devicetime timestamp_ntz, odometerK float, received_at timestamp_ntz")
    found = fleet_checks.silent_periods(samples.unionByName(samples))
    assert sorted(map(tuple, found.collect())) == [(1, at(6), at(67), 61 / 60, 7.0), (1, at(189), None, 111 / 60, None)]
    # such a frame reads the rest of its partition again for each row
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
