"""Boundary cases of the operators on small frames built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_DETECTION
from railtrace.functions.text import decode_cp1252, split_csv
from railtrace.operators import ingest, features as feat
from railtrace.operators import reports, robust, rules, scoring, views
from railtrace.operators.forest import eligible_buckets
from railtrace.plans.batch import features_from_samples
from railtrace.schema import DECLARED_COLUMNS, FEATURE_COLUMNS, ddl
from railtrace.sources.telemetry import clean_gps

SAMPLE_DDL = ", ".join(
    [f"{n} {t.simpleString()}" for n, t in DECLARED_COLUMNS]
    + ["xsandvalve double", "xpantoup double", "xcabmode double", "xstatus string",
       "source_file string", "received_at timestamp_ntz"]
)
T0 = dt.datetime(2025, 3, 10, 8, 0, 0)


def samples(spark, rows):
    names = [c.split()[0] for c in SAMPLE_DDL.split(", ")]
    full = []
    for r in rows:
        base = {"locoid": 1, "source_file": "f", "received_at": T0, "devicetime": T0}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, SAMPLE_DDL)


def features_of(spark, rows):
    return features_from_samples(samples(spark, rows))


def test_bucket_edges_and_one_sample(spark):
    f = features_of(spark, [
        {"devicetime": dt.datetime(2025, 3, 10, 0, 0, 59, 999000), "xtempmotor1_1": 50.0, "xenergkwh_plus": 10.0},
        {"devicetime": dt.datetime(2025, 3, 10, 0, 1, 0), "xtempmotor1_1": 60.0},
        {"devicetime": None, "xtempmotor1_1": 99.0},
    ]).orderBy("ts").collect()
    assert [r.ts for r in f] == [dt.datetime(2025, 3, 10, 0, 0), dt.datetime(2025, 3, 10, 0, 1)]
    assert f[0].temp_motor1_1_std is None and f[0].energy_consumption == 0.0
    assert f[0].temp_motor1_1_rate is None and f[1].temp_motor1_1_rate == 10.0


def test_pct_moving_counts_null_speed_as_stopped(spark):
    f = features_of(spark, [{"gpsspeed": 5.0}, {"gpsspeed": 6.0}, {"gpsspeed": None}]).first()
    assert f.pct_moving == pytest.approx(1 / 3)
    assert f.max_speed == 6.0


def test_nan_readings_are_missing(spark):
    f = features_of(spark, [{"xtempmotor1_1": float("nan")}, {"xtempmotor1_1": 70.0}]).first()
    assert f.temp_motor1_1_mean == 70.0 and f.temp_motor1_1_max == 70.0


def test_gps_cleaning_only_nulls_double_zero(spark):
    df = samples(spark, [
        {"latitude": 0.0, "longitude": 0.0, "altitude": 5.0},
        {"latitude": 0.0, "longitude": 77.0, "altitude": 5.0},
        {"latitude": None, "longitude": 0.0, "altitude": 5.0},
    ])
    out = clean_gps(df).select("latitude", "longitude", "altitude").collect()
    assert tuple(out[0]) == (None, None, None)
    assert tuple(out[1]) == (0.0, 77.0, 5.0)
    assert tuple(out[2]) == (None, 0.0, 5.0)


def test_energy_efficiency_guard(spark):
    rows = []
    for i, dist in enumerate([0.0, 0.1, 0.125]):
        t = T0 + dt.timedelta(minutes=i)
        rows += [
            {"devicetime": t, "odometerK": 100.0, "xenergkwh_plus": 1.0},
            {"devicetime": t + dt.timedelta(seconds=30), "odometerK": 100.0 + dist, "xenergkwh_plus": 2.0},
        ]
    f = features_of(spark, rows).orderBy("ts").collect()
    assert f[0].energy_efficiency is None and f[1].energy_efficiency is None
    assert f[2].energy_efficiency == pytest.approx(1.0 / f[2].distance_km)


def _features_frame(spark, rows):
    full = []
    names = [n for n, _ in FEATURE_COLUMNS]
    for i, r in enumerate(rows):
        base = {"locoid": 1, "ts": T0 + dt.timedelta(minutes=i), "fault_count": 0, "sample_count": 1}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, ddl(FEATURE_COLUMNS))


def test_rules_are_strict_and_ignore_null(spark):
    f = _features_frame(spark, [
        {"temp_motor1_1_max": 120.0, "battery_volt_min": 90.0, "pressure_tr1_min": 4.0, "current_u_std": 50.0},
        {"temp_motor1_1_max": 120.5, "battery_volt_min": 89.9, "pressure_tr1_min": 3.9, "current_u_std": 50.1},
        {},
    ])
    out = rules.apply_rules(rules.add_speed_change(f)).orderBy("ts").collect()
    assert [r.anomaly_rule for r in out] == [0, 1, 0]
    assert out[1].rule_types == "HIGH_TEMP;CURRENT_UNSTABLE;LOW_BATTERY;LOW_PRESSURE"
    assert out[0].rule_types == "" and out[2].rule_types == ""


def test_speed_change_and_rate_follow_time_not_input_order(spark):
    f = _features_frame(spark, [{"avg_speed": 10.0}, {"avg_speed": 40.0}, {"avg_speed": None}, {"avg_speed": 45.0}])
    shuffled = f.orderBy(F.desc("ts"))
    out = rules.add_speed_change(shuffled).orderBy("ts").collect()
    assert [r.speed_change for r in out] == [None, 30.0, None, None]


def test_mad_needs_more_than_ten_values_and_positive_mad(spark):
    vals10 = [10.0] * 5 + [11.0] * 4 + [100.0]
    vals11 = vals10 + [10.5]
    f10 = _features_frame(spark, [{"current_u_mean": v} for v in vals10])
    f11 = _features_frame(spark, [{"current_u_mean": v} for v in vals11])
    flat = _features_frame(spark, [{"current_u_mean": 5.0}] * 11 + [{"current_u_mean": 50.0}])
    assert robust.mad_outlier_rows(f10).count() == 0
    hits = robust.mad_outlier_rows(f11).collect()
    assert [(h.feature, h.value) for h in hits] == [("current_u_mean", 100.0)]
    assert robust.mad_outlier_rows(flat).count() == 0  # MAD of 0: skipped
    stats = {r.feature: r for r in robust.median_mad_stats(f11).collect()}
    assert stats["current_u_mean"].median == 10.5 and stats["current_u_mean"].n == 11


def test_forest_eligibility_boundaries(spark):
    just = _features_frame(spark, [{"pct_moving": 0.6}] * 50 + [{"pct_moving": 0.5}] * 5)
    enough = _features_frame(spark, [{"pct_moving": 0.6}] * 51)
    assert eligible_buckets(just).count() == 0
    assert eligible_buckets(enough).count() == 51


def test_labels_and_scores(spark):
    cfg = DEFAULT_DETECTION
    df = spark.createDataFrame(
        [(1, 0, 0, True), (0, 1, 0, False), (1, 1, 1, True), (0, 0, 1, False), (0, 0, 0, False)],
        "anomaly_rule int, anomaly_mad int, anomaly_ml int, every boolean",
    )
    flags = {rules.flag_column(r): F.col("every") for r in cfg.rules}
    flags.update({f"mad_{f}": F.col("every") for f in cfg.mad.features})
    out = scoring.combine_scores(df.withColumns(flags).withColumn("anomaly_types", scoring.anomaly_types(cfg)), cfg).collect()
    assert [r.anomaly_score for r in out] == [3, 2, 6, 1, 0]
    assert [r.is_anomaly for r in out] == [1, 1, 1, 0, 0]
    assert out[0].anomaly_types.split(";") == [r.name for r in cfg.rules] + [
        "MAD_TEMP_MOTOR1_1_MEAN", "MAD_CURRENT_U_MEAN", "MAD_PRESSURE_TR1_MEAN"]
    assert out[2].anomaly_types.endswith(";ML_ISOLATION") and out[4].anomaly_types == ""


def test_sensor_range_keeps_all_null_sensor_row(spark):
    f = _features_frame(spark, [{"temp_motor1_1_mean": 50.0, "temp_motor1_1_max": 55.0}])
    out = reports.sensor_ranges(f).collect()
    assert [r.sensor for r in out][0] == "Motor Temp 1-1" and len(out) == 6
    speed = [r for r in out if r.sensor == "Speed"][0]
    assert speed.min_val is None and speed.avg_val is None and speed.unit == "km/h"


def test_fault_free_fleet_gives_empty_summary_with_schema(spark):
    f = _features_frame(spark, [{"fault_count": 0, "max_faultnum": 0}])
    out = reports.fault_summary(f)
    assert out.count() == 0
    assert out.columns == ["locoid", "total_faults", "intervals_with_faults", "highest_fault_code"]


def test_latest_position_pairs_newest_time_with_older_fix(spark):
    scored = _features_frame(spark, [
        {"avg_lat": 48.0, "avg_lon": 9.0, "avg_speed": 3.0},
        {"avg_lat": None, "avg_lon": None, "avg_speed": 4.0},
        {"locoid": 2, "avg_lat": None, "avg_lon": None},
    ]).withColumns({"anomaly_score": F.lit(3), "is_anomaly": F.lit(1)})
    out = views.latest_positions(scored).collect()
    assert len(out) == 1
    r = out[0]
    assert r.ts == T0 + dt.timedelta(minutes=1) and r.avg_lat == 48.0 and r.avg_speed == 4.0 and r.status == "red"


def test_top_k_ties_are_stable(spark):
    scored = _features_frame(spark, [{"locoid": i % 4} for i in range(40)]).withColumns(
        {"anomaly_score": F.lit(3), "is_anomaly": F.lit(1), "anomaly_types": F.lit("HIGH_TEMP")}
    )
    a = [tuple(r) for r in views.top_anomalies(scored.repartition(1)).collect()]
    b = [tuple(r) for r in views.top_anomalies(scored.repartition(5)).collect()]
    assert a == b and [r[-1] for r in a] == list(range(1, 21))


def test_windows_1252_decoding_and_csv_split(spark):
    raw = bytes([0x45, 0xE9, 0x80, 0x81]) + b',"a,""b""",,NA'
    df = spark.createDataFrame([(bytearray(raw),)], "raw binary")
    row = df.select(decode_cp1252(F.col("raw")).alias("s")).select("s", split_csv(F.col("s")).alias("f")).first()
    assert row.s.startswith("Eé€�")
    assert row.f == ["Eé€�", 'a,"b"', "", "NA"]


def test_bucket_width_five_minutes_counts_from_midnight(spark):
    s = samples(spark, [{"devicetime": dt.datetime(2025, 3, 10, 0, 4, 59)}, {"devicetime": dt.datetime(2025, 3, 10, 0, 5, 0)}])
    from railtrace.config import FeatureConfig
    from railtrace.sources.telemetry import clean_samples

    f = feat.build_features(clean_samples(s), FeatureConfig(bucket="5 minutes")).orderBy("ts").collect()
    assert [r.ts for r in f] == [dt.datetime(2025, 3, 10, 0, 0), dt.datetime(2025, 3, 10, 0, 5)]


def test_sensor_ranges_by_hand(spark):
    f = _features_frame(spark, [{"temp_motor1_1_mean": 50.0, "temp_motor1_1_min": 40.0, "temp_motor1_1_max": 55.0}, {"temp_motor1_1_mean": 60.0, "temp_motor1_1_min": 45.0, "temp_motor1_1_max": 70.0}])
    motor = reports.sensor_ranges(f).collect()[0]
    assert (motor.max_val, motor.avg_val) == (70.0, 55.0)


def test_unusual_cells_and_headers_leave_other_rows_alone(spark):
    # made-up export lines: a very long quoted cell, a number with a suffix, and names that clash with the lake's or repeat
    long = '"' + "x" * 20_000 + '""y"'
    raw = ["devicetime,locoid,gpsspeed,Latitude,date,note,,a.b,a.b", f"2025-03-10 00:00:00,7,12f,1.5,spring,{long},,1,5", "2025-03-10 00:01:00,7,12.5,2.5,summer,short,,,0"]
    lines = spark.createDataFrame([(1, n + 1, bytearray(line.encode())) for n, line in enumerate(raw)], "file_id int, line_no long, raw binary")
    files = spark.createDataFrame([(1, "a.csv")], "file_id int, file_name string")
    bound = ingest.bind_rows(ingest.decode_lines(lines), files).cache()
    names = {r.column_name: r.storage_type for r in ingest.storage_types(bound).collect()}
    assert names == {"latitude_undeclared": "double", "date_undeclared": "string", "note": "string", "unnamed": "tinyint", "a.b": "double"}
    rows = ingest.lake_rows(bound, names).orderBy("line_no").collect()
    assert [(r.gpsspeed, r.latitude_undeclared, r.date_undeclared, len(r.note), r["a.b"]) for r in rows] == [(None, 1.5, "spring", 20_002, 1.0), (12.5, 2.5, "summer", 5, 0.0)]
    assert [r.bad_cells for r in bound.orderBy("line_no").collect()] == [0, 1, 0]


def test_very_long_quoted_cell_is_split(spark):
    cell = "x" * 20_000 + '"y,'
    line = spark.createDataFrame([('a,"' + cell.replace('"', '""') + '",b',)], "line string")
    assert line.select(split_csv(F.col("line"))).first()[0] == ["a", cell, "b"]
