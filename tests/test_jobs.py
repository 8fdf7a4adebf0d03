"""Jobs over small tables made up for a test, with answers worked out by hand, and jobs held against their parts."""

import datetime as dt

from pyspark.sql import functions as F

from railtrace.operators import reports, scoring, views
from railtrace.plans import batch, ingest, streams
from railtrace.schema import DECLARED_NAMES
from tests.conftest import data_root
from tests.test_ingest import made_up_exports

DAY = dt.datetime(2025, 3, 10)
SCORED = "locoid int, ts timestamp_ntz, anomaly_rule int, anomaly_mad int, anomaly_ml int, anomaly_types string, anomaly_score int, is_anomaly int, temp_motor1_1_mean double, current_u_mean double, pressure_tr1_mean double"


def scored(spark):
    flags = [(7, 0, 1, 1, 0, "LOW_BATTERY;MAD_CURRENT_U_MEAN;MAD_PRESSURE_TR1_MEAN", 5), (7, 1, 0, 0, 1, "ML_ISOLATION", 1), (7, 2, 0, 0, 0, "", 0), (8, 1, 0, 1, 0, "MAD_CURRENT_U_MEAN", 2)]
    return spark.createDataFrame([(loco, DAY + dt.timedelta(days=day), *layers, score, int(score >= 2), 50.0 + day, 1.0, 5.0) for loco, day, *layers, score in flags], SCORED)


def test_header_variants(spark, tmp_path):
    files, lines = made_up_exports(spark, ("a.csv", 1, ["devicetime,x"]), ("b.csv", 1, ["x,devicetime"]), ("c.csv", 1, ["devicetime,x"]), ("c.csv", 2, ["x,devicetime"]))
    files.write.parquet(f"{tmp_path}/export_files.parquet")
    lines.write.parquet(f"{tmp_path}/csv_lines.parquet")
    got = {tuple(r.header): (r.files, r.missing_declared, r.undeclared) for r in ingest.csv_header_variants(spark, str(tmp_path)).collect()}
    missing = [name for name in DECLARED_NAMES if name != "devicetime"]
    assert got == {("devicetime", "x"): (1, missing, ["x"]), ("x", "devicetime"): (2, missing, ["x"])}


def test_storage_types_of_undeclared_sample_columns(spark):
    rows = [(0.0, 1.0, " 1.5 ", "ok", None), (1.0, 2.0, "2", "1", None), (float("nan"), None, None, None, None)]
    samples = spark.createDataFrame(rows, "flag double, level double, number string, note string, empty double")
    got = {r.column_name: (r.non_null, r.storage_type) for r in ingest.sample_storage_types(samples, samples.columns).collect()}
    assert got == {"flag": (2, "tinyint"), "level": (2, "double"), "number": (2, "double"), "note": (2, "string"), "empty": (0, "tinyint")}


def test_anomaly_summary(spark):
    row = scoring.anomaly_summary(scored(spark)).first()
    assert tuple(row) == (4, 2, 50.0, 1, 2, 1, 3)


def test_filtered_rows_and_sensor_series(spark):
    table = scored(spark)
    keys = lambda frame: sorted((r.locoid, (r.ts - DAY).days) for r in frame.collect())
    assert keys(views.filtered_rows(table)) == [(7, 0), (8, 1)]
    assert keys(views.filtered_rows(table, start="2025-03-11", end="2025-03-12", ids=[7], threshold=1)) == [(7, 1)]
    # the busiest locomotive is shown
    series = views.sensor_series(table).collect()
    assert [(r.ts - DAY).days for r in series] == [0, 1, 2] and [bool(r.flagged) for r in series] == [True, False, False]


def test_scored_table_joins_the_forest_back(spark):
    d = f"{data_root()}/sf0.01"
    table = batch.scored_table(spark, d).select("locoid", "ts", "anomaly_rule", "anomaly_mad", "anomaly_ml", "anomaly_types", "anomaly_score")
    flags = batch.isolation_forest_flags(spark, d).withColumnRenamed("anomaly_ml", "expected")
    both = table.join(flags, ["locoid", "ts"], "full").cache()
    named = F.array_contains(F.split("anomaly_types", ";"), "ML_ISOLATION").cast("int")
    assert both.where("expected = 1").count() > 0
    wrong = ~F.col("anomaly_ml").eqNullSafe(F.col("expected")) | (named != F.col("expected"))
    assert both.where(wrong | (F.col("anomaly_score") != F.expr("3 * anomaly_rule + 2 * anomaly_mad + anomaly_ml"))).count() == 0


def test_stored_reports_hold_every_report(spark):
    d = f"{data_root()}/sf0.001"
    listed = {r.report: (r.path, r.rows) for r in batch.descriptive_reports_run(spark, d).collect()}
    for name, report in reports.all_reports(batch.feature_table(spark, d).cache()).items():
        path, rows = listed.pop(name)
        stored = spark.read.parquet(path)
        assert stored.columns == report.columns and stored.count() == rows == report.count() > 0
    assert not listed


def test_streamed_scores_equal_scoring_the_streamed_buckets(spark):
    d = f"{data_root()}/sf0.001"
    columns = ["locoid", "ts", "anomaly_types", "anomaly_score"]
    got = streams.streaming_anomaly_scoring(spark, d).select(columns).collect()
    want = scoring.detect_anomalies(streams.streaming_minute_features(spark, d)).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and got
