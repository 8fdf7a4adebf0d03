"""Plan shape: pruned scans, pushed filters, Python only in the forest, date partition pruning."""

import pytest
from pyspark.sql import functions as F

from railtrace.operators import views
from railtrace.plans import batch
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # a table cached by another test would replace the scans these tests look at
    spark.catalog.clearCache()


def test_feature_table_reads_only_needed_columns_once(spark):
    plan = _plan(batch.feature_table(spark, f"{data_root()}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert "isnotnull(devicetime" in plan
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    for unused in ("odometerM", "odometerG", "xatmp1oelsr_1", "xenergkwh_minus", "xstatus", "received_at"):
        assert unused not in scan


def test_report_scans_only_its_columns(spark):
    plan = _plan(batch.coverage_report(spark, f"{data_root()}/sf0.01"))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "xtempmotor1_1" not in scan and "latitude" in scan and "devicetime" in scan


def test_no_python_outside_the_forest(spark):
    d = f"{data_root()}/sf0.01"
    det = _plan(batch.scored_table(spark, d, with_forest=False))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in det
    full = _plan(batch.scored_table(spark, d))
    assert full.count("FlatMapGroupsInPandas") >= 1
    assert "BatchEvalPython" not in full and "ArrowEvalPython" not in full


def test_windows_are_partitioned_by_locomotive(spark):
    plan = _plan(batch.scored_table(spark, f"{data_root()}/sf0.01", with_forest=False))
    windows = [ln for ln in plan.splitlines() if "Window [" in ln]
    assert windows and all("[locoid" in ln.split("]")[-2] or "locoid" in ln for ln in windows)


def test_date_filter_prunes_stored_scored_partitions(spark):
    scored = batch.scored_feature_table(spark, f"{data_root()}/sf0.01").withColumn("date", F.to_date("ts"))
    path = scored.inputFiles()[0].rsplit("/date=", 1)[0]
    stored = spark.read.parquet(path)
    plan = _plan(views.select_rows(stored, "2025-03-10", "2025-03-12"))
    assert "PartitionFilters: [isnotnull(date" in plan
