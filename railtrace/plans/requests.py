"""Batch jobs answering every logged dashboard request (``view_requests``).

Each job rolls the scored table up into daily cells once and answers all requests
of one dashboard page from those cells. ``scored`` may be a scored table that is
stored already; without one it is formed from ``loco_samples``, with the forest only
for pages that show scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtrace.operators import requests as rq
from railtrace.plans.batch import scored_table, write_table
from railtrace.session import run_dir
from railtrace.sources.telemetry import read_table


def _requests(spark: SparkSession, data_dir: str, page: str | None = None) -> DataFrame:
    r = rq.normalize_requests(read_table(spark, data_dir, "view_requests"))
    return r.where(F.col("page") == page) if page else r


def _rolled_up(spark: SparkSession, data_dir: str, scored: DataFrame | None, with_forest: bool = True, roll_up=rq.daily_cells) -> DataFrame:
    """The daily roll-up, stored, as selections with and without locomotives read it apart."""
    path = run_dir(spark, "daily_cells")
    write_table(roll_up(scored_table(spark, data_dir, with_forest) if scored is None else scored), path)
    return spark.read.parquet(path)


def request_overview_kpis(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.overview_kpis(_requests(spark, data_dir, "overview"), _rolled_up(spark, data_dir, scored))


def request_daily_anomaly_rate(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.daily_anomaly_rate(_requests(spark, data_dir, "overview"), _rolled_up(spark, data_dir, scored, with_forest=False))


def request_top_locomotives(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.top_locomotives(_requests(spark, data_dir, "overview"), _rolled_up(spark, data_dir, scored, with_forest=False)).select(
        "request_id", "locoid", "anomalies", "rank"
    )


def request_filter_domain(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.filter_domain(_requests(spark, data_dir), _rolled_up(spark, data_dir, scored))


def request_missing_by_sensor(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.missing_by_sensor(_requests(spark, data_dir, "data_quality"), _rolled_up(spark, data_dir, scored, with_forest=False))


def request_data_quality(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.data_quality(_requests(spark, data_dir, "data_quality"), _rolled_up(spark, data_dir, scored, with_forest=False))


def request_latest_positions(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.latest_positions(_requests(spark, data_dir, "fleet_map"), _rolled_up(spark, data_dir, scored))


def request_top_anomalies(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.top_anomalies(_requests(spark, data_dir, "anomaly_details"), _rolled_up(spark, data_dir, scored, roll_up=rq.top_candidates))


def request_sensor_series(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return rq.sensor_series(_requests(spark, data_dir, "time_series"), _rolled_up(spark, data_dir, scored, roll_up=rq.series_rows))


def dashboard_session_views(spark: SparkSession, data_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Every request with its session, page and the size of what the page shows."""
    sizes = rq.selection_size(_requests(spark, data_dir), _rolled_up(spark, data_dir, scored))
    return read_table(spark, data_dir, "view_requests").select("request_id", "session_id", "requested_at", "page").join(sizes, "request_id", "left")
