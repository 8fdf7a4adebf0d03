"""Dashboard jobs: the data behind each dashboard page, at the default selection.

Each job forms the scored table from ``loco_samples`` and runs one view query
over it with no date filter, all locomotives and threshold 2. The operators in
:mod:`railtrace.operators.views` take any other selection. The forest is fitted only
for views that show scores or labels: alone it cannot lift a bucket to threshold 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtrace.operators import views
from railtrace.plans.batch import scored_table, store_scores


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_domain(scored_table(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.overview_kpis(scored_table(spark, data_dir, with_forest=False))


def daily_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.daily_anomaly_rate(scored_table(spark, data_dir, with_forest=False))


def temp_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.temp_box_stats(scored_table(spark, data_dir, with_forest=False))


def sensor_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.sensor_series(scored_table(spark, data_dir, with_forest=False))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.score_histogram(scored_table(spark, data_dir))


def sampling_rate_by_loco(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.sampling_rate(scored_table(spark, data_dir, with_forest=False))


def gps_availability_by_loco(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.gps_availability(scored_table(spark, data_dir, with_forest=False))


def missing_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.missing_share(scored_table(spark, data_dir, with_forest=False))


def filtered_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filtered_rows(scored_table(spark, data_dir))


def default_locomotives(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.first_keys(scored_table(spark, data_dir, with_forest=False)).select("locoid", "position")


def top_anomalous_locomotives(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_keys(scored_table(spark, data_dir, with_forest=False))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_anomalies(scored_table(spark, data_dir))


def top_anomaly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_labels(scored_table(spark, data_dir))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_positions(scored_table(spark, data_dir))


def fleet_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.fleet_daily_kpis(scored_table(spark, data_dir, with_forest=False))


def anomaly_rate_by_loco_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.anomaly_rate_by_loco_day(scored_table(spark, data_dir, with_forest=False))


def fleet_map_history(spark: SparkSession, data_dir: str, start: views.Day = None, end: views.Day = None) -> DataFrame:
    """Every locomotive's last position in every hour."""
    return views.map_history(scored_table(spark, data_dir, with_forest=False), start, end)


def pages_from_storage(
    spark: SparkSession, path: str, start: views.Day = None, end: views.Day = None, ids: list[int] | None = None, threshold: int = 2
) -> dict[str, DataFrame]:
    """All dashboard views over the scored table stored at ``path``.

    Without ``ids`` the first five locomotives of the date range are shown, as when the dashboard opens.
    """
    scored = spark.read.parquet(path)
    ids = ids or [row["locoid"] for row in views.first_keys(scored, start, end).collect()]
    return views.dashboard_pages(scored, start, end, ids, threshold)


def dashboard_from_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored table, open it by its path and give the figures of the dashboard's first view."""
    return views.page_figures(pages_from_storage(spark, store_scores(spark, data_dir)))
