"""Dashboard queries over the scored table.

Each function takes the scored table and the dashboard's selection: a date
range (both ends inclusive; applied only when both ends are given), a list of
locomotives (empty keeps all) and a score threshold. Filters are plain
``where`` clauses, so on a stored table partitioned by date Catalyst prunes
partitions and pushes the rest into the Parquet scan. Results are small and
the caller collects them. Top-k lists use ``orderBy(...).limit(k)``, which
Spark plans as a per-partition top-k and one small merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.functions.expr import calendar_date

Day = dt.date | str | None

KEY_SENSORS: tuple[str, ...] = ("temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean", "battery_volt_mean")


def with_date(df: DataFrame) -> DataFrame:
    """Add ``date``, the calendar date of ``ts``, unless present."""
    return df if "date" in df.columns else df.withColumn("date", calendar_date("ts"))


def in_dates(start: Day, end: Day) -> Column:
    """Date-range predicate; true everywhere unless both ends are given."""
    if start is None or end is None:
        return F.lit(True)
    return F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def in_ids(ids: Sequence[int] | None) -> Column:
    """Locomotive predicate; true everywhere for an empty or missing selection."""
    if not ids:
        return F.lit(True)
    return F.col("locoid").isin(sorted(set(int(i) for i in ids)))


def select_rows(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    """Scored rows inside the date range and locomotive selection."""
    return with_date(scored).where(in_dates(start, end) & in_ids(ids))


def ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their position 1..k.

    The limit runs first, so the unpartitioned numbering window sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def filter_domain(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    """Sidebar bounds in one pass: data dates, locomotives in range, highest selected score."""
    d = with_date(scored)
    dates_ok = in_dates(start, end)
    return d.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct(F.when(dates_ok, F.col("locoid"))).alias("locomotives"),
        F.max(F.when(dates_ok & in_ids(ids), F.col("anomaly_score"))).alias("max_score"),
    )


def overview_kpis(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, threshold: int = 2) -> DataFrame:
    """Headline figures of a selection in one row."""
    rows = select_rows(scored, start, end, ids)
    hits = F.count_if(F.col("anomaly_score") >= threshold)
    return rows.agg(
        F.count_distinct("locoid").alias("locomotives"),
        hits.alias("anomaly_count"),
        F.try_divide(hits.cast("double") * 100.0, F.count(F.lit(1)).cast("double")).alias("anomaly_pct"),
        F.sum("fault_count").cast("bigint").alias("total_faults"),
        F.avg("temp_motor1_1_mean").alias("avg_temp"),
    )


def daily_anomaly_rate(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    """Per date: stored anomaly flags, buckets and their percentage."""
    return (
        select_rows(scored, start, end, ids)
        .groupBy("date")
        .agg(
            F.sum("is_anomaly").cast("bigint").alias("anomalies"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("anomaly_rate", F.col("anomalies") * 100.0 / F.col("rows"))
        .orderBy("date")
    )


def box_stats(rows: DataFrame, col: str = "temp_motor1_1_mean", key: str = "locoid") -> DataFrame:
    """Per key over non-NULL ``col``: exact quartiles, 1.5 IQR whiskers and outlier count.

    Quartiles are a window aggregate over the key, so whiskers and outliers
    need no join; one exchange on the key serves both steps.
    """
    x = F.col(col)
    w = Window.partitionBy(key)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    with_q = rows.where(x.isNotNull()).select(key, x.alias("x"), q.alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    lo_fence = q1 - (q3 - q1) * 1.5
    hi_fence = q3 + (q3 - q1) * 1.5
    return (
        with_q.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first(q1).alias("q1"),
            F.first(F.col("q")[1]).alias("median"),
            F.first(q3).alias("q3"),
            F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("lower_whisker"),
            F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("upper_whisker"),
            F.count_if((F.col("x") < lo_fence) | (F.col("x") > hi_fence)).alias("outliers"),
        )
        .select(key, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
        .orderBy(key)
    )


def temp_box_stats(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    return box_stats(select_rows(scored, start, end, ids))


def busiest_locomotive(rows: DataFrame) -> DataFrame:
    """One row: the locoid with the most buckets, ties to the smallest id."""
    return rows.groupBy("locoid").count().orderBy(F.desc("count"), "locoid").limit(1).select("locoid")


def sensor_series(scored: DataFrame, start: Day = None, end: Day = None, loco: int | None = None, threshold: int = 2) -> DataFrame:
    """One locomotive's bucket means in time order, flagged at the threshold.

    Without ``loco`` the busiest locomotive of the date range is shown; it is
    found with an aggregate and a join, never by collecting ids.
    """
    rows = select_rows(scored, start, end)
    if loco is None:
        rows = rows.join(busiest_locomotive(rows), "locoid", "left_semi")
    else:
        rows = rows.where(F.col("locoid") == F.lit(int(loco)))
    return rows.select(
        "locoid", "ts", "temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean",
        (F.col("anomaly_score") >= threshold).alias("flagged"),
    ).orderBy("ts")


def score_histogram(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, threshold: int = 2) -> DataFrame:
    """One bin per score value at or above the threshold with its bucket count."""
    return (
        select_rows(scored, start, end, ids)
        .where(F.col("anomaly_score") >= threshold)
        .groupBy("anomaly_score")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("anomaly_score")
    )


def sampling_rate(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    """Per locomotive mean samples per bucket, unrounded."""
    return (
        select_rows(scored, start, end, ids)
        .groupBy("locoid")
        .agg(F.avg("sample_count").alias("avg_samples_per_min"))
        .orderBy("locoid")
    )


def gps_availability(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    """Per locomotive mean GPS availability in percent, unrounded."""
    return (
        select_rows(scored, start, end, ids)
        .groupBy("locoid")
        .agg((F.avg("gps_availability") * 100.0).alias("gps_availability_pct"))
        .orderBy("locoid")
    )


def missing_share(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, cols: Sequence[str] = KEY_SENSORS) -> DataFrame:
    """Fleet-wide percent of buckets missing each sensor, one row per sensor; NULL on no buckets."""
    rows = select_rows(scored, start, end, ids)
    one = rows.agg(
        *[
            (F.avg(F.when(F.col(c).isNull(), F.lit(1.0)).otherwise(F.lit(0.0))) * 100.0).alias(f"m{i}")
            for i, c in enumerate(cols)
        ]
    )
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("o"), F.lit(c).alias("sensor"), F.col(f"m{i}").alias("missing_pct"))
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.inline(entries)).orderBy("o").select("sensor", "missing_pct")


def filtered_rows(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, threshold: int = 2) -> DataFrame:
    """Scored buckets of the selection at or above the threshold."""
    return (
        select_rows(scored, start, end, ids)
        .where(F.col("anomaly_score") >= threshold)
        .select("locoid", "ts", "date", "anomaly_rule", "anomaly_mad", "anomaly_score", "is_anomaly")
    )


def first_keys(scored: DataFrame, start: Day = None, end: Day = None, n: int = 5) -> DataFrame:
    """The ``n`` smallest locomotive ids present in the date range, with position."""
    ids = select_rows(scored, start, end).select("locoid").distinct()
    return ranked(ids, [F.col("locoid")], n, "position")


def top_keys(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, n: int = 10) -> DataFrame:
    """The ``n`` locomotives with most stored anomalies (zeros included), ties by id."""
    per = select_rows(scored, start, end, ids).groupBy("locoid").agg(
        F.sum("is_anomaly").cast("bigint").alias("anomalies")
    )
    return ranked(per, [F.desc("anomalies"), F.col("locoid")], n).select("locoid", "anomalies", "rank")


def top_anomalies(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, threshold: int = 2, n: int = 20) -> DataFrame:
    """The ``n`` highest-scoring buckets at or above the threshold, ties by locomotive and time."""
    rows = select_rows(scored, start, end, ids).where(F.col("anomaly_score") >= threshold).select(
        "ts", "locoid", "anomaly_score", "anomaly_types", "temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean"
    )
    return ranked(rows, [F.desc("anomaly_score"), F.col("locoid"), F.col("ts")], n)


def top_labels(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, threshold: int = 2, n: int = 10) -> DataFrame:
    """The ``n`` most frequent labels among buckets at or above the threshold; empty labels dropped."""
    labels = (
        select_rows(scored, start, end, ids)
        .where(F.col("anomaly_score") >= threshold)
        .select(F.explode(F.split(F.col("anomaly_types"), ";")).alias("label"))
        .where(F.col("label") != "")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return ranked(labels, [F.desc("rows"), F.col("label")], n)


def latest_state_aggs() -> list[Column]:
    """Per-group aggregates of the fleet map: latest bucket and latest non-NULL readings."""

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c)

    return [
        F.max("ts").alias("ts"),
        latest("avg_lat"),
        latest("avg_lon"),
        latest("temp_motor1_1_mean"),
        latest("avg_speed"),
        F.max_by("anomaly_score", "ts").alias("anomaly_score"),
        F.max_by("is_anomaly", "ts").alias("is_anomaly"),
    ]


def finish_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull()).select(
        *keys, "ts", "avg_lat", "avg_lon", "temp_motor1_1_mean", "avg_speed", "anomaly_score", "is_anomaly",
        F.when(F.col("is_anomaly") == 1, F.lit("red")).otherwise(F.lit("green")).alias("status"),
    )


def latest_positions(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None) -> DataFrame:
    """Latest known position and status per locomotive for the fleet map.

    Each reading is the value in the latest bucket where it is not NULL, so a
    newer time can pair with an older position. Locomotives that never had a
    position are dropped.
    """
    per = select_rows(scored, start, end, ids).groupBy("locoid").agg(*latest_state_aggs())
    return finish_latest(per, ["locoid"]).orderBy("locoid")


def map_history(scored: DataFrame, start: Day = None, end: Day = None) -> DataFrame:
    """Per locomotive and hour, the latest bucket with a position, for replaying the fleet map.

    All readings come from that one bucket. Hours without a position have no row.
    """
    readings = ["ts", "avg_lat", "avg_lon", "avg_speed", "temp_motor1_1_mean", "is_anomaly"]
    return (
        select_rows(scored, start, end)
        .where(F.col("avg_lat").isNotNull() & F.col("avg_lon").isNotNull())
        .groupBy("locoid", F.window("ts", "1 hour").start.alias("hour"))
        .agg(F.max_by(F.struct(*readings), "ts").alias("latest"))
        .select("locoid", "hour", "latest.*")
        .withColumn("status", F.when(F.col("is_anomaly") == 1, F.lit("red")).otherwise(F.lit("green")))
        .drop("is_anomaly")
    )


def dashboard_pages(scored: DataFrame, start: Day = None, end: Day = None, ids: Sequence[int] | None = None, threshold: int = 2) -> dict[str, DataFrame]:
    """Every view of the dashboard for one selection, by name."""
    chosen = (scored, start, end, ids)
    return {
        "overview_kpis": overview_kpis(*chosen, threshold),
        "daily_anomaly_rate": daily_anomaly_rate(*chosen),
        "top_anomalous_locomotives": top_keys(*chosen),
        "temp_box_stats": temp_box_stats(*chosen),
        "sampling_rate_by_loco": sampling_rate(*chosen),
        "gps_availability_by_loco": gps_availability(*chosen),
        "missing_by_sensor": missing_share(*chosen),
        "sensor_timeseries": sensor_series(select_rows(*chosen), threshold=threshold),
        "latest_positions": latest_positions(*chosen),
        "top_anomalies": top_anomalies(*chosen, threshold),
        "score_histogram": score_histogram(*chosen, threshold),
        "top_anomaly_types": top_labels(*chosen, threshold),
    }


#: Views made of numbers only, with the column that tells their rows apart.
FIGURE_KEYS = {
    "overview_kpis": None, "daily_anomaly_rate": "date", "top_anomalous_locomotives": "locoid", "temp_box_stats": "locoid",
    "sampling_rate_by_loco": "locoid", "gps_availability_by_loco": "locoid", "missing_by_sensor": "sensor",
}


def page_figures(pages: dict[str, DataFrame]) -> DataFrame:
    """The views made of numbers as one long table: ``panel``, ``item``, ``measure``, ``value``."""
    parts = []
    for panel, key in FIGURE_KEYS.items():
        measures = [c for c in pages[panel].columns if c != key]
        item = F.col(key).cast("string") if key else F.lit("")
        numbers = pages[panel].select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in measures])
        parts.append(numbers.unpivot("item", measures, "measure", "value").select(F.lit(panel).alias("panel"), "item", "measure", "value"))
    return reduce(DataFrame.union, parts)


def fleet_daily_kpis(scored: DataFrame) -> DataFrame:
    """The overview figures for every calendar day."""
    hits = F.count_if(F.col("is_anomaly") == 1)
    return (
        with_date(scored)
        .groupBy("date")
        .agg(
            F.count_distinct("locoid").alias("locomotives"),
            hits.alias("anomaly_count"),
            (hits * 100.0 / F.count(F.lit(1))).alias("anomaly_pct"),
            F.sum("fault_count").cast("bigint").alias("total_faults"),
            F.avg("temp_motor1_1_mean").alias("avg_temp"),
        )
        .orderBy("date")
    )


def anomaly_rate_by_loco_day(scored: DataFrame) -> DataFrame:
    """Per locomotive and day: buckets, anomalies, rate and the layers behind them."""
    return (
        with_date(scored)
        .groupBy("locoid", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("is_anomaly").cast("bigint").alias("anomalies"),
            F.sum("anomaly_rule").cast("bigint").alias("rule_rows"),
            F.sum("anomaly_mad").cast("bigint").alias("mad_rows"),
        )
        .withColumn("anomaly_rate", F.col("anomalies") * 100.0 / F.col("rows"))
        .select("locoid", "date", "rows", "anomalies", "anomaly_rate", "rule_rows", "mad_rows")
        .orderBy("locoid", "date")
    )
