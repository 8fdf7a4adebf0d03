"""Serving many dashboard requests in one batch.

A request selects a date range (used only when both ends are set; start after
end selects nothing), a list of locomotives (NULL or empty means all; repeats
and unknown ids change nothing) and a score threshold.

Instead of filtering the scored table once per request, the scored table is
first rolled up into one row per locomotive and day holding additive
measures (row counts, sums, per-score counts, NULL counts, latest readings).
Sessions repeat the same selection, so each distinct selection is computed once
and its result handed to the requests that made it. Its range is spread out to the
dates that the data has, so it meets the daily roll-up on the date and, where it names
locomotives, on these.

Bucket-level answers (a time series, the twenty top buckets) work alike: top
candidates are pre-ranked per locomotive and day, and a time series is an equi-join
on the focus locomotive and the date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.config import DEFAULT_DETECTION
from railtrace.operators.views import KEY_SENSORS, finish_latest, with_date

#: The score of a bucket that every layer flags.
MAX_SCORE = DEFAULT_DETECTION.score.highest
LATEST_COLUMNS = ("avg_lat", "avg_lon", "temp_motor1_1_mean", "avg_speed")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Requests with a date range that is set at both ends or not at all, a clean id list ``ids``
    (empty for all locomotives), and ``selection``, which is equal for requests that select the same."""
    both = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    ids = F.array_sort(F.array_distinct(F.filter(F.col("locoids"), lambda x: x.isNotNull())))
    return requests.select(
        "request_id", "page", "threshold", "focus_locoid",
        *[F.when(both, F.col(c)).alias(c) for c in ("start_date", "end_date")],
        F.coalesce(ids, F.array().cast("array<int>")).alias("ids"),
    ).withColumn("selection", F.concat_ws("|", "start_date", "end_date", F.array_join("ids", ",")))


def daily_cells(scored: DataFrame) -> DataFrame:
    """One row per locomotive and day of additive measures of its scored buckets."""
    d = with_date(scored)
    latest = []
    for c in LATEST_COLUMNS:
        at = F.when(F.col(c).isNotNull(), F.col("ts"))
        latest += [F.max(at).alias(f"{c}__ts"), F.max_by(F.col(c), at).alias(f"{c}__v")]
    return d.groupBy("locoid", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_anomaly").cast("bigint").alias("anomalies"),
        *[F.count_if(F.col("anomaly_score") == s).alias(f"score_{s}") for s in range(MAX_SCORE + 1)],
        F.max("anomaly_score").alias("max_score"),
        F.sum("fault_count").cast("bigint").alias("faults"),
        F.sum("temp_motor1_1_mean").alias("temp_sum"),
        F.count("temp_motor1_1_mean").alias("temp_n"),
        F.sum("sample_count").cast("bigint").alias("sample_sum"),
        F.sum("gps_availability").alias("gps_sum"),
        F.count("gps_availability").alias("gps_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in KEY_SENSORS],
        F.max("ts").alias("last_ts"),
        F.max_by("anomaly_score", "ts").alias("last_score"),
        F.max_by("is_anomaly", "ts").alias("last_is_anomaly"),
        *latest,
    )


def each_date(selections: DataFrame, rows: DataFrame) -> DataFrame:
    """``selections`` once for each ``date`` of ``rows`` within their range; all of these without a range.

    Only dates that ``rows`` have count: a wrong clock puts a few rows years before the others.
    """
    dates = F.array(*map(F.lit, rows.agg(F.collect_set("date")).first()[0])).cast("array<date>")
    within = F.filter(dates, lambda date: F.coalesce(date.between(F.col("start_date"), F.col("end_date")), F.lit(True)))
    return selections.withColumn("date", F.explode(within)).drop("start_date", "end_date")


def selected(requests: DataFrame, rows: DataFrame, fleet_rows: DataFrame | None = None) -> DataFrame:
    """``rows`` (with ``locoid`` and ``date``) of each distinct ``selection`` among the requests.

    Selections of all locomotives get ``fleet_rows`` instead, where these suffice.
    """
    distinct = requests.select("selection", "start_date", "end_date", "ids").dropDuplicates(["selection"])
    dated = each_date(distinct, rows)
    # Spark takes selections for as small as they are before they are spread out, and would broadcast them
    named = dated.where(F.size("ids") > 0).withColumn("locoid", F.explode("ids")).drop("ids").hint("merge").join(rows, ["locoid", "date"])
    every = dated.where(F.size("ids") == 0).drop("ids").hint("merge").join(rows if fleet_rows is None else fleet_rows, "date")
    columns = ["selection", *rows.columns]
    return named.select(columns).unionByName(every.select(columns))


def for_requests(requests: DataFrame, results: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Hand the results of each selection to its requests, which keep ``request_id`` and ``columns``."""
    return requests.select("request_id", "selection", *columns).join(results, "selection", how).drop("selection")


SCORE_COUNTS = [f"score_{s}" for s in range(MAX_SCORE + 1)]


def _at_least(threshold: Column) -> Column:
    """Rows with a score at or above ``threshold``, from the counts per score."""
    return sum((F.when(threshold <= s, F.col(c)).otherwise(0) for s, c in enumerate(SCORE_COUNTS)), F.lit(0))


def _count(c: Column | str) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def overview_kpis(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per request: locomotives, anomalies at its threshold and share, faults, mean temperature."""
    per = selected(requests, cells).groupBy("selection").agg(
        F.count_distinct("locoid").alias("locomotives"),
        *[F.sum(c).alias(c) for c in SCORE_COUNTS],
        F.sum("rows").alias("_rows"),
        F.sum("faults").cast("bigint").alias("total_faults"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_n").cast("double")).alias("avg_temp"),
    )
    anomalies = _count(_at_least(F.col("threshold")))
    return for_requests(requests, per, "threshold", how="left").select(
        "request_id",
        _count("locomotives").alias("locomotives"),
        anomalies.alias("anomaly_count"),
        F.try_divide(anomalies * 100.0, F.col("_rows").cast("double")).alias("anomaly_pct"),
        "total_faults", "avg_temp",
    )


def daily_anomaly_rate(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request and date with buckets: stored anomalies, buckets and rate."""
    per = selected(requests, cells).groupBy("selection", "date").agg(
        F.sum("anomalies").cast("bigint").alias("anomalies"), F.sum("rows").cast("bigint").alias("rows")
    )
    return for_requests(requests, per.withColumn("anomaly_rate", F.col("anomalies") * 100.0 / F.col("rows")))


def top_locomotives(requests: DataFrame, cells: DataFrame, n: int = 10) -> DataFrame:
    """Per request the ``n`` locomotives with most stored anomalies, ties by id, ranked."""
    per = selected(requests, cells).groupBy("selection", "locoid").agg(F.sum("anomalies").cast("bigint").alias("anomalies"))
    w = Window.partitionBy("selection").orderBy(F.desc("anomalies"), "locoid")
    return for_requests(requests, per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n))


def filter_domain(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request: data date bounds, locomotives in its dates, highest score in its selection."""
    bounds = cells.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    highest = selected(requests, cells).groupBy("selection").agg(F.max("max_score").cast("int").alias("max_score"))
    requests = requests.withColumn("period", F.concat_ws("|", "start_date", "end_date"))
    dates_only = requests.withColumns({"ids": F.array().cast("array<int>"), "selection": F.col("period")})
    present = selected(dates_only, cells).groupBy(F.col("selection").alias("period")).agg(F.count_distinct("locoid").alias("locomotives"))
    # the bounds are one row
    return (
        for_requests(requests, highest, "period", how="left")
        .join(present, "period", "left")
        .join(F.broadcast(bounds))
        .select("request_id", "min_date", "max_date", _count("locomotives").alias("locomotives"), "max_score")
    )


def missing_by_sensor(requests: DataFrame, cells: DataFrame, cols=KEY_SENSORS) -> DataFrame:
    """Four rows per request: percent of its buckets missing each key sensor, NULL without buckets."""
    per = selected(requests, cells).groupBy("selection").agg(
        F.sum("rows").cast("double").alias("_rows"), *[F.sum(f"null_{c}").alias(f"null_{c}") for c in cols]
    )
    shares = [F.struct(F.lit(c).alias("sensor"), F.try_divide(F.col(f"null_{c}") * 100.0, F.col("_rows")).alias("missing_pct")) for c in cols]
    return for_requests(requests, per, how="left").select("request_id", F.inline(F.array(*shares)))


def data_quality(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request and selected locomotive: mean samples per bucket and GPS availability percent."""
    per = selected(requests, cells).groupBy("selection", "locoid").agg(
        (F.sum("sample_sum") / F.sum("rows")).alias("avg_samples_per_min"),
        (F.sum("gps_sum") * 100.0 / F.sum("gps_n")).alias("gps_availability_pct"),
    )
    return for_requests(requests, per)


def latest_positions(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request and selected locomotive: latest bucket, latest non-NULL readings and status."""
    aggs = [
        F.max("last_ts").alias("ts"),
        F.max_by("last_score", "last_ts").alias("anomaly_score"),
        F.max_by("last_is_anomaly", "last_ts").alias("is_anomaly"),
    ] + [F.max_by(f"{c}__v", f"{c}__ts").alias(c) for c in LATEST_COLUMNS]
    per = selected(requests, cells).groupBy("selection", "locoid").agg(*aggs)
    return for_requests(requests, finish_latest(per, ["selection", "locoid"]))


def selection_size(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Per request: buckets in its selection, those at its threshold, locomotives and the highest score."""
    per = selected(requests, cells).groupBy("selection").agg(
        F.sum("rows").alias("buckets"), *[F.sum(c).alias(c) for c in SCORE_COUNTS],
        F.count_distinct("locoid").alias("locomotives"), F.max("max_score").cast("int").alias("max_score"),
    )
    return for_requests(requests, per, "threshold", how="left").select(
        "request_id", _count("buckets").alias("buckets"), _count(_at_least(F.col("threshold"))).alias("flagged_buckets"),
        _count("locomotives").alias("locomotives"), "max_score",
    )


def top_candidates(scored: DataFrame, n: int = 20) -> DataFrame:
    """Per locomotive and day, its ``n`` highest-scoring buckets (then earliest).

    A request's top ``n`` at any threshold is among its cells' candidates,
    because a threshold keeps a prefix of the score order.
    """
    w = Window.partitionBy("locoid", "date").orderBy(F.desc("anomaly_score"), "ts")
    return (
        with_date(scored)
        .select("locoid", "date", "ts", "anomaly_score", "anomaly_types", "temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .drop("_r")
    )


def top_anomalies(requests: DataFrame, candidates: DataFrame, n: int = 20) -> DataFrame:
    """Per request its ``n`` highest-scoring buckets at or above its threshold, ranked."""
    order = [F.desc("anomaly_score"), F.col("locoid"), F.col("ts")]
    place = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")
    # the best n of each day are the same for all selections of the whole fleet
    fleet = candidates.withColumn("_r", place("date")).where(F.col("_r") <= n).drop("_r")
    # two levels: the best n of each selection and day, then the best n of each selection,
    # so no window partition holds more than n rows per locomotive or per day
    rows = selected(requests, candidates, fleet).withColumn("_r", place("selection", "date")).where(F.col("_r") <= n)
    best = rows.withColumn("rank", place("selection")).where(F.col("rank") <= n)
    # a threshold keeps the first of these, so ranks stay
    return for_requests(requests, best, "threshold").where(F.col("anomaly_score") >= F.col("threshold")).select(
        "request_id", "rank", "ts", "locoid", "anomaly_score", "anomaly_types",
        "temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean",
    )


def series_rows(scored: DataFrame) -> DataFrame:
    """What a time series shows of each scored bucket."""
    return with_date(scored).select(
        "locoid", "date", "ts", "anomaly_score", "temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean"
    )


def sensor_series(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Per request its focus locomotive's buckets (``scored``, or stored ``series_rows``) in the date range, flagged at its threshold."""
    rows = series_rows(scored)
    focused = requests.withColumn("selection", F.concat_ws("|", "start_date", "end_date", F.concat(F.lit("#"), "focus_locoid")))
    distinct = focused.where("focus_locoid IS NOT NULL").select("selection", "start_date", "end_date", F.col("focus_locoid").alias("locoid")).distinct()
    shown = each_date(distinct, rows).hint("merge").join(rows, ["locoid", "date"])
    return for_requests(focused, shown, "threshold").select(
        "request_id", "ts", "temp_motor1_1_mean", "current_u_mean", "pressure_tr1_mean",
        (F.col("anomaly_score") >= F.col("threshold")).alias("flagged"),
    )
