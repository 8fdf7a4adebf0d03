"""Batch-served dashboard requests equal filtering the scored table once per request.

The scored table here has the forest layer held at 0, so every threshold has
a fixed answer; the brute force filters it in pandas request by request.
"""

import math
import os
import re

import pandas as pd
import pytest

from railtrace.operators import requests as rq
from railtrace.operators.scoring import detect_anomalies
from railtrace.plans.batch import features_from_samples
from railtrace.sources.telemetry import read_samples, read_table
from tests.conftest import data_root


def _dirs():
    root = data_root()
    return [d for d in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


@pytest.fixture(scope="module", params=_dirs())
def setup(request, spark):
    d = request.param
    scored = detect_anomalies(features_from_samples(read_samples(spark, d)), with_forest=False).cache()
    reqs = rq.normalize_requests(read_table(spark, d, "view_requests")).cache()
    cells = rq.daily_cells(scored).cache()
    pdf = scored.toPandas()
    pdf["date"] = pd.to_datetime(pdf["ts"]).dt.date
    raw = read_table(spark, d, "view_requests").toPandas()
    yield scored, reqs, cells, pdf, raw
    for df in (scored, reqs, cells):
        df.unpersist()


def _select(pdf, req, use_ids=True):
    rows = pdf
    if req.start_date is not None and req.end_date is not None and not pd.isna(req.start_date) and not pd.isna(req.end_date):
        rows = rows[(rows["date"] >= req.start_date) & (rows["date"] <= req.end_date)]
    ids = req.locoids
    if use_ids and ids is not None and len([i for i in ids if i is not None]) > 0:
        rows = rows[rows["locoid"].isin([i for i in ids if i is not None])]
    return rows


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_overview_kpis(setup):
    _, reqs, cells, pdf, raw = setup
    got = {r.request_id: r for r in rq.overview_kpis(reqs.where("page = 'overview'"), cells).collect()}
    for req in raw[raw["page"] == "overview"].itertuples():
        rows = _select(pdf, req)
        g = got[req.request_id]
        hits = int((rows["anomaly_score"] >= req.threshold).sum())
        assert g.locomotives == rows["locoid"].nunique()
        assert g.anomaly_count == hits
        assert _close(g.anomaly_pct, 100.0 * hits / len(rows) if len(rows) else None)
        assert _close(g.total_faults, rows["fault_count"].sum() if len(rows) else None)
        assert _close(g.avg_temp, rows["temp_motor1_1_mean"].mean() if rows["temp_motor1_1_mean"].notna().any() else None)


def test_filter_domain(setup):
    _, reqs, cells, pdf, raw = setup
    got = {r.request_id: r for r in rq.filter_domain(reqs, cells).collect()}
    assert len(got) == len(raw)
    for req in raw.itertuples():
        g = got[req.request_id]
        assert g.min_date == pdf["date"].min() and g.max_date == pdf["date"].max()
        assert g.locomotives == _select(pdf, req, use_ids=False)["locoid"].nunique()
        sel = _select(pdf, req)
        assert (g.max_score is None) == sel.empty
        if not sel.empty:
            assert g.max_score == sel["anomaly_score"].max()


def test_top_anomalies(setup):
    scored, reqs, cells, pdf, raw = setup
    page = reqs.where("page = 'anomaly_details'")
    got = rq.top_anomalies(page, rq.top_candidates(scored)).toPandas()
    for req in raw[raw["page"] == "anomaly_details"].itertuples():
        rows = _select(pdf, req)
        rows = rows[rows["anomaly_score"] >= req.threshold].sort_values(
            ["anomaly_score", "locoid", "ts"], ascending=[False, True, True]).head(20)
        g = got[got["request_id"] == req.request_id].sort_values("rank")
        assert list(zip(g["locoid"], g["ts"])) == list(zip(rows["locoid"], rows["ts"]))
        assert list(g["rank"]) == list(range(1, len(rows) + 1))


def test_selection_size(setup):
    _, reqs, cells, pdf, raw = setup
    got = {r.request_id: r for r in rq.selection_size(reqs, cells).collect()}
    assert len(got) == len(raw)
    for req in raw.itertuples():
        rows, g = _select(pdf, req), got[req.request_id]
        assert (g.buckets, g.flagged_buckets) == (len(rows), int((rows["anomaly_score"] >= req.threshold).sum()))
        assert g.locomotives == rows["locoid"].nunique()


def test_equal_selections_are_computed_once(setup):
    _, reqs, cells, _, _ = setup
    again = reqs.unionByName(reqs.withColumn("request_id", -1 - reqs.request_id))
    assert rq.selected(again, cells).count() == rq.selected(reqs, cells).count()


def test_latest_positions(setup):
    _, reqs, cells, pdf, raw = setup
    got = rq.latest_positions(reqs.where("page = 'fleet_map'"), cells).toPandas()
    for req in raw[raw["page"] == "fleet_map"].itertuples():
        rows = _select(pdf, req)
        g = got[got["request_id"] == req.request_id].set_index("locoid")
        expect = {}
        for loco, grp in rows.groupby("locoid"):
            grp = grp.sort_values("ts")
            if grp["avg_lat"].notna().any() and grp["avg_lon"].notna().any():
                expect[loco] = (grp["ts"].iloc[-1], grp["avg_lat"].dropna().iloc[-1], grp["is_anomaly"].iloc[-1])
        assert set(g.index) == set(expect)
        for loco, (ts, lat, anom) in expect.items():
            assert g.loc[loco, "ts"] == ts and _close(g.loc[loco, "avg_lat"], lat) and g.loc[loco, "is_anomaly"] == anom


def test_sensor_series(setup):
    scored, reqs, _, pdf, raw = setup
    got = rq.sensor_series(reqs.where("page = 'time_series'"), scored).toPandas()
    for req in raw[raw["page"] == "time_series"].itertuples():
        sel = _select(pdf, req, use_ids=False)
        sel = sel[sel["locoid"] == req.focus_locoid] if not pd.isna(req.focus_locoid) else sel.iloc[0:0]
        g = got[got["request_id"] == req.request_id].sort_values("ts")
        assert list(g["ts"]) == list(sel.sort_values("ts")["ts"])
        assert list(g["flagged"]) == list(sel.sort_values("ts")["anomaly_score"] >= req.threshold)


def test_ranges_are_spread_over_dates_with_rows_only(spark):
    # made up: one row of a clock that is 25 years behind
    rows = spark.sql("SELECT id AS locoid, date(d) AS date FROM VALUES (1, '2000-01-01'), (1, '2025-03-03'), (2, '2025-03-05') AS t(id, d)")
    reqs = spark.sql("SELECT 'all' AS selection, date(NULL) AS start_date, date(NULL) AS end_date UNION ALL SELECT 'march', date'2025-03-01', date'2025-03-04' UNION ALL SELECT 'none', date'2025-03-04', date'2025-03-03'")
    got = sorted((r.selection, str(r.date)) for r in rq.each_date(reqs, rows).collect())
    assert got == [("all", "2000-01-01"), ("all", "2025-03-03"), ("all", "2025-03-05"), ("march", "2025-03-03")]


def test_series_selections_are_not_broadcast(setup):
    scored, reqs, *_ = setup
    plan = rq.sensor_series(reqs, scored)._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[locoid#\d+, date#\d+\]", plan)
