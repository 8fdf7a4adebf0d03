"""Dashboard views with a selection equal a pandas filter of the scored table.

The forest layer is held at 0 so every threshold has a fixed answer.
"""

import datetime as dt
import math

import pandas as pd
import pytest

from railtrace.operators import views
from railtrace.operators.scoring import detect_anomalies
from railtrace.plans.batch import features_from_samples
from railtrace.sources.telemetry import read_samples
from tests.conftest import data_root

SELECTIONS = [
    (None, None, [], 2),
    ("2025-03-08", "2025-03-20", [], 0),
    ("2025-03-05", "2025-03-25", [31004, 31010, 31010, 99999], 3),
    ("2025-03-20", "2025-03-10", [], 2),  # start after end selects nothing
    ("2025-03-12", None, [31002], 5),  # one end missing: no date filter
]


@pytest.fixture(scope="module")
def data(spark):
    scored = detect_anomalies(features_from_samples(read_samples(spark, f"{data_root()}/sf0.01")), with_forest=False).cache()
    pdf = scored.toPandas()
    pdf["date"] = pd.to_datetime(pdf["ts"]).dt.date
    yield scored, pdf
    scored.unpersist()


def _sel(pdf, start, end, ids):
    rows = pdf
    if start is not None and end is not None:
        s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
        rows = rows[(rows["date"] >= s) & (rows["date"] <= e)]
    if ids:
        rows = rows[rows["locoid"].isin(ids)]
    return rows


def _eq(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("start,end,ids,threshold", SELECTIONS)
def test_views_match_filtered_rows(data, start, end, ids, threshold):
    scored, pdf = data
    rows = _sel(pdf, start, end, ids)
    hits = rows[rows["anomaly_score"] >= threshold]

    k = views.overview_kpis(scored, start, end, ids, threshold).first()
    assert k.locomotives == rows["locoid"].nunique() and k.anomaly_count == len(hits)
    assert _eq(k.anomaly_pct, 100.0 * len(hits) / len(rows) if len(rows) else None)
    assert _eq(k.avg_temp, rows["temp_motor1_1_mean"].mean() if rows["temp_motor1_1_mean"].notna().any() else None)

    daily = {r.date: (r.anomalies, r.rows) for r in views.daily_anomaly_rate(scored, start, end, ids).collect()}
    assert daily == {d: (int(g["is_anomaly"].sum()), len(g)) for d, g in rows.groupby("date")}

    hist = {r.anomaly_score: r.rows for r in views.score_histogram(scored, start, end, ids, threshold).collect()}
    assert hist == hits["anomaly_score"].value_counts().to_dict()

    top = [(r.locoid, r.anomalies) for r in views.top_keys(scored, start, end, ids).collect()]
    want = rows.groupby("locoid")["is_anomaly"].sum().reset_index().sort_values(["is_anomaly", "locoid"], ascending=[False, True]).head(10)
    assert top == list(zip(want["locoid"], want["is_anomaly"]))

    ta = [(r.locoid, r.ts) for r in views.top_anomalies(scored, start, end, ids, threshold).collect()]
    want = hits.sort_values(["anomaly_score", "locoid", "ts"], ascending=[False, True, True]).head(20)
    assert ta == list(zip(want["locoid"], want["ts"]))

    labels = {r.label: r.rows for r in views.top_labels(scored, start, end, ids, threshold).collect()}
    counts = pd.Series([x for t in hits["anomaly_types"] for x in t.split(";") if x]).value_counts()
    want = counts.reset_index().set_axis(["label", "rows"], axis=1).sort_values(["rows", "label"], ascending=[False, True]).head(10)
    assert labels == dict(zip(want["label"], want["rows"]))

    miss = {r.sensor: r.missing_pct for r in views.missing_share(scored, start, end, ids).collect()}
    for c in views.KEY_SENSORS:
        assert _eq(miss[c], 100.0 * rows[c].isna().mean() if len(rows) else None)

    dom = views.filter_domain(scored, start, end, ids).first()
    assert dom.locomotives == _sel(pdf, start, end, [])["locoid"].nunique()
    assert _eq(dom.max_score, rows["anomaly_score"].max() if len(rows) else None)

    first = [r.locoid for r in views.first_keys(scored, start, end).collect()]
    assert first == sorted(_sel(pdf, start, end, [])["locoid"].unique())[:5]

    box = {r.locoid: r for r in views.temp_box_stats(scored, start, end, ids).collect()}
    for loco, g in rows.groupby("locoid"):
        v = g["temp_motor1_1_mean"].dropna()
        if v.empty:
            assert loco not in box
            continue
        q1, med, q3 = v.quantile([0.25, 0.5, 0.75])
        b = box[loco]
        assert _eq(b.q1, q1) and _eq(b.median, med) and _eq(b.q3, q3) and b.n == len(v)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert _eq(b.lower_whisker, v[v >= lo].min()) and _eq(b.upper_whisker, v[v <= hi].max())
        assert b.outliers == int(((v < lo) | (v > hi)).sum())
