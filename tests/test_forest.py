"""Isolation-forest properties: planted outliers rank first, scores in (0, 1],
results independent of partitioning, flag counts follow the contamination."""

import math

import numpy as np
import pandas as pd
import pytest

from railtrace.config import ForestConfig
from railtrace.operators.forest import average_path_length, forest_scores, isolation_scores, standardized_inputs
from railtrace.plans import batch
from tests.conftest import data_root


def test_average_path_length_small_cases():
    assert average_path_length(np.array([1.0, 2.0]))[0] == 0.0
    assert average_path_length(np.array([1.0, 2.0]))[1] == 1.0
    c256 = average_path_length(np.array([256.0]))[0]
    assert c256 == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_planted_outlier_scores_highest():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 10))
    x[[3, 300]] = 9.0
    s = isolation_scores(x, 100, 256, np.random.default_rng([42, 1]))
    assert set(np.argsort(-s)[:2]) == {3, 300}
    assert (s > 0).all() and (s <= 1).all()


def test_constant_input_scores_evenly():
    s = isolation_scores(np.zeros((80, 10)), 100, 256, np.random.default_rng(1))
    assert np.allclose(s, s[0])


def _frame(spark, n_locos=3, n=120, seed=3, shift=12.0):
    rng = np.random.default_rng(seed)
    rows = []
    base = pd.Timestamp("2025-03-10 00:00:00")
    for loco in range(31000, 31000 + n_locos):
        for i in range(n):
            vals = rng.normal(size=10)
            if i == 17:
                vals = vals + shift  # one planted outlier per locomotive
            rows.append((loco, base + pd.Timedelta(minutes=i), *[float(v) for v in vals]))
    cols = [f"z_{f}" for f in ForestConfig().features]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["locoid", "ts", *cols]),
        "locoid int, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in cols),
    )


def test_scores_do_not_depend_on_partitioning(spark):
    df = _frame(spark)
    a = forest_scores(df.repartition(1)).orderBy("locoid", "ts").collect()
    b = forest_scores(df.repartition(7, "ts")).orderBy("locoid", "ts").collect()
    assert [(r.locoid, r.ts, r.score) for r in a] == [(r.locoid, r.ts, r.score) for r in b]


def test_flags_mark_planted_outliers_and_follow_contamination(spark):
    out = forest_scores(_frame(spark)).toPandas()
    for loco, g in out.groupby("locoid"):
        top = g.sort_values("score", ascending=False).iloc[0]
        assert top["ts"] == pd.Timestamp("2025-03-10 00:17:00")
        assert g["anomaly_ml"].sum() == math.ceil(0.01 * (len(g) - 1))


def test_standardized_inputs_fill_and_scale(spark):
    base = pd.Timestamp("2025-03-10")
    rows = []
    for i in range(60):
        rows.append(
            dict(locoid=1, ts=base + pd.Timedelta(minutes=i), temp_motor1_1_mean=float(i) if i != 5 else None,
                 temp_motor1_1_max=3.0, temp_motor1_1_std=None, current_u_mean=float(i % 7), current_u_std=1.0,
                 pressure_tr1_mean=2.0, pressure_tr1_std=0.5, energy_consumption=float(i * i),
                 avg_speed=10.0 + i, battery_volt_mean=100.0)
        )
    pdf = pd.DataFrame(rows)
    cols = list(ForestConfig().features)
    records = [
        tuple(None if pd.isna(v) else (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v) for v in r)
        for r in pdf[["locoid", "ts", *cols]].itertuples(index=False)
    ]
    df = spark.createDataFrame(records, "locoid int, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in cols))
    z = standardized_inputs(df).toPandas()
    assert (z["z_temp_motor1_1_max"] == 0).all()  # constant feature
    assert (z["z_temp_motor1_1_std"] == 0).all()  # all-NULL feature
    for c in ("z_temp_motor1_1_mean", "z_energy_consumption"):
        assert abs(z[c].mean()) < 1e-9
        assert z[c].std(ddof=0) == pytest.approx(1.0)
    filled = z.loc[z["ts"] == base + pd.Timedelta(minutes=5), "z_temp_motor1_1_mean"].iloc[0]
    vals = pdf["temp_motor1_1_mean"].fillna(pdf["temp_motor1_1_mean"].median())
    assert filled == pytest.approx((vals[5] - vals.mean()) / vals.std(ddof=0))


def test_only_eligible_buckets_are_flagged(spark):
    d = f"{data_root()}/sf0.01"
    flags = batch.isolation_forest_flags(spark, d).where("anomaly_ml = 1").select("locoid", "ts")
    eligible = batch.forest_eligible_buckets(spark, d).select("locoid", "ts")
    assert flags.join(eligible, ["locoid", "ts"], "left_anti").count() == 0
    scores = batch.isolation_forest_scores(spark, d).toPandas()
    assert ((scores["score"] > 0) & (scores["score"] <= 1)).all()
    counts = flags.groupBy("locoid").count().toPandas().set_index("locoid")["count"]
    n = eligible.groupBy("locoid").count().toPandas().set_index("locoid")["count"]
    for loco, k in counts.items():
        assert k <= math.ceil(0.01 * (n[loco] - 1)) + 1


def test_large_locomotives_draw_from_all_rows(spark):
    # far more rows than trees times sample size, and than one scoring slice
    cfg = ForestConfig(trees=25, sample_size=64)
    df = _frame(spark, n_locos=2, n=10_000, seed=11, shift=25.0)
    a = forest_scores(df.repartition(3), cfg=cfg).toPandas()
    b = forest_scores(df.repartition(5, "ts"), cfg=cfg).toPandas()
    assert len(a) == 20_000
    key = ["locoid", "ts"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))
    for loco, g in a.groupby("locoid"):
        assert g.sort_values("score").iloc[-1]["ts"] == pd.Timestamp("2025-03-10 00:17:00")
