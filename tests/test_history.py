"""New buckets are judged by the stored past alone."""

import datetime as dt

import numpy as np
import pandas as pd

from railtrace.config import DEFAULT_DETECTION
from railtrace.operators import forest, history
from railtrace.plans import batch
from tests.conftest import data_root

CUT = dt.datetime(2025, 3, 17)


def test_scores_follow_the_learned_levels(spark):
    d = f"{data_root()}/sf0.01"
    got = batch.score_against_history(spark, d).toPandas()
    table = batch.rule_flags(spark, d).select("locoid", "ts", "anomaly_rule").toPandas()
    features = batch.feature_table(spark, d).select("locoid", "ts", "pct_moving", *DEFAULT_DETECTION.mad.features).toPandas()
    both = features.merge(table, on=["locoid", "ts"])
    new = both[both["ts"] >= CUT].set_index(["locoid", "ts"]).sort_index()
    far = pd.Series(0, new.index)
    for loco, past in both[both["ts"] < CUT].groupby("locoid"):
        for name in DEFAULT_DETECTION.mad.features:
            values = past[name].dropna().astype(float)
            mad = (values - values.median()).abs().median()
            if len(values) > 10 and mad > 0:
                here = new.index.get_level_values("locoid") == loco
                far[here] |= ((new[name][here].astype(float) - values.median()).abs() / (1.4826 * mad) > 3.5).astype(int)
    got = got.set_index(["locoid", "ts"]).sort_index()
    assert got.index.equals(new.index) and len(got)
    assert (got["anomaly_rule"] == new["anomaly_rule"]).all() and (got["anomaly_mad"] == far).all()
    assert (got["anomaly_score"] == 3 * got["anomaly_rule"] + 2 * got["anomaly_mad"] + got["anomaly_ml"]).all()
    assert (got["is_anomaly"] == (got["anomaly_score"] >= 2)).all()
    assert (got["anomaly_ml"][~(new["pct_moving"] > 0.5)] == 0).all()


def test_learned_forest_flags_what_the_past_never_showed(spark):
    rng, names = np.random.default_rng(5), list(DEFAULT_DETECTION.forest.features)

    def buckets(loco, n, shift=0.0):
        frame = pd.DataFrame(rng.normal(shift, 1, (n, len(names))), columns=names)
        return frame.assign(locoid=loco, ts=pd.date_range("2025-03-10", periods=n, freq="min"), pct_moving=1.0)

    past = spark.createDataFrame(pd.concat([buckets(1, 400), buckets(2, 40)]))
    learned = forest.learn_forests(past).cache()
    assert [r.locoid for r in learned.select("locoid").collect()] == [1]
    new = pd.concat([buckets(1, 3), buckets(1, 2, 9.0), buckets(2, 2, 9.0)])
    new["row"] = range(len(new))
    new.loc[new["row"] == 4, "pct_moving"] = 0.2
    flags = forest.flag_with_learned(spark.createDataFrame(new), learned, ["row"]).orderBy("row").toPandas()["anomaly_ml"]
    assert list(flags)[3:] == [1, 0, 0, 0]
