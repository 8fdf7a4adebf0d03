"""The staged run stores consistent stages, and a stage rerun alone gives the same table."""

from railtrace.plans import end_to_end as e2e
from railtrace.session import run_dir
from tests.conftest import data_root


def test_stages_are_consistent_and_rerunnable(spark):
    d = f"{data_root()}/sf0.01"
    out = {r.output: r.rows for r in e2e.end_to_end_run(spark, d).collect()}
    assert out["lake"] > 0 and out["features"] > 0
    assert out["scores"] == out["features"]
    assert out["report coverage"] == out["report data_quality"] == out["report regime_analysis"]
    assert out["report sensor_ranges"] == 6

    base = run_dir(spark, "e2e_rerun")
    for stage in ("ingest", "features"):
        e2e.run_stage(spark, stage, d, base)
    first = sorted(tuple(r) for r in spark.read.parquet(f"{base}/features").collect())
    e2e.run_stage(spark, "features", d, base)
    again = sorted(tuple(r) for r in spark.read.parquet(f"{base}/features").collect())
    assert first == again and len(first) == out["features"]
