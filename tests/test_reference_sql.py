"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from railtrace.plans import batch, dashboard, ingest, maintenance, requests, streams
from railtrace.plans.reference_sql import reference_names, reference_sql
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

JOBS = {n: getattr(m, n) for m in (streams, requests, maintenance, ingest, dashboard, batch) for n in dir(m)}


def _dirs():
    root = data_root()
    return [d for d in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


@pytest.mark.parametrize("data_dir", _dirs())
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, name, data_dir):
    job = JOBS[name]
    df = job(spark, data_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(data_dir), reference_sql(name), df.columns)
    assert_same_rows(got, want, df.columns, tol=1e-9)
