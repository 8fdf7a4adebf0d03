"""Reference SQL for the jobs whose result plain SQL can state.

The ``sql/`` folder beside this module holds one DuckDB query per job, named
after the job, over the raw tables registered as views under their own names.
Shared steps are ``sql/features.sql`` (the feature table) and
``sql/scored.sql`` (rule and MAD layers with the forest held at 0); the job's
query reads them as the relations ``features``, ``features_5min`` and
``scored``, and ``features_counted`` (minute features over the samples the
streaming jobs count). Tests run these statements in DuckDB and compare the results with
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = {"features", "scored"}

MINUTE_BUCKET = "date_trunc('minute', devicetime)"
FIVE_MINUTE_BUCKET = "time_bucket(INTERVAL 5 MINUTE, devicetime, TIMESTAMP '2000-01-01 00:00:00')"
# samples the streaming jobs count: arrived before their minute ends plus ten minutes
COUNTED_SAMPLES = (
    "(SELECT * FROM loco_samples "
    "WHERE received_at < date_trunc('minute', devicetime) + INTERVAL 11 MINUTE)"
)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """One self-contained DuckDB statement computing job ``name``'s result."""
    features = _read("features")

    def over(source: str, bucket: str) -> str:
        return features.replace("{source}", source).replace("{bucket}", bucket)

    return (
        "WITH features AS (\n" + over("loco_samples", MINUTE_BUCKET) + "\n),\n"
        "features_5min AS (\n" + over("loco_samples", FIVE_MINUTE_BUCKET) + "\n),\n"
        "features_counted AS (\n" + over(COUNTED_SAMPLES, MINUTE_BUCKET) + "\n),\n"
        "scored AS (\n" + _read("scored") + "\n),\n"
        "result AS (\n" + _read(name) + "\n)\n"
        "SELECT * FROM result"
    )
