"""Deliveries against their manifest, the cleaned lake's files, and requests that meet daily rows by date."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from railtrace.operators import cleanup, fleet_checks
from railtrace.operators import requests as rq
from railtrace.operators.rules import add_speed_change
from railtrace.plans import maintenance
from railtrace.sources.telemetry import read_samples, read_table
from tests.conftest import data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_deliveries_equal_hashing_each_file(spark, name):
    d = f"{data_root()}/{name}"
    if not os.path.isdir(d):
        pytest.skip("no such tables")
    files = {r.file_id: r for r in read_table(spark, d, "export_files").collect()}
    content = {}
    for r in read_table(spark, d, "csv_lines").orderBy("file_id", "line_no").collect():
        content[r.file_id] = content.get(r.file_id, b"") + bytes(r.raw) + b"\n"
    want, firsts = {}, {}
    for file_id in sorted({*files, *content}, key=lambda i: (files[i].delivered_at, i) if i in files else (files[min(files)].delivered_at, i)):
        file, body = files.get(file_id), content.get(file_id, b"")
        intact = file and body and (body.count(b"\n"), len(body), hashlib.md5(body).hexdigest()) == (file.line_count, file.byte_size, file.checksum.lower())
        state = "unlisted" if not file else "missing" if not body else "intact" if intact else "damaged"
        first = firsts.setdefault(body, file_id) if state == "intact" else file_id
        want[file_id] = (file and file.file_name, body.count(b"\n"), len(body), state, first if first != file_id else None)
    got = {r[0]: tuple(r)[1:] for r in maintenance.delivery_integrity_check(spark, d).collect()}
    assert got == want


def test_damaged_missing_unlisted_and_repeated_deliveries(spark):
    body = [b"a,b", b"1,2"]
    digest = hashlib.md5(b"a,b\n1,2\n").hexdigest()
    files = spark.createDataFrame(
        [(1, "a.csv", 5, 2, 8, digest), (2, "b.csv", 4, 2, 8, digest.upper()), (3, "c.csv", 6, 2, 8, "0" * 32), (4, "d.csv", 6, 1, 4, digest), (6, "e.csv", 7, 2, 8, digest)],
        "file_id long, file_name string, delivered_at int, line_count int, byte_size long, checksum string",
    )
    lines = spark.createDataFrame([(i, n, bytearray(raw)) for i in (5, 3, 2, 1, 6) for n, raw in [*enumerate(body, 1)][::-1]], "file_id long, line_no int, raw binary")
    got = {r.file_id: (r.state, r.repeat_of) for r in cleanup.name_repeats(cleanup.check_deliveries(files, lines)).collect()}
    assert got == {1: ("intact", 2), 2: ("intact", None), 3: ("damaged", None), 4: ("missing", None), 5: ("unlisted", None), 6: ("intact", 2)}


def test_doubled_table_adds_only_repeats(spark):
    samples = read_samples(spark, f"{data_root()}/sf0.001")
    once = {r.locoid: r for r in cleanup.cleanup_counts(cleanup.distinct_samples(samples)).collect()}
    for r in cleanup.cleanup_counts(cleanup.distinct_samples(samples.union(samples))).collect():
        before = once[r.locoid]
        assert (r.received, r.repeats) == (2 * before.received, before.received + before.repeats)
        assert tuple(r)[3:] == tuple(before)[3:] and r.received == sum(tuple(r)[2:])


@pytest.mark.parametrize("n", [0, 1, 2, 5, 1000])
def test_suggested_limits_are_exact_percentiles(spark, n):
    values = [float(i * 7 % max(n, 1) // 3) for i in range(n)]
    rows = [(7, i, *[value] * 6) for i, value in enumerate(values)]
    columns = ["temp_motor1_1_max", "temp_motor1_1_rate", "current_u_std", "battery_volt_min", "avg_speed", "pressure_tr1_min"]
    table = spark.createDataFrame(rows, "locoid int, ts int, " + ", ".join(f"{name} double" for name in columns))
    limits = {r.rule: r.suggested_limit for r in fleet_checks.calibrated_limits(add_speed_change(table)).collect()}
    exact = table.agg(F.percentile("avg_speed", F.lit(0.99)), F.percentile("avg_speed", F.lit(0.01))).first()
    assert len(limits) == 6 and (limits["HIGH_TEMP"], limits["LOW_BATTERY"]) == pytest.approx(tuple(exact)) if n else set(limits.values()) == {None}


def test_requests_meet_daily_rows_by_date(spark):
    """No plan pairs every selection with every row."""
    rows = spark.createDataFrame([(7, i) for i in range(9)], "locoid int, day int").select("locoid", F.date_add(F.lit("2025-03-10").cast("date"), "day").alias("date"))
    asked = spark.createDataFrame([(1, "2025-03-12", "2030-01-01", None), (2, None, None, [7, 7, 9]), (3, "2025-03-14", "2025-03-11", None), (4, "2025-03-10", None, [])], "request_id long, a string, b string, locoids array<int>")
    asked = asked.select("*", F.to_date("a").alias("start_date"), F.to_date("b").alias("end_date"), F.lit("overview").alias("page"), F.lit(1).alias("threshold"), F.lit(7).alias("focus_locoid"))
    requests = rq.normalize_requests(asked)
    found = rq.for_requests(requests, rq.selected(requests, rows))
    assert {r.request_id: r["count"] for r in found.groupBy("request_id").count().collect()} == {1: 7, 2: 9, 4: 9}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
