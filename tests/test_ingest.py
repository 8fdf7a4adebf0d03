"""Ingestion equals a direct Python reading of the delivered files.

The expected lake is built with the standard ``csv`` module and the
``cp1252`` codec over the latest delivery of each file name.
"""

import csv
import datetime as dt
import math
import os
import re

import numpy as np
import pytest

from railtrace.plans import ingest as jobs
from railtrace.plans.streams import streaming_csv_ingest
from railtrace.schema import DECLARED_COLUMNS
from railtrace.sources.telemetry import read_table
from tests.conftest import data_root

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")
NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _dirs():
    root = data_root()
    return [d for d in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(d)]


def _parse(name, dtype, cell):
    if cell is None or cell in ("", "NA", "NaN"):
        return None, False
    kind = dtype.simpleString()
    if kind == "timestamp_ntz":
        if not TIME.match(cell):
            return None, True
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in cell else "%Y-%m-%d %H:%M:%S"
        try:
            return dt.datetime.strptime(cell, fmt), False
        except ValueError:
            return None, True
    if not NUMBER.match(cell):
        return None, True
    if kind == "float":
        return float(np.float32(float(cell))), False
    if "." in cell or "e" in cell.lower():
        return None, True
    return int(cell), False


def python_ingest(spark, d):
    files = read_table(spark, d, "export_files").toPandas()
    lines = read_table(spark, d, "csv_lines").toPandas()
    files = files.sort_values(["file_name", "delivered_at", "file_id"])
    latest = files.groupby("file_name").tail(1)
    rows, audit = {}, {}
    for f in files.itertuples():
        ls = lines[lines["file_id"] == f.file_id].sort_values("line_no")
        text = [bytes(r).decode("cp1252", errors="replace") for r in ls["raw"]]
        text = [t[:-1] if t.endswith("\r") else t for t in text]
        parsed = [next(csv.reader([t])) if t else [""] for t in text]
        header = parsed[0] if parsed else []
        pos = {}
        for i, h in enumerate(header):
            pos.setdefault(h, i)
        written = bad = 0
        for line_no, fields in zip(ls["line_no"].tolist()[1:], parsed[1:]):
            rec = {}
            for name, dtype in DECLARED_COLUMNS:
                i = pos.get(name)
                cell = fields[i] if i is not None and i < len(fields) else None
                v, was_bad = _parse(name, dtype, cell)
                bad += was_bad
                rec[name] = v
            if rec["devicetime"] is not None:
                written += 1
                if rec["latitude"] == 0 and rec["longitude"] == 0:
                    rec["latitude"] = rec["longitude"] = rec["altitude"] = None
                if f.file_id in set(latest["file_id"]):
                    rows[(f.file_name[:-4], line_no)] = rec
        audit[f.file_id] = (len(parsed) - 1 if parsed else 0, written, bad, sum(t.count("�") for t in text))
    return rows, audit


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("d", _dirs())
def test_csv_export_ingest_matches_python(spark, d):
    expect, _ = python_ingest(spark, d)
    got = {(r.source_file, r.line_no): r for r in jobs.csv_export_ingest(spark, d).collect()}
    assert set(got) == set(expect)
    for k, rec in expect.items():
        g = got[k]
        for name, _ in DECLARED_COLUMNS:
            assert _same(g[name], rec[name]), (k, name, g[name], rec[name])
        assert g.date == rec["devicetime"].date()


@pytest.mark.parametrize("d", _dirs())
def test_ingest_audit_matches_python(spark, d):
    _, expect = python_ingest(spark, d)
    got = {r.file_id: r for r in jobs.ingest_file_audit(spark, d).collect()}
    assert set(got) == set(expect)
    for fid, (lines, written, bad, replaced) in expect.items():
        g = got[fid]
        assert (g.data_lines, g.rows_written, g.bad_cells, g.replaced_chars) == (lines, written, bad, replaced)
        assert g.null_time_rows == lines - written


@pytest.mark.parametrize("d", _dirs())
def test_resume_and_stream_end_equal_to_full_ingest(spark, d):
    full = jobs.csv_export_ingest(spark, d)
    per_file = {r.source_file + ".csv": 0 for r in full.select("source_file").distinct().collect()}
    for r in full.groupBy("source_file").count().collect():
        per_file[r.source_file + ".csv"] = r["count"]
    for result in (jobs.csv_ingest_resume(spark, d), streaming_csv_ingest(spark, d)):
        rows = {r.file_name: r for r in result.collect()}
        for name, n in per_file.items():
            assert rows[name].rows_written == n


def test_resume_rerun_changes_nothing(spark):
    d = _dirs()[0]
    files, lines = jobs.read_exports(spark, d)
    from railtrace.session import run_dir
    from railtrace.sources import lake as lk

    lake = run_dir(spark, "resume_rerun_test")
    jobs.ingest_deliveries(spark, files, lines, lake)
    before = sorted(tuple(r) for r in lk.read_lake(spark, lake, ["source_file", "line_no", "file_id"]).collect())
    assert jobs.ingest_deliveries(spark, files, lines, lake) == 0
    after = sorted(tuple(r) for r in lk.read_lake(spark, lake, ["source_file", "line_no", "file_id"]).collect())
    assert before == after


def test_redelivered_files_keep_only_the_latest_delivery(spark):
    # sf0.1 delivers some file names more than once
    d = f"{data_root()}/sf0.1"
    expect, _ = python_ingest(spark, d)
    files = read_table(spark, d, "export_files").toPandas()
    assert files["file_name"].duplicated().any()
    latest = files.sort_values(["delivered_at", "file_id"]).groupby("file_name").tail(1).set_index("file_name")["file_id"]
    per_name = {}
    for source_file, _ in expect:
        per_name[source_file + ".csv"] = per_name.get(source_file + ".csv", 0) + 1
    lake = jobs.csv_export_ingest(spark, d)
    got_keys = {(r.source_file, r.line_no) for r in lake.select("source_file", "line_no").collect()}
    assert got_keys == set(expect)
    for result in (jobs.csv_ingest_resume(spark, d), streaming_csv_ingest(spark, d)):
        rows = {r.file_name: r for r in result.collect()}
        assert set(rows) == set(latest.index)
        for name, fid in latest.items():
            assert rows[name].file_id == fid
            assert rows[name].rows_written == per_name.get(name, 0)
            assert rows[name].deliveries == int((files["file_name"] == name).sum())


def test_later_batch_widens_an_undeclared_column(spark):
    import datetime as dt

    from railtrace.session import run_dir
    from railtrace.sources import lake as lk

    # two small exports made up for this test; the second has a 2 in a 0/1 channel
    header = b"devicetime,locoid,latitude,longitude,xpantoup,xnote"
    first = [header, b"2025-03-10 08:00:00,7,48.1,9.2,1,ok", b"2025-03-10 08:00:05,7,48.1,9.2,0,ok"]
    second = [header, b"2025-03-11 09:00:00,7,48.2,9.3,2,fine"]
    files = spark.createDataFrame(
        [(1, "EXP_7_a.csv", 7, dt.datetime(2025, 3, 10, 9), 1, 3, "x"),
         (2, "EXP_7_b.csv", 7, dt.datetime(2025, 3, 11, 10), 1, 2, "y")],
        "file_id bigint, file_name string, locoid int, delivered_at timestamp_ntz, byte_size bigint, line_count int, checksum string",
    )
    lines = spark.createDataFrame(
        [(1, i + 1, bytearray(b)) for i, b in enumerate(first)] + [(2, i + 1, bytearray(b)) for i, b in enumerate(second)],
        "file_id bigint, line_no int, raw binary",
    )
    lake = run_dir(spark, "widen_test")
    jobs.ingest_deliveries(spark, files.where("file_id = 1"), lines, lake)
    assert dict(lk.read_lake(spark, lake).dtypes)["xpantoup"] == "tinyint"
    jobs.ingest_deliveries(spark, files, lines, lake)
    back = lk.read_lake(spark, lake)
    assert dict(back.dtypes)["xpantoup"] == "double" and dict(back.dtypes)["xnote"] == "string"
    vals = sorted((r.source_file, r.line_no, r.xpantoup, r.xnote) for r in back.collect())
    assert vals == [("EXP_7_a", 2, 1.0, "ok"), ("EXP_7_a", 3, 0.0, "ok"), ("EXP_7_b", 2, 2.0, "fine")]


def made_up_exports(spark, *exports):
    """Delivery and line tables for exports made up for a test: ``(file name, hour of delivery, lines)`` each."""
    import datetime as dt

    files = [(i, name, 7, dt.datetime(2025, 3, 12, hour), 1, len(rows), "x") for i, (name, hour, rows) in enumerate(exports, 1)]
    lines = [(i, n, bytearray(row.encode())) for i, (_, _, rows) in enumerate(exports, 1) for n, row in enumerate(rows, 1)]
    return (
        spark.createDataFrame(files, "file_id bigint, file_name string, locoid int, delivered_at timestamp_ntz, byte_size bigint, line_count int, checksum string"),
        spark.createDataFrame(lines, "file_id bigint, line_no int, raw binary"),
    )


def test_column_that_turns_to_text_reads_alike_after_one_run_or_two(spark):
    from railtrace.session import run_dir
    from railtrace.sources import lake as lk

    files, lines = made_up_exports(
        spark,
        ("a.csv", 1, ["devicetime,locoid,xmode", "2025-03-10 08:00:00,7,1.0", "2025-03-10 08:00:05,7,0"]),
        ("b.csv", 2, ["devicetime,locoid,xmode", "2025-03-10 09:00:00,7,eco"]),
    )
    once, twice = run_dir(spark, "text_once"), run_dir(spark, "text_twice")
    jobs.ingest_deliveries(spark, files, lines, once)
    jobs.ingest_deliveries(spark, files.where("file_id = 1"), lines, twice)
    jobs.ingest_deliveries(spark, files, lines, twice)
    one, two = lk.read_lake(spark, once), lk.read_lake(spark, twice)
    assert one.schema == two.schema
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))
    assert sorted(r.xmode for r in two.collect()) == ["0", "1.0", "eco"]


def test_failed_run_hides_nothing_and_every_delivery_is_audited_once(spark, monkeypatch):
    from railtrace.session import run_dir
    from railtrace.sources import lake as lk

    head = "devicetime,locoid,gpsspeed"
    files, lines = made_up_exports(
        spark,
        ("a.csv", 1, [head, "2025-03-10 08:00:00,7,1"]),
        ("a.csv", 2, [head, "2025-03-10 08:00:00,7,2", "2025-03-10 08:00:05,7,--"]),
        ("a.csv", 3, [head, "2025-03-10 08:00:00,7,3"]),
        ("b.csv", 3, [head]),
    )
    lake = run_dir(spark, "failed_run")
    speeds = lambda: sorted(r.gpsspeed for r in lk.read_lake(spark, lake).collect())
    jobs.ingest_deliveries(spark, files.where("file_id = 1"), lines, lake)

    def fail(*_):
        raise RuntimeError("stopped before the log was written")

    with monkeypatch.context() as broken:
        broken.setattr(lk, "append_log", fail)
        with pytest.raises(RuntimeError):
            jobs.ingest_deliveries(spark, files, lines, lake)
    assert speeds() == [1]
    jobs.ingest_deliveries(spark, files, lines, lake)
    assert speeds() == [3]
    audit = sorted((r.file_id, r.data_lines, r.rows_written, r.bad_cells, r.superseded) for r in jobs.delivery_audit(spark, lake).collect())
    assert audit == [(1, 1, 1, 0, True), (2, 2, 2, 1, True), (3, 1, 1, 0, False), (4, 0, 0, 0, False)]


def test_flag_profile_lists_every_undeclared_column(spark, tmp_path):
    files, lines = made_up_exports(
        spark,
        ("a.csv", 1, ["devicetime,x,y,z", "2025-03-10 08:00:00,1.0,1d,NA", "2025-03-10 08:00:05,0.00,0,"]),
        ("b.csv", 1, ["devicetime,x"]),
    )
    files.write.parquet(f"{tmp_path}/export_files.parquet")
    lines.write.parquet(f"{tmp_path}/csv_lines.parquet")
    got = {tuple(r) for r in jobs.flag_column_profile(spark, str(tmp_path)).collect()}
    assert got == {("a.csv", "x", 2, True), ("a.csv", "y", 2, False), ("a.csv", "z", 0, True), ("b.csv", "x", 0, True)}


def test_cells_of_many_quotes_and_inner_carriage_returns_come_through_whole(spark, tmp_path):
    """Made-up cells, through every job that splits lines."""
    from railtrace.plans.end_to_end import run_stage
    from railtrace.session import run_dir
    from railtrace.sources import lake as lk
    from railtrace.sources.csv_files import read_telemetry_dir

    quotes, broken = '"' * 200_000, "b\rc"
    rows = ["devicetime,locoid,xnote,xtext", f'2025-03-10 08:00:00,7,"{quotes * 2}","{broken}"', f'"2025-03-10 08:00:05",7,"","{broken}"\r', '2025-03-10 08:00:10,"\r7",,x']
    files, lines = made_up_exports(spark, ("a.csv", 1, rows))
    files.write.parquet(f"{tmp_path}/export_files.parquet")
    lines.write.parquet(f"{tmp_path}/csv_lines.parquet")
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_bytes("\n".join([*rows, ""]).encode())
    want = [(2, 7, quotes, broken), (3, 7, None, broken), (4, None, None, "x")]

    stages = run_dir(spark, "quoted_cells")
    run_stage(spark, "ingest", str(tmp_path), stages)
    for lake in (lk.read_lake(spark, f"{stages}/ingest"), read_telemetry_dir(spark, str(folder))):
        assert sorted(tuple(r) for r in lake.select("line_no", "locoid", "xnote", "xtext").collect()) == want
    assert jobs.csv_export_ingest(spark, str(tmp_path)).count() == 3
    profile = {r.column_name: (r.non_null, r.is_flag) for r in jobs.flag_column_profile(spark, str(tmp_path)).collect()}
    assert profile == {"xnote": (1, False), "xtext": (3, False)}
    audit = jobs.ingest_file_audit(spark, str(tmp_path)).first()
    assert (audit.data_lines, audit.rows_written, audit.bad_cells) == (3, 3, 1)
