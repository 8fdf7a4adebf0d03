"""Ingestion jobs: delivered CSV exports into the telemetry lake.

``ingest_deliveries`` is the one ingestion step every mode shares. It parses the
deliveries that the ingest log does not know yet, once, into a stored table, and
from that derives column types, the audit of every delivery and the lake's new
rows. Logging the deliveries comes last and makes all of it visible at once, so a
run that failed is simply run again; the batch, resumable and streaming jobs are
all built from this step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.operators import ingest
from railtrace.schema import DECLARED_NAMES
from railtrace.session import run_dir
from railtrace.sources import lake as lk
from railtrace.sources.telemetry import read_table

LAKE_COLUMNS = [*DECLARED_NAMES, "source_file", "line_no", "date"]


def read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "csv_lines")


def ingest_deliveries(spark: SparkSession, files: DataFrame, lines: DataFrame, lake: str) -> int:
    """Ingest the new deliveries among ``files`` into ``lake``; returns how many it took rows from.

    Every new delivery is parsed and audited. Of each file name only the latest
    gives rows, and only if it is newer than the one in the lake.
    """
    log = lk.read_log(spark, lake)
    new = files.dropDuplicates(["file_id"]).join(log.select("file_id"), "file_id", "left_anti")
    current = lk.current_deliveries(log).select("file_name", F.struct("delivered_at", "file_id").alias("held"))
    newer = F.col("is_latest") & (F.col("held").isNull() | (F.struct("delivered_at", "file_id") > F.col("held")))
    action = F.when(newer, "ingested").otherwise("skipped")
    batch = uuid.uuid4().hex
    ranked = ingest.rank_deliveries(new).join(current, "file_name", "left")
    entries = ranked.select("file_id", "file_name", "delivered_at", "superseded", action.alias("action"), F.lit(batch).alias("batch")).cache()
    try:
        # a few numbers to the driver
        counts = entries.groupBy("action").agg(F.count("*").alias("n"), F.min("file_id").alias("first"), F.max("file_id").alias("last")).collect()
        if not counts:
            lk.append_log(entries, lake)
            return 0
        taken = {r["action"]: r["n"] for r in counts}
        # deliveries are numbered as they arrive, so the scan can skip the lines of earlier ones
        lines = lines.where(F.col("file_id").between(min(r["first"] for r in counts), max(r["last"] for r in counts)))
        staged = run_dir(spark, "parsed_exports")
        ingest.bind_rows(ingest.decode_lines(lines.join(entries.select("file_id"), "file_id", "left_semi")), entries).write.parquet(staged)
        parsed = spark.read.parquet(staged)
        # undeclared column names and their storage types: a few rows to the driver
        batch_types = {r["column_name"]: r["storage_type"] for r in ingest.storage_types(parsed).collect()}
        types = lk.widen_types(spark, lake, batch_types)
        picked = parsed.join(entries.where("action = 'ingested'").select("file_id"), "file_id", "left_semi")
        stored = {name: t for name, t in lk.numeric(types).items() if name in batch_types}
        lk.append_rows(ingest.lake_rows(picked, stored).withColumn("batch", F.lit(batch)), lake)
        lk.append_audit(ingest.ingest_audit(entries, parsed).drop("superseded").withColumn("batch", F.lit(batch)), lake)
        lk.append_log(entries, lake)
        return taken.get("ingested", 0)
    finally:
        entries.unpersist()


def delivery_audit(spark: SparkSession, lake: str) -> DataFrame:
    """The stored audit: one row per delivery that ``lake`` has seen."""
    seen = ingest.rank_deliveries(lk.read_log(spark, lake)).select("file_id", "batch", "superseded")
    return spark.read.parquet(f"{lake}/{lk.AUDIT_DIR}").join(seen, ["file_id", "batch"]).drop("batch")


def lake_file_summary(spark: SparkSession, files: DataFrame, lake: str) -> DataFrame:
    """One row per file name in the lake: current ``file_id``, deliveries seen, rows in the lake."""
    current = lk.current_deliveries(lk.read_log(spark, lake)).select("file_name", "file_id")
    rows = lk.read_lake(spark, lake, ["file_id"]).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_written"))
    deliveries = files.groupBy("file_name").agg(F.count(F.lit(1)).alias("deliveries"))
    return (
        current.join(deliveries, "file_name", "left")
        .join(rows, "file_id", "left")
        .select(
            "file_name", "file_id",
            F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
            F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
        )
    )


# --- jobs --------------------------------------------------------------------


def csv_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct column layouts of the latest deliveries, with missing declared and added names."""
    files, lines = read_exports(spark, data_dir)
    latest = ingest.latest_deliveries(files)
    decoded = ingest.decode_lines(lines.where(F.col("line_no") == 1))
    return ingest.header_variants(ingest.header_table(decoded), latest)


def flag_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest delivery and undeclared column: non-NULL cells and whether it is a 0/1 flag."""
    files, lines = read_exports(spark, data_dir)
    latest = ingest.latest_deliveries(files)
    bound = ingest.bind_rows(ingest.decode_lines(lines), latest)
    return ingest.profile_flags(bound, latest).select("file_name", "column_name", "non_null", "is_flag")


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per delivery: lines, rows written, rows without time, bad cells, replaced bytes."""
    files, lines = read_exports(spark, data_dir)
    return ingest.ingest_audit(ingest.rank_deliveries(files), ingest.bind_rows(ingest.decode_lines(lines), files))


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every file's latest delivery into a fresh lake and return the lake read back."""
    files, lines = read_exports(spark, data_dir)
    lake = run_dir(spark, "telemetry_lake")
    ingest_deliveries(spark, files, lines, lake)
    return lk.read_lake(spark, lake, LAKE_COLUMNS)


def resume_cut(files: DataFrame) -> DataFrame:
    """One row: the ``delivered_at`` ranked ceil(n/2) of n ascending (a discrete median).

    Times are turned into microseconds since 1970-01-01 and back without any
    time zone, so the cut is exact for local times.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("delivered_at"))
    disc = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _m)")
    return files.select(micros.alias("_m")).agg(disc.alias("cut_micros")).select(
        F.timestamp_add("MICROSECOND", F.col("cut_micros").cast("bigint"), epoch).alias("cut")
    )


def csv_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first half of the deliveries, stop, then resume over all of them.

    The resumed run skips deliveries already in the log and replaces a file's
    rows only with a newer delivery; afterwards the lake equals a single full
    ingest. Returns one row per file name in the lake.
    """
    files, lines = read_exports(spark, data_dir)
    lake = run_dir(spark, "telemetry_lake_resume")
    cut = resume_cut(files).first()["cut"]  # one value
    first = files.where(F.col("delivered_at") <= F.lit(cut))
    ingest_deliveries(spark, first, lines, lake)
    ingest_deliveries(spark, files, lines, lake)
    return lake_file_summary(spark, files, lake)


# --- typed lake from the sample table ----------------------------------------

SAMPLE_BOOKKEEPING = ("source_file", "received_at")


def undeclared_sample_columns(samples: DataFrame) -> list[str]:
    """Columns of the sample table that are neither declared nor bookkeeping (schema only)."""
    return [c for c in samples.columns if c not in DECLARED_NAMES and c not in SAMPLE_BOOKKEEPING]


def sample_storage_types(samples: DataFrame, columns: list[str]) -> DataFrame:
    """Per undeclared column over the whole table: non-missing values and the storage type.

    NULL and NaN are missing. ``tinyint`` when every non-missing value equals
    0 or 1 (an all-missing column too), else ``double`` when every one is a
    number (text qualifies if it reads as a decimal number once trimmed), else
    ``string``. One aggregate pass computes all columns.
    """
    from railtrace.functions import text as tx

    aggs, fields = [], {f.name: f.dataType for f in samples.schema.fields}
    for i, c in enumerate(columns):
        col = F.col(c)
        if isinstance(fields[c], (T.FloatType, T.DoubleType)):
            present = col.isNotNull() & ~F.isnan(col)
            num = col.cast("double")
        elif isinstance(fields[c], T.StringType):
            present = col.isNotNull()
            trimmed = F.trim(col)
            num = F.when(trimmed.rlike(tx.DECIMAL_NUMBER), trimmed.try_cast("double"))
        else:
            present = col.isNotNull()
            num = col.try_cast("double")
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.coalesce(F.bool_and(~present | F.coalesce(num.isin(0.0, 1.0), F.lit(False))), F.lit(True)).alias(f"f{i}"),
            F.coalesce(F.bool_and(~present | num.isNotNull()), F.lit(True)).alias(f"d{i}"),
        ]
    one = samples.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                F.when(F.col(f"f{i}"), "tinyint").when(F.col(f"d{i}"), "double").otherwise("string").alias("storage_type"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows))


def typed_samples(samples: DataFrame, types: dict[str, str]) -> DataFrame:
    """Samples with undeclared columns cast to their storage types (NaN becomes NULL)."""
    out = {}
    for c, t in types.items():
        col = F.col(c)
        if t == "tinyint":
            v = col.try_cast("double")
            out[c] = F.when(F.isnan(v), F.lit(None)).otherwise(v).try_cast("tinyint")
        elif t == "double":
            v = F.trim(col.cast("string")).try_cast("double") if dict(samples.dtypes)[c] == "string" else col.cast("double")
            out[c] = F.when(F.isnan(v), F.lit(None)).otherwise(v)
    return samples.withColumns(out) if out else samples


def flag_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each undeclared column's storage type and store the samples with those types.

    The samples are written to a date-partitioned lake with 0/1 flags as
    tinyint; the returned table lists each column's decision.
    """
    from railtrace.sources.telemetry import read_samples

    samples = read_samples(spark, data_dir)
    cols = undeclared_sample_columns(samples)
    # one row per undeclared column
    decided = sample_storage_types(samples, cols).collect()
    types = {r["column_name"]: r["storage_type"] for r in decided}
    path = run_dir(spark, "typed_samples")
    typed = typed_samples(samples, types).where(F.col("devicetime").isNotNull())
    typed.withColumn("date", F.to_date("devicetime")).hint("rebalance", "date").write.mode("overwrite").option(
        "compression", "zstd"
    ).partitionBy("date").parquet(path)
    return spark.createDataFrame(
        [(r["column_name"], int(r["non_null"]), r["storage_type"]) for r in decided],
        "column_name string, non_null bigint, storage_type string",
    )


def lake_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write timed samples partitioned by date, read them back and count per date partition."""
    from railtrace.sources.telemetry import read_samples

    path = run_dir(spark, "sample_lake")
    samples = read_samples(spark, data_dir).where(F.col("devicetime").isNotNull())
    samples.withColumn("date", F.to_date("devicetime")).hint("rebalance", "date").write.mode("overwrite").option(
        "compression", "zstd"
    ).partitionBy("date").parquet(path)
    back = spark.read.schema(samples.schema.add("date", T.DateType())).parquet(path)
    return (
        back.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("locoid").alias("locomotives"),
            F.count_distinct("source_file").alias("files"),
        )
        .orderBy("date")
    )
