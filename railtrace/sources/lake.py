"""The telemetry lake: zstd Parquet partitioned by ``date``.

Ingestion only appends. Each row carries its delivery and the ``batch`` that wrote
it, and a log beside the data (``_ingest_log``, ignored by Parquet readers because
of its leading underscore) records every delivery seen with its batch. Readers keep
the rows of each file's current delivery, written by the batch that the log names.
One log entry thus switches a file to its new rows, and what a failed batch left
behind never shows. A column log (``_columns``) keeps the storage type of each
undeclared column, widened by later batches, and gives readers their schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_DIR = "_ingest_log"
AUDIT_DIR = "_audit"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),  # "ingested" or "skipped"
        T.StructField("batch", T.StringType()),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def append_rows(rows: DataFrame, lake: str) -> None:
    """Add rows to the lake; readers see them once the log names their batch."""
    # AQE coalesces small dates into one file each and splits large ones over tasks
    rows.hint("rebalance", "date").write.mode("append").option("compression", "zstd").partitionBy("date").parquet(lake)


def read_log(spark: SparkSession, lake: str) -> DataFrame:
    path = f"{lake}/{LOG_DIR}"
    if _exists(spark, path):
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    return spark.createDataFrame([], LOG_SCHEMA)


def append_log(entries: DataFrame, lake: str) -> None:
    entries.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(f"{lake}/{LOG_DIR}")


def append_audit(audit: DataFrame, lake: str) -> None:
    audit.write.mode("append").parquet(f"{lake}/{AUDIT_DIR}")


def current_deliveries(log: DataFrame) -> DataFrame:
    """``(file_name, file_id, delivered_at, batch)`` of the delivery the lake holds per file name."""
    from pyspark.sql import Window

    w = Window.partitionBy("file_name").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    return (
        log.where(F.col("action") == "ingested")
        .withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("file_name", "file_id", "delivered_at", "batch")
    )


COLUMNS_DIR = "_columns"
# storage types of undeclared columns, narrowest first; a batch can only widen
WIDENING = ("tinyint", "double", "string")


def read_column_types(spark: SparkSession, lake: str) -> dict[str, str]:
    """Latest storage type of each undeclared column, from the lake's column log (a few rows)."""
    path = f"{lake}/{COLUMNS_DIR}"
    if not _exists(spark, path):
        return {}
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy(F.desc("seq"))
    rows = spark.read.parquet(path).withColumn("_r", F.row_number().over(w)).where("_r = 1").collect()
    return {r["column_name"]: r["storage_type"] for r in rows}


def widen_types(spark: SparkSession, lake: str, batch_types: dict[str, str]) -> dict[str, str]:
    """Merge a batch's profiled types into the lake's, widening where they differ, and log them."""
    known = read_column_types(spark, lake)
    merged = {name: max((t[name] for t in (known, batch_types) if name in t), key=WIDENING.index) for name in {**known, **batch_types}}
    changed = [(n, t) for n, t in merged.items() if known.get(n) != t]
    if changed:
        import time

        seq = time.time_ns()
        spark.createDataFrame(
            [(n, t, seq) for n, t in changed], "column_name string, storage_type string, seq bigint"
        ).write.mode("append").parquet(f"{lake}/{COLUMNS_DIR}")
    return merged


def numeric(types: dict[str, str]) -> dict[str, str]:
    """The undeclared columns stored as numbers; text is read from the cells kept as written."""
    return {name: t for name, t in types.items() if t != "string"}


def lake_schema(types: dict[str, str]) -> T.StructType:
    """Schema of the stored rows: declared columns, undeclared numbers, undeclared cells as written, bookkeeping."""
    from railtrace.schema import DECLARED_COLUMNS

    kinds = {"tinyint": T.ByteType(), "double": T.DoubleType()}
    fields = [T.StructField(n, t) for n, t in DECLARED_COLUMNS]
    fields += [T.StructField(name, kinds[t]) for name, t in sorted(numeric(types).items())]
    fields += [
        T.StructField("undeclared", T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("name", "column", "cell")]))),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    return T.StructType(fields)


def read_lake(spark: SparkSession, lake: str, columns: list[str] | None = None) -> DataFrame:
    """The lake as one table, holding only each file's current delivery.

    The schema comes from the column log, not from one file's footer, so columns
    that only some files have are read too. A column widened by a later batch has
    its widest type in all rows; one that turned to text gives every cell as written.
    """
    from railtrace.operators.ingest import typed_undeclared
    from railtrace.schema import DECLARED_NAMES

    if not _exists(spark, lake):
        raise FileNotFoundError(lake)
    types = read_column_types(spark, lake)
    current = current_deliveries(read_log(spark, lake)).select("file_id", "batch")
    rows = spark.read.schema(lake_schema(types)).parquet(lake).join(current, ["file_id", "batch"], "left_semi")
    undeclared = [typed_undeclared(n, t) if t == "string" else F.col(f"`{n}`") for n, t in sorted(types.items())]
    table = rows.select(*DECLARED_NAMES, *undeclared, "line_no", "file_id", "date", "source_file")
    return table.select(*columns) if columns else table
