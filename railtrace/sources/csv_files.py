"""Reading a folder of logger CSV exports with Spark's own file reader.

The CSV reader serves as a line reader: a separator and quote that never occur
keep every line whole, and ISO-8859-1 decoding keeps every byte as the code
point of the same value, so the Windows-1252 translation of
:mod:`railtrace.functions.text` applies unchanged. Files are split across
tasks like any text input.

Line numbers come without sorting a file: within one input split the rows of
a file are consecutive, so ``monotonically_increasing_id`` minus its minimum
over ``(file, split start)`` is the position inside the split; a window over
the (few) splits of each file adds the lines of the earlier splits. The header
is line 1 of each file. The reader skips empty lines, so numbers count
non-empty lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.functions import text

NEVER = "\u0001"  # neither a separator nor a quote in logger exports


def read_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(file_name, line_no, line)`` for every non-empty line of every matching file."""
    raw = (
        spark.read.format("csv")
        .option("sep", NEVER)
        .option("quote", NEVER)
        .option("escape", NEVER)
        .option("lineSep", "\n")
        .option("header", "false")
        .option("encoding", "ISO-8859-1")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("pathGlobFilter", glob)
        .schema("value string")
        .load(folder)
        .select(
            F.col("value"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    per_block = raw.groupBy("file_name", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    line = text.drop_trailing_cr(F.translate(F.col("value"), text.LATIN1_C1, text.CP1252_C1))
    return raw.join(offsets.select("file_name", "block", "_first", "_before"), ["file_name", "block"]).select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.coalesce(line, F.lit("")).alias("line"),
    )


def as_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines in the shape of delivered exports: ``(files, decoded lines)``.

    Each file becomes one delivery whose id is a hash of its name.
    """
    keyed = lines.withColumn("file_id", F.xxhash64("file_name"))
    files = keyed.select("file_id", "file_name").distinct()
    decoded = keyed.select(
        "file_id", "line_no", "line",
        text.split_csv(F.col("line")).alias("fields"),
        text.count_char(F.col("line"), text.REPLACEMENT).alias("replaced"),
    )
    return files, decoded


def read_telemetry_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, GPS-cleaned telemetry rows of every CSV in ``folder``, bound by header name.

    Declared columns a file lacks are NULL; unparsable cells are NULL (and
    counted in ``bad_cells``); rows without a device time are dropped.
    Undeclared columns are typed by one profiling pass over all files.
    """
    from railtrace.operators import ingest

    files, decoded = as_deliveries(read_lines(spark, folder))
    bound = ingest.bind_rows(decoded, files)
    # undeclared column names and their storage types: a few rows to the driver
    types = {r["column_name"]: r["storage_type"] for r in ingest.storage_types(bound).collect()}
    return ingest.lake_rows(bound, types).drop("undeclared")
