"""From delivered CSV exports to the typed telemetry lake.

A delivery is one row of ``export_files``; its lines are rows of
``csv_lines`` (bytes in Windows-1252, line 1 the header). Everything is a
DataFrame pipeline:

1. pick each file name's latest delivery (a window per file name, whose
   groups hold one row per delivery of that name);
2. decode and split every line with built-in expressions;
3. join each data line with its delivery's header positions on ``file_id``
   (the header table has one row per delivery; AQE broadcasts it while it is
   small and splits skewed ``file_id`` partitions when one file is huge);
4. bind declared columns by header name and parse them with ``try_cast``, so a
   bad cell becomes NULL and is counted, and never stops the file or others.

Undeclared columns travel with each row as written. Only their distinct names and
storage types reach the driver, to fix the lake's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.functions import text
from railtrace.schema import DECLARED_COLUMNS, DECLARED_NAMES
from railtrace.sources.telemetry import clean_gps

#: Lower-case names that the lake's own columns take.
RESERVED_NAMES = sorted({*map(str.lower, DECLARED_NAMES), "source_file", "line_no", "file_id", "date", "batch", "undeclared"})


def try_cast(c: Column, dtype: str) -> Column:
    """``c`` cast to ``dtype``, NULL where the value does not convert."""
    return c.try_cast(dtype)


def rank_deliveries(files: DataFrame) -> DataFrame:
    """Add ``is_latest`` (newest delivery of its file name) and ``superseded`` (a newer one exists)."""
    w = Window.partitionBy("file_name").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    ranked = files.withColumn("_rank", F.row_number().over(w))
    return ranked.withColumns(
        {"is_latest": F.col("_rank") == 1, "superseded": F.col("_rank") > 1}
    ).drop("_rank")


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Each file name's latest delivery (latest ``delivered_at``, then greater ``file_id``)."""
    return rank_deliveries(files).where("is_latest").drop("is_latest", "superseded")


def source_stem(file_name: Column) -> Column:
    """File name without its ``.csv`` extension."""
    return F.regexp_replace(file_name, r"(?i)\.csv$", "")


def decode_lines(lines: DataFrame) -> DataFrame:
    """``(file_id, line_no, line, fields, replaced)``: decoded text, its fields, U+FFFD count."""
    decoded = lines.select(
        "file_id", "line_no", text.drop_trailing_cr(text.decode_cp1252(F.col("raw"))).alias("line")
    )
    return decoded.withColumns(
        {
            "fields": text.split_csv(F.col("line")),
            "replaced": text.count_char(F.col("line"), text.REPLACEMENT),
        }
    )


def stored_name(column: Column) -> Column:
    """The lake's name for an undeclared column.

    Parquet readers ignore case, so names are stored in lower case, and one like
    ``Latitude`` or ``date`` gets a suffix that keeps it apart from the lake's own.
    """
    name = F.lower(F.trim(column))
    return F.when(name == "", "unnamed").when(name.isin(*RESERVED_NAMES), F.concat(name, F.lit("_undeclared"))).otherwise(name)


def header_table(decoded: DataFrame) -> DataFrame:
    """One row per delivery: ``header`` (names as written), the position of each declared column
    and, in ``_extra``, the names and positions of the others."""
    heads = decoded.where(F.col("line_no") == 1).select("file_id", F.col("fields").alias("header"))
    declared = F.array(*[F.lit(c) for c in DECLARED_NAMES])
    places = F.transform("header", lambda name, i: F.struct(name.alias("name"), stored_name(name).alias("column"), (i + 1).alias("pos")))
    return heads.withColumns(
        {f"_pos_{c}": F.array_position(F.col("header"), F.lit(c)).cast("int") for c in DECLARED_NAMES}
    ).withColumn("_extra", F.filter(places, lambda place: ~F.array_contains(declared, place["name"])))


def _cell(pos: Column) -> Column:
    """The data cell at a 1-based header position, NULL when the column is absent or the line short."""
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def _parse(name: str, dtype: T.DataType, cell: Column) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(cell.rlike(text.DEVICE_TIME), try_cast(cell, "timestamp_ntz"))
    value = try_cast(cell, dtype.simpleString())
    return F.when(text.is_decimal(cell), value) if isinstance(dtype, T.NumericType) else value


def bind_rows(decoded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One typed row per line of ``deliveries``, bound by header name.

    Columns: ``file_id``, ``source_file``, ``line_no``, ``replaced``, the 39 declared
    columns (NULL where absent, empty, NA, NaN or unparsable), ``bad_cells`` and
    ``undeclared``, the other columns' cells as written, missing ones left out.
    The header's own row has no values; its ``undeclared`` lists the names.
    """
    per_delivery = header_table(decoded).join(
        deliveries.select("file_id", source_stem(F.col("file_name")).alias("source_file")), "file_id", "right"
    )
    joined = decoded.withColumn("fields", F.when(F.col("line_no") > 1, F.col("fields"))).join(per_delivery, "file_id")
    cells = {c: _cell(F.col(f"_pos_{c}")) for c in DECLARED_NAMES}
    present = {c: cells[c].isNotNull() & ~text.is_null_token(cells[c]) for c in DECLARED_NAMES}
    others = F.transform("_extra", lambda place: F.struct(place["name"].alias("name"), place["column"].alias("column"), _cell(place["pos"]).alias("cell")))
    known = F.filter(others, lambda other: (F.col("line_no") == 1) | (other["cell"].isNotNull() & ~text.is_null_token(other["cell"])))
    raw = joined.select(
        "file_id", "source_file", "line_no", "replaced", known.alias("undeclared"),
        *[F.when(present[c], cells[c]).alias(f"_raw_{c}") for c in DECLARED_NAMES],
    )
    parsed = {c: _parse(c, t, F.col(f"_raw_{c}")) for c, t in DECLARED_COLUMNS}
    bad = sum(
        ((F.col(f"_raw_{c}").isNotNull() & parsed[c].isNull()).cast("int") for c in DECLARED_NAMES),
        F.lit(0),
    )
    return raw.select(
        "file_id", "source_file", "line_no", "replaced",
        *[parsed[c].alias(c) for c in DECLARED_NAMES],
        bad.alias("bad_cells"), "undeclared",
    )


def _number(cell: Column) -> Column:
    return F.when(text.is_decimal(cell), try_cast(F.trim(cell), "double"))


def profile_flags(bound: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per file and undeclared column: non-NULL cells and whether all read as 0 or 1."""
    cells = bound.select("file_id", F.inline("undeclared"))
    flag_ok = F.col("cell").isNull() | F.coalesce(_number(F.col("cell")).isin(0.0, 1.0), F.lit(False))
    return (
        cells.join(deliveries.select("file_id", "file_name"), "file_id")
        .groupBy("file_name", F.col("name").alias("column_name"))
        .agg(F.count("cell").alias("non_null"), F.bool_and(flag_ok).alias("is_flag"))
    )


def storage_types(bound: DataFrame) -> DataFrame:
    """Per undeclared column, by its stored name, over all rows: ``non_null`` and ``storage_type``.

    ``tinyint`` when every non-missing cell is 0 or 1 (an all-missing column
    too), else ``double`` when every one is a number, else ``string``.
    """
    number = _number(F.col("cell"))
    per = bound.select(F.inline("undeclared")).groupBy(F.col("column").alias("column_name")).agg(
        F.count("cell").alias("non_null"),
        F.bool_and(F.col("cell").isNull() | F.coalesce(number.isin(0.0, 1.0), F.lit(False))).alias("_flag"),
        F.bool_and(F.col("cell").isNull() | number.isNotNull()).alias("_num"),
    )
    return per.select(
        "column_name", "non_null",
        F.when(F.col("_flag"), "tinyint").when(F.col("_num"), "double").otherwise("string").alias("storage_type"),
    )


def typed_undeclared(name: str, storage_type: str) -> Column:
    """The undeclared column stored as ``name``, cast to its storage type; of several in a line the first counts."""
    cell = F.try_element_at(F.filter("undeclared", lambda other: other["column"] == name), F.lit(1))["cell"]
    return (cell if storage_type == "string" else _number(cell).try_cast(storage_type)).alias(name)


def lake_rows(bound: DataFrame, undeclared: dict[str, str]) -> DataFrame:
    """Rows for the lake: GPS-cleaned, timed rows with declared and typed undeclared columns."""
    rows = bound.where(F.col("devicetime").isNotNull()).select(
        *DECLARED_NAMES,
        *[typed_undeclared(n, t) for n, t in sorted(undeclared.items())],
        "undeclared", "source_file", "line_no", "file_id",
        F.to_date("devicetime").alias("date"),
    )
    return clean_gps(rows)


def ingest_audit(ranked_files: DataFrame, bound: DataFrame) -> DataFrame:
    """One row per delivery: lines read, rows written, rows without time, bad cells, replaced bytes."""
    per_file = bound.groupBy("file_id").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.count("devicetime").alias("rows_written"),
        *[F.sum(c).alias(c) for c in ("bad_cells", "replaced")],
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return ranked_files.select("file_id", "file_name", "superseded").join(per_file, "file_id", "left").select(
        "file_id", "file_name",
        count("data_lines").alias("data_lines"),
        count("rows_written").alias("rows_written"),
        count(F.col("data_lines") - F.col("rows_written")).alias("null_time_rows"),
        count("bad_cells").alias("bad_cells"),
        count("replaced").alias("replaced_chars"),
        "superseded",
    )


def header_variants(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct headers of the given deliveries with file counts, missing declared and undeclared names."""
    declared = F.array(*[F.lit(c) for c in DECLARED_NAMES])
    per = headers.join(deliveries.select("file_id"), "file_id").groupBy("header").agg(
        F.count(F.lit(1)).alias("files")
    )
    return per.select(
        "header", "files",
        F.filter(declared, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing_declared"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(declared, c)).alias("undeclared"),
    )
