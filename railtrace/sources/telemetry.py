"""Reading and cleaning raw telemetry samples.

Readers take a folder and return lazy DataFrames; Catalyst prunes the columns
each job needs and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.functions.expr import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw device samples (``loco_samples``)."""
    return read_table(spark, data_dir, "loco_samples")


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column."""
    fix = {
        f.name: nan_to_null(f.name).cast(f.dataType)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.FloatType, T.DoubleType))
    }
    return df.withColumns(fix) if fix else df


def clean_gps(df: DataFrame) -> DataFrame:
    """Null out positions logged without a fix.

    Where latitude and longitude are both exactly 0, latitude, longitude and
    altitude become NULL; the row itself is kept. A frame lacking either
    coordinate is returned unchanged.
    """
    cols = set(df.columns)
    if not {"latitude", "longitude"} <= cols:
        return df
    no_fix = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    targets = [c for c in ("latitude", "longitude", "altitude") if c in cols]
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.when(no_fix, F.lit(None).cast(fields[c])).otherwise(F.col(c)) for c in targets}
    )


def clean_samples(df: DataFrame) -> DataFrame:
    """NaN to NULL, then GPS cleaning: the input every feature job starts from."""
    return clean_gps(nan_as_null(df))
