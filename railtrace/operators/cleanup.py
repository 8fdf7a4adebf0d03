"""Samples kept once, and deliveries checked against their manifest."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtrace.operators.maintenance import arrival_dates
from railtrace.sources.telemetry import clean_gps, nan_as_null

ARRIVAL = ("received_at", "source_file")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Every sample once, as received first, with its number of ``copies`` and the ``reason`` to set it aside, if any.

    Rows that are equal but for their arrival are copies. Samples without a time, or from
    dates on which none arrived, are to be set aside.
    """
    first_date, last_date = arrival_dates(samples)
    own = [name for name in samples.columns if name not in ARRIVAL]
    once = nan_as_null(samples).groupBy(*own).agg(F.count("*").alias("copies"), F.min(F.struct(*ARRIVAL)).alias("arrival"))
    believable = F.to_date("devicetime").between(first_date, last_date)
    reason = F.when(F.col("devicetime").isNull(), "no_time").when(~believable, "wrong_clock")
    return once.select(*own, "arrival.*", "copies", reason.alias("reason"))


def clean_lake_rows(distinct: DataFrame) -> DataFrame:
    """The samples that are not set aside, with their ``date`` and without positions logged without a fix."""
    return clean_gps(distinct.where("reason IS NULL").drop("copies", "reason")).withColumn("date", F.to_date("devicetime"))


def cleanup_counts(distinct: DataFrame) -> DataFrame:
    """Per locomotive all rows received, repeats among them, and samples set aside or clean."""
    kind = lambda found: F.count_if(found).alias
    return distinct.groupBy("locoid").agg(
        F.sum("copies").alias("received"), F.sum(F.col("copies") - 1).alias("repeats"),
        kind(F.col("reason") == "no_time")("no_time"), kind(F.col("reason") == "wrong_clock")("wrong_clock"), kind(F.col("reason").isNull())("clean"),
    )


def digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines, bytes and MD5 of each file, whose lines follow each other in order; read as a stream."""
    lines = (line for batch in batches for line in zip(batch.column("file_id").to_pylist(), batch.column("raw").to_pylist()))
    for file_id, own in groupby(lines, lambda line: line[0]):
        digest, n, size = md5(usedforsecurity=False), 0, 0
        for _, raw in own:
            digest.update(raw + b"\n")
            n, size = n + 1, size + len(raw) + 1
        yield pa.RecordBatch.from_pydict({"file_id": [file_id], "found_lines": [n], "found_bytes": [size], "digest": [digest.hexdigest()]})


def check_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The state of each delivery against its manifest, and the first intact one with the same content, if it is another."""
    in_order = lines.select("file_id", "line_no", "raw").repartition("file_id").sortWithinPartitions("file_id", "line_no")
    found = in_order.mapInArrow(digest_files, "file_id long, found_lines long, found_bytes long, digest string")
    listed = files.select("file_id", "file_name", "delivered_at", "line_count", "byte_size", "checksum", F.lit(True).alias("listed"))
    as_listed = (F.col("found_lines") == F.col("line_count")) & (F.col("found_bytes") == F.col("byte_size")) & (F.col("digest") == F.lower("checksum"))
    state = F.when(F.col("listed").isNull(), "unlisted").when(F.col("digest").isNull(), "missing").when(as_listed, "intact").otherwise("damaged")
    return listed.join(found, "file_id", "full").withColumn("state", state).fillna(0, ["found_lines", "found_bytes"])


def name_repeats(checked: DataFrame) -> DataFrame:
    """Add ``repeat_of`` to the checked deliveries."""
    firsts = checked.where("state = 'intact'").groupBy("digest", "found_bytes").agg(F.min(F.struct("delivered_at", "file_id"))["file_id"].alias("first"))
    repeat = F.when((F.col("state") == "intact") & (F.col("first") != F.col("file_id")), F.col("first"))
    return checked.join(firsts, ["digest", "found_bytes"], "left").select("file_id", "file_name", "found_lines", "found_bytes", "state", repeat.alias("repeat_of"))
