"""Emitting time buckets from a sample stream once they are final.

A sample counts for its device-time bucket only when it arrives (``received_at``)
before the bucket ends plus the allowed lateness. Arrival time is the stream's
clock: once a sample with arrival time ``W`` has been seen, every bucket whose
deadline (end plus lateness) is at or before ``W`` can receive no more counted
samples, so it is final and is emitted, exactly once.

Spark's built-in watermark measures lateness on the grouping time itself, not
on a second arrival column, so the bookkeeping is done here with
``foreachBatch``: each micro-batch is an ordinary Spark job over

* ``pending`` - counted samples of buckets not yet final (bounded by the
  arrival rate times the lateness),
* ``last`` - one row per locomotive with its last emitted bucket, for
  differences against the previous bucket,
* ``sink`` - the emitted rows,
* ``late`` - samples that came out of arrival order, after their bucket was
  emitted; they are kept aside and change no emitted row, and
* ``progress`` - the arrival clock after each batch.

Every write is keyed by the micro-batch id and overwrites only that batch's
partition, so a batch replayed after a failure rewrites identical files, and
a stopped query restarts from its checkpoint without losing or repeating a
bucket. Closing the input (``drain``) makes every remaining bucket final.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtrace.sources.lake import _exists

Finalize = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame | None]]

BATCH = "batch_id"


class BucketStream:
    """Incremental, exactly-once emission of final buckets.

    ``finalize(rows, last)`` turns the counted samples of final buckets into
    output rows; ``last`` is the previous per-locomotive state (or ``None``)
    and the second return value the new state rows (or ``None``).
    ``on_emit(rows, batch)``, when given, sees each batch's emitted rows after
    they are stored.
    """

    def __init__(self, spark: SparkSession, state_dir: str, bucket: str, lateness: str, finalize: Finalize,
                 on_emit: Callable[[DataFrame, int], None] | None = None):
        self.spark = spark
        self.on_emit = on_emit
        self.state = state_dir.rstrip("/")
        self.bucket = bucket
        self.lateness = lateness
        self.finalize = finalize

    # -- paths ---------------------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _read(self, name: str, batch: int | None) -> DataFrame | None:
        if batch is None or not _exists(self.spark, f"{self._path(name)}/{BATCH}={batch}"):
            return None
        return self.spark.read.parquet(f"{self._path(name)}/{BATCH}={batch}")

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        (
            df.withColumn(BATCH, F.lit(batch).cast("bigint"))
            .hint("rebalance", BATCH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self._path(name))
        )

    def _previous(self, batch: int) -> tuple[int | None, object]:
        """The last committed batch before ``batch`` and its arrival clock."""
        path = self._path("progress")
        if not _exists(self.spark, path):
            return None, None
        row = (
            self.spark.read.parquet(path)
            .where(F.col(BATCH) < batch)
            .orderBy(F.desc(BATCH))
            .limit(1)
            .collect()
        )
        return (int(row[0][BATCH]), row[0]["clock"]) if row else (None, None)

    # -- bucket arithmetic ---------------------------------------------------
    def bucket_start(self) -> Column:
        return F.window(F.col("devicetime"), self.bucket).start

    def deadline(self) -> Column:
        return F.window(F.col("devicetime"), self.bucket).end + F.expr(f"INTERVAL {self.lateness}")

    def counted(self, samples: DataFrame) -> DataFrame:
        """Samples that count: timed, and arrived before their bucket's deadline."""
        return (
            samples.where(F.col("devicetime").isNotNull())
            .withColumn("_deadline", self.deadline())
            .where(F.col("received_at") < F.col("_deadline"))
        )

    # -- one micro-batch -----------------------------------------------------
    def process(self, batch_df: DataFrame, batch: int, drain: bool = False) -> None:
        prev, prev_clock = self._previous(batch)
        new = self.counted(batch_df)
        in_time = F.col("received_at") < self.deadline()
        # two values: the batch's arrival clock and the earliest deadline of its counted samples
        arrivals, earliest = batch_df.agg(F.max("received_at"), F.min(F.when(in_time, self.deadline()))).first()
        if None not in (prev_clock, earliest) and earliest <= prev_clock:
            emitted = F.col("_deadline") <= F.lit(prev_clock)
            self._write(new.where(emitted), "late", batch)
            new = new.where(~emitted)
        clock = max([c for c in (prev_clock, arrivals) if c is not None], default=None)
        pending = self._read("pending", prev)
        rows = new if pending is None else pending.drop(BATCH).unionByName(new)
        if drain:
            final_cond, keep_cond = F.lit(True), F.lit(False)
        elif clock is None:
            final_cond, keep_cond = F.lit(False), F.lit(True)
        else:
            final_cond = F.col("_deadline") <= F.lit(clock)
            keep_cond = ~final_cond
        rows = rows.persist()
        try:
            last = self._read("last", prev)
            last = last.drop(BATCH) if last is not None else None
            out, new_last = self.finalize(rows.where(final_cond).drop("_deadline"), last)
            self._write(out, "sink", batch)
            self._write(rows.where(keep_cond), "pending", batch)
            if new_last is not None:
                self._write(new_last, "last", batch)
            elif last is not None:
                self._write(last, "last", batch)
            emitted = self._read("sink", batch)
            if self.on_emit is not None and emitted is not None:
                self.on_emit(emitted.drop(BATCH), batch)
            progress = self.spark.createDataFrame(
                [(batch, clock)], T.StructType([T.StructField(BATCH, T.LongType()), T.StructField("clock", T.TimestampNTZType())])
            )
            progress.write.mode("append").parquet(self._path("progress"))
        finally:
            rows.unpersist()

    def run(self, source: DataFrame, checkpoint: str, drain: bool = True) -> None:
        """Run the stream over all input available now; then close the input when ``drain``.

        Draining is processed as one more batch with an empty input after the
        last committed one.
        """
        q = (
            source.writeStream.foreachBatch(lambda df, bid: self.process(df, int(bid)))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if drain:
            done, _ = self._previous(1 << 62)
            nxt = 0 if done is None else done + 1
            self.process(self.spark.createDataFrame([], source.schema), nxt, drain=True)

    def emitted(self) -> DataFrame:
        """Every row emitted so far."""
        return self.spark.read.parquet(self._path("sink")).drop(BATCH)
