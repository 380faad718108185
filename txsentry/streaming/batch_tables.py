"""Durable outputs of a streaming run, written per micro-batch so replays change nothing.

A run keeps, under its folder:

* ``<table>/batch_id=<n>``: the rows micro-batch n adds to an append-only table;
* ``state/<kind>/batch=<n>``: snapshot n of a bounded summary, computed from
  snapshot n-1 plus batch n;
* ``commits/<n>``: written last, marking batch n complete.

Batch n only ever overwrites its own partitions and snapshots, and builds on
the newest committed snapshot before it, so a micro-batch processed twice
leaves every output unchanged. Readers see committed batches only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.operators.reports import fraud_rate
from txsentry.sources.sinks import HadoopFs
from txsentry.streaming.seen_offsets import merge_ranges, offset_ranges, unseen


class MicroBatchTables:
    """Partitions, snapshots and commit markers of one streaming run under ``run_dir``."""

    def __init__(self, spark: SparkSession, run_dir: str) -> None:
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self._fs = HadoopFs(spark, self.run_dir)

    # Layout -------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.run_dir, *parts])

    def snapshot_path(self, kind: str, batch_id: int) -> str:
        return self.path("state", kind, f"batch={batch_id}")

    def mark_run_created(self) -> None:
        """Record when the run was created, once."""
        if not self._fs.exists("run"):
            self._fs.write_text("run", dt.datetime.now(dt.timezone.utc).isoformat())

    # Writing ------------------------------------------------------------
    def write_partition(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Replace batch ``batch_id``'s partition of ``table`` with ``df``."""
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path(table)))

    def read_partition(self, schema, table: str, batch_id: int) -> DataFrame:
        """Batch ``batch_id``'s rows of ``table``, read back from storage."""
        part = f"{table}/batch_id={batch_id}"
        if not self._fs.exists(part):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(part))

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The topic records of ``batch``, once each, that no earlier micro-batch had.

        Landed copies of a record are identical rows. Earlier records are known by the ranges of their offsets, so
        a copy that lands late, however late, still counts once, and no earlier record is read.
        """
        rows = batch.distinct()
        previous = self.last_committed(before=batch_id)
        return rows if previous is None else unseen(rows, self.read_snapshot("seen", previous))

    def write_seen(self, records: DataFrame, batch_id: int) -> None:
        """Snapshot of the offsets seen so far: the earlier ones and those of ``records``."""
        ranges = offset_ranges(records)
        previous = self.last_committed(before=batch_id)
        if previous is not None:
            ranges = ranges.unionByName(self.read_snapshot("seen", previous))
        self.write_snapshot(merge_ranges(ranges), "seen", batch_id)

    def write_snapshot(self, df: DataFrame, kind: str, batch_id: int) -> None:
        """Write snapshot ``batch_id`` of a bounded summary as one file."""
        df.coalesce(1).write.mode("overwrite").parquet(self.snapshot_path(kind, batch_id))

    def read_snapshot(self, kind: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path(kind, batch_id))

    def write_stats(self, feed: DataFrame, batch_id: int, previous: int | None, now: dt.datetime) -> None:
        """Counters snapshot: totals so far, when the run first processed data, and now."""
        batch_counts = feed.agg(F.count(F.lit(1)).alias("total_transactions"),
                                F.count_if(F.col("is_fraud")).alias("total_frauds"))
        if previous is None:
            stats = batch_counts.withColumn("pipeline_start", F.lit(now).cast("timestamp"))
        else:
            stats = (self.read_snapshot("stats", previous)
                     .select("total_transactions", "total_frauds", "pipeline_start")
                     .unionByName(batch_counts.withColumn("pipeline_start", F.lit(None).cast("timestamp")))
                     .agg(F.sum("total_transactions").cast("long").alias("total_transactions"),
                          F.sum("total_frauds").cast("long").alias("total_frauds"),
                          F.min("pipeline_start").alias("pipeline_start")))
        self.write_snapshot(stats.withColumn("last_update", F.lit(now).cast("timestamp")), "stats", batch_id)

    def commit(self, batch_id: int, now: dt.datetime) -> None:
        self._fs.write_text(f"commits/{batch_id:012d}", now.isoformat())

    # Reading ------------------------------------------------------------
    def committed(self) -> list[int]:
        return sorted(int(name) for name in HadoopFs(self.spark, self.path("commits")).children()
                      if name.isdigit())

    def last_committed(self, before: int | None = None) -> int | None:
        """The newest committed batch (before ``before`` when given).

        Micro-batches commit in order, so batch ``before - 1`` is checked first;
        the commit folder is listed only when it is missing.
        """
        if before is not None and before > 0 and self._fs.exists(f"commits/{before - 1:012d}"):
            return before - 1
        batches = [b for b in self.committed() if before is None or b < before]
        return batches[-1] if batches else None

    def committed_rows(self, table: str, empty: DataFrame, after: int = -1, upto: int | None = None) -> DataFrame:
        """The rows of ``table`` from committed batches beyond ``after`` and up to ``upto``; ``empty`` gives the shape."""
        last = self.last_committed() if upto is None else upto
        if last is None or not self._fs.exists(table):
            return empty
        # No batch may have had rows, so the files can't tell the schema.
        schema = T.StructType([*empty.schema.fields, T.StructField("batch_id", T.LongType())])
        rows = self.spark.read.schema(schema).parquet(self.path(table))
        return rows.filter(F.col("batch_id").between(after + 1, last)).drop("batch_id")

    def snapshot(self, kind: str) -> DataFrame | None:
        last = self.last_committed()
        return None if last is None else self.read_snapshot(kind, last)

    def stats(self) -> DataFrame:
        """total_transactions, total_frauds, pipeline_start, last_update; zeros and NULLs before any batch."""
        snap = self.snapshot("stats")
        if snap is None:
            return self.spark.sql("SELECT 0L AS total_transactions, 0L AS total_frauds, "
                                  "CAST(NULL AS TIMESTAMP) AS pipeline_start, CAST(NULL AS TIMESTAMP) AS last_update")
        return snap.select("total_transactions", "total_frauds", "pipeline_start", "last_update")

    def counters(self) -> DataFrame:
        return self.stats().select("total_transactions", "total_frauds",
                                   fraud_rate(F.col("total_transactions"), F.col("total_frauds")).alias("fraud_rate"))
