"""Screening recorded transactions continuously, as the direct path does.

Each arriving transaction is screened with the direct path's decision (the
recording system's verdict merged in, inclusive score test) and every
micro-batch writes, durably and replay-safe (see
:mod:`txsentry.streaming.batch_tables`):

* ``feed``: every screened transaction, identical copies included;
* ``alerts``: the flagged ones;
* snapshots of the counters and of the newest feed records and alerts by
  arrival order.

Every arrival counts, so nothing is deduplicated and no state is kept
between micro-batches besides the bounded snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txsentry.operators.alerts import ALERT_LIST_SIZE, FEED_SIZE, direct_path_alerts, direct_path_feed, latest
from txsentry.operators.scoring import STAND_IN_FOREST, Scorer
from txsentry.streaming.batch_tables import MicroBatchTables
from txsentry.workspace import run_lock


class RecordsScreen(MicroBatchTables):
    """One direct-path screening run: its outputs and checkpoint live under ``run_dir``."""

    def __init__(self, spark: SparkSession, run_dir: str, scorer: Scorer = STAND_IN_FOREST,
                 feed_size: int = FEED_SIZE, alert_list_size: int = ALERT_LIST_SIZE) -> None:
        super().__init__(spark, run_dir)
        self.scorer = scorer
        self.feed_size = feed_size
        self.alert_list_size = alert_list_size

    def start(self, records: DataFrame, available_now: bool = False,
              processing_time: str | None = None) -> StreamingQuery:
        """Start screening a streaming DataFrame of recorded transactions."""
        self.mark_run_created()
        writer = (direct_path_feed(records, self.scorer).writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.path("checkpoint")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write every output of micro-batch ``batch_id``; safe to repeat."""
        with run_lock(self.run_dir):
            self._process_batch(batch, batch_id)

    def _process_batch(self, batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.write_partition(batch, "feed", batch_id)
        feed = self.read_partition(batch.schema, "feed", batch_id)
        alerts = direct_path_alerts(feed)
        self.write_partition(alerts, "alerts", batch_id)
        previous = self.last_committed(before=batch_id)
        self.write_stats(feed, batch_id, previous, now)
        newest_feed, newest_alerts = feed, alerts
        if previous is not None:
            newest_feed = self.read_snapshot("latest_feed", previous).unionByName(feed)
            newest_alerts = self.read_snapshot("latest_alerts", previous).unionByName(alerts)
        # Snapshots are bounded: the newest N rows by arrival.
        self.write_snapshot(latest(newest_feed, self.feed_size), "latest_feed", batch_id)
        self.write_snapshot(latest(newest_alerts, self.alert_list_size), "latest_alerts", batch_id)
        self.commit(batch_id, now)

    def feed(self, empty: DataFrame) -> DataFrame:
        """Every feed record of the committed batches; ``empty`` gives the shape before any."""
        return self.committed_rows("feed", empty)

    def alerts(self, empty: DataFrame) -> DataFrame:
        """Every alert of the committed batches; ``empty`` gives the shape before any."""
        return self.committed_rows("alerts", empty)

    def latest_feed(self) -> DataFrame | None:
        return self.snapshot("latest_feed")

    def latest_alerts(self) -> DataFrame | None:
        return self.snapshot("latest_alerts")


def empty_feed(spark: SparkSession, records_schema) -> DataFrame:
    """A feed of no records, for the shape of the outputs before any batch."""
    return direct_path_feed(spark.createDataFrame([], records_schema))

