"""Screening the transaction topic continuously into durable tables.

The streaming plan decodes and screens records, without state; everything
that must survive restarts is written per micro-batch by ``foreachBatch``
(see :mod:`txsentry.streaming.batch_tables` for the layout):

* ``history``: every screened record (the feed history);
* ``alerts``: the flagged records;
* ``alert_windows``: their number per user and hour of event time;
* snapshots of the counters, the newest feed rows, the newest alerts and the
  alert counts per type.

Spark's checkpoint keeps the source offsets, so a restart resumes where the
last committed batch ended. Landed copies of one record (same topic, partition
and offset) count once: each run keeps the ranges of offsets it has seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txsentry.config import DEFAULT_SETTINGS, ML_DETECTED, ScreeningSettings
from txsentry.functions.rules import clean_amount
from txsentry.functions.timeutil import utc_date
from txsentry.operators.scoring import STAND_IN_FOREST, Scorer
from txsentry.operators.screening import screen
from txsentry.schema import TOPIC_RECORD
from txsentry.sources.parted_table import PartedTable
from txsentry.sources.topic import decode_messages
from txsentry.streaming.batch_tables import MicroBatchTables
from txsentry.workspace import run_lock

NEWEST = ("broker_ts", "kafka_partition", "kafka_offset")
RECORD_ID = ("topic", "kafka_partition", "kafka_offset", "broker_ts")
FEED_FIELDS = ("transaction_id", "user_id", "amount", "currency", "country", "transaction_type",
               "merchant_category", "fraud_score", "fraud_type", "is_fraud", "timestamp", "latency_ms")
ALERT_FIELDS = ("alert_id", "user_id", "amount", "currency", "fraud_type", "fraud_score", "country",
                "timestamp", "latency_ms")
FEED_SIZE = 200
ALERT_LIST_SIZE = 500
ROWS_PER_FILE = 1_000_000


def screen_topic(messages: DataFrame, scorer: Scorer = STAND_IN_FOREST,
                 settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Decode and screen landed records into feed rows; batch or streaming.

    Undecodable records and tombstones become rows of NULL fields (their
    NULL device hits F3). A NaN amount is reported as NULL. The score is
    rounded to 4 places, fraud_type is the first rule hit, latency is 0.0.
    """
    decoded = decode_messages(messages, keep=RECORD_ID).withColumn("amount", clean_amount(F.col("amount")))
    screened = screen(decoded, scorer, settings)
    return screened.select(
        *RECORD_ID, "transaction_id", "user_id", "amount", "currency", "country", "transaction_type",
        "merchant_category", F.round("fraud_score", 4).alias("fraud_score"),
        F.col("primary_type").alias("fraud_type"), "is_fraud", "timestamp",
        F.lit(0.0).alias("latency_ms"), "is_malformed")


def topic_alerts(feed: DataFrame) -> DataFrame:
    """Alert rows of screened topic records: flagged ones, typed ML_DETECTED when no rule hit."""
    return feed.filter("is_fraud").select(
        *RECORD_ID, F.col("transaction_id").alias("alert_id"), "user_id", "amount", "currency",
        F.coalesce(F.col("fraud_type"), F.lit(ML_DETECTED)).alias("fraud_type"), "fraud_score",
        "country", "timestamp", "latency_ms")


def alert_window_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per user and hour of event time, and the newest event time among them."""
    timed = alerts.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return (timed.groupBy(F.window("timestamp", "1 hour").alias("hour"), "user_id")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.max("timestamp").alias("newest"))
            .select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "user_id",
                    "alert_count", "newest"))


def newest(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(*[F.col(c).desc() for c in NEWEST]).limit(n)


class TopicScreen(MicroBatchTables):
    """One screening run of the topic: its outputs and checkpoint live under ``run_dir``.

    A new ``run_dir`` starts a new run (counters and run start reset); the
    same ``run_dir`` resumes it.
    """

    def __init__(self, spark: SparkSession, run_dir: str, scorer: Scorer = STAND_IN_FOREST,
                 settings: ScreeningSettings = DEFAULT_SETTINGS, feed_size: int = FEED_SIZE,
                 alert_list_size: int = ALERT_LIST_SIZE) -> None:
        super().__init__(spark, run_dir)
        self.scorer = scorer
        self.settings = settings
        self.feed_size = feed_size
        self.alert_list_size = alert_list_size

    def start(self, messages: DataFrame, available_now: bool = False,
              processing_time: str | None = None) -> StreamingQuery:
        """Start screening a streaming DataFrame of landed records."""
        self.mark_run_created()
        writer = (screen_topic(messages, self.scorer, self.settings).writeStream.foreachBatch(self.process_batch)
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
        self.write_partition(self.unseen(batch, batch_id), "history", batch_id)
        feed = self.read_partition(batch.schema, "history", batch_id)
        self.write_seen(feed, batch_id)
        alerts = topic_alerts(feed)
        self.write_partition(alerts, "alerts", batch_id)
        self.write_partition(alert_window_counts(alerts), "alert_windows", batch_id)

        previous = self.last_committed(before=batch_id)
        self.write_stats(feed, batch_id, previous, now)
        feed_rows = feed.select(*RECORD_ID, *FEED_FIELDS)
        alert_rows = alerts.select(*RECORD_ID, *ALERT_FIELDS)
        by_type = alerts.groupBy("fraud_type").agg(F.count(F.lit(1)).alias("alert_count"))
        if previous is not None:
            feed_rows = self.read_snapshot("latest_feed", previous).unionByName(feed_rows)
            alert_rows = self.read_snapshot("latest_alerts", previous).unionByName(alert_rows)
            by_type = (self.read_snapshot("alerts_by_type", previous).unionByName(by_type)
                       .groupBy("fraud_type").agg(F.sum("alert_count").cast("long").alias("alert_count")))
        # Snapshots are bounded: the newest N rows, or one row per alert type.
        self.write_snapshot(newest(feed_rows, self.feed_size), "latest_feed", batch_id)
        self.write_snapshot(newest(alert_rows, self.alert_list_size), "latest_alerts", batch_id)
        self.write_snapshot(by_type, "alerts_by_type", batch_id)
        self.commit(batch_id, now)

    def history(self) -> DataFrame:
        """Every screened record of the committed batches, merged ones and later ones."""
        merged = self._merged()
        manifest = merged.manifest()
        later = self.committed_rows("history", self._empty_history(), after=manifest["info"].get("upto", -1))
        return merged.read(manifest).drop("day").unionByName(later) if manifest["parts"] else later

    def _empty_history(self) -> DataFrame:
        return self._empty_feed().select(*RECORD_ID, *FEED_FIELDS, "is_malformed")

    def _merged(self) -> PartedTable:
        schema = self._empty_history().withColumn("day", utc_date(F.col("broker_ts"))).schema
        return PartedTable(self.spark, self.path("merged_history"), schema, "day")

    def merge_history(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Merge the history files of all finished micro-batches into one to a few for each UTC day of ``broker_ts``.

        Returns the merged history, with its ``day``. Only days with new records are written again. Readers change
        from the small files to the merged ones all at once, and the stream goes on meanwhile; a merged
        micro-batch that is replayed writes files that nobody reads. Replaced files stay for readers that
        began before.
        """
        merged = self._merged()
        with run_lock(merged.root):
            manifest, last = merged.manifest(), self.last_committed()
            upto, records = manifest["info"].get("upto", -1), manifest["info"].get("records", {})
            new = (self.committed_rows("history", self._empty_history(), after=upto, upto=last)
                   .withColumn("day", utc_date(F.col("broker_ts"))))
            arrived = {str(row.day): row["count"] for row in new.groupBy("day").count().collect()} if last != upto else {}
            if arrived:
                records = records | {day: records.get(day, 0) + n for day, n in arrived.items()}
                files = F.create_map(*[F.lit(x) for day in arrived for x in (day, 1 + records[day] // rows_per_file)])
                rows = new.unionByName(merged.read(manifest, list(arrived)))
                file = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), files[F.col("day").cast("string")])
                manifest = merged.replace(rows.repartition("day", file), info={"upto": last, "records": records})
        return merged.read(manifest)

    def alerts(self) -> DataFrame:
        """Every alert of the committed batches."""
        return self.committed_rows("alerts", topic_alerts(self._empty_feed()))

    def alert_windows(self, delay: str = "1 hour") -> DataFrame:
        """Alerts per user in one-hour windows of event time, however late they came.

        ``is_complete`` once the watermark, the newest alert's time less
        ``delay``, has passed the window's end. A later alert still raises the count.
        """
        counts = self.committed_rows("alert_windows", alert_window_counts(topic_alerts(self._empty_feed())))
        watermark = counts.agg(F.max("newest") - F.expr(f"INTERVAL {delay}")).scalar()
        return (counts.groupBy("window_start", "window_end", "user_id")
                .agg(F.sum("alert_count").alias("alert_count"))
                .withColumn("is_complete", F.col("window_end") <= watermark))

    def latest_feed(self) -> DataFrame:
        snap = self.snapshot("latest_feed")
        return snap if snap is not None else self._empty_feed().select(*RECORD_ID, *FEED_FIELDS)

    def latest_alerts(self) -> DataFrame:
        snap = self.snapshot("latest_alerts")
        return snap if snap is not None else topic_alerts(self._empty_feed())

    def alerts_by_type(self) -> DataFrame:
        snap = self.snapshot("alerts_by_type")
        if snap is None:
            return self.spark.createDataFrame([], "fraud_type string, alert_count bigint, share double")
        total = snap.agg(F.sum("alert_count")).scalar()
        return snap.select("fraud_type", "alert_count", (F.col("alert_count") / total).alias("share"))

    def _empty_feed(self) -> DataFrame:
        return screen_topic(self.spark.createDataFrame([], TOPIC_RECORD), self.scorer, self.settings)
