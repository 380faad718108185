"""Behavioural profiles kept current as transactions arrive on the topic.

Each micro-batch is summarised by user and added to the summaries so far (see
:mod:`txsentry.operators.profile_state`). Summaries and profiles are stored in buckets of users, of which only
those with new transactions are written again. A micro-batch processed twice leaves every outcome unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txsentry.operators.profile_state import SUMMARY, merge_summaries, profiles_of, summarise
from txsentry.operators.profiles import DEFAULT_AS_OF
from txsentry.schema import PROFILE, TOPIC_KEY
from txsentry.sources.parted_table import PartedTable, bucket_of, with_bucket
from txsentry.sources.topic import decode_messages
from txsentry.streaming.batch_tables import MicroBatchTables
from txsentry.workspace import run_lock


class UserProfiles(MicroBatchTables):
    """One run that keeps profiles as of ``as_of``; its tables and checkpoint live under ``run_dir``.

    Later transactions are left out for good, so a run serves one ``as_of``.
    """

    def __init__(self, spark: SparkSession, run_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, buckets: int = 64) -> None:
        super().__init__(spark, run_dir)
        self.as_of = as_of
        self.buckets = buckets
        self.summaries = PartedTable(spark, self.path("summaries"), with_bucket(SUMMARY), "bucket")
        self.table = PartedTable(spark, self.path("profiles"), with_bucket(PROFILE), "bucket")

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Take in whatever has landed since the last start, then stop."""
        self.mark_run_created()
        return (messages.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.path("checkpoint")).trigger(availableNow=True).start())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the landed records of micro-batch ``batch_id`` to the profiles; safe to repeat."""
        with run_lock(self.run_dir):
            arrived = self.unseen(decode_messages(batch, keep=TOPIC_KEY), batch_id)
            bucket = bucket_of("user_id", self.buckets)
            self.write_partition(summarise(arrived, self.as_of).withColumn("bucket", bucket), "changes", batch_id)
            changes = self.read_partition(with_bucket(SUMMARY), "changes", batch_id)
            changed = [row.bucket for row in changes.select("bucket").distinct().collect()]
            if changed:
                before = self.summaries.read(self.summaries.manifest(before=batch_id), changed)
                merged = merge_summaries(before.drop("bucket"), changes.drop("bucket")).withColumn("bucket", bucket)
                now = self.summaries.replace(merged.repartition("bucket"), batch_id)
                profiles = profiles_of(self.summaries.read(now, changed).drop("bucket"), self.as_of)
                self.table.replace(profiles.withColumn("bucket", bucket).repartition("bucket"), batch_id)
            self.write_seen(batch, batch_id)
            self.commit(batch_id, dt.datetime.now(dt.timezone.utc))

    def profiles(self) -> DataFrame:
        """The profile of every user so far."""
        return self.table.read().drop("bucket")
