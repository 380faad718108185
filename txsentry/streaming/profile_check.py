"""Checking arriving transactions against their users' stored profiles.

Each micro-batch of the topic is decoded and written to ``checks`` with what is
unusual about every transaction, durably and replay-safe (see
:mod:`txsentry.streaming.batch_tables`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txsentry.operators.profiles import MAX_DEVIATION, check_transactions
from txsentry.schema import TOPIC_KEY, TOPIC_RECORD
from txsentry.sources.topic import decode_messages
from txsentry.streaming.batch_tables import MicroBatchTables
from txsentry.workspace import run_lock


class ProfileCheck(MicroBatchTables):
    """One run of the check: its output and checkpoint live under ``run_dir``.

    ``profiles`` are parsed stored profiles, read anew for every micro-batch.
    """

    def __init__(self, spark: SparkSession, run_dir: str, profiles: DataFrame,
                 max_deviation: float = MAX_DEVIATION) -> None:
        super().__init__(spark, run_dir)
        self.profiles = profiles
        self.max_deviation = max_deviation

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Check whatever has landed since the last start, then stop."""
        self.mark_run_created()
        return (self.known_users(messages).writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.path("checkpoint")).trigger(availableNow=True).start())

    def known_users(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages, keep=TOPIC_KEY).filter(F.col("user_id").isNotNull())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the checks of micro-batch ``batch_id``; safe to repeat."""
        with run_lock(self.run_dir):
            # Joined here, not in the streaming plan: only batch plans split a user with very many rows.
            found = check_transactions(self.unseen(batch, batch_id), self.profiles, self.max_deviation)
            self.write_partition(found, "checks", batch_id)
            self.write_seen(self.read_partition(found.schema, "checks", batch_id), batch_id)
            self.commit(batch_id, dt.datetime.now(dt.timezone.utc))

    def checks(self) -> DataFrame:
        """One row per checked transaction of the committed batches."""
        none = self.known_users(self.spark.createDataFrame([], TOPIC_RECORD))
        return self.committed_rows("checks", check_transactions(none, self.profiles, self.max_deviation))
