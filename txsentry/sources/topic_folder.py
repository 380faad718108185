"""A topic kept as a folder of Parquet files in the landed record shape, for publishing without a broker.

Messages with one key go to one topic partition, and each partition's offsets go on from one publish to the
next, as a broker's would.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.schema import TOPIC_RECORD
from txsentry.sources.append_log import AppendLog
from txsentry.sources.topic import read_topic_stream

PARTITIONS = 8


class TopicFolder:
    def __init__(self, spark: SparkSession, root: str, topic: str = "transactions", partitions: int = PARTITIONS) -> None:
        self.log = AppendLog(spark, root)
        self.topic = topic
        self.partitions = partitions

    def publish(self, messages: DataFrame, name: str | None = None) -> str | None:
        """Add messages (``key``, ``value``) to the topic; the name of the publish, or None if it was done before.

        A publish with a name happens once: repeating it, also after a failure, adds no message again.
        Messages without a key are dealt out by their value.
        """
        name = name or uuid.uuid4().hex
        by_key = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(self.partitions))
        landed = {"msg_key": F.col("key"), "msg_value": F.col("value"), "topic": F.lit(self.topic),
                  "kafka_partition": by_key, "broker_ts": F.current_timestamp(), "ts_type": F.lit(0)}
        rows = messages.select(*[landed[f.name].cast(f.dataType).alias(f.name) for f in TOPIC_RECORD.fields
                                 if f.name in landed])
        return name if self.log.append(name, rows, number="kafka_offset", group="kafka_partition") else None

    def read(self, names: list[str] | None = None) -> DataFrame:
        """All messages, or those of some publishes."""
        return self.log.read(TOPIC_RECORD, names)

    def stream(self, files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream, which later publishes go on."""
        return read_topic_stream(self.log.spark, self.log.stream_path, files_per_trigger)
