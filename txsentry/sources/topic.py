"""The transaction topic: landed records, their decoding, and stream sources.

A topic record is identified by (topic, kafka_partition, kafka_offset). The
landing sink sometimes wrote a record twice; such copies are identical rows.
A producer retry is a different record at a new offset and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.functions.jsontext import IS_EMPTY, IS_MALFORMED, decode_json
from txsentry.schema import TOPIC_RECORD, TRANSACTION_FIELDS
from txsentry.sources.tables import TX_MESSAGES, table_path

DEFAULT_KEEP = ("kafka_partition", "kafka_offset", "broker_ts")
FILES_PER_TRIGGER = 1_000


def dedup_landed(messages: DataFrame) -> DataFrame:
    """One row per topic record: landed copies are collapsed, retries stay.

    Landed copies of a record are identical rows, and columns derived from a
    record are identical too, so removing duplicate rows equals keeping one
    row per (topic, kafka_partition, kafka_offset). On a batch this is a hash
    aggregation keyed by the whole row, combined map-side before the shuffle;
    keeping "any one" value of wide columns per record id instead would force
    a sort-based aggregation of the whole topic. No key is hot: the record id
    is unique per record. Project away columns you do not need first, so the
    exchange carries only those.
    """
    return messages.distinct()


def decode_with_flags(messages: DataFrame, keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """``keep``, the twelve typed fields, and the ``_is_empty`` / ``_is_malformed`` flags."""
    return decode_json(messages, F.col("msg_value").cast("string"), TRANSACTION_FIELDS, keep)


def decode_messages(messages: DataFrame, keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """Decode each message value into the twelve transaction fields plus is_malformed.

    Rows are never dropped: a bad value gives NULL fields and is_malformed.
    Works on batch and streaming DataFrames.
    """
    return (decode_with_flags(messages, keep)
            .withColumnRenamed(IS_MALFORMED, "is_malformed").drop(IS_EMPTY))


def decode_valid(messages: DataFrame, keep: Sequence[str] = DEFAULT_KEEP) -> DataFrame:
    """Decode and keep only values that are present, non-empty and decode cleanly."""
    return (decode_with_flags(messages, keep)
            .filter(~F.col(IS_MALFORMED) & ~F.col(IS_EMPTY))
            .drop(IS_MALFORMED, IS_EMPTY))


def with_decode_outcome(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` plus ``outcome``: 'empty', 'malformed' or 'valid' for each message."""
    decoded = decode_with_flags(messages, keep)
    outcome = (F.when(F.col(IS_EMPTY), F.lit("empty")).when(F.col(IS_MALFORMED), F.lit("malformed"))
               .otherwise(F.lit("valid")))
    return decoded.select(*keep, outcome.alias("outcome"))


def read_topic_stream(spark: SparkSession, landed_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed topic from a folder of Parquet files in its record shape."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landed_dir)


def read_landed_table_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int = FILES_PER_TRIGGER,
                             deal_to: int | None = None) -> DataFrame:
    """Stream the landed topic table of a tables folder: one file, or a folder of part files.

    ``files_per_trigger`` bounds a micro-batch. A table of few large files is parsed by as many tasks;
    ``deal_to`` deals its records out to so many tasks first, at the cost of a shuffle of the raw messages.
    """
    landed = read_topic_stream(spark, f"{table_path(tables_dir, TX_MESSAGES)}*", files_per_trigger)
    return landed if deal_to is None else landed.repartition(deal_to)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
                      max_offsets_per_trigger: int | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Stream the topic straight from Kafka, renamed to the landed record shape.

    Needs the Spark Kafka connector on the classpath. A new run starts at
    ``starting_offsets``: "earliest" screens the whole retained topic,
    "latest" only what arrives from now on. A restart resumes from its
    checkpoint whatever this says. ``max_offsets_per_trigger`` bounds each
    micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.col("topic"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"), F.col("timestampType").alias("ts_type"))
