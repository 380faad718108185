"""Jobs for investigators and model builders: what a user did before, too fast travel, incidents and rings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.functions.jsontext import IS_EMPTY, IS_MALFORMED
from txsentry.functions.timeutil import utc_date
from txsentry.operators import behaviour, drift, rings
from txsentry.plans.batch import screen_records_batch
from txsentry.plans.records import screened_records
from txsentry.plans.streams import stream_screen_topic
from txsentry.schema import TOPIC_RECORD, TRANSACTION_FIELDS
from txsentry.sources.sinks import VersionedOutputs
from txsentry.sources.tables import read_messages, read_records, spread
from txsentry.sources.topic import DEFAULT_KEEP, decode_messages, decode_with_flags, dedup_landed
from txsentry.workspace import job_folder


def impossible_travel(spark: SparkSession, tables_dir: str, max_speed_kmh: float = 900.0) -> DataFrame:
    """Transactions made too far from the user's previous one, a sign of a stolen card or account."""
    return behaviour.impossible_travel(read_records(spark, tables_dir), max_speed_kmh)


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its user's behaviour before it, to learn from history without seeing the future."""
    return behaviour.point_in_time_features(read_records(spark, tables_dir))


def fraud_incidents(spark: SparkSession, tables_dir: str, max_gap_hours: float = 24.0) -> DataFrame:
    """Each user's alerts from both screens in incidents, so that one case stands for many alerts."""
    columns = ("user_id", "timestamp", "alert_id", "fraud_type", "fraud_score")
    alerts = stream_screen_topic(spark, tables_dir).select(*columns).unionByName(
        screen_records_batch(spark, tables_dir).select(*columns))
    return behaviour.incidents(alerts, max_gap_hours)


def fraud_rings(spark: SparkSession, tables_dir: str, max_users: int = 10) -> DataFrame:
    """Users connected through shared IP addresses, and the fraud found in each ring."""
    folder = f"{job_folder(spark, 'fraud_rings', tables_dir)}/{uuid.uuid4().hex}"
    return rings.fraud_rings(screened_records(spark, tables_dir), folder, max_users)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's topic records have moved from the recorded transactions that the fraud model learns from."""
    arrived = dedup_landed(decode_messages(spread(read_messages(spark, tables_dir)), keep=("topic", *DEFAULT_KEEP)))
    return drift.feature_drift(read_records(spark, tables_dir), arrived.withColumn("day", utc_date(F.col("broker_ts"))))


def write_transaction_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> VersionedOutputs:
    """Write the latest arrival of every transaction, from both input paths, and the topic records set aside.

    Both tables form one new version, which replaces the one before for readers. Topic records that do not decode
    cleanly or have no transaction id go to ``quarantine`` as they landed, each once.
    """
    outputs = VersionedOutputs(spark, root or job_folder(spark, "transaction_history", tables_dir))
    version = outputs.begin()
    fields = [name for name in TRANSACTION_FIELDS.names if name != "transaction_id"]
    landed = [field.name for field in TOPIC_RECORD.fields]
    decoded = decode_with_flags(spread(read_messages(spark, tables_dir)), keep=landed)
    valid = ~F.col(IS_MALFORMED) & ~F.col(IS_EMPTY) & F.col("transaction_id").isNotNull()
    outputs.write(version, "quarantine", decoded.filter(~valid).select(*landed).distinct())

    # In order of arrival, of source and of place in it: the greatest is the latest.
    place = ("arrived_at", "is_record", "arrival_seq", "topic", "kafka_partition", "kafka_offset")
    of_topic = decoded.filter(valid).withColumns({"arrived_at": F.col("broker_ts"), "is_record": F.lit(0), "arrival_seq": F.lit(0)})
    of_records = read_records(spark, tables_dir).withColumns(
        {"arrived_at": F.col("received_at"), "is_record": F.lit(1), "topic": F.lit(""), "kafka_partition": F.lit(0), "kafka_offset": F.lit(0)})
    arrivals = of_topic.select("transaction_id", *place, *fields).unionByName(
        of_records.select("transaction_id", *place, *fields)).distinct()
    latest = arrivals.groupBy("transaction_id").agg(
        F.max(F.struct(*place, *fields)).alias("latest"), F.count(F.lit(1)).alias("arrivals"))
    source = F.when(F.col("latest.is_record") == 1, F.lit("records")).otherwise(F.lit("topic"))
    outputs.write(version, "history", latest.select(
        "transaction_id", source.alias("source"), "latest.arrived_at", "arrivals", *[f"latest.{name}" for name in fields]))
    outputs.complete(version)
    return outputs


def build_transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every transaction of both input paths."""
    return write_transaction_history(spark, tables_dir).read("history")
