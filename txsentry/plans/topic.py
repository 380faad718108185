"""Jobs over the landed transaction topic (tx_messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txsentry.operators.quality import decode_quality_report as quality_report
from txsentry.sources import topic
from txsentry.sources.tables import read_messages, spread


def dedup_landed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic record; copies written twice by the landing sink collapse."""
    return topic.dedup_landed(read_messages(spark, tables_dir))


def messages_for_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic, spread over the cores when its files split too little for JSON parsing."""
    return spread(read_messages(spark, tables_dir))


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message decoded into the twelve typed fields, bad ones marked."""
    return topic.decode_messages(messages_for_parsing(spark, tables_dir))


def decode_valid_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages that decode cleanly, typed."""
    return topic.decode_valid(messages_for_parsing(spark, tables_dir))


def decode_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records per decoding outcome, with how many lack a key."""
    return quality_report(messages_for_parsing(spark, tables_dir))
