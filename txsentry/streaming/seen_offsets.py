"""Which records of a topic a stream has seen, as ranges of offsets.

Offsets of a topic partition are dense, so what a stream has seen of it is one range, or a few while records
are missing. A record landed again, however late, falls into a range and is told apart without a look at the
records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.schema import TOPIC_KEY

PARTITION = ("topic", "kafka_partition")
BLOCK = 1 << 20
RANGES = "topic string, kafka_partition int, first_offset bigint, last_offset bigint"


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of some records as ranges within blocks of offsets, so that no topic partition is one task's work."""
    block = (*PARTITION, F.expr(f"kafka_offset div {BLOCK}").alias("block"))
    nth = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset"))
    return (records.select(*TOPIC_KEY).distinct().select(*block, "kafka_offset")
            .withColumn("island", F.col("kafka_offset") - nth).groupBy(*PARTITION, "block", "island")
            .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"))
            .select(*PARTITION, "first_offset", "last_offset"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
            .groupBy(*PARTITION, "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run"))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offset lies in none of the ranges ``seen``."""
    blocks = F.sequence(F.expr(f"first_offset div {BLOCK}"), F.expr(f"last_offset div {BLOCK}"))
    by_block = (seen.withColumn("_block", F.explode(blocks)).groupBy(*PARTITION, "_block")
                .agg(F.collect_list(F.struct("first_offset", "last_offset")).alias("_seen")))
    known = F.exists("_seen", lambda one: F.col("kafka_offset").between(one["first_offset"], one["last_offset"]))
    return (records.withColumn("_block", F.expr(f"kafka_offset div {BLOCK}"))
            .join(by_block, [*PARTITION, "_block"], "left").filter(~F.coalesce(known, F.lit(False)))
            .select(*records.columns))
