"""Decoding outcomes of the landed topic, so bad input is visible before screening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.schema import TOPIC_KEY
from txsentry.sources.topic import dedup_landed, with_decode_outcome

OUTCOMES = ("empty", "malformed", "valid")


def decode_quality_report(messages: DataFrame) -> DataFrame:
    """Records per outcome (always three rows) and how many of them lack a key.

    Each landed record is classified first, so the dedup exchange carries only
    the record id, the outcome and a key flag instead of whole messages.
    """
    flagged = messages.withColumn("no_key", F.col("msg_key").isNull())
    classified = with_decode_outcome(flagged, (*TOPIC_KEY, "no_key"))
    records = dedup_landed(classified)
    aggs = []
    for name in OUTCOMES:
        aggs += [F.count_if(F.col("outcome") == name).alias(f"{name}_n"),
                 F.count_if((F.col("outcome") == name) & F.col("no_key")).alias(f"{name}_k")]
    rows = F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(f"{name}_n").alias("record_count"),
                              F.col(f"{name}_k").alias("missing_key_count")) for name in OUTCOMES])
    return records.agg(*aggs).select(F.inline(rows))
