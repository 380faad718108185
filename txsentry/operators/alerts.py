"""Feed records, alert records and the bounded recent lists.

"Latest" means arrival order, made explicit by an ordering column, never
event time. Top-N uses ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-N followed by one merge of at most n rows per partition;
nothing is fully sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.config import INCLUSIVE_SETTINGS, ML_DETECTED
from txsentry.functions.timeutil import millis_between
from txsentry.operators.scoring import STAND_IN_FOREST, Scorer
from txsentry.operators.screening import merge_upstream, records_as_transactions, screen

FEED_SIZE = 200
ALERT_LIST_SIZE = 500
# Columns of the direct path's alert table.
DIRECT_ALERT_COLUMNS = ("arrival_seq", "alert_id", "user_id", "amount", "currency", "fraud_type",
                        "fraud_score", "country", "timestamp")


def feed_records(screened: DataFrame, order: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """The live-feed record of each screened transaction.

    The score is rounded to 4 places; fraud_type is the rules' primary type,
    NULL when only the score flagged the row. IP address, device and
    coordinates are not carried.
    """
    return screened.select(
        *order, "transaction_id", "user_id", "amount", "currency", "country", "transaction_type",
        "merchant_category", F.round("fraud_score", 4).alias("fraud_score"),
        F.col("primary_type").alias("fraud_type"), "is_fraud", "timestamp", "latency_ms")


def alert_type(primary: Column) -> Column:
    return F.coalesce(primary, F.lit(ML_DETECTED))


def alerts(screened: DataFrame, order: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """One alert per flagged transaction, however many rules hit.

    alert_id is the transaction id, which is stable on replay; the type falls
    back to ML_DETECTED when only the score flagged the row.
    """
    return screened.filter("is_fraud").select(
        *order, F.col("transaction_id").alias("alert_id"), "user_id", "amount", "currency",
        alert_type(F.col("primary_type")).alias("fraud_type"),
        F.round("fraud_score", 4).alias("fraud_score"), "country", "timestamp", "latency_ms")


def rule_alerts(ruled: DataFrame) -> DataFrame:
    """Alerts by the rules alone, with every hit listed; no model, so the score is 0.0."""
    return ruled.filter(F.size("rule_hits") > 0).select(
        "arrival_seq", F.col("transaction_id").alias("alert_id"), "user_id", "amount", "currency",
        F.col("primary_type").alias("fraud_type"), "rule_hits", F.lit(0.0).alias("fraud_score"),
        "country", "timestamp")


def alert_latency(alert_rows: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """End-to-end latency: the incoming latency plus receipt-to-processing time, in ms to 1 place.

    ``processed_at`` defaults to the query's processing time, one value for
    the whole query. Alert rows must carry ``received_at``.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    incoming = F.coalesce(F.col("latency_ms"), F.lit(0.0))
    return (alert_rows.select("arrival_seq", "alert_id", incoming.alias("incoming_latency_ms"),
                              stamp.alias("processed_at"), "received_at")
            .withColumn("latency_ms", F.round(F.col("incoming_latency_ms")
                                              + millis_between(F.col("processed_at"), F.col("received_at")), 1))
            .drop("received_at"))


def latest(df: DataFrame, n: int, order: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """The n rows greatest in ``order`` (all rows if fewer)."""
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def direct_path_feed(records: DataFrame, scorer: Scorer = STAND_IN_FOREST) -> DataFrame:
    """Feed records of the direct path: the recording system's verdict merged in, inclusive score test.

    The upstream type outranks the rules and an upstream fraud flag is never
    cleared; the score test is ``round(score, 4) >= 0.7``. Works on batch and
    streaming DataFrames of recorded transactions.
    """
    screened = merge_upstream(screen(records_as_transactions(records), scorer, INCLUSIVE_SETTINGS))
    return feed_records(screened.withColumn("primary_type", F.col("fraud_type")))


def direct_path_alerts(feed: DataFrame) -> DataFrame:
    """Alerts of direct-path feed records, typed ML_DETECTED when neither upstream nor rules typed them."""
    return feed.filter("is_fraud").select(
        "arrival_seq", F.col("transaction_id").alias("alert_id"), "user_id", "amount", "currency",
        alert_type(F.col("fraud_type")).alias("fraud_type"), "fraud_score", "country", "timestamp", "latency_ms")
