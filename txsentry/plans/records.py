"""Jobs over the directly recorded transactions (tx_records).

All of them share one row-local plan: read, set the upstream verdict aside,
apply the rules, score with the stand-in forest and decide. Only the last
step differs: a projection, a filter, a top-N or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import DEFAULT_SETTINGS, INCLUSIVE_SETTINGS, ScreeningSettings
from txsentry.functions.rules import rule_predicate
from txsentry.functions.scoring import with_codes
from txsentry.operators import alerts as alert_ops
from txsentry.operators import evaluation, reports
from txsentry.operators.model import assembled_features
from txsentry.operators.scoring import NO_MODEL_SCORER, STAND_IN_FOREST, Scorer
from txsentry.operators.screening import apply_rules, merge_upstream, records_as_transactions, screen
from txsentry.sources.tables import read_records


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_as_transactions(read_records(spark, tables_dir))


def screened_records(spark: SparkSession, tables_dir: str, scorer: Scorer = STAND_IN_FOREST,
                     settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    return screen(transactions(spark, tables_dir), scorer, settings)


def _rule_rows(spark: SparkSession, tables_dir: str, code: str) -> DataFrame:
    return transactions(spark, tables_dir).filter(rule_predicate(code)).select("arrival_seq", "transaction_id")


def rule_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card fraud: amount above 10,000, or made from 02:00 to 05:59:59 UTC."""
    return _rule_rows(spark, tables_dir, "F1")


def rule_f2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire fraud: a TRANSFER above 5,000."""
    return _rule_rows(spark, tables_dir, "F2")


def rule_f3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity theft: loopback address (127.*), or a NULL or Unknown_Device device."""
    return _rule_rows(spark, tables_dir, "F3")


def rule_f4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application fraud: a PAYMENT in travel, any amount."""
    return _rule_rows(spark, tables_dir, "F4")


def rule_f5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund fraud: a CASH_OUT above 2,000."""
    return _rule_rows(spark, tables_dir, "F5")


def rule_f6(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laundering: an amount from 900 inclusive to 1,000 exclusive."""
    return _rule_rows(spark, tables_dir, "F6")


def rule_f7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instant-payment fraud: a TRANSFER above 3,000."""
    return _rule_rows(spark, tables_dir, "F7")


def rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule code a transaction hits, in rule order."""
    return apply_rules(transactions(spark, tables_dir)).select("arrival_seq", "transaction_id", "rule_hits")


def primary_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first rule hit of each transaction, NULL when none."""
    return apply_rules(transactions(spark, tables_dir)).select("arrival_seq", "transaction_id", "primary_type")


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes of currency, type and category in sorted fixed vocabularies."""
    return with_codes(transactions(spark, tables_dir)).select(
        "arrival_seq", "transaction_id", "currency_enc", "type_enc", "category_enc")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model features per transaction, in model order, unscaled."""
    return assembled_features(transactions(spark, tables_dir)).select("arrival_seq", "transaction_id", "features")


def score_fixed_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in forest score of every transaction; 0.0 when unscorable."""
    return STAND_IN_FOREST.score(transactions(spark, tables_dir)).select(
        "arrival_seq", "transaction_id", "fraud_score")


def score_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in forest score with the reason a row scored 0.0."""
    return STAND_IN_FOREST.score(transactions(spark, tables_dir)).select(
        "arrival_seq", "transaction_id", "fraud_score", "score_status")


def decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag when any rule hits or the score exceeds 0.7."""
    return screened_records(spark, tables_dir).select("arrival_seq", "transaction_id", "fraud_score", "is_fraud")


def decision_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag when any rule hits or the 4-place score is at least 0.7."""
    return screened_records(spark, tables_dir, settings=INCLUSIVE_SETTINGS).select(
        "arrival_seq", "transaction_id", "fraud_score", "is_fraud")


def merge_upstream_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening result with the recording system's verdict merged in."""
    return merge_upstream(screened_records(spark, tables_dir)).select(
        "arrival_seq", "transaction_id", "fraud_type", "is_fraud")


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live-feed record of every screened transaction."""
    return alert_ops.feed_records(screened_records(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records of every transaction flagged by rules or score."""
    return alert_ops.alerts(screened_records(spark, tables_dir))


def rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which transactions the rules alone find suspicious, and why."""
    return alert_ops.rule_alerts(screen(transactions(spark, tables_dir), NO_MODEL_SCORER))


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming latency plus receipt-to-processing time of each alert."""
    flagged = screened_records(spark, tables_dir).filter("is_fraud").select(
        "arrival_seq", F.col("transaction_id").alias("alert_id"), "latency_ms", "received_at")
    return alert_ops.alert_latency(flagged)


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 most recently arrived feed records."""
    return alert_ops.latest(feed_records(spark, tables_dir), alert_ops.FEED_SIZE)


def latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 most recently arrived alerts."""
    return alert_ops.latest(alerts(spark, tables_dir), alert_ops.ALERT_LIST_SIZE)


def feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 newest feed records, formatted for the report page."""
    return reports.feed_report(feed_records(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions screened, frauds flagged, fraud rate and mean alert score."""
    return reports.kpis(screened_records(spark, tables_dir))


def rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's hits, labelled hits, precision and recall against upstream labels."""
    return evaluation.rule_backtest(apply_rules(transactions(spark, tables_dir)))


def type_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (upstream type, rules' primary type) pairs."""
    return evaluation.type_confusion(apply_rules(transactions(spark, tables_dir)))
