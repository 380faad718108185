"""Screening: rules, score and decision on a DataFrame of transactions.

Screening is row-local: it adds columns and never shuffles, so it runs in
one pass at scan speed and is the same on batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.config import DEFAULT_SETTINGS, ScreeningSettings
from txsentry.functions.rules import primary_type, rule_hits
from txsentry.operators.scoring import STAND_IN_FOREST, Scorer

UPSTREAM_RENAMES = {"is_fraud": "upstream_is_fraud", "fraud_type": "upstream_fraud_type",
                    "fraud_score": "upstream_fraud_score"}


def records_as_transactions(records: DataFrame) -> DataFrame:
    """Recorded transactions with the recording system's own verdict set aside.

    Screening ignores upstream labels; they are kept as ``upstream_*`` for
    the opt-in merge and for evaluation.
    """
    return records.withColumnsRenamed({k: v for k, v in UPSTREAM_RENAMES.items() if k in records.columns})


def score_test(score: Column, settings: ScreeningSettings = DEFAULT_SETTINGS) -> Column:
    """The model half of the decision."""
    if settings.inclusive:
        return F.round(score, 4) >= F.lit(settings.score_threshold)
    return score > F.lit(settings.score_threshold)


def apply_rules(df: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``rule_hits`` (array, rule order, never NULL) and ``primary_type``."""
    return (df.withColumn("rule_hits", rule_hits(settings))
            .withColumn("primary_type", primary_type(F.col("rule_hits"))))


def decide(df: DataFrame, settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``is_fraud``: any rule hit or a score over the threshold; never NULL."""
    return df.withColumn("is_fraud", (F.size("rule_hits") > 0) | score_test(F.col("fraud_score"), settings))


def screen(df: DataFrame, scorer: Scorer = STAND_IN_FOREST,
           settings: ScreeningSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rules, score and decision: adds rule_hits, primary_type, fraud_score, score_status, is_fraud."""
    return decide(scorer.score(apply_rules(df, settings)), settings)


def merge_upstream(screened: DataFrame) -> DataFrame:
    """Let the recording system's verdict outrank the rules.

    Its fraud type, when neither NULL nor empty, replaces the rules' primary
    type; its fraud flag, when true, can only add to the decision.
    """
    upstream_type = F.col("upstream_fraud_type")
    return screened.withColumns({
        "fraud_type": F.when(upstream_type.isNotNull() & (upstream_type != ""), upstream_type)
                       .otherwise(F.col("primary_type")),
        "is_fraud": F.coalesce(F.col("upstream_is_fraud"), F.lit(False)) | F.col("is_fraud"),
    })
