"""Measuring the rules against the recording system's own verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import FRAUD_CODES


def rule_backtest(ruled: DataFrame) -> DataFrame:
    """Hits, labelled hits, precision and recall per rule and for any rule.

    Rows need ``rule_hits`` and ``upstream_is_fraud``; rows without a label
    are left out. One global aggregation computes every figure in a single
    pass; the eight result rows are unfolded from its one row.
    """
    labelled = ruled.filter(F.col("upstream_is_fraud").isNotNull())
    label = F.col("upstream_is_fraud")
    checks = [(code, F.array_contains("rule_hits", code)) for code in FRAUD_CODES]
    checks.append(("ANY", F.size("rule_hits") > 0))
    aggs = [F.count_if(label).alias("_positives")]
    for i, (_, hit) in enumerate(checks):
        aggs += [F.count_if(hit).alias(f"_h{i}"), F.count_if(hit & label).alias(f"_l{i}")]
    totals = labelled.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(code).alias("rule_code"), F.col(f"_h{i}").alias("hits"),
                              F.col(f"_l{i}").alias("labelled_hits"))
                     for i, (code, _) in enumerate(checks)])
    return (totals.select(F.inline(rows), "_positives")
            .select("rule_code", "hits", "labelled_hits",
                    F.try_divide(F.col("labelled_hits").cast("double"), F.col("hits")).alias("precision"),
                    F.try_divide(F.col("labelled_hits").cast("double"), F.col("_positives")).alias("recall")))


def type_confusion(ruled: DataFrame) -> DataFrame:
    """Rows per (upstream type, rules' primary type) pair; NULL pairs with NULL."""
    return (ruled.groupBy(F.col("upstream_fraud_type").alias("upstream_type"),
                          F.col("primary_type").alias("rule_type"))
            .agg(F.count(F.lit(1)).alias("row_count")))
