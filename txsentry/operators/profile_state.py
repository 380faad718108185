"""Profiles kept up to date by adding: what a profile needs to know of a user's transactions, and nothing more.

A summary has one row for each user with the figures of the amounts, and one for each value that the user's
countries, devices and categories have had, with its count. Summaries of different transactions merge into that of all of
them, so new transactions update a profile without a look at earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.operators.profiles import (
    AMOUNT_SCALE, PROFILED_VALUES, as_of_column, assemble_profiles, is_recent_refund, most_frequent,
)

KEY = ("user_id", "field", "value")
FIGURES = "figures"  # the field of a user's row of figures, which has no value
EXACT = T.DecimalType(38, AMOUNT_SCALE)

SUMMARY = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("field", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("n", T.LongType()),          # transactions
    T.StructField("amounts", T.LongType()),    # transactions with an amount
    T.StructField("total", T.DoubleType()),    # of the amounts
    T.StructField("squares", T.DoubleType()),  # squared deviations of the amounts from their mean, summed
    T.StructField("exact_amounts", T.LongType()), T.StructField("exact_total", EXACT),  # NULL once out of range
    T.StructField("first_at", T.TimestampType()), T.StructField("refunds", T.LongType()),
])


def summarise(transactions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The summary of all transactions up to ``as_of`` that have a user, in one aggregation combined map-side."""
    cutoff = as_of_column(as_of)
    rows = F.array(F.struct(F.lit(FIGURES).alias("field"), F.lit("").alias("value")),
                   *[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in PROFILED_VALUES])
    tx = transactions.filter((F.col("timestamp") <= cutoff) & F.col("user_id").isNotNull()).select(
        "user_id", "timestamp", F.when(~F.isnan("amount"), F.col("amount")).alias("amount"),
        is_recent_refund(cutoff).alias("refund"), F.inline(rows)).filter(F.col("value").isNotNull())
    amount = F.when(F.col("field") == FIGURES, F.col("amount"))
    exact = amount.try_cast(EXACT)
    found = tx.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count(amount).alias("amounts"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("squares"), F.count(exact).alias("exact_amounts"),
        F.when(F.count(exact) == 0, F.lit(0).cast(EXACT)).otherwise(F.try_sum(exact).try_cast(EXACT)).alias("exact_total"),
        F.min("timestamp").alias("first_at"), F.count_if("refund").alias("refunds"))
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY.fields])


def merge_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """The summary of the transactions of both."""
    joined = one.alias("a").join(other.alias("b"), list(KEY), "full")

    def both(name: str) -> str:
        return f"coalesce(a.{name}, 0) + coalesce(b.{name}, 0)"

    # Squared deviations from the common mean: those from each side's own, and the distance between the means.
    apart = "a.total / a.amounts - b.total / b.amounts"
    squares = f"""{both('squares')} + CASE WHEN a.amounts > 0 AND b.amounts > 0
        THEN ({apart}) * ({apart}) * (a.amounts / (a.amounts + b.amounts)) * b.amounts ELSE 0 END"""
    exact = """CASE WHEN a.n IS NULL THEN b.exact_total WHEN b.n IS NULL THEN a.exact_total
        ELSE try_add(a.exact_total, b.exact_total) END"""
    columns = {"squares": squares, "exact_total": exact, "first_at": "least(a.first_at, b.first_at)"}
    return joined.select(*[F.col(name) if name in KEY else F.expr(columns.get(name, both(name))).cast(SUMMARY[name].dataType).alias(name)
                           for name in SUMMARY.names])


def profiles_of(summary: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The profiles that :func:`txsentry.operators.profiles.build_profiles` gives for the summarised transactions."""
    figures = summary.filter(F.col("field") == FIGURES).select(
        "user_id",
        F.expr("coalesce(CASE WHEN amounts = exact_amounts AND amounts > 0 THEN cast(round(exact_total / amounts, 2) AS double) END, "
               "CASE WHEN amounts > 0 THEN round(total / amounts, 2) END)").alias("avg_amount"),
        F.expr("CASE WHEN amounts > 1 THEN round(sqrt(squares / (amounts - 1)), 2) END").alias("std_amount"),
        F.col("n").alias("total_transactions"), F.col("first_at").alias("_first"), F.col("refunds").alias("_refunds"))
    return assemble_profiles(figures, most_frequent(summary.filter(F.col("field") != FIGURES)), as_of_column(as_of))
