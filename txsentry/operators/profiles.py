"""Behavioural profiles per user, computed from recorded transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.functions.timeutil import MICROS_PER_DAY, utc_day_number
from txsentry.schema import PROFILE

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
REFUND_WINDOW_DAYS = 30
TOP_CATEGORIES = 3
AMOUNT_SCALE = 12
MAX_DEVIATION = 3.0


def is_recent_refund(cutoff: Column) -> Column:
    """Whether a transaction up to ``cutoff`` is a cash-out of the 30 days that end there."""
    window_start_micros = F.unix_micros(cutoff) - F.lit(REFUND_WINDOW_DAYS * MICROS_PER_DAY)
    return (F.col("transaction_type") == "CASH_OUT") & (F.unix_micros("timestamp") > window_start_micros)


def as_of_column(as_of: dt.datetime) -> Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


PROFILED_VALUES = ("country", "device_fingerprint", "merchant_category")


def usual_values(tx: DataFrame) -> DataFrame:
    """:func:`most_frequent` of the values in ``tx``.

    Values are counted by hash aggregation, so a user with a large share of all rows is combined map-side,
    before any ranking.
    """
    values = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in PROFILED_VALUES])
    return most_frequent(tx.select("user_id", F.inline(values)).filter(F.col("value").isNotNull())
                         .groupBy("user_id", "field", "value").agg(F.count(F.lit(1)).alias("n")))


def most_frequent(counts: DataFrame) -> DataFrame:
    """``user_id`` and ``usual``: the user's three most frequent countries, devices and categories.

    ``counts`` has user_id, field, value and n. ``usual`` is an array of (field, rank, value) in order; ties go
    to the smallest value.
    """
    order = Window.partitionBy("user_id", "field").orderBy(F.col("n").desc(), F.col("value").asc())
    # Dealt by user, so that ranking and gathering share one exchange.
    return (counts.repartition("user_id").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= TOP_CATEGORIES)
            .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("field", "rank", "value"))).alias("usual")))


def _usual(field: str) -> Column:
    """The values of one field in ``usual``, most frequent first."""
    return F.transform(F.filter("usual", lambda one: one["field"] == field), lambda one: one["value"])


def build_profiles(records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One profile per user from transactions up to ``as_of``.

    Figures: mean (exact, in decimal) and sample deviation of non-NULL,
    non-NaN amounts, rounded half away from zero to 2 places, most frequent country and device (ties to the smallest), the
    three most frequent categories, row count, days since the first
    transaction, and CASH_OUT rows in the 30 days ending at ``as_of``.

    Every figure is a partial aggregation keyed by user, so a user holding a
    large share of all rows is combined map-side. Figures and usual values
    (:func:`usual_values`) both come out hash-partitioned by user, so their
    join needs no further exchange.
    """
    cutoff = as_of_column(as_of)
    tx = records.filter(F.col("timestamp") <= cutoff)
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    # The mean of money amounts is taken exactly in decimal, so rounding to
    # cents does not depend on the order of a floating-point sum.
    exact_amount = amount.try_cast(f"decimal(38,{AMOUNT_SCALE})")
    refund = is_recent_refund(cutoff)
    base = tx.groupBy("user_id").agg(
        # Amounts beyond the decimal's range, or a sum beyond it, leave the plain mean.
        F.coalesce(F.when(F.count(amount) == F.count(exact_amount), F.round(F.try_avg(exact_amount), 2).cast("double")),
                   F.round(F.avg(amount), 2)).alias("avg_amount"),
        F.round(F.stddev_samp(amount), 2).alias("std_amount"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("timestamp").alias("_first"),
        F.count_if(refund).alias("_refunds"))

    return assemble_profiles(base, usual_values(tx), cutoff)


def assemble_profiles(figures: DataFrame, usual: DataFrame, cutoff: Column) -> DataFrame:
    """Profiles as of ``cutoff`` from each user's figures and :func:`most_frequent` values."""
    return figures.join(usual, "user_id", "left").select(
        "user_id", "avg_amount", "std_amount",
        F.get(_usual("country"), F.lit(0)).alias("usual_country"),
        F.get(_usual("device_fingerprint"), F.lit(0)).alias("usual_device"),
        F.coalesce(_usual("merchant_category"), F.array().cast("array<string>")).alias("usual_categories"),
        "total_transactions",
        (utc_day_number(cutoff) - utc_day_number(F.col("_first"))).cast("int").alias("account_age_days"),
        F.col("_refunds").cast("int").alias("refund_count_30d"),
        cutoff.alias("created_at"))


def upsert_profiles(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Computed profiles replace stored ones whole; stored users not recomputed stay.

    One full join by user, so profiles are computed once.
    """
    profile = F.struct(*[f.name for f in PROFILE.fields])
    both = (stored.select("user_id", profile.alias("stored"))
            .join(computed.select("user_id", profile.alias("computed")), "user_id", "full"))
    return both.select(F.coalesce("computed", "stored").alias("profile")).select("profile.*")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def amount_deviation(amount: Column, mean: Column, std: Column) -> Column:
    """Standard deviations from ``mean`` to ``amount``; NULL unless all are finite and ``std`` is above 0."""
    return F.when(_finite(amount) & _finite(mean) & _finite(std) & (std > 0), (amount - mean) / std)


def profile_drift(stored: DataFrame, current: DataFrame, max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """Users with a stored and a current profile, and whether country, device or mean amount have moved.

    The mean has moved when it lies more than ``max_deviation`` stored
    standard deviations from the stored mean. A value missing on either side
    is no move.
    """
    def side(profiles: DataFrame, name: str, *more: str) -> DataFrame:
        return profiles.select("user_id", F.col("usual_country").alias(f"{name}_country"),
                               F.col("usual_device").alias(f"{name}_device"),
                               F.col("avg_amount").alias(f"{name}_avg_amount"), *more)

    def differs(field: str) -> Column:
        return F.coalesce(F.col(f"stored_{field}") != F.col(f"current_{field}"), F.lit(False))

    deviation = amount_deviation(F.col("current_avg_amount"), F.col("stored_avg_amount"), F.col("std_amount"))
    return (side(stored, "stored", "std_amount").join(side(current, "current"), "user_id")
            .select("user_id", "stored_country", "current_country", differs("country").alias("country_changed"),
                    "stored_device", "current_device", differs("device").alias("device_changed"),
                    "stored_avg_amount", "current_avg_amount", deviation.alias("amount_deviation"))
            .withColumn("amount_moved", F.coalesce(F.abs("amount_deviation") > max_deviation, F.lit(False)))
            .withColumn("has_moved", F.col("country_changed") | F.col("device_changed") | F.col("amount_moved")))


def check_transactions(transactions: DataFrame, profiles: DataFrame,
                       max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """What is unusual about each decoded topic transaction, by its user's stored profile.

    ``deviations`` lists AMOUNT (more than ``max_deviation`` standard
    deviations from the mean), COUNTRY, DEVICE and CATEGORY (not among the
    usual ones). A value missing on either side, or no profile, gives no code.
    """
    usual = profiles.select("user_id", "avg_amount", "std_amount", "usual_country", "usual_device",
                            "usual_categories", F.lit(True).alias("has_profile"))
    deviation = amount_deviation(F.col("amount"), F.col("avg_amount"), F.col("std_amount"))
    unusual = {
        "AMOUNT": F.abs("amount_deviation") > max_deviation,
        "COUNTRY": F.col("country") != F.col("usual_country"),
        "DEVICE": F.col("device_fingerprint") != F.col("usual_device"),
        "CATEGORY": (F.size("usual_categories") > 0) & ~F.array_contains("usual_categories", F.col("merchant_category")),
    }
    none = F.array().cast("array<string>")
    return (transactions.join(usual, "user_id", "left").withColumn("amount_deviation", deviation)
            .select("topic", "kafka_partition", "kafka_offset", "transaction_id", "user_id",
                    F.coalesce("has_profile", F.lit(False)).alias("has_profile"), "amount_deviation",
                    F.concat(*[F.when(found, F.array(F.lit(code))).otherwise(none)
                               for code, found in unusual.items()]).alias("deviations")))
