"""How far the transactions being screened have moved from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = ("amount", "latitude", "longitude")
TEXTS = ("currency", "transaction_type", "merchant_category")
RANGES = 32


def _values(rows: DataFrame, *day: str) -> DataFrame:
    """How many rows have each value of each feature: ``feature``, ``number`` or ``text``, and ``n``.

    Numbers that are no number or infinite are NULL. The counts are checkpointed, so the rows are read once.
    """
    def number(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.abs(F.col(name)) != float("inf")), F.col(name) + F.lit(0.0))

    pairs = F.array(
        *[F.struct(F.lit(name).alias("feature"), number(name).alias("number"), F.lit(None).cast("string").alias("text")) for name in NUMBERS],
        *[F.struct(F.lit(name).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(name).alias("text")) for name in TEXTS])
    return (rows.select(*day, F.inline(pairs)).groupBy(*day, "feature", "number", "text")
            .agg(F.count(F.lit(1)).alias("n")).checkpoint())


def _number_drift(trained: DataFrame, arrived: DataFrame) -> DataFrame:
    """The largest difference of the shares of values up to x, over all x, for each day and feature.

    Between two values of a day, the day's share stands still and the other one only rises, so the largest
    difference lies at a value of the day: with it, or just before it. Values are ranked within ranges of values,
    so that no feature is one task's work.
    """
    cuts = trained.groupBy("feature").agg(F.array_distinct(F.percentile_approx(
        "value", F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)]), 100 * RANGES)).alias("cuts"))

    def in_range(values: DataFrame) -> DataFrame:
        below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
        return values.join(F.broadcast(cuts), "feature").withColumn("range", below).drop("cuts")

    def running(values: DataFrame, groups: list[str], name: str) -> DataFrame:
        """Add ``name``, the rows of the group up to each value, the value's own included."""
        ranges = values.groupBy(*groups, "range").agg(F.sum(name).alias("_of_range"))
        earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        before = ranges.select(*groups, "range", F.coalesce(F.sum("_of_range").over(earlier), F.lit(0)).alias("_before"))
        within = Window.partitionBy(*groups, "range").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
        return (values.withColumn("_within", F.sum(name).over(within)).join(before, [*groups, "range"])
                .withColumn(f"{name}_upto", F.col("_within") + F.col("_before")).drop("_within", "_before"))

    days = running(in_range(arrived), ["feature", "day"], "n")
    both = (in_range(trained).select("feature", "range", "value", F.col("n").alias("trained"))
            .unionByName(days.select("feature", "range", "value", F.lit(0).alias("trained")))
            .groupBy("feature", "range", "value").agg(F.sum("trained").alias("trained")))
    ranked = running(both, ["feature"], "trained").drop("range")
    totals = (trained.groupBy("feature").agg(F.sum("n").alias("trained_rows")),
              arrived.groupBy("feature", "day").agg(F.sum("n").alias("day_rows")))
    upto, day_upto = F.col("trained_upto") / F.col("trained_rows"), F.col("n_upto") / F.col("day_rows")
    just_before = F.abs((F.col("trained_upto") - F.col("trained")) / F.col("trained_rows")
                        - (F.col("n_upto") - F.col("n")) / F.col("day_rows"))
    return (days.drop("range").join(ranked, ["feature", "value"]).join(totals[0], "feature").join(totals[1], ["feature", "day"])
            .groupBy("day", "feature").agg(F.max(F.greatest(F.abs(upto - day_upto), just_before)).alias("drift")))


def _text_drift(trained: DataFrame, arrived: DataFrame) -> DataFrame:
    """Half the summed difference of the shares of each text, for each day and feature.

    Texts that a day lacks add their share in training, which is what the day's own texts leave of 1.
    """
    known = trained.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).select("feature", "value", "share")
    own = F.col("n") / F.col("day_rows")
    totals = arrived.groupBy("feature", "day").agg(F.sum("n").alias("day_rows"))
    share = F.coalesce("share", F.lit(0.0))
    return (arrived.join(totals, ["feature", "day"]).join(known, ["feature", "value"], "left")
            .join(known.select("feature").distinct(), "feature", "left_semi").groupBy("day", "feature")
            .agg(((F.sum(F.abs(own - share)) + F.lit(1.0) - F.sum(share)) / 2).alias("drift")))


def feature_drift(trained: DataFrame, arrived: DataFrame) -> DataFrame:
    """For each ``day`` of ``arrived`` and feature: its records, the share without a value, and its drift from ``trained``.

    Drift runs from 0, the same distribution, to 1; it is NULL where either side has no value.
    """
    before, days = _values(trained), _values(arrived, "day")
    present = F.col("number").isNotNull() | F.col("text").isNotNull()

    def of(counts: DataFrame, names: tuple[str, ...], kind: str) -> DataFrame:
        return counts.filter(present & F.col("feature").isin(*names)).withColumn("value", F.col(kind)).drop("number", "text")

    drifts = (_number_drift(of(before, NUMBERS, "number"), of(days, NUMBERS, "number"))
              .unionByName(_text_drift(of(before, TEXTS, "text"), of(days, TEXTS, "text"))))
    shares = days.groupBy("day", "feature").agg(F.sum("n").alias("records"), F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing"))
    return shares.join(drifts, ["day", "feature"], "left").select(
        "day", "feature", "records", (F.col("missing") / F.col("records")).alias("missing_share"), "drift")
