"""What a user did before: earlier transactions, the previous one, and runs of close ones.

Everything here follows a user's transactions in order of time. A user can hold a large share of all rows, so
no step takes a whole user into one task: rows are ordered within a user's UTC day, and figures of the days
before, one row for each, are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.functions.timeutil import utc_day_number

EARTH_RADIUS_KM = 6371.0
HOUR = 3_600_000_000  # microseconds
AMOUNT = "decimal(38,12)"


def previous_rows(rows: DataFrame, order: list[str], carried: list[str]) -> DataFrame:
    """Add ``previous``: ``order`` and ``carried`` of the user's row before, or NULL. ``order`` begins with the timestamp."""
    day = rows.withColumn("_day", utc_day_number(F.col(order[0]))).withColumn("_row", F.struct(*order, *carried))
    within = Window.partitionBy("user_id", "_day").orderBy("_row")
    last = day.groupBy("user_id", "_day").agg(F.max("_row").alias("_last"))
    before = last.select("user_id", "_day", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day")).alias("_before"))
    return (day.withColumn("_in_day", F.lag("_row").over(within)).join(before, ["user_id", "_day"])
            .withColumn("previous", F.coalesce("_in_day", "_before")).drop("_day", "_row", "_in_day", "_before"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places on a sphere, by the haversine formula."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def impossible_travel(records: DataFrame, max_speed_kmh: float = 900.0) -> DataFrame:
    """Transactions that are too far from the user's previous one for the time between them.

    Rows without a time or a valid place are left out, and identical copies count once. At the same
    moment, two places are always too far apart; the speed is then NULL.
    """
    placed = records.filter(F.col("timestamp").isNotNull() & F.col("latitude").between(-90, 90)
                            & F.col("longitude").between(-180, 180)).select(
        "arrival_seq", "transaction_id", "user_id", "timestamp", "latitude", "longitude").distinct()
    before = F.col("previous")
    hours = (F.unix_micros("timestamp") - F.unix_micros(before["timestamp"])) / F.lit(float(HOUR))
    moved = (F.col("latitude") != before["latitude"]) | (F.col("longitude") != before["longitude"])
    return (previous_rows(placed, ["timestamp", "arrival_seq"], ["latitude", "longitude"])
            .filter(before.isNotNull())
            .select("arrival_seq", "transaction_id", "user_id", "timestamp", before["arrival_seq"].alias("previous_seq"),
                    distance_km(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude")).alias("distance_km"),
                    hours.alias("hours"), moved.alias("_moved"))
            .withColumn("speed_kmh", F.try_divide("distance_km", "hours"))
            .filter(F.when(F.col("hours") == 0, F.col("_moved")).otherwise(F.col("speed_kmh") > max_speed_kmh)).drop("_moved"))


def incidents(alerts: DataFrame, max_gap_hours: float = 24.0) -> DataFrame:
    """One row for each run of a user's alerts in which none comes more than ``max_gap_hours`` after the one before.

    Alerts without a user or a time are left out; repeated alerts change nothing.
    """
    timed = alerts.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", "timestamp", "alert_id", "fraud_type", "fraud_score").distinct()
    moments = timed.select("user_id", "timestamp").distinct()
    gap = F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")
    starts = previous_rows(moments, ["timestamp"], []).select(
        "user_id", "timestamp", F.coalesce(gap > int(max_gap_hours * HOUR), F.lit(True)).cast("int").alias("starts"))
    numbered = running_sums(starts.select("user_id", F.unix_micros("timestamp").alias("at"), "timestamp", "starts"), ["starts"])
    return (timed.join(numbered.select("user_id", "timestamp", F.col("starts").alias("incident")), ["user_id", "timestamp"])
            .groupBy("user_id", "incident")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count_distinct("alert_id").alias("transactions"), F.array_sort(F.collect_set("fraud_type")).alias("fraud_types"),
                 F.max("fraud_score").alias("highest_score")).drop("incident"))


def running_sums(events: DataFrame, sums: list[str], newest: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``sums`` by their totals, and ``newest`` by their maxima, over the user's events up to the same ``at``.

    ``at`` is in microseconds. Events of one moment all count for each other.
    """
    events = events.withColumn("_day", F.expr("at div 86400000000"))
    within = Window.partitionBy("user_id", "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "_day").agg(*[F.sum(name).alias(name) for name in sums],
                                                 *[F.max(name).alias(name) for name in newest])
    before = days.select("user_id", "_day", *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums],
                         *[F.max(name).over(earlier).alias(f"_before_{name}") for name in newest])
    in_day = events.withColumns({name: F.sum(name).over(within) for name in sums}
                                | {name: F.max(name).over(within) for name in newest})
    return in_day.join(before, ["user_id", "_day"]).withColumns(
        {name: F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_before_{name}"), F.lit(0)) for name in sums}
        | {name: F.coalesce(F.col(name), F.col(f"_before_{name}")) for name in newest}
    ).drop("_day", *[f"_before_{name}" for name in (*sums, *newest)])


def point_in_time_features(records: DataFrame) -> DataFrame:
    """Each transaction with its user's behaviour strictly before it, so that a model never sees the future.

    A transaction counts from the microsecond after it. Sums over the last hour and day are running totals from which
    it is taken off again when it is too old, so their cost does not grow with the rows in them. Rows without a
    time are left out; identical copies count once; amounts that are NULL, NaN or infinite add nothing.
    """
    tx = records.filter(F.col("timestamp").isNotNull()).select(
        "arrival_seq", "transaction_id", "user_id", "timestamp", "amount", "country", "device_fingerprint").distinct()
    at, amount = F.unix_micros("timestamp"), F.col("amount")
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != float("inf"))
    exact = F.when(finite, amount.try_cast(AMOUNT))
    # Amounts too large for exact sums are summed apart.
    huge = F.when(finite & amount.try_cast(AMOUNT).isNull(), amount)
    none = {"prior_count": F.lit(0), "count_1h": F.lit(0), "amounts": F.lit(0), "total": F.lit(0).cast(AMOUNT), "huge": F.lit(0.0),
            "total_24h": F.lit(0).cast(AMOUNT), "huge_24h": F.lit(0.0), "last_at": F.lit(None).cast("bigint"),
            "arrival_seq": F.lit(None).cast("bigint")}
    zero = F.lit(0).cast(AMOUNT)
    new = {"prior_count": F.lit(1), "count_1h": F.lit(1), "amounts": finite.cast("int"), "last_at": at,
           "total": F.coalesce(exact, zero), "total_24h": F.coalesce(exact, zero),
           "huge": F.coalesce(huge, F.lit(0.0)), "huge_24h": F.coalesce(huge, F.lit(0.0))}
    old = {"total_24h": (-F.coalesce(exact, zero)).cast(AMOUNT), "huge_24h": -F.coalesce(huge, F.lit(0.0))}
    events = [(at, {"arrival_seq": F.col("arrival_seq")}), (at + 1, new), (at + HOUR + 1, {"count_1h": F.lit(-1)}),
              (at + 24 * HOUR + 1, old)]
    rows = F.array(*[F.struct(when.alias("at"), *[value.alias(name) for name, value in (none | changes).items()])
                     for when, changes in events])
    sums = [name for name in none if name not in ("last_at", "arrival_seq")]
    found = running_sums(tx.select("user_id", F.inline(rows)), sums, ("last_at",)).filter(F.col("arrival_seq").isNotNull())

    def first_seen(column: str) -> DataFrame:
        return tx.filter(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.min("timestamp").alias(f"_first_{column}"))

    def is_new(column: str) -> Column:
        return F.coalesce(F.col("timestamp") == F.col(f"_first_{column}"), F.lit(False))

    known = tx.join(first_seen("country"), ["user_id", "country"], "left").join(
        first_seen("device_fingerprint"), ["user_id", "device_fingerprint"], "left")
    return known.join(found.drop("user_id"), "arrival_seq").select(
        "arrival_seq", "transaction_id", "user_id", "timestamp", F.col("prior_count").cast("bigint"), F.col("count_1h").cast("bigint"),
        (F.col("total_24h").cast("double") + F.col("huge_24h")).alias("amount_24h"),
        F.try_divide(F.col("total").cast("double") + F.col("huge"), F.col("amounts")).alias("prior_avg_amount"),
        ((at - F.col("last_at")) / F.lit(1e6)).alias("seconds_since_last"),
        is_new("country").alias("new_country"), is_new("device_fingerprint").alias("new_device"))
