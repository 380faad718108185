"""Report-page figures over screened transactions and stored alerts.

Every figure is an aggregate computed with partial (map-side) aggregation,
so a hot key or a huge table costs one small exchange. Shares use a scalar
subquery for the total instead of a window over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.config import FRAUD_CODES, ML_DETECTED
from txsentry.functions.formatting import money_text, score_text
from txsentry.functions.timeutil import utc_day_number

HISTOGRAM_BINS = 30
DEFAULT_MIN_SCORE = 0.7
REPORT_WINDOW = 100
ALERT_REPORT_ROWS = 50
FEED_REPORT_ROWS = 30
ALERT_REPORT_COLUMNS = ("timestamp", "user_id", "fraud_type", "fraud_score", "amount", "currency", "country")
FEED_REPORT_COLUMNS = ("timestamp", "user_id", "transaction_type", "merchant_category", "amount", "currency",
                       "fraud_score", "is_fraud")


def counters(screened: DataFrame) -> DataFrame:
    """total_transactions and total_frauds; every row counts, duplicates included."""
    return screened.agg(F.count(F.lit(1)).alias("total_transactions"),
                        F.count_if(F.col("is_fraud")).alias("total_frauds"))


def fraud_rate(total, frauds):
    """100 * frauds / total, or 0.0 with no transactions."""
    return F.coalesce(F.try_divide(frauds.cast("double") * 100.0, total), F.lit(0.0))


def kpis(screened: DataFrame) -> DataFrame:
    """Transactions screened, frauds flagged, fraud rate and mean 4-place score of flagged rows."""
    flagged_score = F.when(F.col("is_fraud"), F.round("fraud_score", 4))
    return (screened.agg(F.count(F.lit(1)).alias("total_transactions"),
                         F.count_if(F.col("is_fraud")).alias("total_frauds"),
                         F.avg(flagged_score).alias("_avg"))
            .select("total_transactions", "total_frauds",
                    fraud_rate(F.col("total_transactions"), F.col("total_frauds")).alias("fraud_rate"),
                    F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_alert_score")))


def daily_summary(screened: DataFrame) -> DataFrame:
    """Transactions, frauds and flagged money per UTC day, country and currency; NULL is a group of its own.

    Amounts that are NULL, NaN or infinite are left out of the money.
    """
    amount = F.col("amount")
    flagged = F.when(F.col("is_fraud") & ~F.isnan(amount) & (F.abs(amount) != float("inf")), amount)
    return (screened.groupBy(F.date_from_unix_date(utc_day_number(F.col("timestamp")).cast("int")).alias("day"),
                             "country", "currency")
            .agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if(F.col("is_fraud")).alias("total_frauds"),
                 F.coalesce(F.sum(flagged), F.lit(0.0)).alias("flagged_amount"))
            .select("day", "country", "currency", "total_transactions", "total_frauds",
                    fraud_rate(F.col("total_transactions"), F.col("total_frauds")).alias("fraud_rate"),
                    "flagged_amount"))


def score_bin(bins: int = HISTOGRAM_BINS):
    """The number of a score's bin over [0, 1], the last bin closed; NULL for NULL scores and those outside."""
    score = F.col("fraud_score")
    return F.when(score.between(0.0, 1.0), F.least(F.floor(score * float(bins)), F.lit(bins - 1)).cast("int"))


def alert_summary(alert_rows: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Alerts, scored alerts and their score total per type and score bin.

    One pass over the alerts that the mean score, the counts per type and the histogram all follow from.
    """
    return (alert_rows.groupBy("fraud_type", score_bin(bins).alias("bin"))
            .agg(F.count(F.lit(1)).alias("alert_count"), F.count("fraud_score").alias("scored_count"),
                 F.sum("fraud_score").alias("score_total")))


def mean_score_of_summary(summary: DataFrame) -> DataFrame:
    """:func:`mean_alert_score` from an :func:`alert_summary`."""
    mean = F.try_divide(F.sum("score_total"), F.sum("scored_count"))
    return summary.agg(F.coalesce(F.sum("alert_count"), F.lit(0)).alias("alert_count"),
                       F.coalesce(mean, F.lit(0.0)).alias("avg_score"))


def mean_alert_score(alert_rows: DataFrame) -> DataFrame:
    """Number of alerts and the mean of their non-NULL scores (0.0 when none)."""
    return alert_rows.agg(F.count(F.lit(1)).alias("alert_count"),
                          F.coalesce(F.avg("fraud_score"), F.lit(0.0)).alias("avg_score"))


def type_label(fraud_types: DataFrame, alert_rows: DataFrame) -> DataFrame:
    """Attach '<code> — <label>' to each alert's type.

    Matching is exact. Unknown codes are their own label and NULL is labelled
    ML_DETECTED. The dictionary holds each code once. Spark broadcasts it
    when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles otherwise, so no unchecked side is broadcast.
    """
    labels = fraud_types.select(F.col("type_code"), F.col("label"))
    joined = alert_rows.join(labels, alert_rows["fraud_type"] == labels["type_code"], "left")
    return joined.withColumn(
        "type_label",
        F.when(F.col("fraud_type").isNull(), F.lit(ML_DETECTED))
        .otherwise(F.concat(F.col("fraud_type"), F.lit(" — "), F.coalesce(F.col("label"), F.col("fraud_type"))))
    ).drop("type_code", "label")


def alerts_by_type(alert_rows: DataFrame, fraud_types: DataFrame | None = None) -> DataFrame:
    """Alerts per non-NULL type with each type's share of them; types compared exactly."""
    return type_shares(alert_rows.groupBy("fraud_type").agg(F.count(F.lit(1)).alias("alert_count")), fraud_types)


def type_shares(counted: DataFrame, fraud_types: DataFrame | None = None) -> DataFrame:
    """As :func:`alerts_by_type`, from rows that hold an ``alert_count`` for a ``fraud_type``."""
    grouped = (counted.filter(F.col("fraud_type").isNotNull())
               .groupBy("fraud_type").agg(F.sum("alert_count").alias("alert_count")))
    # The total is summed from the per-type counts, so the subquery and the
    # main query share one aggregation exchange and the input is read once.
    total = grouped.agg(F.sum("alert_count")).scalar()
    counts = grouped.withColumn("share", F.col("alert_count") / total)
    if fraud_types is None:
        return counts
    return type_label(fraud_types, counts).select("fraud_type", "alert_count", "share", "type_label")


def score_histogram(alert_rows: DataFrame, bins: int = HISTOGRAM_BINS, threshold: float = 0.7) -> DataFrame:
    """Alert scores in ``bins`` equal bins over [0, 1], the last bin closed; empty bins included.

    NULL scores and scores outside [0, 1] are left out. ``above_threshold``
    marks bins whose lower edge is at least the threshold.
    """
    binned = alert_rows.groupBy(score_bin(bins).alias("bin")).agg(F.count(F.lit(1)).alias("alert_count"))
    return histogram_of_bins(binned, bins, threshold)


def histogram_of_bins(counted: DataFrame, bins: int = HISTOGRAM_BINS, threshold: float = 0.7) -> DataFrame:
    """As :func:`score_histogram`, from rows that hold an ``alert_count`` for a ``bin``."""
    binned = counted.filter("bin IS NOT NULL").groupBy("bin").agg(F.sum("alert_count").alias("alert_count"))
    spark = counted.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # Both sides hold at most ``bins`` rows after the aggregation.
    return (all_bins.join(F.broadcast(binned), "bin", "left")
            .select("bin", (F.col("bin") / float(bins)).alias("lower"),
                    ((F.col("bin") + 1) / float(bins)).alias("upper"),
                    F.coalesce(F.col("alert_count"), F.lit(0)).cast("long").alias("alert_count"),
                    ((F.col("bin") / float(bins)) >= F.lit(threshold)).alias("above_threshold")))


def score_quantiles(alert_rows: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate score percentiles per type and over all alerts ('ALL').

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches, so a hot type costs no more memory than a rare one.
    Each result is a score present in its group, with a rank error of at most
    1/accuracy of the group size. Alerts with NULL type count only in 'ALL'.
    """
    scored = alert_rows.filter(F.col("fraud_score").isNotNull())
    rolled = (scored.rollup("fraud_type")
              .agg(F.grouping("fraud_type").alias("_all"),
                   F.count(F.lit(1)).alias("alert_count"),
                   F.percentile_approx("fraud_score", list(quantiles), accuracy).alias("_q")))
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return (rolled.filter((F.col("_all") == 1) | F.col("fraud_type").isNotNull())
            .select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("fraud_type")).alias("fraud_type"),
                    "alert_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def of_types(alert_rows: DataFrame, types: Sequence[str] | None = FRAUD_CODES) -> DataFrame:
    """Alerts whose type is one of ``types`` exactly, plus untyped alerts; empty or None means all."""
    if not types:
        return alert_rows
    return alert_rows.filter(F.col("fraud_type").isin(list(types)) | F.col("fraud_type").isNull())


def min_score(alert_rows: DataFrame, minimum: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Alerts scoring at least ``minimum``; NULL scores are dropped."""
    return alert_rows.filter(F.col("fraud_score") >= F.lit(minimum))


def newest_entries(log: DataFrame, n: int = REPORT_WINDOW) -> DataFrame:
    """The n newest stored entries by (pushed_at, entry_id), valid or not."""
    return log.orderBy(F.col("pushed_at").desc(), F.col("entry_id").desc()).limit(n)


def report_alert_rows(log: DataFrame, decode, types: Sequence[str] | None = FRAUD_CODES,
                      minimum: float = DEFAULT_MIN_SCORE, window: int = REPORT_WINDOW) -> DataFrame:
    """Alerts the report page lists before its display limit.

    Take the newest ``window`` entries first, then decode and filter: the
    page filters what it fetched, so filtering first would differ.
    """
    return min_score(of_types(decode(newest_entries(log, window)), types), minimum)


def display_columns(df: DataFrame, columns: Sequence[str]) -> list:
    """The display columns present in ``df``, in display order, score and amount formatted.

    A column the frame lacks is skipped, so a report renders whatever subset
    of fields its source carries.
    """
    present = set(df.columns)
    shown = []
    for name in columns:
        if name not in present:
            continue
        if name == "fraud_score":
            shown.append(score_text(F.col(name)).alias(name))
        elif name == "amount":
            shown.append(money_text(F.col(name)).alias(name))
        else:
            shown.append(F.col(name))
    return shown


def alert_report(report_rows: DataFrame, rows: int = ALERT_REPORT_ROWS) -> DataFrame:
    """The newest ``rows`` report alerts, score and amount formatted for reading."""
    newest = report_rows.orderBy(F.col("pushed_at").desc(), F.col("entry_id").desc()).limit(rows)
    return newest.select("entry_id", *display_columns(newest, ALERT_REPORT_COLUMNS))


def feed_report(feed: DataFrame, rows: int = FEED_REPORT_ROWS, order: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """The newest ``rows`` feed records in the display columns, formatted for reading."""
    newest = feed.orderBy(*[F.col(c).desc() for c in order]).limit(rows)
    return newest.select(*order, *display_columns(newest, FEED_REPORT_COLUMNS))
