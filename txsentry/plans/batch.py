"""Composite batch jobs: the direct-path screen, publishing, totals and the report page."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import FRAUD_CODES
from txsentry.operators import reports
from txsentry.operators.alerts import DIRECT_ALERT_COLUMNS, direct_path_alerts, direct_path_feed
from txsentry.operators.alerts import feed_records as feed_projection
from txsentry.plans import alert_store
from txsentry.plans.records import screened_records
from txsentry.plans.topic import messages_for_parsing
from txsentry.schema import ALERT, ALERT_COLUMNS, TOPIC_KEY
from txsentry.plans.streams import run_records_screen, run_topic_screen
from txsentry.sources.alert_log import AlertLog, decode_alert_entries
from txsentry.sources.sinks import VersionedOutputs, export_csv, to_messages
from txsentry.sources.tables import read_alert_log, read_fraud_types, read_records
from txsentry.sources.topic import dedup_landed
from txsentry.sources.topic_folder import TopicFolder
from txsentry.streaming.topic_screen import screen_topic
from txsentry.workspace import application_folder, job_folder


def write_records_batch(spark: SparkSession, tables_dir: str, root: str | None = None) -> VersionedOutputs:
    """Screen recorded transactions as the direct path does and write feed, alerts and stats.

    The upstream verdict is merged in (its type outranks the rules, its flag
    is never cleared) and the score test is the inclusive one. The feed is
    written first; alerts and counters are derived from the written feed, so
    screening runs once and a lost executor recomputes from stored files.
    The three tables form one new version, visible when all are written.
    """
    outputs = VersionedOutputs(spark, root or job_folder(spark, "records_batch", tables_dir))
    version = outputs.begin()
    feed = outputs.write(version, "feed", direct_path_feed(read_records(spark, tables_dir)))
    outputs.write(version, "alerts", direct_path_alerts(feed))
    outputs.write(version, "stats", reports.counters(feed).withColumn(
        "last_update", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")))
    outputs.complete(version)
    return outputs


def screen_records_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table the direct-path batch screen writes."""
    return write_records_batch(spark, tables_dir).read("alerts").select(*DIRECT_ALERT_COLUMNS)


def publish_records_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded transactions as keyed JSON messages, published onto a topic folder that a stream can read."""
    topic = TopicFolder(spark, job_folder(spark, "published", tables_dir))
    published = topic.publish(to_messages(read_records(spark, tables_dir)))
    return topic.read([published]).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def screen_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened and flagged totals of the topic, the recorded transactions, and both.

    The two one-row totals are rolled up by source, so the 'all' row comes
    from the same pass instead of screening each source twice.
    """
    topic_flags = dedup_landed(screen_topic(messages_for_parsing(spark, tables_dir)).select(*TOPIC_KEY, "is_fraud"))
    topic_totals = reports.counters(topic_flags).withColumn("source", F.lit("topic"))
    record_totals = reports.counters(screened_records(spark, tables_dir)).withColumn("source", F.lit("records"))
    rolled = (topic_totals.unionByName(record_totals).rollup("source")
              .agg(F.sum("total_transactions").cast("long").alias("total_transactions"),
                   F.sum("total_frauds").cast("long").alias("total_frauds")))
    return rolled.select(F.coalesce(F.col("source"), F.lit("all")).alias("source"), "total_transactions",
                         "total_frauds",
                         reports.fraud_rate(F.col("total_transactions"), F.col("total_frauds")).alias("fraud_rate"))


def write_daily_summary(spark: SparkSession, tables_dir: str, table: str, day: dt.date | None = None) -> None:
    """Write the daily summary to the folder ``table``, one partition per day, or only that of ``day``.

    Days with transactions are replaced, other days stay as they are.
    """
    screened = screened_records(spark, tables_dir)
    if day is not None:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        screened = screened.filter((F.col("timestamp") >= F.lit(start))
                                   & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))
    (reports.daily_summary(screened).repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def daily_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds and flagged money per day, country and currency, read back from the written table."""
    table = f"{job_folder(spark, 'daily_summary', tables_dir)}/{uuid.uuid4().hex}"
    write_daily_summary(spark, tables_dir, table)
    shape = reports.daily_summary(screened_records(spark, tables_dir))
    return spark.read.schema(shape.schema).parquet(table).select(*shape.columns)


def push_alerts(spark: SparkSession, tables_dir: str) -> AlertLog:
    """Push the alerts that both screens have raised since the last push onto the alert log."""
    log = AlertLog(spark, application_folder(spark, "alert_log", tables_dir), read_alert_log(spark, tables_dir))
    screens = {"topic": run_topic_screen(spark, tables_dir), "records": run_records_screen(spark, tables_dir)}
    empty = spark.createDataFrame([], ALERT)
    done = log.pushed()
    for source, screen in screens.items():
        last, before = screen.last_committed(), done.get(source, -1)
        if last is not None and last > before:
            log.push(screen.committed_rows("alerts", empty, after=before, upto=last), source, before, last)
    return log


def push_alerts_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert log after a push of the alerts of both screens, decoded."""
    return decode_alert_entries(push_alerts(spark, tables_dir).read())


def _section(name: str, df: DataFrame, position) -> DataFrame:
    return df.select(F.lit(name).alias("section"), position.cast("long").alias("position"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("content"))


def dashboard_refresh(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = FRAUD_CODES,
                      minimum: float = reports.DEFAULT_MIN_SCORE) -> DataFrame:
    """One refresh of the report page, every panel as rows of (section, position, JSON content).

    Panels: KPIs of the screened transactions, mean stored-alert score, alerts
    per type, score histogram, alert report, feed report and the CSV export.
    ``types`` and ``minimum`` filter the alert report and its export. Of the alert
    log, only files new since the last refresh are decoded, into a summary by type
    and score bin; the report takes its newest entries apart. Every panel is bounded (one row, 30 bins, 50 or 30
    report rows, one row per alert type), so the result stays small whatever the
    input size.
    """
    folder = f"{job_folder(spark, 'dashboard', tables_dir)}/{uuid.uuid4().hex}"
    screened = screened_records(spark, tables_dir)
    summary = alert_store.stored_summary(spark, tables_dir)
    alert_store.report_rows(spark, tables_dir, types, minimum).write.parquet(f"{folder}/report")
    report_rows = spark.read.parquet(f"{folder}/report")
    export_path = export_csv(report_rows.select(*ALERT_COLUMNS), f"{folder}/export")
    export = spark.range(1).select(F.lit(export_path).alias("csv_path"))
    panels = [
        _section("kpis", reports.kpis(screened), F.lit(0)),
        _section("mean_alert_score", reports.mean_score_of_summary(summary), F.lit(0)),
        _section("alerts_by_type", reports.type_shares(summary, read_fraud_types(spark, tables_dir)), F.lit(0)),
        _section("score_histogram", reports.histogram_of_bins(summary), F.col("bin")),
        _section("alert_report", reports.alert_report(report_rows), F.col("entry_id")),
        _section("feed_report", reports.feed_report(feed_projection(screened)), F.col("arrival_seq")),
        _section("csv_export", export, F.lit(0)),
    ]
    result = panels[0]
    for panel in panels[1:]:
        result = result.unionByName(panel)
    return result
