"""Jobs that screen the landed topic, or the recorded transactions, as streams.

All jobs of one Spark application over one tables folder share one screening
run per input. Each call resumes that run with an available-now trigger, so
whatever arrived since the last call is screened (the first call screens the
whole input), then reads the run's durable outputs. A run has one
checkpoint, so calls from several threads of the driver take turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.operators.alerts import DIRECT_ALERT_COLUMNS, direct_path_alerts
from txsentry.plans.profiles import parse_stored_profiles
from txsentry.sources.sinks import HadoopFs, to_messages
from txsentry.sources.tables import TX_MESSAGES, read_records, read_records_stream, table_path
from txsentry.sources.topic import FILES_PER_TRIGGER, read_landed_table_stream
from txsentry.sources.topic_folder import TopicFolder
from txsentry.streaming.profile_check import ProfileCheck
from txsentry.streaming.records_screen import RecordsScreen, empty_feed
from txsentry.streaming.topic_screen import ALERT_FIELDS, FEED_FIELDS, ROWS_PER_FILE, TopicScreen
from txsentry.streaming.user_profiles import UserProfiles
from txsentry.workspace import application_folder, run_lock


def landed_topic(spark: SparkSession, tables_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The landed topic as a stream. Only a table that is a single file is dealt out to all cores before parsing."""
    single = HadoopFs(spark, table_path(tables_dir, TX_MESSAGES)).is_file()
    return read_landed_table_stream(spark, tables_dir, files_per_trigger,
                                    int(spark.conf.get("spark.sql.shuffle.partitions")) if single else None)


def run_topic_screen(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> TopicScreen:
    """Bring the screening run of ``tables_dir`` up to date with the landed topic.

    Without ``run_dir`` the run is this application's run for the folder.
    """
    screen = TopicScreen(spark, run_dir or application_folder(spark, "topic_screen", tables_dir))
    with run_lock(f"{screen.run_dir}#query"):
        query = screen.start(landed_topic(spark, tables_dir, files_per_trigger), available_now=True)
        query.awaitTermination()
    return screen


def stream_screen_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert the streaming screen keeps, one per flagged topic record."""
    return run_topic_screen(spark, tables_dir).alerts().select("kafka_partition", "kafka_offset", *ALERT_FIELDS)


def stream_feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record screened once, as the stream's feed history."""
    return run_topic_screen(spark, tables_dir).history().select(
        "kafka_partition", "kafka_offset", "broker_ts", *FEED_FIELDS, "is_malformed")


def stream_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of screened and flagged records after the whole stream."""
    return run_topic_screen(spark, tables_dir).counters()


def stream_latest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 200 newest screened records the live feed keeps."""
    return run_topic_screen(spark, tables_dir).latest_feed().select(
        "kafka_partition", "kafka_offset", "broker_ts", *FEED_FIELDS)


def stream_latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 newest alerts the alert list keeps."""
    return run_topic_screen(spark, tables_dir).latest_alerts().select(
        "kafka_partition", "kafka_offset", "broker_ts", *ALERT_FIELDS)


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters plus when the run started and last processed data."""
    return run_topic_screen(spark, tables_dir).stats()


def stream_alerts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per type kept up to date by the stream, with each type's share."""
    return run_topic_screen(spark, tables_dir).alerts_by_type().select(
        "fraud_type", "alert_count", F.col("share"))


def alerts_per_user_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per user in one-hour windows of event time, to find repeat offenders."""
    return run_topic_screen(spark, tables_dir).alert_windows().drop("is_complete")


def stream_profile_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is unusual about each arriving transaction, by its user's stored profile."""
    check = ProfileCheck(spark, application_folder(spark, "profile_check", tables_dir),
                         parse_stored_profiles(spark, tables_dir))
    with run_lock(f"{check.run_dir}#query"):
        check.start(landed_topic(spark, tables_dir)).awaitTermination()
    return check.checks().drop("topic")


def compact_feed_history(spark: SparkSession, tables_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge the small files of the feed history; records, frauds and files for each UTC day."""
    merged = run_topic_screen(spark, tables_dir).merge_history(rows_per_file)
    return (merged.select("day", "is_fraud", F.input_file_name().alias("file")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_fraud").alias("frauds"),
                 F.count_distinct("file").alias("files")))


def stream_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's profile, kept current as transactions arrive on the topic."""
    run = UserProfiles(spark, application_folder(spark, "user_profiles", tables_dir))
    with run_lock(f"{run.run_dir}#query"):
        run.start(landed_topic(spark, tables_dir)).awaitTermination()
    return run.profiles()


def replay_records(spark: SparkSession, tables_dir: str, root: str, period: str = "week") -> TopicScreen:
    """Publish the recorded transactions period by period of their receipt, and screen each instalment as a stream.

    The topic and the screening run live under ``root``. A period published before is not published again.
    """
    topic, screen = TopicFolder(spark, f"{root}/topic"), TopicScreen(spark, f"{root}/screen")
    records = read_records(spark, tables_dir)
    # In UTC, whatever the session's zone is.
    start = F.date_trunc(period, F.to_utc_timestamp("received_at", F.current_timezone()))
    begins = [row[0] for row in records.select(F.date_format(start, "yyyy-MM-dd'T'HH").alias("start")).distinct().sort("start").collect()]
    with run_lock(f"{screen.run_dir}#query"):
        for begin in begins:
            instalment = records.filter(F.date_format(start, "yyyy-MM-dd'T'HH") == begin)
            topic.publish(to_messages(instalment), name=f"{period}-{begin}")
            screen.start(topic.stream(), available_now=True).awaitTermination()
    return screen


def replay_records_through_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded transaction after a replay through the topic, week by week, as the streaming screen saw it."""
    screen = replay_records(spark, tables_dir, application_folder(spark, "replay", tables_dir))
    return screen.history().select("kafka_partition", "kafka_offset", *[name for name in FEED_FIELDS if name != "latency_ms"])


def run_records_screen(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> RecordsScreen:
    """Bring the direct-path screening run of ``tables_dir`` up to date with the recorded transactions."""
    screen = RecordsScreen(spark, run_dir or application_folder(spark, "records_screen", tables_dir))
    with run_lock(f"{screen.run_dir}#query"):
        query = screen.start(read_records_stream(spark, tables_dir), available_now=True)
        query.awaitTermination()
    return screen


def stream_records_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the continuous direct-path screen keeps, one per flagged arrival."""
    screen = run_records_screen(spark, tables_dir)
    empty = direct_path_alerts(empty_feed(spark, read_records(spark, tables_dir).schema))
    return screen.alerts(empty).select(*DIRECT_ALERT_COLUMNS)
