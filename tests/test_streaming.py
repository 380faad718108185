"""The streaming screen: several micro-batches, restarts and replays equal one batch pass."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, tables_dir
from txsentry.plans.streams import run_topic_screen
from txsentry.schema import TOPIC_KEY
from txsentry.sources.tables import read_messages
from txsentry.sources.topic import dedup_landed, read_topic_stream
from txsentry.streaming.topic_screen import TopicScreen, screen_topic, topic_alerts

SCALE = "sf0.001"
FILES = 4


def bag(df, columns):
    return sorted(tuple(normalise(v) for v in row) for row in df.select(*columns).collect())


@pytest.fixture(scope="module")
def landed_folder(spark):
    """The whole landed topic split into files by topic partition, so a stream sees several micro-batches."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="txsentry-landed-")
    messages = read_messages(spark, tables_dir(SCALE))
    partitions = sorted(r.kafka_partition for r in messages.select("kafka_partition").distinct().collect())
    groups = [partitions[i::FILES] for i in range(FILES)]
    for i, group in enumerate(groups):
        messages.filter(F.col("kafka_partition").isin(group)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


@pytest.fixture(scope="module")
def expected(spark):
    """One batch pass over the whole topic."""
    feed = dedup_landed(screen_topic(read_messages(spark, tables_dir(SCALE))))
    return feed


def test_stream_with_restarts_equals_batch(spark, landed_folder, expected, scratch):
    run_dir = f"{scratch}/run"
    screen = TopicScreen(spark, run_dir)
    source = read_topic_stream(spark, f"{landed_folder}/*", files_per_trigger=1)
    # First start: process two files, then stop.
    query = screen.start(source, processing_time="50 milliseconds")
    while len(screen.committed()) < 2:
        query.awaitTermination(0.2)
    query.stop()
    first_stats = screen.stats().collect()[0]
    committed_before = len(screen.committed())
    # Restart the same run: it resumes and finishes the rest (Spark may group
    # the remaining files into fewer micro-batches than files).
    query = screen.start(source, available_now=True)
    query.awaitTermination()
    assert len(screen.committed()) >= committed_before
    cols = ["kafka_partition", "kafka_offset", "transaction_id", "amount", "fraud_score", "fraud_type", "is_fraud",
            "is_malformed"]
    assert bag(screen.history(), cols) == bag(expected, cols)
    alert_cols = ["kafka_partition", "kafka_offset", "alert_id", "fraud_type", "fraud_score"]
    assert bag(screen.alerts(), alert_cols) == bag(topic_alerts(expected), alert_cols)
    stats = screen.stats().collect()[0]
    assert stats.total_transactions == expected.count()
    assert stats.total_frauds == expected.filter("is_fraud").count()
    assert stats.pipeline_start == first_stats.pipeline_start
    assert stats.pipeline_start <= stats.last_update
    newest = expected.orderBy(F.desc("broker_ts"), F.desc("kafka_partition"), F.desc("kafka_offset")).limit(200)
    assert bag(screen.latest_feed(), ["kafka_partition", "kafka_offset"]) == bag(newest, ["kafka_partition",
                                                                                          "kafka_offset"])
    by_type = {r.fraud_type: r.alert_count for r in screen.alerts_by_type().collect()}
    want = {r.fraud_type: r["count"] for r in topic_alerts(expected).groupBy("fraud_type").count().collect()}
    assert by_type == want


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    messages = read_messages(spark, tables_dir(SCALE))
    records = dedup_landed(screen_topic(messages))
    cut = records.agg(F.percentile_approx("broker_ts", 0.5)).collect()[0][0]
    first = records.filter(F.col("broker_ts") <= cut)
    second = records.filter(F.col("broker_ts") > cut)
    screen = TopicScreen(spark, f"{scratch}/run")
    screen.process_batch(first, 0)
    screen.process_batch(second, 1)
    before = (bag(screen.history(), ["kafka_partition", "kafka_offset"]), screen.counters().collect(),
              bag(screen.latest_alerts(), ["kafka_partition", "kafka_offset"]),
              sorted(screen.alerts_by_type().collect()))
    screen.process_batch(second, 1)
    after = (bag(screen.history(), ["kafka_partition", "kafka_offset"]), screen.counters().collect(),
             bag(screen.latest_alerts(), ["kafka_partition", "kafka_offset"]),
             sorted(screen.alerts_by_type().collect()))
    assert before == after
    assert before[1][0].total_transactions == records.count()


def test_new_run_starts_from_zero(spark, scratch):
    screen = TopicScreen(spark, f"{scratch}/fresh")
    row = screen.stats().collect()[0]
    assert (row.total_transactions, row.total_frauds, row.pipeline_start, row.last_update) == (0, 0, None, None)
    assert screen.latest_feed().count() == 0 and screen.alerts_by_type().count() == 0


def test_landed_copies_count_once_in_the_stream(spark):
    screen = run_topic_screen(spark, tables_dir(SCALE))
    distinct = read_messages(spark, tables_dir(SCALE)).select(*TOPIC_KEY).distinct().count()
    assert screen.history().count() == distinct
    assert screen.counters().collect()[0].total_transactions == distinct


def test_records_stream_with_restart_and_replay_equals_batch(spark, scratch):
    from txsentry.operators.alerts import direct_path_alerts, direct_path_feed
    from txsentry.sources.tables import read_records
    from txsentry.streaming.records_screen import RecordsScreen

    records = read_records(spark, tables_dir(SCALE))
    cuts = records.agg(F.percentile_approx("arrival_seq", [0.33, 0.66])).collect()[0][0]
    folder = f"{scratch}/records"
    bounds = [None, *cuts, None]
    for i in range(3):
        part = records
        if bounds[i] is not None:
            part = part.filter(F.col("arrival_seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("arrival_seq") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    source = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    screen = RecordsScreen(spark, f"{scratch}/run")
    query = screen.start(source, processing_time="50 milliseconds")
    while len(screen.committed()) < 1:
        query.awaitTermination(0.2)
    query.stop()
    query = screen.start(source, available_now=True)
    query.awaitTermination()
    expected_feed = direct_path_feed(records)
    expected = direct_path_alerts(expected_feed)
    cols = ["arrival_seq", "alert_id", "fraud_type", "fraud_score", "amount"]
    empty = direct_path_alerts(direct_path_feed(records.limit(0)))
    assert bag(screen.alerts(empty), cols) == bag(expected, cols)
    stats = screen.stats().collect()[0]
    assert stats.total_transactions == records.count() and stats.total_frauds == expected.count()
    newest = [r.arrival_seq for r in expected_feed.orderBy(F.desc("arrival_seq")).limit(200).collect()]
    assert sorted(r.arrival_seq for r in screen.latest_feed().collect()) == sorted(newest)
    # Replaying the last micro-batch leaves every output as it was.
    last = screen.last_committed()
    before = (bag(screen.alerts(empty), cols), screen.counters().collect())
    replayed = screen.read_partition(screen.feed(expected_feed.limit(0)).schema, "feed", last)
    screen.process_batch(replayed.drop("batch_id"), last)
    assert (bag(screen.alerts(empty), cols), screen.counters().collect()) == before


def test_hot_record_landed_many_times_counts_once(spark, scratch):
    import datetime as dt

    from txsentry.schema import TOPIC_RECORD
    # Made-up landed records: offset 0 was landed 300 times, the others once.
    value = bytearray(b'{"transaction_id": "t0", "user_id": "U", "amount": 20000.0, "device_fingerprint": "iPad_Air"}')
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hot = [(None, value, "transactions", 0, 0, at, 0)] * 300
    others = [(None, bytearray(b'{"amount": 1.0, "device_fingerprint": "iPad_Air"}'), "transactions", 0, i,
               at + dt.timedelta(seconds=i), 0) for i in range(1, 41)]
    folder = f"{scratch}/landed"
    spark.createDataFrame(hot + others, TOPIC_RECORD).repartition(4).write.parquet(folder)
    # One file at a time: copies come within a micro-batch and in later ones.
    screen = TopicScreen(spark, f"{scratch}/run")
    query = screen.start(read_topic_stream(spark, folder, files_per_trigger=1), available_now=True)
    query.awaitTermination()
    assert len(screen.committed()) == 4
    counters = screen.counters().collect()[0]
    assert (counters.total_transactions, counters.total_frauds) == (41, 1)
    assert [r.alert_id for r in screen.alerts().select("alert_id").collect()] == ["t0"]
