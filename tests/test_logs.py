"""Logs that grow by parts: topics kept as folders, the alert log, and the offsets a stream has seen."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import tables_dir
from tests.rows import record, records_frame
from txsentry.plans import batch, records, streams
from txsentry.sources.alert_log import AlertLog
from txsentry.sources.append_log import AppendLog
from txsentry.sources.sinks import to_messages
from txsentry.sources.topic_folder import TopicFolder
from txsentry.streaming import seen_offsets
from txsentry.streaming.topic_screen import TopicScreen

QUIET = {"device_fingerprint": "iPad_Air"}


def test_parts_are_numbered_on_and_added_once(spark, scratch):
    log = AppendLog(spark, f"{scratch}/log")
    rows = spark.range(100).select((F.col("id") % 3).alias("kind"), F.lit("x").alias("text")).repartition(7)
    assert log.append("one", rows, number="n", group="kind", first=5)
    assert not log.append("one", rows, number="n", group="kind", first=5)
    assert log.append("none", rows.limit(0), number="n", group="kind", first=5)
    assert log.append("two", rows.filter("kind < 2"), number="n", group="kind", first=5)
    found = log.read("kind bigint, text string, n bigint")
    by_kind = {kind: sorted(r.n for r in found.collect() if r.kind == kind) for kind in range(3)}
    assert by_kind == {0: list(range(5, 73)), 1: list(range(5, 71)), 2: list(range(5, 38))}
    assert log.read("kind bigint, text string, n bigint", ["two"]).count() == 67


def test_a_part_left_before_its_place_is_completed(spark, scratch, monkeypatch):
    log = AppendLog(spark, f"{scratch}/log")
    monkeypatch.setattr(AppendLog, "_place", lambda self, entry: (_ for _ in ()).throw(KeyboardInterrupt))
    try:
        log.append("one", spark.range(3).toDF("x"), number="n")
    except KeyboardInterrupt:
        pass
    monkeypatch.undo()
    again = AppendLog(spark, f"{scratch}/log")
    assert not again.append("one", spark.range(3).toDF("x"), number="n")
    assert again.read("x bigint, n bigint").count() == 3


def test_two_publishes_stream_back_in_full(spark, scratch):
    topic, screen = TopicFolder(spark, f"{scratch}/topic", partitions=2), TopicScreen(spark, f"{scratch}/run")
    for first in (0, 10):
        rows = records_frame(spark, [record(i, user_id=f"U{i % 4}", **QUIET) for i in range(first, first + 10)])
        for _ in range(2):  # repeated under its name, a publish adds nothing
            topic.publish(to_messages(rows), name=f"from-{first}")
            screen.start(topic.stream(), available_now=True).awaitTermination()
        assert screen.history().count() == first + 10
    found = screen.history().select("kafka_partition", "kafka_offset").collect()
    for partition in {r.kafka_partition for r in found}:
        offsets = sorted(r.kafka_offset for r in found if r.kafka_partition == partition)
        assert offsets == list(range(len(offsets)))
    assert screen.read_snapshot("seen", screen.last_committed()).count() == len({r.kafka_partition for r in found})


def test_offset_ranges_as_sets(spark, monkeypatch):
    monkeypatch.setattr(seen_offsets, "BLOCK", 8)
    random = __import__("random").Random(3)
    seen, ranges = set(), spark.createDataFrame([], seen_offsets.RANGES)
    for _ in range(3):
        batch_keys = [("t", random.randrange(2), random.randrange(60)) for _ in range(40)]
        rows = spark.createDataFrame(batch_keys, "topic string, kafka_partition int, kafka_offset bigint")
        new = {tuple(r) for r in seen_offsets.unseen(rows, ranges).collect()}
        assert new == set(batch_keys) - seen
        seen |= set(batch_keys)
        merged = seen_offsets.merge_ranges(ranges.unionByName(seen_offsets.offset_ranges(rows))).collect()
        assert {("t", r.kafka_partition, n) for r in merged for n in range(r.first_offset, r.last_offset + 1)} == seen
        assert len(merged) == sum((t, p, n - 1) not in seen for t, p, n in seen)
        ranges = spark.createDataFrame(merged, seen_offsets.RANGES)


def test_a_topic_in_many_files_runs_in_bounded_batches(spark, scratch):
    messages = spark.read.parquet(f"{tables_dir('sf0.001')}/tx_messages.parquet")
    messages.repartition(12).write.parquet(f"{scratch}/tables/tx_messages.parquet")
    screen = streams.run_topic_screen(spark, f"{scratch}/tables", f"{scratch}/run", files_per_trigger=5)
    assert len(screen.committed()) == 3
    assert screen.history().count() == messages.select("topic", "kafka_partition", "kafka_offset").distinct().count()


def test_a_push_writes_new_alerts_only(spark, scratch):
    stored = spark.createDataFrame([(7, dt.datetime(2026, 3, 1), "not an alert")], "entry_id bigint, pushed_at timestamp, payload string")
    log = AlertLog(spark, f"{scratch}/log", stored)
    alerts = records.alerts(spark, tables_dir("sf0.001")).limit(10)
    assert log.push(alerts, "topic", -1, 0) and not log.push(alerts, "topic", -1, 0)
    assert log.pushed() == {"topic": 0}
    assert sorted(r.entry_id for r in log.read().collect()) == [*range(7, 18)]
    parts = [name for name in os.listdir(f"{scratch}/log/parts")]
    assert parts == ["topic-0-0"] and spark.read.parquet(f"{scratch}/log/parts/topic-0-0").count() == 10


def test_replayed_records_keep_their_screening(spark):
    folder = tables_dir("odd")
    columns = ["transaction_id", "user_id", "currency", "fraud_score", "fraud_type", "is_fraud", "timestamp"]
    infinite = F.coalesce(F.abs("amount") == float("inf"), F.lit(False))
    for _ in range(2):
        found = streams.replay_records_through_topic(spark, folder)
        assert found.select("kafka_partition", "kafka_offset").distinct().count() == found.count()
        want = records.feed_records(spark, folder)
        assert found.count() == want.count()
        left = want.filter(~infinite).select(*columns)
        assert left.exceptAll(found.select(*columns)).count() == 0


def test_pushed_alerts_reach_the_log_once(spark):
    folder = tables_dir("odd")
    first = batch.push_alerts(spark, folder).read().count()
    assert batch.push_alerts(spark, folder).read().count() == first
