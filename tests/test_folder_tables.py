"""Tables stored as folders of part files, empty outputs, replay of published messages, and hard text."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import tables_dir
from tests.rows import record, records_frame
from txsentry.operators.profiles import build_profiles
from txsentry.operators.scoring import PythonModelScorer
from txsentry.plans import streams
from txsentry.sources.profiles import parse_category_list
from txsentry.sources.sinks import export_csv, read_csv_export, to_messages
from txsentry.sources.topic_folder import TopicFolder
from txsentry.sources.topic import decode_messages, read_topic_stream
from txsentry.streaming.topic_screen import TopicScreen


@pytest.fixture()
def part_files(spark, scratch):
    for name in ("tx_messages", "tx_records", "fraud_types"):
        spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [streams.stream_counters, streams.stream_records_screen])
def test_streams_read_folders_as_files(spark, part_files, job):
    expected = sorted(map(str, job(spark, tables_dir("sf0.001")).collect()))
    assert expected and sorted(map(str, job(spark, part_files).collect())) == expected


def test_published_messages_stream_back_without_alerts(spark, scratch):
    quiet = dict(amount=10.0, transaction_type="PAYMENT", merchant_category="home", device_fingerprint="iPad_Air",
                 ip_address="10.0.0.1", timestamp=dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc))
    topic = TopicFolder(spark, f"{scratch}/topic")
    topic.publish(to_messages(records_frame(spark, [record(i, **quiet) for i in range(5)])))
    screen = TopicScreen(spark, f"{scratch}/run")
    screen.start(topic.stream(), available_now=True).awaitTermination()
    assert screen.history().count() == 5
    assert screen.alerts().count() == 0


@pytest.mark.parametrize("text", ["{'user_id': 'U'}", '{"user_id": "U"} garbage', '{"user_id": "U"}{"user_id": "V"}',
                                  '{"user_id": "U"}}', '{"timestamp": "12:00:00Z"}'])
def test_text_that_is_no_single_object_is_malformed(spark, text):
    # Deliberately corrupted messages.
    row = spark.createDataFrame([(text,)], "value string").select(F.encode("value", "UTF-8").alias("msg_value"))
    found = decode_messages(row.withColumns({"topic": F.lit("t"), "kafka_partition": F.lit(0), "msg_key": F.lit(None),
                                             "kafka_offset": F.lit(0), "broker_ts": F.current_timestamp()})).first()
    assert found.is_malformed and found.user_id is None and found.timestamp is None


def test_csv_export_keeps_text_exactly(spark, scratch):
    texts = [" padded ", "two\nlines", 'a "quote"', "back\\slash", '\\"', "", None, "a,b"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    back = read_csv_export(spark, export_csv(df, scratch), df.schema)
    assert [row.text for row in back.orderBy("i").collect()] == texts


def test_huge_amounts_stay_in_the_mean(spark):
    rows = [record(i, user_id=user, amount=amount) for i, (user, amount) in enumerate(
        [("A", 1e27), ("A", 10.0), ("B", 6e25), ("B", 6e25), ("B", 6e25), ("C", 1.0), ("C", 2.0)])]
    found = {r.user_id: r.avg_amount for r in build_profiles(records_frame(spark, rows)).collect()}
    assert found == {"A": pytest.approx(5e26), "B": pytest.approx(6e25), "C": 1.5}


def test_long_category_text_parses(spark):
    text = '["' + "x" * 100_000 + '", "b"]'
    found = spark.createDataFrame([(text,)], "t string").select(parse_category_list(F.col("t")).alias("t")).first().t
    assert found == ["x" * 100_000, "b"]


class FailsOnThirteen:
    def predict_proba(self, features):
        if (features[:, 0] == 13).any():
            raise ValueError("13")
        return np.full((len(features), 2), 0.5)


@pytest.mark.parametrize("partitions", [1, 4])
def test_one_failing_row_fails_alone(spark, partitions):
    rows = records_frame(spark, [record(i, amount=float(i), latitude=1.0) for i in range(100)]).coalesce(1)
    scored = PythonModelScorer(FailsOnThirteen()).score(rows.repartition(partitions))
    assert scored.filter("score_status = 'model_error'").count() == 1
