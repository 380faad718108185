"""Profiles updated from new transactions only, and tables of which only changed parts are written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, tables_dir
from tests.rows import record, records_frame
from txsentry.operators.profile_state import merge_summaries, profiles_of, summarise
from txsentry.operators.profiles import DEFAULT_AS_OF, build_profiles
from txsentry.plans import profiles, streams
from txsentry.sources.parted_table import PartedTable, bucket_of
from txsentry.sources.tables import read_messages, read_records
from txsentry.sources.topic import dedup_landed, decode_messages, read_topic_stream
from txsentry.schema import TOPIC_KEY
from txsentry.streaming.user_profiles import UserProfiles


def rows_of(df):
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=str)


@pytest.mark.parametrize("parts", [1, 5])
def test_merged_summaries_give_the_profiles_of_all_transactions(spark, parts):
    records = read_records(spark, tables_dir("odd"))
    summary = summarise(records.filter("false"), DEFAULT_AS_OF)
    for part in range(parts):
        some = records.filter(F.pmod("arrival_seq", F.lit(parts)) == part)
        summary = merge_summaries(summary, summarise(some, DEFAULT_AS_OF))
        summary = spark.createDataFrame(summary.collect(), summary.schema)
    assert rows_of(profiles_of(summary, DEFAULT_AS_OF)) == rows_of(build_profiles(records))


def test_equal_huge_amounts_have_no_deviation(spark):
    frames = [records_frame(spark, [record(i, amount=amount) for i in range(3)]) for amount in (1e15 + 0.1, 1e15 + 0.1)]
    merged = merge_summaries(*[summarise(frame, DEFAULT_AS_OF) for frame in frames])
    found = profiles_of(merged, DEFAULT_AS_OF).first()
    assert found.std_amount == 0.0 and found.total_transactions == 6


def expected_profiles(spark, scale):
    decoded = dedup_landed(decode_messages(read_messages(spark, tables_dir(scale)), keep=TOPIC_KEY))
    return build_profiles(decoded.filter("user_id IS NOT NULL"))


def test_streamed_profiles_equal_a_full_build_however_they_arrive(spark, scratch):
    messages = read_messages(spark, tables_dir("sf0.001"))
    messages.repartition(3).write.parquet(f"{scratch}/landed")
    run = UserProfiles(spark, f"{scratch}/run", buckets=4)
    run.start(read_topic_stream(spark, f"{scratch}/landed", files_per_trigger=1)).awaitTermination()
    assert len(run.committed()) == 3
    want = rows_of(expected_profiles(spark, "sf0.001"))
    assert rows_of(run.profiles()) == want
    run.process_batch(messages.limit(50), 2)  # the last micro-batch, replayed by part
    run.process_batch(messages, 2)
    assert rows_of(run.profiles()) == want
    run.process_batch(messages, 3)  # everything landed again
    assert rows_of(run.profiles()) == want


def test_streamed_profiles_of_odd_messages(spark):
    for _ in range(2):
        assert rows_of(streams.stream_user_profiles(spark, tables_dir("odd"))) == rows_of(expected_profiles(spark, "odd"))


def test_only_changed_parts_are_written(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t", spark.createDataFrame([], "id bigint, bucket int").schema, "bucket")
    assert table.read().count() == 0 and table.manifest()["version"] is None
    rows = spark.range(100).withColumn("bucket", bucket_of("id", 4))
    assert sorted(table.differing(rows)) == [0, 1, 2, 3]
    first = table.replace(rows)
    assert table.differing(rows) == []
    one = table.read(parts=[1])
    changed = rows.filter("bucket <> 1").unionByName(rows.filter("bucket = 2"))
    assert sorted(table.differing(changed)) == [1, 2]
    second = table.replace(changed.filter("bucket = 2"), emptied=[1, 2])
    assert sum(second["parts"][name] == first["parts"][name] for name in second["parts"]) == 2
    assert table.read().count() == changed.count() and table.read(first).count() == 100
    assert one.count() == rows.filter("bucket = 1").count()  # a reader that began before still finds its rows
    table.replace(rows.filter("bucket = 2"), version=1, emptied=[1, 2])  # the same version again
    assert table.versions() == [0, 1] and table.read().count() == rows.filter("bucket <> 1").count()


def test_refreshing_unchanged_profiles_writes_nothing(spark, scratch):
    folder = tables_dir("sf0.001")
    before = profiles.refresh_profiles(spark, folder, f"{scratch}/p").manifest()
    assert profiles.refresh_profiles(spark, folder, f"{scratch}/p").manifest() == before
    earlier = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = profiles.refresh_profiles(spark, folder, f"{scratch}/p", as_of=earlier)
    assert table.manifest()["version"] == before["version"] + 1
