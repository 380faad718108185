"""What is kept between calls: merged history, summaries of the alert log, and the model of a table."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, tables_dir
from txsentry.operators import reports
from txsentry.plans import alert_store, streams
from txsentry.plans import model as model_jobs
from txsentry.sources.tables import read_messages
from txsentry.streaming.topic_screen import TopicScreen, screen_topic

SCALE = "sf0.001"


def rows_of(df):
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=str)


def test_merging_the_history_changes_no_row(spark, scratch):
    screen = TopicScreen(spark, f"{scratch}/run")
    records = screen_topic(read_messages(spark, tables_dir(SCALE)))
    parts = [records.filter(F.pmod("kafka_offset", F.lit(4)) == i) for i in range(4)]
    assert screen.merge_history().count() == 0
    for i in range(3):
        screen.process_batch(parts[i], i)
    before, reader = rows_of(screen.history()), screen.history()
    merged = screen.merge_history(rows_per_file=100)
    assert rows_of(screen.history()) == before == rows_of(reader)
    days = merged.select("day", F.input_file_name().alias("file")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("file").alias("files")).collect()
    assert all(1 <= day.files <= 1 + day.n // 100 for day in days)
    screen.process_batch(parts[2], 2)  # a merged micro-batch, replayed
    assert rows_of(screen.history()) == before
    screen.process_batch(parts[3], 3)  # the stream goes on
    whole = rows_of(screen.history())
    assert len(whole) == records.select("kafka_partition", "kafka_offset").distinct().count() > len(before)
    assert screen.merge_history().count() == len(whole) and rows_of(screen.history()) == whole


def test_merged_days_add_up_to_the_counters(spark):
    folder = tables_dir("odd")
    days = streams.compact_feed_history(spark, folder).agg(F.sum("records"), F.sum("frauds")).first()
    assert tuple(days) == tuple(streams.stream_counters(spark, folder).first())[:2]


@pytest.mark.parametrize("change", ["more", "fewer"])
def test_only_new_files_of_the_log_are_decoded(spark, scratch, monkeypatch, change):
    log = spark.read.parquet(f"{tables_dir(SCALE)}/alert_log.parquet")
    path = f"{scratch}/tables/alert_log.parquet"
    log.filter("entry_id % 2 = 0").repartition(2).write.parquet(path)
    decoded = []
    decode = alert_store.decode_entries
    monkeypatch.setattr(alert_store, "decode_entries", lambda some: decoded.append(len(some.inputFiles())) or decode(some))

    def check(files_decoded):
        decoded.clear()
        found = alert_store.stored_summary(spark, f"{scratch}/tables")
        want = reports.alert_summary(decode(spark.read.parquet(path)))
        columns = ("fraud_type", "bin", "alert_count", "scored_count")
        total = found.groupBy("fraud_type", "bin").agg(*[F.sum(name).alias(name) for name in columns[2:]])
        assert rows_of(total) == rows_of(want.select(*columns))
        assert decoded[1:] == files_decoded  # the first call only asks for the columns

    check([2])
    check([])
    log.filter("entry_id % 2 = 1").coalesce(1).write.mode("append" if change == "more" else "overwrite").parquet(path)
    check([1])


def test_a_changed_table_gets_a_new_model(spark, scratch, monkeypatch):
    fitted = []
    monkeypatch.setattr(model_jobs, "fit_and_save", lambda spark, tables_dir, path, seed: fitted.append(path))
    monkeypatch.setattr(model_jobs, "load_model", lambda path: path)
    records = spark.read.parquet(f"{tables_dir(SCALE)}/tx_records.parquet").limit(50)
    for times in (1, 2):
        records.coalesce(1).write.mode("append").parquet(f"{scratch}/tables/tx_records.parquet")
        for _ in range(2):
            model_jobs.trained_model(spark, f"{scratch}/tables")
        assert len(set(fitted)) == len(fitted) == times
