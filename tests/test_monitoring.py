"""Profile checks and drift, alert windows, the daily summary, pushed alerts and model validation."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import tables_dir
from tests.rows import at_utc, record, records_frame
from txsentry.operators.model import threshold_report
from txsentry.operators.profiles import check_transactions, profile_drift
from txsentry.operators.reports import daily_summary
from txsentry.plans import alert_store, batch, records, streams, topic
from txsentry.schema import PROFILE
from txsentry.streaming.topic_screen import TopicScreen, screen_topic

SCALE = "sf0.001"
NAN = float("nan")


def profile(user, mean=100.0, std=10.0, country="FR", device="iPad_Air", categories=("home",)):
    return (user, mean, std, country, device, None if categories is None else list(categories), 1, 1, 0, at_utc(0))


def test_drift_flags_only_known_moves(spark):
    stored = spark.createDataFrame([profile("same"), profile("up"), profile("edge"), profile("flat", std=0.0),
                                    profile("gap", country=None, mean=None), profile("gone")], PROFILE)
    current = spark.createDataFrame([profile("same"), profile("up", mean=130.1, country="fr"), profile("edge", mean=70.0),
                                     profile("flat", mean=900.0), profile("gap", device=None), profile("new")], PROFILE)
    found = {r.user_id: r for r in profile_drift(stored, current).collect()}
    assert set(found) == {"same", "up", "edge", "flat", "gap"}
    assert found["up"].amount_moved and found["up"].country_changed and not found["up"].device_changed
    assert found["edge"].amount_deviation == -3.0
    assert [u for u, r in found.items() if r.has_moved] == ["up"]
    assert found["flat"].amount_deviation is None and found["gap"].amount_deviation is None


def test_transactions_checked_against_profiles(spark):
    profiles = spark.createDataFrame([profile("A"), profile("B", std=None, country=None, categories=())], PROFILE)
    rows = [("t", 0, 0, "all", "A", 131.0, "ES", "iPhone_14", "travel"), ("t", 0, 1, "none", "A", 130.0, "FR", "iPad_Air", "home"),
            ("t", 0, 2, "nulls", "A", NAN, None, None, None), ("t", 0, 3, "bare", "B", 9e9, "ES", "iPad_Air", "travel"),
            ("t", 0, 4, "unknown", "a", 9e9, "ES", "x", "travel")]
    arrived = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, transaction_id string, "
                                          "user_id string, amount double, country string, device_fingerprint string, "
                                          "merchant_category string")
    found = {r.transaction_id: r for r in check_transactions(arrived, profiles).collect()}
    assert found["all"].deviations == ["AMOUNT", "COUNTRY", "DEVICE", "CATEGORY"]
    assert all(found[name].deviations == [] for name in ("none", "nulls", "bare", "unknown"))
    assert found["bare"].has_profile and not found["unknown"].has_profile


def test_stream_checks_each_known_user_record_once(spark):
    folder = tables_dir(SCALE)
    decoded = topic.decode_transactions(spark, folder).filter("user_id IS NOT NULL")
    keys = {(r.kafka_partition, r.kafka_offset) for r in decoded.collect()}
    for _ in range(2):  # the second call finds nothing new
        found = [(r.kafka_partition, r.kafka_offset) for r in streams.stream_profile_check(spark, folder).collect()]
        assert len(found) == len(keys) and set(found) == keys


def test_late_alerts_raise_a_complete_window(spark, scratch):
    # Made-up messages: three alerts of one user, the last one arriving a batch late.
    def landed(offset, at):
        value = f'{{"user_id": "U", "amount": 20000.0, "device_fingerprint": "iPad_Air", "timestamp": "{at}"}}'
        return (None, bytearray(value.encode()), "transactions", 0, offset, at_utc(12), 0)

    from txsentry.schema import TOPIC_RECORD
    screen = TopicScreen(spark, f"{scratch}/run")
    batches = [[landed(0, "2026-03-10T10:00:00Z"), landed(1, "2026-03-10T13:30:00Z")], [landed(2, "2026-03-10T10:59:59Z")]]
    for number, rows in enumerate(batches):
        screen.process_batch(screen_topic(spark.createDataFrame(rows, TOPIC_RECORD)), number)
        windows = {r.start: r for r in screen.alert_windows().withColumn(
            "start", F.unix_timestamp("window_start")).collect()}
        ten = windows[int(at_utc(10).timestamp())]
        assert ten.alert_count == number + 1 and ten.is_complete
        assert not windows[int(at_utc(13).timestamp())].is_complete


def test_alert_windows_equal_a_count_of_alerts(spark):
    folder = tables_dir(SCALE)
    alerts = streams.stream_screen_topic(spark, folder).withColumn("at", F.unix_timestamp("timestamp")).collect()
    want = Counter((r.at // 3600 * 3600, r.user_id) for r in alerts if r.at is not None and r.user_id is not None)
    windows = streams.alerts_per_user_window(spark, folder).withColumn("at", F.unix_timestamp("window_start"))
    assert {(r.at, r.user_id): r.alert_count for r in windows.collect()} == dict(want)


def test_daily_summary_groups_and_money(spark):
    rows = [record(1, amount=20000.0, timestamp=at_utc(0)), record(2, amount=NAN, device_fingerprint=None),
            record(3, amount=5.0), record(4, currency=None, timestamp=None, device_fingerprint=None, amount=float("inf"))]
    screened = records.screen(records.records_as_transactions(records_frame(spark, rows)), records.STAND_IN_FOREST)
    found = {r.day: r for r in daily_summary(screened).collect()}
    day = found[dt.date(2026, 3, 10)]
    assert (day.total_transactions, day.total_frauds, day.flagged_amount) == (3, 2, 20000.0)
    assert found[None].flagged_amount == 0.0 and found[None].currency is None and found[None].fraud_rate == 100.0


def test_one_day_recomputed_alone(spark, scratch):
    folder, table = tables_dir(SCALE), f"{scratch}/summary"
    batch.write_daily_summary(spark, folder, table)
    before = sorted(map(str, spark.read.parquet(table).collect()))
    files = set(spark.read.parquet(table).inputFiles())
    day = spark.read.parquet(table).agg(F.max("day")).first()[0]
    batch.write_daily_summary(spark, folder, table, day)
    again = spark.read.parquet(table)
    assert sorted(map(str, again.collect())) == before
    assert all(f"day={day}" in name for name in files ^ set(again.inputFiles()))


def test_pushed_alerts_extend_the_log_once(spark):
    folder = tables_dir(SCALE)
    count = [job(spark, folder).count() for job in (alert_store.decode_alert_entries, streams.stream_screen_topic,
                                                    batch.screen_records_batch)]
    for _ in range(2):
        log = batch.push_alerts(spark, folder).read()
        assert log.select("entry_id").distinct().count() == log.count()
        assert batch.decode_alert_entries(log).count() == sum(count)
    assert alert_store.alert_report(spark, folder, log=log, minimum=0.0).count() > 0


def test_threshold_report_against_brute_force(spark):
    rows = [(0.0, False), (0.29, True), (0.29, False), (0.57, True), (0.58, True), (1.0, True), (0.07, False)]
    report = {r.threshold_pct: r for r in threshold_report(spark.createDataFrame(rows, "fraud_score double, is_fraud boolean"))
              .collect()}
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    assert len(report) == 101
    for percent, row in report.items():
        flagged = [label for score, label in rows if score > percent / 100]
        assert (row.flagged, row.caught) == (len(flagged), sum(flagged))
        assert row.precision == (sum(flagged) / len(flagged) if flagged else None) and row.recall == sum(flagged) / 4
        assert math.isclose(row.auc, sum(pairs) / len(pairs))
    empty = threshold_report(spark.createDataFrame([], "fraud_score double, is_fraud boolean")).collect()
    assert len(empty) == 101 and empty[0].auc is None and empty[0].held_out_rows == 0
