"""Decoding topic messages, stored alerts and stored profiles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txsentry.functions.jsontext import decode_json
from txsentry.operators.quality import decode_quality_report
from txsentry.schema import TOPIC_RECORD, TRANSACTION_FIELDS
from txsentry.sources.alert_log import decode_alert_entries
from txsentry.sources.profiles import parse_stored_profiles
from txsentry.sources.topic import decode_messages, decode_valid, dedup_landed

UTC = dt.timezone.utc
GOOD = ('{"transaction_id": "t1", "user_id": "U1", "amount": 12, "currency": "EUR", '
        '"timestamp": "2026-03-01T02:00:00.123456Z", "latitude": 40.5, "longitude": 2.25, "ip_address": "10.0.0.1", '
        '"device_fingerprint": "iPhone_14", "merchant_category": "home", "transaction_type": "PAYMENT", '
        '"country": "FR", "is_fraud": false, "channel": "web"}')

# Made-up message values covering every decoding outcome.
VALUES = {
    0: (GOOD, False),
    1: ('{"amount": "abc", "user_id": "U2"}', True),
    2: ('{"amount": "12.5", "user_id": "U3"}', True),
    3: ('{"amount": "NaN", "user_id": "U4"}', True),
    4: ('{"amount": NaN, "user_id": "U5"}', False),
    5: ('{"timestamp": "None", "user_id": "U6"}', True),
    6: ('{"timestamp": "2026-03-01T02:00:00+02:00"}', False),
    7: ('{"timestamp": "2026-03-01T02:00:00"}', False),
    8: ("{}", False),
    9: ("{oops", True),
    10: ("null", True),
    11: ("[1]", True),
    12: ("", False),
    13: (None, False),
    14: ('{"transaction_id": "t9", "user_id": "USER_0000', True),
    15: ('{"user_id": 7, "country": "MA"}', True),
    16: ('{"user_id": "U7", "memo": "prose with \\"user_id\\": 5 inside"}', False),
    17: ('{"user_id": Infinity, "country": "MA"}', True),
    18: ('{"user_id": "NaN", "country": "MA"}', False),
    19: ('{"user_id": "12.5", "transaction_id": {"user_id": 0}}', True),
}


@pytest.fixture(scope="module")
def messages(spark):
    rows = []
    for offset, (value, _) in VALUES.items():
        raw = None if value is None else bytearray(value.encode("utf-8"))
        rows.append((bytearray(b"U"), raw, "transactions", 0, offset,
                     dt.datetime(2026, 3, 1, tzinfo=UTC), 0))
    # A landed copy of offset 0 and a retry of it at a new offset.
    rows.append(rows[0])
    rows.append((None, rows[0][1], "transactions", 0, 100, dt.datetime(2026, 3, 1, tzinfo=UTC), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_decode_marks_exactly_the_bad_values(messages):
    decoded = {r.kafka_offset: r for r in decode_messages(messages).collect()}
    for offset, (_, malformed) in VALUES.items():
        assert decoded[offset].is_malformed is malformed, (offset, VALUES[offset][0])


def test_decode_values(messages):
    d = {r.kafka_offset: r for r in decode_messages(messages).collect()}
    assert d[0].amount == 12.0 and d[0].user_id == "U1" and d[0].country == "FR"
    assert d[1].amount is None and d[1].user_id == "U2"
    assert d[3].amount is None
    assert d[4].amount != d[4].amount
    assert d[5].timestamp is None and d[5].user_id == "U6"
    assert d[15].user_id is None and d[15].country == "MA"
    assert d[16].user_id == "U7"
    assert d[17].user_id is None and d[17].country == "MA"
    assert d[18].user_id == "NaN"
    assert d[19].user_id == "12.5" and d[19].transaction_id is None
    for offset in (9, 10, 11, 12, 13, 14):
        assert d[offset].transaction_id is None and d[offset].user_id is None


def test_decoded_instants_do_not_depend_on_session_zone(messages):
    micros = {r.kafka_offset: r.us for r in decode_messages(messages)
              .select("kafka_offset", F.unix_micros("timestamp").alias("us")).collect()}
    assert micros[0] == 1772330400123456
    assert micros[6] == 1772330400000000 - 2 * 3600 * 1_000_000
    assert micros[7] == 1772330400000000


def test_decode_valid_only_keeps_clean_values_and_empty_objects(messages):
    kept = sorted(r.kafka_offset for r in decode_valid(messages).collect())
    assert kept == [0, 0, 4, 6, 7, 8, 16, 18, 100]


def test_dedup_keeps_retries(messages):
    assert dedup_landed(messages).count() == len(VALUES) + 1


def test_quality_report_counts_records_once(messages):
    report = {r.outcome: (r.record_count, r.missing_key_count) for r in decode_quality_report(messages).collect()}
    assert report["empty"] == (2, 0)
    assert report["malformed"] == (11, 0)
    assert report["valid"] == (8, 1)
    assert sum(v[0] for v in report.values()) == len(VALUES) + 1


def test_alert_entries(spark):
    # Made-up alert payloads, some deliberately broken.
    entries = [
        (1, '{"alert_id": "a1", "user_id": "U", "amount": 5, "currency": "EUR", "fraud_type": "F1", '
            '"fraud_score": 0.7, "country": "FR", "timestamp": "2026-03-01T00:27:31.962991", "latency_ms": 90.5}'),
        (2, "None"),
        (3, '{"alert_id": "a3", "fraud_score": "0.55"}'),
        (4, '{"alert_id": "a4", "fraud_score": null, "fraud_type": null}'),
        (5, '{"alert_id": "a5", "fraud_type": "f3", "fraud_score": 0.9'),
    ]
    log = spark.createDataFrame([(i, dt.datetime(2026, 3, 1, tzinfo=UTC), p) for i, p in entries],
                                "entry_id long, pushed_at timestamp, payload string")
    decoded = {r.entry_id: r for r in decode_alert_entries(log)
               .withColumn("us", F.unix_micros("timestamp")).collect()}
    assert sorted(decoded) == [1, 4]
    assert decoded[1].amount == 5.0 and decoded[1].us == 1772324851962991
    assert decoded[4].fraud_score is None and decoded[4].fraud_type is None


def test_stored_profiles(spark):
    # Made-up stored profiles with broken category lists and creation times.
    rows = [("U1", '["a", "b", "c"]', "2025-12-12T20:37:53.147165"),
            ("U2", "[]", "2025-12-12T20:37:53"),
            ("U3", None, "not a time"),
            ("U4", '["a", 1]', "2025-12-12"),
            ("U5", '["a", "b"', "2025-12-12T20:37:53Z")]
    stored = spark.createDataFrame(
        [(u, 1.0, 2.0, "FR", "iPhone_14", c, 3, 4, 5, t) for u, c, t in rows],
        "user_id string, avg_amount double, std_amount double, usual_country string, usual_device string, "
        "usual_categories string, total_transactions long, account_age_days int, refund_count_30d int, "
        "created_at string")
    parsed = {r.user_id: r for r in parse_stored_profiles(stored)
              .withColumn("us", F.unix_micros("created_at")).collect()}
    assert parsed["U1"].usual_categories == ["a", "b", "c"]
    assert parsed["U2"].usual_categories == []
    assert parsed["U3"].usual_categories is None and parsed["U3"].us is None
    assert parsed["U4"].usual_categories is None
    assert parsed["U5"].usual_categories is None
    assert parsed["U1"].us == 1765571873147165
    assert parsed["U4"].us == 1765497600000000
    assert parsed["U5"].us == 1765571873000000


def test_numbers_without_json_form_beside_nested_values(spark):
    # Made-up messages: bare NaN with a nested object, a closing brace inside a text, an ignored key given twice.
    kept = ['{"user_id": "U", "meta": {"a": 1}, "amount": NaN}', '{"user_id": "U", "memo": "} x", "amount": NaN}',
            '{"user_id": "U", "memo": {}, "memo": {"b": 2}, "amount": NaN}']
    cut = ['{"user_id": "U", "amount": NaN} {"a": 1}', '{"user_id": "U"}, {"a": 1}', '{"user_id": "U"}] [{"a": 1}',
           '{"user_id": "U"} x {}']
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(kept + cut)], "i int, text string")
    found = {r.i: r for r in decode_json(frame, F.col("text"), TRANSACTION_FIELDS, keep=("i",)).collect()}
    for i in range(len(kept)):
        assert found[i].user_id == "U" and found[i].amount != found[i].amount and not found[i]._is_malformed
    assert all(found[i].user_id is None and found[i]._is_malformed for i in range(len(kept), len(kept + cut)))
