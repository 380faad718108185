"""Outputs: CSV export, published messages and versioned tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import normalise, tables_dir
from tests.rows import record, records_frame
from txsentry.schema import TRANSACTION_FIELDS
from txsentry.sources.sinks import VersionedOutputs, export_csv, read_csv_export, to_messages
from txsentry.sources.topic import decode_messages

UTC = dt.timezone.utc


def test_csv_export_round_trip(spark, scratch):
    schema = ("alert_id string, user_id string, amount double, currency string, fraud_type string, "
              "fraud_score double, country string, timestamp timestamp, latency_ms double")
    rows = [("a1", "U", 12345.6, "EUR", None, 0.7, "", dt.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=UTC), None),
            ("a,2", 'U "q"', None, None, "F1", None, None, None, 1.5)]
    df = spark.createDataFrame(rows, schema)
    at = dt.datetime(2026, 3, 5, 14, 7, tzinfo=UTC)
    path = export_csv(df, scratch, at)
    assert os.path.basename(path) == "alertes_20260305_1407.csv"
    assert [n for n in os.listdir(scratch) if not n.startswith(".")] == ["alertes_20260305_1407.csv"]
    back = read_csv_export(spark, path, df.schema)
    left = sorted(tuple(normalise(v) for v in r) for r in df.collect())
    right = sorted(tuple(normalise(v) for v in r) for r in back.collect())
    # An empty string and NULL both read back as NULL from an unquoted empty field; the export
    # quotes empty strings, so the country '' of a1 survives.
    assert left == right


def test_published_messages_decode_back_exactly(spark):
    # Made-up records with odd values: NULL fields, NaN amount, Unicode text, padded text.
    rows = [record(1, amount=float("nan"), user_id="USÉR_ü", merchant_category=" travel", fraud_score=0.1234,
                   timestamp=dt.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=UTC)),
            record(2, amount=None, device_fingerprint=None, latitude=None, is_fraud=True, fraud_type="F2"),
            record(3, timestamp=None)]
    records = records_frame(spark, rows)
    messages = to_messages(records)
    landed = messages.select(F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                             F.lit("transactions").alias("topic"), F.lit(0).alias("kafka_partition"),
                             F.lit(0).cast("long").alias("kafka_offset"),
                             F.current_timestamp().alias("broker_ts"), F.lit(0).alias("ts_type"))
    decoded = decode_messages(landed)
    names = [f.name for f in TRANSACTION_FIELDS.fields]
    assert decoded.filter("is_malformed").count() == 0
    nan_as_null = [F.when(~F.isnan("amount"), F.col("amount")).alias(n) if n == "amount" else F.col(n) for n in names]
    assert sorted(tuple(normalise(v) for v in r) for r in decoded.select(*names).collect()) == \
        sorted(tuple(normalise(v) for v in r) for r in records.select(*nan_as_null).collect())
    keys = sorted(bytes(r.key).decode("utf-8") for r in messages.collect())
    assert keys == sorted(r["user_id"] for r in rows)


def test_versioned_outputs_keep_previous_until_complete(spark, scratch):
    outputs = VersionedOutputs(spark, f"{scratch}/table")
    first = outputs.begin()
    outputs.write(first, "data", spark.range(3))
    assert outputs.latest() is None
    outputs.complete(first)
    second = outputs.begin()
    outputs.write(second, "data", spark.range(5))
    assert outputs.read("data").count() == 3
    outputs.complete(second)
    assert outputs.read("data").count() == 5


def test_direct_path_rerun_replaces_outputs(spark):
    from txsentry.plans.batch import write_records_batch
    folder = tables_dir("sf0.001")
    first = write_records_batch(spark, folder)
    count = first.read("alerts").count()
    second = write_records_batch(spark, folder)
    assert second.latest() > 0 and second.read("alerts").count() == count
    stats = second.read("stats").collect()[0]
    assert stats.total_frauds == count
    assert stats.total_transactions == second.read("feed").count()


def test_csv_export_never_replaces_an_export(spark, scratch):
    import pytest
    df = spark.createDataFrame([("a1",)], "alert_id string")
    at = dt.datetime(2026, 3, 5, 14, 7, tzinfo=UTC)
    export_csv(df, scratch, at)
    with pytest.raises(FileExistsError):
        export_csv(df, scratch, at)
