"""Small made-up transactions for unit tests, with odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("ip_address", T.StringType()),
    T.StructField("device_fingerprint", T.StringType()), T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_type", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()), T.StructField("fraud_type", T.StringType()),
    T.StructField("fraud_score", T.DoubleType()), T.StructField("latency_ms", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("arrival_seq", T.LongType()),
])

NOON = dt.datetime(2026, 3, 10, 12, 0, 0, tzinfo=dt.timezone.utc)


def record(seq: int, **fields) -> dict:
    """A plain PAYMENT of 100 in 'home' at noon UTC; keyword arguments override fields."""
    row = {"transaction_id": f"tx-{seq}", "user_id": "USER_1", "amount": 100.0, "currency": "EUR",
           "timestamp": NOON, "latitude": 40.0, "longitude": 5.0, "ip_address": "10.0.0.1",
           "device_fingerprint": "iPhone_14", "merchant_category": "home", "transaction_type": "PAYMENT",
           "country": "FR", "is_fraud": None, "fraud_type": None, "fraud_score": None, "latency_ms": 100.0,
           "received_at": NOON + dt.timedelta(seconds=1), "arrival_seq": seq}
    row.update(fields)
    return row


def records_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in RECORD_SCHEMA.fields) for r in rows], RECORD_SCHEMA)


def at_utc(hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 10, hour, minute, second, micro, tzinfo=dt.timezone.utc)
