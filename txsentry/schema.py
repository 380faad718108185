"""Declared schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve transaction fields a topic message carries, as the screen reads them.
TRANSACTION_FIELDS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_fingerprint", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("country", T.StringType()),
])

# The landed copy of the transaction topic, in Kafka's record shape.
TOPIC_RECORD = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
])

TOPIC_KEY = ("topic", "kafka_partition", "kafka_offset")

# Alert entries as the operator store keeps them: JSON text payloads.
ALERT_PAYLOAD_FIELDS = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("fraud_score", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
])

# Alerts as the screens raise them.
ALERT = T.StructType([T.StructField(f.name, T.TimestampType()) if f.name == "timestamp" else f
                      for f in ALERT_PAYLOAD_FIELDS.fields])

PROFILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("std_amount", T.DoubleType()),
    T.StructField("usual_country", T.StringType()),
    T.StructField("usual_device", T.StringType()),
    T.StructField("usual_categories", T.ArrayType(T.StringType())),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("account_age_days", T.IntegerType()),
    T.StructField("refund_count_30d", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

ALERT_COLUMNS = (
    "alert_id", "user_id", "amount", "currency", "fraud_type", "fraud_score",
    "country", "timestamp", "latency_ms",
)
