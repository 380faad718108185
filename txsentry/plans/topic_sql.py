"""Reference SQL (DuckDB) for the jobs over the landed topic.

A message value decodes when it is a JSON object whose present fields have
the right JSON type: text for the string fields and the timestamp, a number
for amount and the coordinates. The timestamp must parse as ISO 8601; text
without a zone is read as UTC (the connection's zone).
"""

from txsentry.plans.records_sql import screening_sql

_STRING_FIELDS = ("transaction_id", "user_id", "currency", "ip_address", "device_fingerprint",
                  "merchant_category", "transaction_type", "country")
_NUMBER_FIELDS = ("amount", "latitude", "longitude")


def _field_checks() -> str:
    parts = []
    for name in _STRING_FIELDS:
        parts.append(f"CASE WHEN is_object THEN json_type(v, '$.{name}') END AS t_{name}")
    for name in _NUMBER_FIELDS:
        parts.append(f"CASE WHEN is_object THEN json_type(v, '$.{name}') END AS t_{name}")
    parts.append("CASE WHEN is_object THEN json_type(v, '$.timestamp') END AS t_timestamp")
    parts.append("CASE WHEN is_object THEN try_cast(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END"
                 " AS parsed_timestamp")
    return ",\n    ".join(parts)


def _field_values() -> str:
    parts = []
    ok = []
    for name in _STRING_FIELDS:
        parts.append(f"CASE WHEN t_{name} = 'VARCHAR' THEN json_extract_string(v, '$.{name}') END AS {name}")
        ok.append(f"coalesce(t_{name} IN ('VARCHAR', 'NULL'), true)")
    for name in _NUMBER_FIELDS:
        parts.append(f"CASE WHEN t_{name} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                     f"THEN CAST(json_extract(v, '$.{name}') AS DOUBLE) END AS {name}")
        ok.append(f"coalesce(t_{name} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)")
    parts.append("CASE WHEN t_timestamp = 'VARCHAR' THEN parsed_timestamp END AS \"timestamp\"")
    ok.append("coalesce(t_timestamp = 'NULL' OR (t_timestamp = 'VARCHAR' AND parsed_timestamp IS NOT NULL), true)")
    parts.append("CASE WHEN is_empty THEN false ELSE NOT is_object OR NOT (" + " AND ".join(ok) + ") END"
                 " AS is_malformed")
    return ",\n    ".join(parts)


# Every landed message with its value decoded into typed fields and flags.
_DECODE_CTES = f"""
raw AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, msg_key, msg_value,
    msg_value IS NULL OR octet_length(msg_value) = 0 AS is_empty,
    CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS v
  FROM tx_messages
), objects AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object FROM raw
), checked AS (
  SELECT *,
    {_field_checks()}
  FROM objects
), decoded AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, msg_key, is_empty,
    {_field_values()}
  FROM checked
)"""

_TRANSACTION_COLUMNS = ('transaction_id, user_id, amount, currency, "timestamp", latitude, longitude, ip_address, '
                        'device_fingerprint, merchant_category, transaction_type, country')

DECODED_MESSAGES = "WITH" + _DECODE_CTES + f"""
SELECT kafka_partition, kafka_offset, broker_ts, {_TRANSACTION_COLUMNS}, is_malformed FROM decoded"""

CLEANLY_DECODED_MESSAGES = "WITH" + _DECODE_CTES + f"""
SELECT kafka_partition, kafka_offset, broker_ts, {_TRANSACTION_COLUMNS}
FROM decoded WHERE NOT is_empty AND NOT is_malformed"""

LANDED_RECORDS_ONCE = """
SELECT msg_key, msg_value, topic, kafka_partition, kafka_offset, broker_ts, ts_type
FROM tx_messages
QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset) = 1"""

DECODE_OUTCOME_COUNTS = "WITH" + _DECODE_CTES + """
, records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset,
    CASE WHEN is_empty THEN 'empty' WHEN is_malformed THEN 'malformed' ELSE 'valid' END AS outcome,
    msg_key IS NULL AS no_key
  FROM decoded
), outcomes AS (SELECT unnest(['empty', 'malformed', 'valid']) AS outcome)
SELECT outcomes.outcome, count(records.outcome) AS record_count,
  count(records.outcome) FILTER (WHERE records.no_key) AS missing_key_count
FROM outcomes LEFT JOIN records ON records.outcome = outcomes.outcome
GROUP BY outcomes.outcome"""

# One screened row per distinct topic record, as the streaming screen keeps it.
_SCREENED_TOPIC = screening_sql("topic_records", leading_ctes=_DECODE_CTES.lstrip() + """,
topic_records AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *,
    CAST(NULL AS BOOLEAN) AS is_fraud, CAST(NULL AS VARCHAR) AS fraud_type, CAST(NULL AS DOUBLE) AS fraud_score,
    0.0 AS latency_ms
  FROM decoded
),""")

_TOPIC_FEED = """
SELECT kafka_partition, kafka_offset, broker_ts, transaction_id, user_id,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, country, transaction_type,
  merchant_category, round(fraud_score, 4) AS fraud_score, primary_type AS fraud_type, is_fraud, "timestamp",
  latency_ms"""

_TOPIC_ALERTS = """
SELECT kafka_partition, kafka_offset, transaction_id AS alert_id, user_id,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency,
  coalesce(primary_type, 'ML_DETECTED') AS fraud_type, round(fraud_score, 4) AS fraud_score, country,
  "timestamp", latency_ms
FROM screened WHERE is_fraud"""

STREAM_ALERTS = _SCREENED_TOPIC + _TOPIC_ALERTS

STREAM_FEED_HISTORY = _SCREENED_TOPIC + _TOPIC_FEED + ", is_malformed FROM screened"

STREAM_COUNTERS = _SCREENED_TOPIC + """
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS total_frauds,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) FILTER (WHERE is_fraud)) / count(*) END AS fraud_rate
FROM screened"""

NEWEST_STREAM_FEED = _SCREENED_TOPIC + _TOPIC_FEED + """
FROM screened ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC LIMIT 200"""

NEWEST_STREAM_ALERTS = _SCREENED_TOPIC + """
SELECT kafka_partition, kafka_offset, broker_ts, transaction_id AS alert_id, user_id,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency,
  coalesce(primary_type, 'ML_DETECTED') AS fraud_type, round(fraud_score, 4) AS fraud_score, country,
  "timestamp", latency_ms
FROM screened WHERE is_fraud
ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC LIMIT 500"""

STREAM_ALERTS_BY_TYPE = _SCREENED_TOPIC + """
, typed AS (SELECT coalesce(primary_type, 'ML_DETECTED') AS fraud_type FROM screened WHERE is_fraud)
SELECT fraud_type, count(*) AS alert_count, count(*) / (SELECT count(*) FROM typed) AS share
FROM typed GROUP BY fraud_type"""

# Screened totals of the distinct topic records, of every recorded row, and of both.
TOTALS_BY_SOURCE = screening_sql("both_sources", leading_ctes=_DECODE_CTES.lstrip() + """,
both_sources AS (
  SELECT * FROM (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) 'topic' AS source,
      transaction_id, user_id, amount, currency, "timestamp", latitude, longitude, ip_address,
      device_fingerprint, merchant_category, transaction_type, country
    FROM decoded)
  UNION ALL BY NAME
  SELECT 'records' AS source, * FROM tx_records
),""") + """
, per_source AS (
  SELECT source, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS total_frauds
  FROM screened GROUP BY source
), sources AS (SELECT unnest(['topic', 'records']) AS source),
filled AS (
  SELECT sources.source, coalesce(per_source.total_transactions, 0) AS total_transactions,
    coalesce(per_source.total_frauds, 0) AS total_frauds
  FROM sources LEFT JOIN per_source ON per_source.source = sources.source
), with_all AS (
  SELECT * FROM filled
  UNION ALL
  SELECT 'all', CAST(sum(total_transactions) AS BIGINT), CAST(sum(total_frauds) AS BIGINT) FROM filled
)
SELECT source, total_transactions, total_frauds,
  CASE WHEN total_transactions = 0 THEN 0.0 ELSE 100.0 * total_frauds / total_transactions END AS fraud_rate
FROM with_all"""
