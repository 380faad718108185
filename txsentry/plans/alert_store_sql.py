"""Reference SQL (DuckDB) for the jobs over stored alert entries.

An entry is a valid alert when its payload is a JSON object whose present
fields have the right JSON type: text for alert_id, user_id, currency,
fraud_type, country and timestamp; a number for amount, fraud_score and
latency_ms. The timestamp text has no zone and is read as UTC (the
connection's zone).
"""

_STRINGS = ("alert_id", "user_id", "currency", "fraud_type", "country", "timestamp")
_NUMBERS = ("amount", "fraud_score", "latency_ms")


def _type_checks() -> str:
    return ",\n    ".join(f"CASE WHEN is_object THEN json_type(v, '$.{n}') END AS t_{n}" for n in _STRINGS + _NUMBERS)


def _valid() -> str:
    ok = [f"coalesce(t_{n} IN ('VARCHAR', 'NULL'), true)" for n in _STRINGS]
    ok += [f"coalesce(t_{n} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)" for n in _NUMBERS]
    return " AND ".join(ok)


def _value(name: str) -> str:
    if name in _NUMBERS:
        return (f"CASE WHEN t_{name} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(v, '$.{name}') AS DOUBLE) END AS {name}")
    if name == "timestamp":
        return ("CASE WHEN t_timestamp = 'VARCHAR' THEN try_cast(json_extract_string(v, '$.timestamp') "
                "AS TIMESTAMPTZ) END AS \"timestamp\"")
    return f"CASE WHEN t_{name} = 'VARCHAR' THEN json_extract_string(v, '$.{name}') END AS {name}"


_ALERT_COLUMNS = ("alert_id", "user_id", "amount", "currency", "fraud_type", "fraud_score", "country",
                  "timestamp", "latency_ms")


def decoded_entries(source: str = "alert_log") -> str:
    """CTEs ending in ``alerts``: the valid entries of ``source``, typed."""
    return f"""
objects AS (
  SELECT entry_id, pushed_at, payload AS v,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
  FROM {source}
), checked AS (
  SELECT *,
    {_type_checks()}
  FROM objects
), alerts AS (
  SELECT entry_id, pushed_at,
    {", ".join(_value(n) for n in _ALERT_COLUMNS)}
  FROM checked WHERE is_object AND {_valid()}
)"""


DECODED_ALERT_ENTRIES = "WITH" + decoded_entries() + """
SELECT entry_id, pushed_at, alert_id, user_id, amount, currency, fraud_type, fraud_score, country,
  "timestamp", latency_ms FROM alerts"""

STORED_ALERTS_OF_RULE_TYPES = DECODED_ALERT_ENTRIES + """
WHERE fraud_type IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6', 'F7') OR fraud_type IS NULL"""

STORED_ALERTS_AT_MIN_SCORE = DECODED_ALERT_ENTRIES + " WHERE fraud_score >= 0.7"

MEAN_STORED_ALERT_SCORE = "WITH" + decoded_entries() + """
SELECT count(*) AS alert_count, coalesce(avg(fraud_score), 0.0) AS avg_score FROM alerts"""

_LABEL = ("CASE WHEN fraud_type IS NULL THEN 'ML_DETECTED' "
          "ELSE fraud_type || ' — ' || coalesce(label, fraud_type) END")

STORED_ALERTS_BY_TYPE = "WITH" + decoded_entries() + f"""
, counts AS (
  SELECT fraud_type, count(*) AS alert_count FROM alerts WHERE fraud_type IS NOT NULL GROUP BY fraud_type
)
SELECT fraud_type, alert_count, alert_count / (SELECT sum(alert_count) FROM counts) AS share,
  {_LABEL} AS type_label
FROM counts LEFT JOIN fraud_types ON fraud_types.type_code = counts.fraud_type"""

STORED_ALERT_TYPE_LABELS = "WITH" + decoded_entries() + f"""
SELECT entry_id, fraud_type, {_LABEL} AS type_label
FROM alerts LEFT JOIN fraud_types ON fraud_types.type_code = alerts.fraud_type"""

STORED_SCORE_BINS = "WITH" + decoded_entries() + """
, binned AS (
  SELECT CAST(least(floor(fraud_score * 30), 29) AS INTEGER) AS bin, count(*) AS n
  FROM alerts WHERE fraud_score BETWEEN 0 AND 1 GROUP BY 1
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT bins.bin, bins.bin / 30.0 AS lower, (bins.bin + 1) / 30.0 AS upper,
  coalesce(binned.n, 0) AS alert_count, bins.bin / 30.0 >= 0.7 AS above_threshold
FROM bins LEFT JOIN binned ON binned.bin = bins.bin"""

# The report page's alerts before its display limit: newest 100 entries,
# then decoded, then the type and minimum-score filters.
_REPORT_CTES = """
newest AS (SELECT * FROM alert_log ORDER BY pushed_at DESC, entry_id DESC LIMIT 100),""" + decoded_entries("newest") + """,
report AS (
  SELECT * FROM alerts
  WHERE (fraud_type IN ('F1', 'F2', 'F3', 'F4', 'F5', 'F6', 'F7') OR fraud_type IS NULL) AND fraud_score >= 0.7
)"""

ALERT_REPORT_TABLE = "WITH" + _REPORT_CTES + """
SELECT entry_id, "timestamp", user_id, fraud_type, format('{:.3f}', fraud_score) AS fraud_score,
  CASE WHEN amount IS NULL OR isnan(amount) THEN NULL ELSE format('{:,.2f}', amount) END AS amount,
  currency, country
FROM report ORDER BY pushed_at DESC, entry_id DESC LIMIT 50"""

ALERT_EXPORT_ROWS = "WITH" + _REPORT_CTES + """
SELECT alert_id, user_id, amount, currency, fraud_type, fraud_score, country, "timestamp", latency_ms
FROM report"""
