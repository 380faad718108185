"""Reference SQL (DuckDB) for the jobs over recorded transactions.

Each constant states in plain SQL what one job returns, over the input
tables registered as views under their own names. Tests compare the jobs
with these. The common part screens every row: rules, stand-in score and
decision.
"""


def screening_sql(source: str, leading_ctes: str = "") -> str:
    """CTEs ending in ``screened``: the rows of ``source`` with vocabulary codes,
    rule flags, hits, primary type, stand-in forest score and both decisions.

    ``source`` needs the twelve transaction fields plus is_fraud, fraud_type
    and fraud_score (the upstream verdict, which screening ignores).
    """
    return "WITH " + leading_ctes + _SCREENING_CTES.replace("{source}", source)


_SCREENING_CTES = """
coded AS (
  SELECT * EXCLUDE (is_fraud, fraud_type, fraud_score),
    is_fraud AS is_fraud_label, fraud_type AS upstream_type, fraud_score AS upstream_score,
    CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
    (epoch_us("timestamp") % 86400000000) // 3600000000 AS utc_hour,
    CASE currency WHEN 'EUR' THEN 0 WHEN 'MAD' THEN 1 WHEN 'USD' THEN 2 END AS currency_enc,
    CASE transaction_type WHEN 'CASH_OUT' THEN 0 WHEN 'PAYMENT' THEN 1 WHEN 'TRANSFER' THEN 2 END AS type_enc,
    CASE merchant_category
      WHEN 'entertainment' THEN 0 WHEN 'food_dining' THEN 1 WHEN 'gas_transport' THEN 2
      WHEN 'grocery_net' THEN 3 WHEN 'grocery_pos' THEN 4 WHEN 'health_fitness' THEN 5
      WHEN 'home' THEN 6 WHEN 'kids_pets' THEN 7 WHEN 'misc_net' THEN 8 WHEN 'misc_pos' THEN 9
      WHEN 'personal_care' THEN 10 WHEN 'shopping_net' THEN 11 WHEN 'shopping_pos' THEN 12
      WHEN 'travel' THEN 13 END AS category_enc
  FROM {source}
), flagged AS (
  SELECT *,
    coalesce(amt > 10000 OR utc_hour BETWEEN 2 AND 5, false) AS f1,
    coalesce(transaction_type = 'TRANSFER' AND amt > 5000, false) AS f2,
    coalesce(starts_with(ip_address, '127.'), false) OR device_fingerprint IS NULL
      OR coalesce(device_fingerprint = 'Unknown_Device', false) AS f3,
    coalesce(transaction_type = 'PAYMENT' AND merchant_category = 'travel', false) AS f4,
    coalesce(transaction_type = 'CASH_OUT' AND amt > 2000, false) AS f5,
    coalesce(amt >= 900 AND amt < 1000, false) AS f6,
    coalesce(transaction_type = 'TRANSFER' AND amt > 3000, false) AS f7,
    coalesce(isfinite(amount) AND isfinite(latitude) AND isfinite(longitude), false) AS numbers_ok,
    currency IS NOT NULL AND transaction_type IS NOT NULL AND merchant_category IS NOT NULL AS categories_present,
    currency_enc IS NOT NULL AND type_enc IS NOT NULL AND category_enc IS NOT NULL AS categories_known
  FROM coded
), scored AS (
  SELECT *,
    list_filter([CASE WHEN f1 THEN 'F1' END, CASE WHEN f2 THEN 'F2' END, CASE WHEN f3 THEN 'F3' END,
                 CASE WHEN f4 THEN 'F4' END, CASE WHEN f5 THEN 'F5' END, CASE WHEN f6 THEN 'F6' END,
                 CASE WHEN f7 THEN 'F7' END], lambda x: x IS NOT NULL) AS rule_hits,
    CASE WHEN f1 THEN 'F1' WHEN f2 THEN 'F2' WHEN f3 THEN 'F3' WHEN f4 THEN 'F4' WHEN f5 THEN 'F5'
         WHEN f6 THEN 'F6' WHEN f7 THEN 'F7' END AS primary_type,
    CASE WHEN numbers_ok AND categories_known THEN
      CAST((CASE WHEN amount <= 400 THEN 50 WHEN amount <= 2000 THEN 700 ELSE 950 END)
         + (CASE WHEN type_enc = 0 THEN (CASE WHEN amount <= 150 THEN 100 ELSE 900 END)
                 ELSE (CASE WHEN category_enc = 13 THEN 800 ELSE 200 END) END)
         + (CASE WHEN latitude <= 45 THEN (CASE WHEN currency_enc = 0 THEN 100 ELSE 500 END)
                 ELSE (CASE WHEN longitude <= 10 THEN 600 ELSE 950 END) END) AS DOUBLE) / 3000.0
      ELSE 0.0 END AS fraud_score,
    CASE WHEN NOT (numbers_ok AND categories_present) THEN 'missing_value'
         WHEN NOT categories_known THEN 'unknown_category' ELSE 'scored' END AS score_status
  FROM flagged
), screened AS (
  SELECT *,
    (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7) OR fraud_score > 0.7 AS is_fraud,
    (f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7) OR round(fraud_score, 4) >= 0.7 AS is_fraud_inclusive
  FROM scored
)
"""

# Screened recorded transactions.
SCREENED_RECORDS = screening_sql("tx_records")


def _rule_rows(flag: str) -> str:
    return SCREENED_RECORDS + f"SELECT arrival_seq, transaction_id FROM screened WHERE {flag}"


# Rows each rule hits.
CARD_FRAUD_ROWS = _rule_rows("f1")
WIRE_FRAUD_ROWS = _rule_rows("f2")
IDENTITY_THEFT_ROWS = _rule_rows("f3")
APPLICATION_FRAUD_ROWS = _rule_rows("f4")
REFUND_FRAUD_ROWS = _rule_rows("f5")
LAUNDERING_ROWS = _rule_rows("f6")
INSTANT_PAYMENT_ROWS = _rule_rows("f7")

RULE_HITS = SCREENED_RECORDS + "SELECT arrival_seq, transaction_id, rule_hits FROM screened"

PRIMARY_TYPES = SCREENED_RECORDS + "SELECT arrival_seq, transaction_id, primary_type FROM screened"

FEATURE_CODES = SCREENED_RECORDS + (
    "SELECT arrival_seq, transaction_id, currency_enc, type_enc, category_enc FROM screened")

FEATURE_ARRAYS = SCREENED_RECORDS + """
SELECT arrival_seq, transaction_id,
  CASE WHEN numbers_ok AND categories_known THEN
    [amount, latitude, longitude, CAST(currency_enc AS DOUBLE), CAST(type_enc AS DOUBLE),
     CAST(category_enc AS DOUBLE)] END AS features
FROM screened"""

STAND_IN_SCORES = SCREENED_RECORDS + "SELECT arrival_seq, transaction_id, fraud_score FROM screened"

STAND_IN_SCORES_WITH_STATUS = SCREENED_RECORDS + (
    "SELECT arrival_seq, transaction_id, fraud_score, score_status FROM screened")

DECISIONS = SCREENED_RECORDS + "SELECT arrival_seq, transaction_id, fraud_score, is_fraud FROM screened"

INCLUSIVE_DECISIONS = SCREENED_RECORDS + (
    "SELECT arrival_seq, transaction_id, fraud_score, is_fraud_inclusive AS is_fraud FROM screened")

MERGED_UPSTREAM_VERDICTS = SCREENED_RECORDS + """
SELECT arrival_seq, transaction_id,
  CASE WHEN upstream_type IS NOT NULL AND upstream_type <> '' THEN upstream_type ELSE primary_type END AS fraud_type,
  coalesce(is_fraud_label, false) OR is_fraud AS is_fraud
FROM screened"""

_FEED = """
SELECT arrival_seq, transaction_id, user_id, amount, currency, country, transaction_type, merchant_category,
  round(fraud_score, 4) AS fraud_score, primary_type AS fraud_type, is_fraud, "timestamp", latency_ms
FROM screened"""

FEED_RECORDS = SCREENED_RECORDS + _FEED

_ALERTS = """
SELECT arrival_seq, transaction_id AS alert_id, user_id, amount, currency,
  coalesce(primary_type, 'ML_DETECTED') AS fraud_type, round(fraud_score, 4) AS fraud_score, country,
  "timestamp", latency_ms
FROM screened WHERE is_fraud"""

ALERT_RECORDS = SCREENED_RECORDS + _ALERTS

RULE_ONLY_ALERTS = SCREENED_RECORDS + """
SELECT arrival_seq, transaction_id AS alert_id, user_id, amount, currency, primary_type AS fraud_type,
  rule_hits, 0.0 AS fraud_score, country, "timestamp"
FROM screened WHERE len(rule_hits) > 0"""

NEWEST_FEED_RECORDS = SCREENED_RECORDS + _FEED + " ORDER BY arrival_seq DESC LIMIT 200"

NEWEST_ALERTS = SCREENED_RECORDS + _ALERTS + " ORDER BY arrival_seq DESC LIMIT 500"

FEED_REPORT_ROWS = SCREENED_RECORDS + """
SELECT arrival_seq, "timestamp", user_id, transaction_type, merchant_category,
  CASE WHEN amount IS NULL OR isnan(amount) THEN NULL ELSE format('{:,.2f}', amount) END AS amount,
  currency, format('{:.3f}', round(fraud_score, 4)) AS fraud_score, is_fraud
FROM screened ORDER BY arrival_seq DESC LIMIT 30"""

HEADLINE_FIGURES = SCREENED_RECORDS + """
SELECT count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS total_frauds,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE 100.0 * (count(*) FILTER (WHERE is_fraud)) / count(*) END AS fraud_rate,
  coalesce(avg(round(fraud_score, 4)) FILTER (WHERE is_fraud), 0.0) AS avg_alert_score
FROM screened"""

RULE_BACKTEST = SCREENED_RECORDS + """
, labelled AS (SELECT * FROM screened WHERE is_fraud_label IS NOT NULL),
rules AS (
  SELECT 'F1' AS rule_code, f1 AS hit, is_fraud_label AS label FROM labelled
  UNION ALL SELECT 'F2', f2, is_fraud_label FROM labelled
  UNION ALL SELECT 'F3', f3, is_fraud_label FROM labelled
  UNION ALL SELECT 'F4', f4, is_fraud_label FROM labelled
  UNION ALL SELECT 'F5', f5, is_fraud_label FROM labelled
  UNION ALL SELECT 'F6', f6, is_fraud_label FROM labelled
  UNION ALL SELECT 'F7', f7, is_fraud_label FROM labelled
  UNION ALL SELECT 'ANY', len(rule_hits) > 0, is_fraud_label FROM labelled
), positives AS (SELECT count(*) FILTER (WHERE is_fraud_label) AS n FROM labelled),
codes AS (SELECT unnest(['F1', 'F2', 'F3', 'F4', 'F5', 'F6', 'F7', 'ANY']) AS rule_code)
SELECT codes.rule_code,
  count(rules.hit) FILTER (WHERE rules.hit) AS hits,
  count(rules.hit) FILTER (WHERE rules.hit AND rules.label) AS labelled_hits,
  CASE WHEN count(rules.hit) FILTER (WHERE rules.hit) = 0 THEN NULL
       ELSE CAST(count(rules.hit) FILTER (WHERE rules.hit AND rules.label) AS DOUBLE)
            / count(rules.hit) FILTER (WHERE rules.hit) END AS precision,
  CASE WHEN max(positives.n) = 0 THEN NULL
       ELSE CAST(count(rules.hit) FILTER (WHERE rules.hit AND rules.label) AS DOUBLE) / max(positives.n) END AS recall
FROM codes LEFT JOIN rules ON rules.rule_code = codes.rule_code, positives
GROUP BY codes.rule_code"""

TYPE_CONFUSION = SCREENED_RECORDS + """
SELECT upstream_type, primary_type AS rule_type, count(*) AS row_count
FROM screened GROUP BY ALL"""
