"""Reference SQL (DuckDB) for the direct-path batch screen."""

from txsentry.plans.records_sql import SCREENED_RECORDS

# Alerts of the direct path: upstream verdict merged in, inclusive score test.
DIRECT_PATH_ALERTS = SCREENED_RECORDS + """
SELECT arrival_seq, transaction_id AS alert_id, user_id, amount, currency,
  coalesce(CASE WHEN upstream_type IS NOT NULL AND upstream_type <> '' THEN upstream_type ELSE primary_type END,
           'ML_DETECTED') AS fraud_type,
  round(fraud_score, 4) AS fraud_score, country, "timestamp"
FROM screened WHERE coalesce(is_fraud_label, false) OR is_fraud_inclusive"""
