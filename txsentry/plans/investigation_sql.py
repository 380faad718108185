"""Reference SQL (DuckDB) for the investigation jobs."""

from txsentry.plans.batch_sql import DIRECT_PATH_ALERTS
from txsentry.plans.records_sql import screening_sql
from txsentry.plans.topic_sql import CLEANLY_DECODED_MESSAGES, DECODED_MESSAGES, STREAM_ALERTS

TOO_FAST_TRAVEL = """
WITH placed AS (
  SELECT DISTINCT arrival_seq, transaction_id, user_id, "timestamp", latitude, longitude FROM tx_records
  WHERE "timestamp" IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), pairs AS (
  SELECT *, lag(arrival_seq) OVER w AS previous_seq, lag("timestamp") OVER w AS t0, lag(latitude) OVER w AS lat0,
    lag(longitude) OVER w AS lon0
  FROM placed WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", arrival_seq)
), moved AS (
  SELECT *, (epoch_us("timestamp") - epoch_us(t0)) / 3600000000.0::DOUBLE AS hours,
    2 * 6371.0 * asin(sqrt(least(1.0, power(sin(radians(latitude - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(latitude)) * power(sin(radians(longitude - lon0) / 2), 2)))) AS distance_km
  FROM pairs WHERE previous_seq IS NOT NULL
)
SELECT arrival_seq, transaction_id, user_id, "timestamp", previous_seq, distance_km, hours,
  CASE WHEN hours > 0 THEN distance_km / hours END AS speed_kmh
FROM moved
WHERE CASE WHEN hours = 0 THEN latitude <> lat0 OR longitude <> lon0 ELSE distance_km / hours > 900 END
"""

BEHAVIOUR_BEFORE = """
WITH tx AS (
  SELECT DISTINCT arrival_seq, transaction_id, user_id, "timestamp", amount, country, device_fingerprint,
    CASE WHEN isfinite(amount) THEN amount END AS amt
  FROM tx_records WHERE "timestamp" IS NOT NULL
)
SELECT a.arrival_seq, any_value(a.transaction_id) AS transaction_id, any_value(a.user_id) AS user_id,
  any_value(a."timestamp") AS "timestamp", count(b.arrival_seq) AS prior_count,
  count(b.arrival_seq) FILTER (WHERE epoch_us(a."timestamp") - epoch_us(b."timestamp") <= 3600000000) AS count_1h,
  coalesce(CAST(sum(CAST(b.amt AS DECIMAL(38, 12)))
    FILTER (WHERE epoch_us(a."timestamp") - epoch_us(b."timestamp") <= 86400000000) AS DOUBLE), 0.0) AS amount_24h,
  CAST(sum(CAST(b.amt AS DECIMAL(38, 12))) AS DOUBLE) / count(b.amt) AS prior_avg_amount,
  (epoch_us(any_value(a."timestamp")) - max(epoch_us(b."timestamp"))) / 1000000.0::DOUBLE AS seconds_since_last,
  any_value(a.country) IS NOT NULL AND NOT coalesce(bool_or(b.country = a.country), false) AS new_country,
  any_value(a.device_fingerprint) IS NOT NULL AND NOT coalesce(bool_or(b.device_fingerprint = a.device_fingerprint), false) AS new_device
FROM tx a LEFT JOIN tx b ON b.user_id = a.user_id AND b."timestamp" < a."timestamp"
GROUP BY a.arrival_seq
"""

RINGS_BY_SHARED_ADDRESS = screening_sql("tx_records", """RECURSIVE used AS (
  SELECT DISTINCT ip_address, user_id FROM tx_records WHERE ip_address <> '' AND NOT starts_with(ip_address, '127.')
), shared AS (
  SELECT ip_address FROM used GROUP BY ip_address HAVING count(*) BETWEEN 2 AND 10
), linked AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b USING (ip_address) JOIN shared USING (ip_address)
), reached(a, b) AS (
  SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b
), members AS (
  SELECT a AS user_id, min(b) AS ring_id FROM reached GROUP BY a
), """) + """, decided AS (SELECT DISTINCT arrival_seq, user_id, is_fraud FROM screened)
SELECT m.user_id, m.ring_id, (SELECT count(*) FROM members o WHERE o.ring_id = m.ring_id) AS ring_size,
  (SELECT count(*) FROM decided d JOIN members o USING (user_id) WHERE o.ring_id = m.ring_id AND d.is_fraud) AS ring_frauds
FROM members m
"""

ALERT_INCIDENTS = f"""
WITH alerts AS (
  SELECT user_id, "timestamp", alert_id, fraud_type, fraud_score FROM ({STREAM_ALERTS})
  UNION SELECT user_id, "timestamp", alert_id, fraud_type, fraud_score FROM ({DIRECT_PATH_ALERTS})
), gaps AS (
  SELECT *, coalesce(epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 86400000000, true) AS starts
  FROM alerts WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS incident FROM gaps
)
SELECT user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(DISTINCT alert_id) AS transactions,
  list_sort(list(DISTINCT fraud_type)) AS fraud_types, max(fraud_score) AS highest_score
FROM numbered GROUP BY user_id, incident
"""

_FIELDS = """user_id, amount, currency, "timestamp", latitude, longitude, ip_address, device_fingerprint, merchant_category,
  transaction_type, country"""

LATEST_TRANSACTIONS_OF_BOTH_PATHS = f"""
WITH arrivals AS (
  SELECT DISTINCT 'topic' AS source, broker_ts AS arrived_at, 0 AS arrival_seq, kafka_partition, kafka_offset, transaction_id, {_FIELDS}
  FROM ({CLEANLY_DECODED_MESSAGES}) WHERE transaction_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'records', received_at, arrival_seq, 0, 0, transaction_id, {_FIELDS} FROM tx_records
)
SELECT transaction_id, source, arrived_at, count(*) OVER (PARTITION BY transaction_id) AS arrivals, {_FIELDS}
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY transaction_id
  ORDER BY arrived_at DESC, source, arrival_seq DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""

DRIFT_BY_DAY = f"""
WITH arrived AS (
  SELECT DISTINCT kafka_partition, kafka_offset, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, amount, latitude, longitude,
    currency, transaction_type, merchant_category
  FROM ({DECODED_MESSAGES})
), a AS (
  SELECT day, unnest(['amount', 'latitude', 'longitude']) AS feature, unnest([amount, latitude, longitude]) AS x, NULL AS t FROM arrived
  UNION ALL SELECT day, unnest(['currency', 'transaction_type', 'merchant_category']), NULL,
    unnest([currency, transaction_type, merchant_category]) FROM arrived
), r AS (
  SELECT unnest(['amount', 'latitude', 'longitude']) AS feature, unnest([amount, latitude, longitude]) AS x, NULL AS t FROM tx_records
  UNION ALL SELECT unnest(['currency', 'transaction_type', 'merchant_category']), NULL,
    unnest([currency, transaction_type, merchant_category]) FROM tx_records
), av AS (SELECT * FROM a WHERE isfinite(x) OR t IS NOT NULL), rv AS (SELECT * FROM r WHERE isfinite(x) OR t IS NOT NULL),
totals AS (SELECT day, feature, count(*) AS n, (SELECT count(*) FROM rv WHERE rv.feature = av.feature) AS m FROM av GROUP BY day, feature),
points AS (
  SELECT day, feature, x, t, 1 AS own, 0 AS ref FROM av
  UNION ALL SELECT day, feature, x, t, 0, 1 FROM rv JOIN totals USING (feature)
), counted AS (SELECT day, feature, x, t, sum(own) AS own, sum(ref) AS ref FROM points GROUP BY day, feature, x, t),
upto AS (SELECT *, sum(own) OVER w AS own_upto, sum(ref) OVER w AS ref_upto FROM counted
  WINDOW w AS (PARTITION BY day, feature ORDER BY x RANGE UNBOUNDED PRECEDING)),
drifts AS (
  SELECT day, feature, CASE WHEN any_value(m) > 0 THEN CASE WHEN feature IN ('amount', 'latitude', 'longitude')
    THEN max(abs(own_upto / n - ref_upto / m)) ELSE sum(abs(own / n - ref / m)) / 2 END END AS drift
  FROM upto JOIN totals USING (day, feature) GROUP BY day, feature
)
SELECT a.day, a.feature, count(*) AS records, 1 - count(*) FILTER (WHERE isfinite(x) OR t IS NOT NULL) / count(*) AS missing_share,
  any_value(d.drift) AS drift
FROM a LEFT JOIN drifts d ON d.day = a.day AND d.feature = a.feature GROUP BY a.day, a.feature
"""
