"""Reference SQL (DuckDB) for the profile jobs, with as_of 2026-04-01 00:00 UTC.

Ties are spelled out: most frequent value, then the smallest; categories by
count descending, then name ascending. The mean amount is exact: amounts are
summed as integers of 1e-12 and divided with rounding half away from zero.
The deviation is rounded half away from zero on the shortest decimal form of
the double, as Spark's ``round`` does.
"""

_AS_OF = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"


def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


_BUILT_CTES = f"""
tx AS (
  SELECT *,
    CASE WHEN NOT isnan(amount) THEN CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 12)) * 1000000000000 AS HUGEINT)
    END AS units
  FROM tx_records WHERE "timestamp" <= {_AS_OF}),
base AS (
  SELECT user_id,
    CASE WHEN count(amount) FILTER (WHERE NOT isnan(amount)) = 0 THEN NULL ELSE
      CAST(sign(sum(units) FILTER (WHERE NOT isnan(amount)))
           * ((2 * abs(sum(units) FILTER (WHERE NOT isnan(amount)))
               + CAST(count(amount) FILTER (WHERE NOT isnan(amount)) AS HUGEINT) * 10000000000)
              // (2 * CAST(count(amount) FILTER (WHERE NOT isnan(amount)) AS HUGEINT) * 10000000000))
           AS DOUBLE) / 100.0 END AS avg_amount,
    {_round2("stddev_samp(CASE WHEN isnan(amount) THEN NULL ELSE amount END)")} AS std_amount,
    count(*) AS total_transactions,
    CAST(epoch_us({_AS_OF}) // 86400000000 - epoch_us(min("timestamp")) // 86400000000 AS INTEGER)
      AS account_age_days,
    CAST(count(*) FILTER (WHERE transaction_type = 'CASH_OUT'
      AND epoch_us("timestamp") > epoch_us({_AS_OF}) - 30 * 86400000000) AS INTEGER) AS refund_count_30d
  FROM tx GROUP BY user_id
), countries AS (
  SELECT user_id, country FROM (SELECT user_id, country, count(*) AS n FROM tx
    WHERE country IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, country ASC) = 1
), devices AS (
  SELECT user_id, device_fingerprint FROM (SELECT user_id, device_fingerprint, count(*) AS n FROM tx
    WHERE device_fingerprint IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device_fingerprint ASC) = 1
), categories AS (
  SELECT user_id, list(merchant_category ORDER BY rn) AS cats FROM (
    SELECT user_id, merchant_category,
      row_number() OVER (PARTITION BY user_id ORDER BY n DESC, merchant_category ASC) AS rn
    FROM (SELECT user_id, merchant_category, count(*) AS n FROM tx
      WHERE merchant_category IS NOT NULL GROUP BY ALL))
  WHERE rn <= 3 GROUP BY user_id
), built AS (
  SELECT base.user_id, avg_amount, std_amount, countries.country AS usual_country,
    devices.device_fingerprint AS usual_device, coalesce(categories.cats, CAST([] AS VARCHAR[])) AS usual_categories,
    total_transactions, account_age_days, refund_count_30d, {_AS_OF} AS created_at
  FROM base
  LEFT JOIN countries ON countries.user_id = base.user_id
  LEFT JOIN devices ON devices.user_id = base.user_id
  LEFT JOIN categories ON categories.user_id = base.user_id
)"""

BUILT_PROFILES = "WITH" + _BUILT_CTES + "\nSELECT * FROM built"

_PARSED_CTES = """
parsed AS (
  SELECT user_id, avg_amount, std_amount, usual_country, usual_device,
    CASE WHEN usual_categories IS NOT NULL AND json_valid(usual_categories)
              AND json_type(usual_categories) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(CAST(json_extract(usual_categories, '$[*]') AS JSON[]),
                                                        lambda e: json_type(e) = 'VARCHAR')), true)
         THEN CAST(json_extract_string(usual_categories, '$[*]') AS VARCHAR[]) END AS usual_categories,
    total_transactions, account_age_days, refund_count_30d,
    try_cast(created_at AS TIMESTAMPTZ) AS created_at
  FROM user_profiles
)"""

PARSED_STORED_PROFILES = "WITH" + _PARSED_CTES + "\nSELECT * FROM parsed"

UPSERTED_PROFILES = "WITH" + _BUILT_CTES + "," + _PARSED_CTES + """
SELECT * FROM built
UNION ALL
SELECT * FROM parsed WHERE user_id NOT IN (SELECT user_id FROM built)"""
