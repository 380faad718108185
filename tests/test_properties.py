"""Property tests: random transactions against a plain-Python statement of the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.rows import record, records_frame
from txsentry.operators import reports
from txsentry.operators.alerts import alerts
from txsentry.operators.screening import records_as_transactions, screen

UTC = dt.timezone.utc
# Amounts near every threshold, plus odd values.
AMOUNTS = st.one_of(
    st.sampled_from([None, float("nan"), 0.0, -25.5, 150.0, 150.01, 400.0, 400.01, 899.99, 900.0, 999.99, 1000.0,
                     2000.0, 2000.01, 3000.0, 3000.01, 5000.0, 5000.01, 10000.0, 10000.01, 1e9]),
    st.floats(min_value=-100, max_value=20000, allow_nan=False))
TYPES = st.sampled_from(["PAYMENT", "TRANSFER", "CASH_OUT", "transfer", " PAYMENT", None])
CATEGORIES = st.sampled_from(["travel", "home", "TRAVEL", "travel ", "food_dining", None])
CURRENCIES = st.sampled_from(["EUR", "MAD", "USD", "GBP", "eur", "", None])
DEVICES = st.sampled_from(["iPhone_14", "Unknown_Device", "Unknown_Device ", None, "Kiosk_07"])
IPS = st.sampled_from(["10.0.0.1", "127.0.0.1", "127.9.9.9", "10.127.0.1", None])
TIMES = st.one_of(st.none(), st.integers(min_value=0, max_value=30 * 24 * 3600 - 1).map(
    lambda s: dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=s, microseconds=s % 7)))
COORDS = st.one_of(st.none(), st.sampled_from([45.0, 10.0, float("nan")]), st.floats(min_value=-90, max_value=90))

TRANSACTION = st.fixed_dictionaries({
    "amount": AMOUNTS, "transaction_type": TYPES, "merchant_category": CATEGORIES, "currency": CURRENCIES,
    "device_fingerprint": DEVICES, "ip_address": IPS, "timestamp": TIMES, "latitude": COORDS, "longitude": COORDS,
})


def number(x):
    return x is not None and not math.isnan(x)


def expected_hits(t):
    a, kind = t["amount"], t["transaction_type"]
    hour = t["timestamp"].astimezone(UTC).hour if t["timestamp"] is not None else None
    hits = []
    if (number(a) and a > 10000) or (hour is not None and 2 <= hour <= 5):
        hits.append("F1")
    if kind == "TRANSFER" and number(a) and a > 5000:
        hits.append("F2")
    if (t["ip_address"] or "").startswith("127.") or t["device_fingerprint"] in (None, "Unknown_Device"):
        hits.append("F3")
    if kind == "PAYMENT" and t["merchant_category"] == "travel":
        hits.append("F4")
    if kind == "CASH_OUT" and number(a) and a > 2000:
        hits.append("F5")
    if number(a) and 900 <= a < 1000:
        hits.append("F6")
    if kind == "TRANSFER" and number(a) and a > 3000:
        hits.append("F7")
    return hits


def expected_score(t):
    vocab = {"currency": ["EUR", "MAD", "USD"], "transaction_type": ["CASH_OUT", "PAYMENT", "TRANSFER"],
             "merchant_category": sorted(["entertainment", "food_dining", "gas_transport", "grocery_net",
                                          "grocery_pos", "health_fitness", "home", "kids_pets", "misc_net",
                                          "misc_pos", "personal_care", "shopping_net", "shopping_pos", "travel"])}
    a, lat, lon = t["amount"], t["latitude"], t["longitude"]
    if not all(x is not None and math.isfinite(x) for x in (a, lat, lon)):
        return 0.0
    if any(t[k] not in v for k, v in vocab.items()):
        return 0.0
    t1 = 50 if a <= 400 else 700 if a <= 2000 else 950
    t2 = (100 if a <= 150 else 900) if t["transaction_type"] == "CASH_OUT" else (
        800 if t["merchant_category"] == "travel" else 200)
    t3 = (100 if t["currency"] == "EUR" else 500) if lat <= 45 else (600 if lon <= 10 else 950)
    return (t1 + t2 + t3) / 3000.0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TRANSACTION, min_size=0, max_size=40))
def test_screening_matches_plain_python(spark, transactions):
    rows = [record(i, **t) for i, t in enumerate(transactions)]
    screened = screen(records_as_transactions(records_frame(spark, rows)))
    got = {r.arrival_seq: r for r in screened.collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(transactions):
        hits = expected_hits(t)
        score = expected_score(t)
        row = got[i]
        assert list(row.rule_hits) == hits, t
        assert row.primary_type == (hits[0] if hits else None)
        assert ("F2" not in hits) or ("F7" in hits)
        assert abs(row.fraud_score - score) < 1e-12, t
        assert row.is_fraud == (bool(hits) or score > 0.7)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TRANSACTION, min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, transactions, parts):
    rows = [record(i, **t) for i, t in enumerate(transactions)]
    base = records_as_transactions(records_frame(spark, rows))
    one = screen(base.coalesce(1))
    many = screen(base.repartition(parts))
    def bag(df):
        return sorted(tuple(normalise(v) for v in row) for row in df.collect())

    assert bag(alerts(one)) == bag(alerts(many))
    k1, km = reports.kpis(one).collect()[0], reports.kpis(many).collect()[0]
    assert k1.total_transactions == km.total_transactions and k1.total_frauds == km.total_frauds
    assert abs(k1.avg_alert_score - km.avg_alert_score) < 1e-12
    assert alerts(many).count() == km.total_frauds


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-0.5, max_value=1.5)), max_size=80))
def test_histogram_bins_sum_to_kept_scores(spark, scores):
    rows = [(i, dt.datetime(2026, 3, 1, tzinfo=UTC), f"a{i}", "U", 1.0, "EUR", "F1", s, "FR", None, 1.0)
            for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "entry_id long, pushed_at timestamp, alert_id string, user_id string, "
                                     "amount double, currency string, fraud_type string, fraud_score double, "
                                     "country string, timestamp timestamp, latency_ms double")
    histogram = reports.score_histogram(df).collect()
    kept = [s for s in scores if s is not None and 0 <= s <= 1]
    assert len(histogram) == 30
    assert sum(r.alert_count for r in histogram) == len(kept)
    by_bin = {r.bin: r.alert_count for r in histogram}
    for b in range(30):
        assert by_bin[b] == sum(1 for s in kept if min(math.floor(s * 30), 29) == b)
    assert reports.score_histogram(df.filter(F.lit(False))).count() == 30
