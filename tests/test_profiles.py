"""Profiles from transactions, and the upsert over stored profiles."""

import datetime as dt

from tests.rows import record, records_frame
from txsentry.operators.profiles import build_profiles, upsert_profiles
from txsentry.schema import PROFILE

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 4, 1, tzinfo=UTC)


def day(d, h=12):
    return dt.datetime(2026, 3, d, h, tzinfo=UTC)


def test_profile_figures_and_ties(spark):
    rows = [
        record(1, user_id="A", amount=10.0, country="FR", device_fingerprint="iPhone_14", merchant_category="home",
               timestamp=day(1), transaction_type="CASH_OUT"),
        record(2, user_id="A", amount=20.0, country="ES", device_fingerprint="iPad_Air", merchant_category="travel",
               timestamp=day(5), transaction_type="CASH_OUT"),
        record(3, user_id="A", amount=float("nan"), country="ES", device_fingerprint=None,
               merchant_category="home", timestamp=day(20)),
        record(4, user_id="A", amount=None, country="FR", device_fingerprint="iPad_Air", merchant_category="food",
               timestamp=day(31, 23)),
        record(5, user_id="A", amount=5.0, country=None, device_fingerprint="iPhone_14", merchant_category="art",
               timestamp=AS_OF),
        record(6, user_id="A", amount=1000.0, timestamp=AS_OF + dt.timedelta(microseconds=1)),
        record(7, user_id="A", amount=1000.0, timestamp=None),
        record(8, user_id="B", amount=2.005, country="MA", merchant_category=None, timestamp=day(2),
               transaction_type="CASH_OUT"),
        record(9, user_id="a", amount=1.0, timestamp=day(2)),
    ]
    built = {r.user_id: r for r in build_profiles(records_frame(spark, rows), AS_OF).collect()}
    a = built["A"]
    assert a.total_transactions == 5
    assert a.avg_amount == round((10 + 20 + 5) / 3, 2) and a.std_amount == 7.64
    assert a.usual_country == "ES"  # ES and FR tie at two; the smaller wins
    assert a.usual_device == "iPad_Air"  # iPad_Air and iPhone_14 tie at two
    assert a.usual_categories == ["home", "art", "food"]
    assert a.account_age_days == 31
    # CASH_OUT rows strictly after 2026-03-02 00:00 UTC: only the one on 5 March.
    assert a.refund_count_30d == 1
    b = built["B"]
    assert b.avg_amount == 2.01 and b.std_amount is None and b.usual_categories == []
    assert b.usual_device == "iPhone_14"
    assert "a" in built and built["a"].total_transactions == 1


def test_upsert_replaces_whole_rows_and_keeps_the_rest(spark):
    rows = [record(1, user_id="A", amount=10.0, timestamp=dt.datetime(2026, 3, 1, tzinfo=UTC))]
    computed = build_profiles(records_frame(spark, rows), AS_OF)
    stored = spark.createDataFrame(
        [("A", 1.0, 2.0, "FR", "x", ["a"], 9, 9, 9, AS_OF), ("Z", 1.0, None, None, None, None, None, None, None,
                                                               AS_OF)],
        PROFILE)
    merged = {r.user_id: r for r in upsert_profiles(stored, computed).collect()}
    assert sorted(merged) == ["A", "Z"]
    assert merged["A"].std_amount is None and merged["A"].total_transactions == 1
    assert merged["Z"].avg_amount == 1.0
