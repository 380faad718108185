"""Rule boundaries, hits, primary type and the decision."""

import pytest
from pyspark.sql import functions as F

from tests.rows import at_utc, record, records_frame
from txsentry.operators.scoring import NO_MODEL_SCORER, STAND_IN_FOREST
from txsentry.operators.screening import apply_rules, merge_upstream, records_as_transactions, screen

CASES = [
    ({}, []),
    ({"amount": 10000.0}, []),
    ({"amount": 10000.01}, ["F1"]),
    ({"timestamp": at_utc(1, 59, 59, 999999)}, []),
    ({"timestamp": at_utc(2)}, ["F1"]),
    ({"timestamp": at_utc(5, 59, 59, 999999)}, ["F1"]),
    ({"timestamp": at_utc(6)}, []),
    ({"transaction_type": "TRANSFER", "amount": 3000.0}, []),
    ({"transaction_type": "TRANSFER", "amount": 3000.01}, ["F7"]),
    ({"transaction_type": "TRANSFER", "amount": 5000.0}, ["F7"]),
    ({"transaction_type": "TRANSFER", "amount": 5000.01}, ["F2", "F7"]),
    ({"transaction_type": "TRANSFER", "amount": 12000.0}, ["F1", "F2", "F7"]),
    ({"merchant_category": "travel"}, ["F4"]),
    ({"merchant_category": "travel", "transaction_type": "TRANSFER"}, []),
    ({"merchant_category": "travel", "transaction_type": "payment"}, []),
    ({"transaction_type": "CASH_OUT", "amount": 2000.0}, []),
    ({"transaction_type": "CASH_OUT", "amount": 2000.01}, ["F5"]),
    ({"amount": 899.99}, []),
    ({"amount": 900.0}, ["F6"]),
    ({"amount": 999.99}, ["F6"]),
    ({"amount": 1000.0}, []),
    ({"amount": 950.0, "merchant_category": "travel", "timestamp": at_utc(3)}, ["F1", "F4", "F6"]),
    ({"transaction_type": "TRANSFER", "amount": None, "timestamp": at_utc(3)}, ["F1"]),
    ({"transaction_type": "TRANSFER", "amount": None}, []),
    ({"transaction_type": "TRANSFER", "amount": float("nan")}, []),
    ({"transaction_type": "TRANSFER", "amount": float("nan"), "timestamp": at_utc(4)}, ["F1"]),
    ({"ip_address": "127.5.5.5"}, ["F3"]),
    ({"ip_address": "10.127.0.1"}, []),
    ({"ip_address": None}, []),
    ({"device_fingerprint": None}, ["F3"]),
    ({"device_fingerprint": "Unknown_Device"}, ["F3"]),
    ({"device_fingerprint": "Unknown_Device "}, []),
    ({"timestamp": None}, []),
]


@pytest.fixture(scope="module")
def hits(spark):
    rows = [record(i, **fields) for i, (fields, _) in enumerate(CASES)]
    df = apply_rules(records_as_transactions(records_frame(spark, rows)))
    return {r.arrival_seq: (list(r.rule_hits), r.primary_type) for r in df.collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_rule_boundaries(hits, index):
    expected = CASES[index][1]
    got, primary = hits[index]
    assert got == expected, CASES[index][0]
    assert primary == (expected[0] if expected else None)


def test_all_null_row_hits_only_f3_and_is_still_screened(spark):
    fields = {k: None for k in record(0) if k not in ("arrival_seq", "received_at")}
    df = screen(records_as_transactions(records_frame(spark, [record(1, **fields)])))
    row = df.collect()[0]
    assert list(row.rule_hits) == ["F3"]
    assert row.fraud_score == 0.0 and row.score_status == "missing_value"
    assert row.is_fraud is True


def test_unknown_category_scores_zero_but_rules_apply(spark):
    base = records_as_transactions(records_frame(spark, [
        record(1, currency="GBP", transaction_type="TRANSFER", amount=6000.0)]))
    row = screen(base).collect()[0]
    assert row.fraud_score == 0.0 and row.score_status == "unknown_category"
    assert row.primary_type == "F2" and row.is_fraud


def test_merge_upstream_type_outranks_rules_and_flag_never_clears(spark):
    rows = [record(1, transaction_type="TRANSFER", amount=6000.0, fraud_type="F7", is_fraud=False),
            record(2, transaction_type="TRANSFER", amount=6000.0, fraud_type="", is_fraud=None),
            record(3, fraud_type=None, is_fraud=True)]
    merged = {r.arrival_seq: (r.fraud_type, r.is_fraud)
              for r in merge_upstream(screen(records_as_transactions(records_frame(spark, rows)))).collect()}
    assert merged[1] == ("F7", True)
    assert merged[2] == ("F2", True)
    assert merged[3] == (None, True)


def test_rules_without_model_never_flag_by_score(spark):
    base = records_as_transactions(records_frame(spark, [
        record(1, amount=2500.0, transaction_type="TRANSFER", merchant_category="travel", latitude=46.0,
               longitude=12.0)]))
    row = screen(base, NO_MODEL_SCORER).collect()[0]
    assert row.fraud_score == 0.0 and row.score_status == "no_model" and row.is_fraud is False
    assert screen(base, STAND_IN_FOREST).collect()[0].is_fraud is True


def test_screening_plan_has_no_exchange_and_no_python(spark):
    base = records_as_transactions(records_frame(spark, [record(1)]))
    plan = screen(base).select("arrival_seq", "is_fraud")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_f2_implies_f7_on_real_rows(spark, data_root):
    from txsentry.plans.records import rule_hits
    df = rule_hits(spark, f"{data_root}/sf0.01")
    bad = df.filter(F.array_contains("rule_hits", "F2") & ~F.array_contains("rule_hits", "F7")).count()
    assert bad == 0
