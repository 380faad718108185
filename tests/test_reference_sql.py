"""Each job against the DuckDB SQL that states what it returns."""

import pytest

from tests.compare import assert_same_rows, tables_dir
from txsentry.plans import alert_store, alert_store_sql, batch, batch_sql, investigation, investigation_sql
from txsentry.plans import profiles, profiles_sql
from txsentry.plans import records, records_sql, streams, topic, topic_sql

PAIRS = [
    (records.rule_f1, records_sql.CARD_FRAUD_ROWS),
    (records.rule_f2, records_sql.WIRE_FRAUD_ROWS),
    (records.rule_f3, records_sql.IDENTITY_THEFT_ROWS),
    (records.rule_f4, records_sql.APPLICATION_FRAUD_ROWS),
    (records.rule_f5, records_sql.REFUND_FRAUD_ROWS),
    (records.rule_f6, records_sql.LAUNDERING_ROWS),
    (records.rule_f7, records_sql.INSTANT_PAYMENT_ROWS),
    (records.rule_hits, records_sql.RULE_HITS),
    (records.primary_type, records_sql.PRIMARY_TYPES),
    (records.encode_features, records_sql.FEATURE_CODES),
    (records.assemble_features, records_sql.FEATURE_ARRAYS),
    (records.score_fixed_forest, records_sql.STAND_IN_SCORES),
    (records.score_fallback, records_sql.STAND_IN_SCORES_WITH_STATUS),
    (records.decision, records_sql.DECISIONS),
    (records.decision_inclusive, records_sql.INCLUSIVE_DECISIONS),
    (records.merge_upstream_verdict, records_sql.MERGED_UPSTREAM_VERDICTS),
    (records.feed_records, records_sql.FEED_RECORDS),
    (records.alerts, records_sql.ALERT_RECORDS),
    (records.rule_alerts, records_sql.RULE_ONLY_ALERTS),
    (records.latest_transactions, records_sql.NEWEST_FEED_RECORDS),
    (records.latest_alerts, records_sql.NEWEST_ALERTS),
    (records.feed_report, records_sql.FEED_REPORT_ROWS),
    (records.kpis, records_sql.HEADLINE_FIGURES),
    (records.rule_backtest, records_sql.RULE_BACKTEST),
    (records.type_confusion, records_sql.TYPE_CONFUSION),
    (topic.dedup_landed_messages, topic_sql.LANDED_RECORDS_ONCE),
    (topic.decode_transactions, topic_sql.DECODED_MESSAGES),
    (topic.decode_valid_only, topic_sql.CLEANLY_DECODED_MESSAGES),
    (topic.decode_quality_report, topic_sql.DECODE_OUTCOME_COUNTS),
    (batch.screen_all_sources, topic_sql.TOTALS_BY_SOURCE),
    (streams.stream_screen_topic, topic_sql.STREAM_ALERTS),
    (streams.stream_feed_history, topic_sql.STREAM_FEED_HISTORY),
    (streams.stream_counters, topic_sql.STREAM_COUNTERS),
    (streams.stream_latest_feed, topic_sql.NEWEST_STREAM_FEED),
    (streams.stream_latest_alerts, topic_sql.NEWEST_STREAM_ALERTS),
    (streams.stream_alerts_by_type, topic_sql.STREAM_ALERTS_BY_TYPE),
    (alert_store.decode_alert_entries, alert_store_sql.DECODED_ALERT_ENTRIES),
    (alert_store.alerts_of_types, alert_store_sql.STORED_ALERTS_OF_RULE_TYPES),
    (alert_store.alerts_min_score, alert_store_sql.STORED_ALERTS_AT_MIN_SCORE),
    (alert_store.mean_alert_score, alert_store_sql.MEAN_STORED_ALERT_SCORE),
    (alert_store.alerts_by_type, alert_store_sql.STORED_ALERTS_BY_TYPE),
    (alert_store.label_fraud_type, alert_store_sql.STORED_ALERT_TYPE_LABELS),
    (alert_store.score_histogram, alert_store_sql.STORED_SCORE_BINS),
    (alert_store.alert_report, alert_store_sql.ALERT_REPORT_TABLE),
    (alert_store.alerts_csv_export, alert_store_sql.ALERT_EXPORT_ROWS),
    (profiles.build_user_profiles, profiles_sql.BUILT_PROFILES),
    (profiles.parse_stored_profiles, profiles_sql.PARSED_STORED_PROFILES),
    (profiles.profile_upsert, profiles_sql.UPSERTED_PROFILES),
    (batch.screen_records_batch, batch_sql.DIRECT_PATH_ALERTS),
    (streams.stream_records_screen, batch_sql.DIRECT_PATH_ALERTS),
    (investigation.impossible_travel, investigation_sql.TOO_FAST_TRAVEL),
    (investigation.point_in_time_features, investigation_sql.BEHAVIOUR_BEFORE),
    (investigation.fraud_rings, investigation_sql.RINGS_BY_SHARED_ADDRESS),
    (investigation.fraud_incidents, investigation_sql.ALERT_INCIDENTS),
    (investigation.feature_drift, investigation_sql.DRIFT_BY_DAY),
    (investigation.build_transaction_history, investigation_sql.LATEST_TRANSACTIONS_OF_BOTH_PATHS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)
