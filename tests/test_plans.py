"""Physical-plan properties the jobs rely on to scale."""

import contextlib
import io

from tests.compare import tables_dir
from txsentry.plans import alert_store, profiles, records, topic

SCALE = "sf0.001"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_single_rule_filters_reach_the_scan(spark):
    plan = formatted_plan(records.rule_f2(spark, tables_dir(SCALE)))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "EqualTo(transaction_type,TRANSFER)" in pushed and "GreaterThan(amount,5000.0)" in pushed


def test_screening_reads_only_the_columns_it_needs(spark):
    plan = plan_of(records.rule_f4(spark, tables_dir(SCALE)))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "latency_ms" not in scan and "received_at" not in scan and "fraud_score" not in scan


def test_screening_stays_in_generated_code(spark):
    plan = plan_of(records.alerts(spark, tables_dir(SCALE)))
    operators = [line.strip().lstrip("+-: ") for line in plan.splitlines() if line.strip()]
    assert all(op.startswith("*") or op.startswith("FileScan") for op in operators), plan


def test_json_is_parsed_once_even_under_filters(spark):
    folder = tables_dir(SCALE)
    for df in (topic.decode_valid_only(spark, folder), alert_store.alerts_of_types(spark, folder),
               topic.decode_quality_report(spark, folder)):
        assert plan_of(df).count("from_json(") == 1


def test_landed_copies_are_removed_by_hash_aggregation(spark):
    folder = tables_dir(SCALE)
    for df in (topic.dedup_landed_messages(spark, folder), topic.decode_quality_report(spark, folder)):
        plan = plan_of(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_newest_lists_do_not_sort_everything(spark):
    for df in (records.latest_transactions(spark, tables_dir(SCALE)), records.latest_alerts(spark, tables_dir(SCALE))):
        plan = plan_of(df)
        assert "TakeOrderedAndProject" in plan and "Sort [" not in plan


def test_profiles_aggregate_map_side_before_shuffling(spark):
    plan = plan_of(profiles.build_user_profiles(spark, tables_dir(SCALE)))
    assert "partial_stddev_samp" in plan and "partial_count" in plan and "mode(" not in plan
