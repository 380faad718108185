"""Report figures: quantiles, histogram, shares, labels, report order and formatting."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.compare import tables_dir
from tests.rows import NOON, record, records_frame
from txsentry.operators import reports
from txsentry.operators.alerts import alert_latency, feed_records, latest
from txsentry.operators.screening import records_as_transactions, screen
from txsentry.plans import alert_store
from txsentry.sources.alert_log import decode_alert_entries

UTC = dt.timezone.utc
ALERT_SCHEMA = ("entry_id long, pushed_at timestamp, alert_id string, user_id string, amount double, "
                "currency string, fraud_type string, fraud_score double, country string, timestamp timestamp, "
                "latency_ms double")


def alerts_frame(spark, rows):
    full = [(i, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=i), f"a{i}", "U", a, "EUR", t, s, "FR",
             None, 1.0) for i, (t, s, a) in enumerate(rows)]
    return spark.createDataFrame(full, ALERT_SCHEMA)


def test_quantiles_are_within_rank_error_of_brute_force(spark):
    stored = alert_store.decode_alert_entries(spark, tables_dir("sf0.1"))
    result = {r.fraud_type: r for r in reports.score_quantiles(stored).collect()}
    scored = [r for r in stored.select("fraud_type", "fraud_score").collect() if r.fraud_score is not None]
    groups = {}
    for r in scored:
        groups.setdefault("ALL", []).append(r.fraud_score)
        if r.fraud_type is not None:
            groups.setdefault(r.fraud_type, []).append(r.fraud_score)
    assert set(result) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        row = result[name]
        assert row.alert_count == n
        assert row.p50 <= row.p90 <= row.p99
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (name, q)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n, (name, q)


def test_histogram_of_nothing_has_thirty_empty_bins(spark):
    empty = alerts_frame(spark, []).limit(0)
    rows = reports.score_histogram(empty).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(30))
    assert all(r.alert_count == 0 for r in rows)
    assert [r.bin for r in rows if r.above_threshold] == list(range(21, 30))


def test_histogram_edges(spark):
    rows = alerts_frame(spark, [("F1", 1.0, 1.0), ("F1", 0.0, 1.0), ("F1", 0.7, 1.0), ("F1", None, 1.0),
                                ("F1", 1.5, 1.0), ("F1", -0.1, 1.0)])
    counts = {r.bin: r.alert_count for r in reports.score_histogram(rows).collect()}
    assert counts[29] == 1 and counts[0] == 1 and counts[21] == 1
    assert sum(counts.values()) == 3


def test_kpis_of_nothing(spark):
    empty = screen(records_as_transactions(records_frame(spark, [record(1)]).limit(0)))
    row = reports.kpis(empty).collect()[0]
    assert (row.total_transactions, row.total_frauds, row.fraud_rate, row.avg_alert_score) == (0, 0, 0.0, 0.0)


def test_shares_and_labels(spark):
    rows = alerts_frame(spark, [("F1", 0.5, 1.0), ("F1", 0.5, 1.0), ("f3", 0.5, 1.0), (None, 0.5, 1.0),
                                ("ML_DETECTED", 0.9, 1.0)])
    types = spark.createDataFrame([("F1", "Card misuse", 1)], "type_code string, label string, priority int")
    got = {r.fraud_type: (r.alert_count, r.share, r.type_label) for r in reports.alerts_by_type(rows, types).collect()}
    assert got == {"F1": (2, 0.5, "F1 — Card misuse"), "f3": (1, 0.25, "f3 — f3"),
                   "ML_DETECTED": (1, 0.25, "ML_DETECTED — ML_DETECTED")}
    labels = {r.fraud_type: r.type_label for r in reports.type_label(types, rows).collect()}
    assert labels[None] == "ML_DETECTED"
    assert reports.alerts_by_type(alerts_frame(spark, [(None, 0.5, 1.0)]), types).count() == 0


def test_report_filters_after_taking_the_newest(spark):
    # 150 made-up entries: the oldest 50 would pass the filters, the newest 100 are ML_DETECTED.
    payloads = []
    for i in range(150):
        kind = "F1" if i < 50 else "ML_DETECTED"
        payloads.append((i, dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=i),
                         f'{{"alert_id": "a{i}", "fraud_type": "{kind}", "fraud_score": 0.9, "amount": 12345.6}}'))
    log = spark.createDataFrame(payloads, "entry_id long, pushed_at timestamp, payload string")
    assert reports.report_alert_rows(log, decode_alert_entries).count() == 0
    newest_f1 = log.filter(F.col("entry_id") < 50)
    report = reports.alert_report(reports.report_alert_rows(newest_f1, decode_alert_entries)).collect()
    assert [r.entry_id for r in report] == list(range(49, -1, -1))[:50]
    assert report[0].amount == "12,345.60" and report[0].fraud_score == "0.900"


def test_feed_formatting_and_latest(spark):
    rows = [record(1, amount=12345.6), record(2, amount=-25.5), record(3, amount=float("nan")),
            record(4, amount=None)]
    feed = feed_records(screen(records_as_transactions(records_frame(spark, rows))))
    report = {r.arrival_seq: r.amount for r in reports.feed_report(feed).collect()}
    assert report == {1: "12,345.60", 2: "-25.50", 3: None, 4: None}
    assert [r.arrival_seq for r in latest(feed, 2).collect()] == [4, 3]
    plan = latest(feed, 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_alert_latency_follows_processing_time(spark):
    received = NOON + dt.timedelta(seconds=1)
    rows = [record(1, amount=20000.0, latency_ms=None, received_at=received),
            record(2, amount=20000.0, latency_ms=12.25, received_at=received)]
    flagged = (screen(records_as_transactions(records_frame(spark, rows))).filter("is_fraud")
               .select("arrival_seq", F.col("transaction_id").alias("alert_id"), "latency_ms", "received_at"))
    stamp = dt.datetime(2026, 3, 10, 12, 0, 3, 500250, tzinfo=UTC)
    got = {r.arrival_seq: r for r in alert_latency(flagged, F.lit(stamp)).collect()}
    assert got[1].incoming_latency_ms == 0.0 and got[1].latency_ms == 2500.3
    assert got[2].latency_ms == round(12.25 + 2500.25, 1)


def test_last_n_reads_only_the_newest_entries(spark):
    from txsentry.plans.alert_store import decode_alert_entries as entries
    from txsentry.plans.alert_store import mean_alert_score
    folder = tables_dir("sf0.01")
    newest = entries(spark, folder, last_n=100)
    assert newest.count() <= 100
    whole = mean_alert_score(spark, folder).collect()[0]
    window = mean_alert_score(spark, folder, last_n=100).collect()[0]
    assert window.alert_count == newest.count() and whole.alert_count >= window.alert_count


def test_report_skips_absent_columns(spark):
    frame = alerts_frame(spark, [("F1", 0.75, 1234.5)]).drop("country", "currency")
    shown = reports.alert_report(frame.withColumn("pushed_at", F.current_timestamp())).collect()[0]
    assert shown.asDict() == {"entry_id": 0, "timestamp": None, "user_id": "U", "fraud_type": "F1",
                              "fraud_score": "0.750", "amount": "1,234.50"}


def test_dashboard_refresh_has_every_bounded_panel(spark):
    import json
    import os

    from txsentry.plans.batch import dashboard_refresh
    rows = dashboard_refresh(spark, tables_dir("sf0.01")).collect()
    sections = {}
    for row in rows:
        sections.setdefault(row.section, []).append(json.loads(row.content))
    assert set(sections) == {"kpis", "mean_alert_score", "alerts_by_type", "score_histogram", "alert_report",
                             "feed_report", "csv_export"}
    assert len(sections["kpis"]) == 1 and sections["kpis"][0]["total_transactions"] > 0
    assert len(sections["score_histogram"]) == 30
    assert len(sections["alert_report"]) <= 50 and len(sections["feed_report"]) == 30
    path = sections["csv_export"][0]["csv_path"]
    assert os.path.exists(path.replace("file:", "")) and os.path.basename(path).startswith("alertes_")


def test_dashboard_figures_equal_the_single_reports_and_filters_apply(spark):
    import json

    from txsentry.plans.batch import dashboard_refresh
    folder = tables_dir("odd")
    panels = {}
    for row in dashboard_refresh(spark, folder, types=["F1"], minimum=0.9).collect():
        panels.setdefault(row.section, []).append(json.loads(row.content))

    def same(section, report, key):
        expected = [json.loads(text) for text in report.toJSON().collect()]
        for found, wanted in zip(sorted(panels[section], key=key), sorted(expected, key=key), strict=True):
            assert found.keys() == wanted.keys()
            assert all(math.isclose(value, wanted[name], rel_tol=1e-9) if isinstance(value, float)
                       else value == wanted[name] for name, value in found.items())

    same("mean_alert_score", alert_store.mean_alert_score(spark, folder), lambda r: 0)
    same("alerts_by_type", alert_store.alerts_by_type(spark, folder), lambda r: r["fraud_type"])
    same("score_histogram", alert_store.score_histogram(spark, folder), lambda r: r["bin"])
    report = panels.get("alert_report", [])
    assert len(report) == alert_store.alert_report(spark, folder, types=["F1"], minimum=0.9).count()
    assert all(r.get("fraud_type") in ("F1", None) and float(r["fraud_score"]) >= 0.9 for r in report)
