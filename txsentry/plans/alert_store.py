"""Jobs over the stored alert entries (alert_log) and the type dictionary."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.config import FRAUD_CODES
from txsentry.operators import reports
from txsentry.schema import ALERT_COLUMNS
from txsentry.sources.alert_log import decode_alert_entries as decode_entries
from txsentry.sources.parted_table import PartedTable
from txsentry.sources.sinks import HadoopFs, export_csv, read_csv_export
from txsentry.sources.tables import ALERT_LOG, read_alert_log, read_fraud_types, table_path
from txsentry.workspace import job_folder, run_lock


def decode_alert_entries(spark: SparkSession, tables_dir: str, last_n: int | None = None) -> DataFrame:
    """Stored entries decoded into typed alerts; invalid entries skipped.

    With ``last_n`` only the newest n entries by (pushed_at, entry_id) are
    read, as the report page reads its window; None reads the whole log.
    """
    log = read_alert_log(spark, tables_dir)
    return decode_entries(log if last_n is None else reports.newest_entries(log, last_n))


def alerts_of_types(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = FRAUD_CODES) -> DataFrame:
    """Stored alerts of the given types, by default F1 to F7, plus untyped ones."""
    return reports.of_types(decode_alert_entries(spark, tables_dir), types)


def alerts_min_score(spark: SparkSession, tables_dir: str, minimum: float = reports.DEFAULT_MIN_SCORE) -> DataFrame:
    """Stored alerts scoring at least ``minimum``, by default 0.7."""
    return reports.min_score(decode_alert_entries(spark, tables_dir), minimum)


def mean_alert_score(spark: SparkSession, tables_dir: str, last_n: int | None = None) -> DataFrame:
    """Number of stored alerts and their mean score; the whole log unless ``last_n`` is given."""
    return reports.mean_alert_score(decode_alert_entries(spark, tables_dir, last_n))


def alerts_by_type(spark: SparkSession, tables_dir: str, last_n: int | None = None) -> DataFrame:
    """Stored alerts per type with share and display label; the whole log unless ``last_n`` is given."""
    return reports.alerts_by_type(decode_alert_entries(spark, tables_dir, last_n), read_fraud_types(spark, tables_dir))


def label_fraud_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of each stored alert's type."""
    labelled = reports.type_label(read_fraud_types(spark, tables_dir), decode_alert_entries(spark, tables_dir))
    return labelled.select("entry_id", "fraud_type", "type_label")


def score_histogram(spark: SparkSession, tables_dir: str, last_n: int | None = None) -> DataFrame:
    """Stored alert scores in 30 bins over [0, 1]; the whole log unless ``last_n`` is given."""
    return reports.score_histogram(decode_alert_entries(spark, tables_dir, last_n))


def alert_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score percentiles per type and overall."""
    return reports.score_quantiles(decode_alert_entries(spark, tables_dir))


def stored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per type and score bin over the whole log, of which only files new since the last call are decoded.

    A summary is kept for the files that each call found new. If a file was changed or removed, all are read again.
    """
    files = HadoopFs(spark, table_path(tables_dir, ALERT_LOG)).stamps()
    shape = reports.alert_summary(decode_entries(read_alert_log(spark, tables_dir))).withColumn("part", F.lit(0))
    table = PartedTable(spark, job_folder(spark, "alert_summaries", tables_dir), shape.schema, "part")
    with run_lock(table.root):
        manifest = table.manifest()
        known = manifest["info"].get("files", {})
        replaced = [int(name.split("=")[1]) for name in manifest["parts"]]
        if all(files.get(path) == stamp for path, stamp in known.items()):
            replaced = []
        else:
            known = {}
        new = [path for path in files if path not in known]
        if new:
            version = 0 if manifest["version"] is None else manifest["version"] + 1
            log = spark.read.schema(read_alert_log(spark, tables_dir).schema).parquet(*new)
            summary = reports.alert_summary(decode_entries(log)).withColumn("part", F.lit(version))
            manifest = table.replace(summary, version, info={"files": files}, emptied=replaced)
    return table.read(manifest).drop("part")


def report_rows(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = FRAUD_CODES,
                minimum: float = reports.DEFAULT_MIN_SCORE, log: DataFrame | None = None) -> DataFrame:
    """The report page's filtered alerts, from ``log`` where one is given, such as the log after a push."""
    return reports.report_alert_rows(read_alert_log(spark, tables_dir) if log is None else log, decode_entries, types,
                                     minimum)


def alert_report(spark: SparkSession, tables_dir: str, types: Sequence[str] | None = FRAUD_CODES,
                 minimum: float = reports.DEFAULT_MIN_SCORE, log: DataFrame | None = None) -> DataFrame:
    """The report page's alert table: newest 100 entries, filtered by type and score, first 50, formatted."""
    return reports.alert_report(report_rows(spark, tables_dir, types, minimum, log))


def export_report_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         at: dt.datetime | None = None, types: Sequence[str] | None = FRAUD_CODES,
                         minimum: float = reports.DEFAULT_MIN_SCORE) -> str:
    """Write the report page's filtered alerts, unformatted, as one CSV file; returns its path.

    Without ``folder`` each export gets a new folder of its own.
    """
    target = folder or f"{job_folder(spark, 'alert_exports', tables_dir)}/export-{uuid.uuid4().hex[:16]}"
    return export_csv(report_rows(spark, tables_dir, types, minimum).select(*ALERT_COLUMNS), target, at)


def alerts_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the filtered report alerts to CSV and read the file back."""
    path = export_report_alerts(spark, tables_dir)
    schema = decode_alert_entries(spark, tables_dir).select(*ALERT_COLUMNS).schema
    return read_csv_export(spark, path, schema)
