"""Reading the input tables.

Each input is one Parquet table, ``<tables_dir>/<name>.parquet``. Readers
return lazy DataFrames; Catalyst prunes the columns a query does not use and
pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TX_MESSAGES = "tx_messages"
TX_RECORDS = "tx_records"
USER_PROFILES = "user_profiles"
ALERT_LOG = "alert_log"
FRAUD_TYPES = "fraud_types"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directly recorded transactions, typed; one row per arrival."""
    return read_table(spark, tables_dir, TX_RECORDS)


def read_records_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the recorded transactions of a tables folder; the table may be one file or a folder of part files."""
    reader = spark.readStream.schema(read_records(spark, tables_dir).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{table_path(tables_dir, TX_RECORDS)}*")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed copy of the transaction topic, one row per landed record."""
    return read_table(spark, tables_dir, TX_MESSAGES)


def read_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_LOG)


def read_stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_PROFILES)


def read_fraud_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRAUD_TYPES)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    An input of a few large, unsplittable files (one Parquet row group each,
    say) arrives in fewer partitions than the cluster has cores, and per-row
    JSON parsing or model calls would then run on a handful of cores. In that
    case the rows are dealt round-robin over the default parallelism, at the
    cost of one shuffle; round-robin also splits a group of identical rows,
    such as many landed copies of one record, which any hash of the row would
    keep together. Spark sorts each task's rows before dealing them, so a
    retried task deals the same way. An input that already splits into
    enough partitions, as a large table does, is returned unchanged, as are
    streaming DataFrames.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
