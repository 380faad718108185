"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ("tx_messages", "tx_records", "user_profiles", "alert_log", "fraud_types")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, folder: str) -> int:
    """Assert the Spark frame and the SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    left = collections.Counter(tuple(normalise(v) for v in r) for r in s_rows)
    right = collections.Counter(tuple(normalise(v) for v in r) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_sql = list((right - left).elements())[:5]
    assert left == right, f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark {only_spark}; only in SQL {only_sql}"
    return len(s_rows)
