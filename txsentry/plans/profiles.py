"""Jobs building, parsing and refreshing user profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.operators import profiles as profile_ops
from txsentry.operators.profiles import DEFAULT_AS_OF, MAX_DEVIATION, build_profiles, upsert_profiles
from txsentry.schema import PROFILE
from txsentry.sources.parted_table import PartedTable, bucket_of, with_bucket
from txsentry.sources.profiles import parse_stored_profiles as parse_profiles
from txsentry.sources.tables import read_records, read_stored_profiles
from txsentry.workspace import job_folder

PROFILE_BUCKETS = 64


def build_user_profiles(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Behavioural profile per user from recorded transactions up to ``as_of``."""
    return build_profiles(read_records(spark, tables_dir), as_of)


def parse_stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profiles with categories and creation time typed."""
    return parse_profiles(read_stored_profiles(spark, tables_dir))


def refresh_profiles(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> PartedTable:
    """Recompute profiles and upsert them over the stored ones; only buckets of users with a change are written."""
    table = PartedTable(spark, table_root or job_folder(spark, "profiles", tables_dir), with_bucket(PROFILE), "bucket")
    merged = (upsert_profiles(parse_stored_profiles(spark, tables_dir), build_user_profiles(spark, tables_dir, as_of))
              .withColumn("bucket", bucket_of("user_id", PROFILE_BUCKETS)))
    changed = table.differing(merged)
    if changed:
        table.replace(merged.filter(F.col("bucket").isin(changed)).repartition("bucket"), emptied=changed)
    return table


def profile_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshed profile table."""
    return refresh_profiles(spark, tables_dir).read().drop("bucket")


def profile_drift(spark: SparkSession, tables_dir: str, max_deviation: float = MAX_DEVIATION) -> DataFrame:
    """Users whose usual country, device or spending has moved since their profile was stored."""
    return profile_ops.profile_drift(parse_stored_profiles(spark, tables_dir), build_user_profiles(spark, tables_dir),
                                     max_deviation)
