"""Rings of users who share IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txsentry.operators.components import connected_components


def fraud_rings(screened: DataFrame, folder: str, max_users: int = 10) -> DataFrame:
    """Each user of a ring of two or more, with the ring's smallest user, its size and its flagged transactions.

    Users are linked by an address that at least two and at most ``max_users`` of them used; empty and loopback
    addresses link nobody. An address links its users to the smallest of them, so no pairs are formed.
    Steps go to the new folder ``folder``.
    """
    address = F.col("ip_address")
    used = screened.filter(F.col("user_id").isNotNull() & (address != "") & ~address.startswith("127.")).select(
        "ip_address", "user_id").distinct()
    shared = used.groupBy("ip_address").agg(F.min("user_id").alias("smallest"), F.count(F.lit(1)).alias("users")).filter(
        F.col("users").between(2, max_users))
    links = used.join(shared, "ip_address").select("user_id", "smallest").filter("user_id <> smallest")
    members = connected_components(links, folder).select(F.col("node").alias("user_id"), F.col("root").alias("ring_id"))
    members = members.unionByName(members.select(F.col("ring_id").alias("user_id"), "ring_id").distinct())
    frauds = (screened.select("arrival_seq", "user_id", "is_fraud").distinct().groupBy("user_id")
              .agg(F.count_if("is_fraud").alias("frauds")))
    rings = members.join(frauds, "user_id").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_size"), F.sum("frauds").alias("ring_frauds"))
    return members.join(rings, "ring_id").select("user_id", "ring_id", "ring_size", "ring_frauds")
