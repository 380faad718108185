"""Connected components of a graph held in a DataFrame, by alternating large and small stars.

Each step replaces a node's links by links to its smallest neighbour, until every
node links straight to the smallest node of its component. That takes about log(n)
steps. Minima are aggregated before joins, so a node with very many links is no
burden, and every step is written to the shared folder, so lost executors cost
one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots themselves.

    ``links`` has two columns of one orderable type, without NULLs. Steps go to the new folder ``folder``.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node <> root").distinct()
    before = None
    for step in range(1_000):
        links.write.parquet(f"{folder}/step-{step}")
        links = spark.read.parquet(f"{folder}/step-{step}")
        # The same links after a step mean that nothing is left to do.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        links = _small_star(_large_star(links))
    raise RuntimeError("components did not settle")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (both.join(least, "node").filter("root > node")
            .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").select("least", F.col("root").alias("node")).filter("node <> least")
    return least.select("node", F.col("least").alias("root")).unionByName(
        moved.select("node", F.col("least").alias("root"))).distinct()
