"""Dividing documents into shards of nearly equal size, copies of one text never apart.

All documents with equal texts form a group that cannot be divided. Groups are packed
into shards of one fixed capacity by best fit, largest first: each goes into the fullest
shard that still has room for it, found in a balanced search tree of the room left. The
capacity is the smallest found for which the wanted number of shards is enough.

What reaches the packing is bounded: groups below one part in :data:`PARTS` of the corpus are
first put together by the hash of their text, so there are at most twice that many items.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 50_000
PARTS_PER_SHARD = 50
ROW_BYTES = 8  # what a row takes besides its text


class RoomTree:
    """Shards by the room they have left, in a search tree that stays balanced (a treap).

    A node is ``[room, shard, priority, left, right]``; nodes of higher priority lie further up.
    """

    def __init__(self, seed: int = 0):
        self.root: list | None = None
        self.random = np.random.default_rng(seed)

    def _split(self, node, key):
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if (node[0], node[1]) < key:
            node[4], more = self._split(node[4], key)
            return node, more
        less, node[3] = self._split(node[3], key)
        return less, node

    def _join(self, less, more):
        if less is None or more is None:
            return less or more
        if less[2] > more[2]:
            less[4] = self._join(less[4], more)
            return less
        more[3] = self._join(less, more[3])
        return more

    def add(self, room: int, shard: int) -> None:
        less, more = self._split(self.root, (room, shard))
        self.root = self._join(self._join(less, [room, shard, self.random.random(), None, None]), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the shard with the least room that is enough for ``size``: its room and number."""
        node, best = self.root, None
        while node is not None:
            if node[0] >= size:
                node, best = node[3], node
            else:
                node = node[4]
        if best is None:
            return None
        less, more = self._split(self.root, (best[0], best[1]))
        self.root = self._join(less, self._split(more, (best[0], best[1] + 1))[1])
        return best[0], best[1]


def best_fit_decreasing(sizes: np.ndarray, capacity: int, most: int | None = None) -> np.ndarray | None:
    """The shard of each item for descending ``sizes``, opening shards of ``capacity`` as needed.

    None if an item exceeds the capacity or more than ``most`` shards would be needed.
    """
    shards, tree, opened = np.zeros(len(sizes), np.int64), RoomTree(), 0
    if len(sizes) and sizes[0] > capacity:
        return None
    room, shard = 0, -1  # the shard used last stays out of the tree while it is the tightest that fits
    for i, size in enumerate(sizes.tolist()):
        found = tree.take_tightest(size)
        if room >= size and (found is None or (room, shard) < found):
            if found:
                tree.add(*found)
        else:
            if shard >= 0:
                tree.add(room, shard)
            if found is None:
                if opened == most:
                    return None
                found, opened = (capacity, opened), opened + 1
            room, shard = found
        shards[i], room = shard, room - size
    return shards


def even_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, so that the fullest of ``shards`` shards holds little more than the mean.

    An item larger than the mean of what is left gets a shard of its own, and the others share the rest evenly.
    """
    order = np.argsort(-sizes, kind="stable")
    ordered, alone = sizes[order], 0
    left = int(sizes.sum())
    while alone < min(shards - 1, len(sizes)) and ordered[alone] * (shards - alone) > left:
        left -= int(ordered[alone])
        alone += 1
    rest, free = ordered[alone:], shards - alone
    capacity = low = max(-(-left // free), int(rest.max(initial=0)))  # less is never enough
    step = max(1, capacity // PARTS)
    while (found := best_fit_decreasing(rest, capacity, free)) is None:
        low, capacity, step = capacity, capacity + step, step * 4
    while capacity - low > max(1, capacity // 10_000):
        middle = (low + capacity) // 2
        better = best_fit_decreasing(rest, middle, free)
        low, capacity, found = (middle, capacity, found) if better is None else (low, middle, better)
    result = np.zeros(len(sizes), np.int64)
    result[order[:alone]] = np.arange(alone)
    result[order[alone:]] = found + alone
    return result


def shard_documents(docs: DataFrame, folder: str, shards: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and :data:`ROW_BYTES`), ``text_crc32``, ``shard`` and
    ``slot``, gapless from 0 within a shard. Every row is a document, also rows that repeat an id or have none.
    NULL counts as an empty text. Documents with equal texts share a shard, so a group of copies that is larger
    than a fair share makes its shard larger than the others. An empty table gives no rows. Sizes and
    places are kept in the new folder ``folder``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    (docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
                 F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                 F.spark_partition_id().alias("task")).write.parquet(f"{folder}/sizes"))
    rows = spark.read.parquet(f"{folder}/sizes")

    parts = max(PARTS, shards * PARTS_PER_SHARD)
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Two texts with one hash only share a shard as well.
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    large = F.col("size") > total // parts
    key = F.when(large, F.col("text_hash")).otherwise(F.pmod("text_hash", F.lit(parts)))
    items = (groups.groupBy(large.alias("large"), key.alias("key")).agg(F.sum("size").alias("size")).toPandas()
             .sort_values(["size", "large", "key"], ignore_index=True))
    items["shard"] = even_shards(items["size"].to_numpy(np.int64), shards)

    def lookup(large: bool, key: str) -> DataFrame:
        """At most ``parts`` rows, so small enough to send to every executor."""
        some = items[items["large"] == large]
        frame = pd.DataFrame({key: some["key"].astype("int64"), f"shard_by_{key}": some["shard"].astype("int64")})
        return F.broadcast(spark.createDataFrame(frame, f"{key} bigint, shard_by_{key} bigint"))

    placed = (rows.withColumn("part", F.pmod("text_hash", F.lit(parts)))
              .join(lookup(True, "text_hash"), "text_hash", "left").join(lookup(False, "part"), "part", "left")
              .select("doc_id", "size", "text_crc32", "task",
                      F.coalesce("shard_by_text_hash", "shard_by_part").cast("int").alias("shard")))
    return with_slots(placed)


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: within the task that wrote them, and the tasks of a shard in turn."""
    counts = placed.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n"))
    bases = counts.selectExpr("shard", "task", "coalesce(sum(n) OVER (PARTITION BY shard ORDER BY task "
                              "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, task ORDER BY doc_id, text_crc32) - 1 AS nth")
    return numbered.join(bases, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("nth")).alias("slot"))
