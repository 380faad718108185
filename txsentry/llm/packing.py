"""Packing token sequences into as few fixed-size training sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them. So
the plan is made on a histogram, whose size does not grow with the corpus:

1. From the longest length down, exact complements: one, two or three other
   lengths that fill the rest of a sequence to the last token, looked up in an
   index of available single lengths and pair sums. A combination is used as
   often as the counts of its lengths allow.
2. What has no exact complement left is packed by best fit, longest first.

The plan says, for the n-th piece of each length, which sequence and offset it
gets. Pieces are numbered within their length by task, then over the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.arrow import text_slices
from txsentry.llm.word_tokens import SLICE_BYTES, worker_tokenizer

CAPACITY = 4096


class ComplementIndex:
    """Finds available lengths that sum to a wanted gap: a single one, a pair, or a triple."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts  # shared with the planner, which takes pieces away
        self.in_hand: list[int] = []
        self.pair = np.zeros(len(counts), np.int64)  # the larger length of an available pair with this sum, else 0
        for total in range(2, len(counts)):
            self.pair[total] = self._find_pair(total)

    def _find_pair(self, total: int) -> int:
        large = np.arange((total + 1) // 2, total)
        there = (self.counts[large] > 0) & (self.counts[total - large] > (large * 2 == total))
        return int(large[there][-1]) if there.any() else 0

    def _pair(self, total: int) -> tuple[int, ...]:
        """An available pair with this sum, beside the pieces in hand."""
        if total < 2 or not self.pair[total]:
            return ()
        large = int(self.pair[total])
        if self.counts[large] <= 0 or self.counts[total - large] <= (2 * large == total):
            large = self._find_pair(total)
            if not large:  # perhaps only because of the pieces in hand
                np.add.at(self.counts, self.in_hand, 1)
                self.pair[total] = self._find_pair(total)
                np.subtract.at(self.counts, self.in_hand, 1)
                return ()
            self.pair[total] = large
        return large, total - large

    def fill(self, length: int, gap: int) -> tuple[int, ...]:
        """Lengths that fill ``gap`` exactly beside one piece of ``length``, or none."""
        self._take(length)
        try:
            if self.counts[gap] > 0:
                return (gap,)
            if found := self._pair(gap):
                return found
            thirds = np.arange(gap - 2, 0, -1)
            for third in thirds[(self.counts[thirds] > 0) & (self.pair[gap - thirds] > 0)].tolist():
                self._take(third)
                found = self._pair(gap - third)
                self._put_back()
                if found:
                    return (third, *found)
            return ()
        finally:
            self._put_back()

    def _take(self, length: int) -> None:
        self.in_hand.append(length)
        self.counts[length] -= 1

    def _put_back(self) -> None:
        self.counts[self.in_hand.pop()] += 1


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences), for ``histogram[length]`` pieces of each length."""
    counts, capacity = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    index = ComplementIndex(counts)
    for length in range(capacity - 1, 0, -1):
        while counts[length] > 0 and (rest := index.fill(length, capacity - length)):
            used, each = np.unique((length, *rest), return_counts=True)
            times = int((counts[used] // each).min())
            counts[used] -= each * times
            plan.append(((length, *rest), times))
    return plan + best_fit(counts)


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, with equal sequences handled together."""
    capacity = len(histogram) - 1
    open_by_gap: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            fits = np.flatnonzero(is_open[length:])
            gap = int(fits[0]) + length if len(fits) else capacity
            lengths, there = open_by_gap[gap].pop() if len(fits) else ((), left)
            each = min(gap // length, left)  # best fit goes on with the sequence it has just used
            times = min(there, left // each)
            if there > times and len(fits):
                open_by_gap[gap].append((lengths, there - times))
            is_open[gap] = bool(open_by_gap[gap])
            open_by_gap[gap - each * length].append((lengths + (length,) * each, times))
            is_open[gap - each * length] = True
            left -= each * times
    return [one for some in open_by_gap for one in some]


def slot_table(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of pieces of one length: the length, the first piece's number, its sequence and the offset there."""
    rows, taken, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length], offset = first + times, offset + length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def token_pieces(text: Column, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> Column:
    """Each whole text's ids and ``end_id``, cut into pieces of ``capacity`` tokens: an array of structs.

    ``piece`` from 0, ``start``, ``length`` and ``ids_crc32`` of the ids as little-endian uint32. NULL counts as empty.
    """

    @F.arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = worker_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for part in text_slices(batch, SLICE_BYTES):
                ids, ends = words.encode(part)
                for own in np.split(ids, ends[:-1]):
                    own = np.append(own, end_id).astype("<u4")
                    rows.append([{"piece": i, "start": at, "length": len(one := own[at:at + capacity]),
                                  "ids_crc32": zlib.crc32(one)}
                                 for i, at in enumerate(range(0, len(own), capacity))])
            yield pa.array(rows, PIECES)

    return cut.asNondeterministic()(text)


PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                             ("ids_crc32", pa.int64())]))


def assign_sequences(pieces: DataFrame, folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` to pieces, which have a ``length`` from 1 to ``capacity``.

    The pieces are written to the new folder ``folder`` first: their numbering must not change between reads.
    """
    spark = pieces.sparkSession
    pieces.withColumn("task", F.spark_partition_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    found = by_task.groupBy("length").agg(F.sum("n").alias("n")).toPandas()  # at most ``capacity`` rows
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[found["length"]] = found["n"]
    length, first, sequence, offset = slot_table(plan_sequences(histogram))
    width = int(histogram.max()) + 1
    slots = length * width + first  # ascending, as the table is sorted

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        number = np.asarray(numbers)
        slot = np.searchsorted(slots, np.asarray(lengths) * width + number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[slot] + number - first[slot]), pa.array(offset[slot])],
                                          ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("length", "task").orderBy("doc_id", "piece")
    return (pieces.withColumn("nth", F.row_number().over(inside) - 1)
            .join(bases, ["length", "task"])
            .withColumn("place", place("length", F.col("base") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))


def pack_documents(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise documents and pack them: one row per piece, see :func:`token_pieces` and :func:`assign_sequences`.

    Every row is a document, also rows that repeat an id; only documents longer than
    ``capacity`` are cut. An empty table gives no pieces.
    """
    pieces = docs.select(F.col(id_column).alias("doc_id"),
                         token_pieces(F.col(text_column), tokenizer_file, end_id, capacity).alias("pieces"))
    return assign_sequences(pieces.select("doc_id", F.inline("pieces")), folder, capacity)
