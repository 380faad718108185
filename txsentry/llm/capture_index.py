"""A globally ordered index of captures: the history of each URL, merged from sorted runs.

Every task sorts the captures it has read by URL key and time: a run. Runs are dealt
out by ranges of (key, time, id), so a URL with very many captures spreads over
several tasks. There, each range is put together from its runs by k-way merging with
a loser tree, which finds the next capture with log2(k) comparisons. The runs stay
packed as Arrow columns; only a slice of each is unpacked at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["url_key", "captured_at", "capture_id"]
SLICE_ROWS = 1000


def url_key(url: Column) -> Column:
    """The URL as a sort key: host labels reversed, without scheme, ``www``, port, fragment and letter case."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*+://(?:[^/@]*+@)?(?:www\d*\.)?", "")
    host = F.regexp_extract(rest, r"^[^/?#:]*+", 0)
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/?#]*+", ""), r"#.*+$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.when(path == "", "/").otherwise(path))


class LoserTree:
    """Merges sorted runs. Each inner node keeps the run that lost there; the winner of all stands at the top."""

    def __init__(self, runs: list[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * len(self.runs)
        for run in range(len(self.runs)):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return (self.heads[a], a) < (self.heads[b], b)

    def _play(self, winner: int) -> None:
        """Carry a run up from its leaf; it stays where it loses, or where no other has come yet."""
        node = (winner + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def sort_keys(table: pa.Table, start: int, stop: int) -> Iterator[tuple[tuple, int]]:
    """Sort key and row number of some rows of a table, unpacked slice by slice. NULLs sort first."""
    for at in range(start, stop, SLICE_ROWS):
        part = table.slice(at, min(SLICE_ROWS, stop - at))
        for i, row in enumerate(zip(*(part[name].to_pylist() for name in ORDER)), at):
            yield tuple((value is not None, value if value is not None else 0) for value in row), i


def sorted_runs(table: pa.Table) -> list[Iterator[tuple[tuple, int]]]:
    """The ascending stretches of a table's rows, each as a stream of sort keys and row numbers."""
    cuts, before = [0], None
    for key, i in sort_keys(table, 0, len(table)):
        if before is not None and key < before:
            cuts.append(i)
        before = key
    return [sort_keys(table, a, b) for a, b in zip(cuts, [*cuts[1:], len(table)])]


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of the index in order, with each capture's place ``nth`` among those of its URL in this range."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    order, places, nth, before = [], [], 0, None

    def ordered() -> list[pa.RecordBatch]:
        return table.take(pa.array(order, pa.int64())).append_column("nth", pa.array(places, pa.int64())).to_batches()

    for key, i in LoserTree(sorted_runs(table)):
        nth = nth + 1 if key[0] == before else 0
        before = key[0]
        order.append(i)
        places.append(nth)
        if len(order) == 10 * SLICE_ROWS:
            yield from ordered()
            order, places = [], []
    yield from ordered()


def merge_index(captures: DataFrame, folder: str) -> DataFrame:
    """The captures with ``url_key``, globally ordered by it, time and id, and each one's ``nth`` place in its history.

    The index is written to the new folder ``folder``. The rows of part i come before those of part i + 1, and each
    part's file is sorted; ``part`` is its number. NULLs sort first. ``nth`` counts the captures of a URL from 0 on,
    over all parts. An empty table gives an empty index.
    """
    captures = captures.withColumn("url_key", url_key(F.coalesce("url", F.lit(""))))
    ranged = captures.sortWithinPartitions(*ORDER).repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id())
    schema = ", ".join(f"`{name}` {kind}" for name, kind in ranged.dtypes)
    ranged.mapInArrow(merge_runs, f"{schema}, nth bigint").write.parquet(folder)
    index = captures.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first URL of a part can have begun in an earlier one, so there are fewer of these than parts.
    begun = (index.groupBy("url_key", "part").agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(earlier)).filter("before > 0").drop("n"))
    return (index.join(F.broadcast(begun), ["url_key", "part"], "left")
            .withColumn("nth", F.col("nth") + F.coalesce("before", F.lit(0))).drop("before").select(*index.columns))
