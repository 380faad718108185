"""Tables that grow by parts, each added once, with row numbers that go on from part to part.

A log keeps, under its folder:

* ``parts/<name>``: the rows of one part, for batch readers and for streams over ``parts/*``;
* ``ledger/<name>``: written when the part's rows are final, with the next free number of each group.

Adding a part again under a name that the ledger has changes nothing. If a run stops
before the ledger has its part, no reader ever sees that part's rows; if it stops right after,
the next call moves the rows to their place. One process adds parts at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.sources.sinks import HadoopFs

TASK = "_written_by"


class AppendLog:
    """A log of numbered rows under ``root``; the numbers of a group have no gaps and never repeat."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFs(spark, self.root)

    @property
    def stream_path(self) -> str:
        """Where a file stream finds all parts."""
        return f"{self.root}/parts/*"

    def entries(self) -> list[dict]:
        """The ledger, in the order in which parts were added; parts left half-way are moved to their place."""
        names = [name for name in HadoopFs(self.spark, f"{self.root}/ledger").children() if name.endswith(".json")]
        found = sorted((json.loads(self._fs.read_text(f"ledger/{name}")) for name in names), key=lambda one: one["order"])
        for entry in found:
            if self._fs.exists(f"ready/{entry['ready']}"):
                self._place(entry)
        return found

    def _place(self, entry: dict) -> None:
        self._fs.make_folder("parts")
        if not self._fs.rename(f"ready/{entry['ready']}", f"parts/{entry['name']}"):
            raise OSError(f"cannot move part {entry['name']} of {self.root} to its place")

    def append(self, name: str, rows: DataFrame, number: str, group: str | None = None, first: int = 0,
               info: dict | None = None) -> bool:
        """Add ``rows`` as part ``name`` with a gapless ``number`` within ``group``; False if the log has that part.

        A group's first number ever is ``first``. ``info`` is kept in the ledger. The rows are numbered within
        the tasks that first wrote them, and the tasks in turn, so a group of any size is spread over the cluster.
        """
        entries = self.entries()
        if any(entry["name"] == name for entry in entries):
            return False
        free: dict[str, int] = dict(entries[-1]["free"]) if entries else {}
        ready = uuid.uuid4().hex
        rows.withColumn(TASK, F.spark_partition_id()).write.parquet(f"{self.root}/raw/{ready}")
        raw = self.spark.read.parquet(f"{self.root}/raw/{ready}")
        in_group = (F.col(group) if group else F.lit("all")).cast("string")
        counts = raw.groupBy(in_group.alias("_group"), TASK).agg(F.count(F.lit(1)).alias("n"))
        starts = self.spark.createDataFrame(list(free.items()), "_group string, _start bigint")
        bases = (counts.join(starts, "_group", "left").selectExpr(
            "_group", TASK, f"coalesce(_start, {int(first)}L) + coalesce(sum(n) OVER (PARTITION BY _group ORDER BY {TASK} "
                            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _base", "n"))
        nth = F.expr(f"row_number() OVER (PARTITION BY _group, {TASK} ORDER BY {TASK}) - 1")
        numbered = (raw.withColumn("_group", in_group).withColumn("_nth", nth).join(bases.drop("n"), ["_group", TASK])
                    .withColumn(number, F.col("_base") + F.col("_nth")).drop("_group", TASK, "_nth", "_base"))
        numbered.write.parquet(f"{self.root}/ready/{ready}")
        # One row for each group, as many as a topic has partitions.
        free |= {row[0]: row[1] for row in bases.groupBy("_group").agg(F.max(F.col("_base") + F.col("n"))).collect()}
        entry = {"name": name, "order": len(entries), "ready": ready, "free": free, "info": info or {}}
        self._fs.write_text(f"ledger/{name}.tmp", json.dumps(entry))
        self._fs.rename(f"ledger/{name}.tmp", f"ledger/{name}.json")
        self._place(entry)
        self._fs.delete_own(f"raw/{ready}")
        return True

    def read(self, schema, names: list[str] | None = None) -> DataFrame:
        """The rows of all parts, or of those named, in the shape ``schema``."""
        known = [entry["name"] for entry in self.entries() if names is None or entry["name"] in names]
        if not known:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/parts/{name}" for name in known])
