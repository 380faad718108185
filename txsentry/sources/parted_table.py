"""Tables in parts of which a write replaces some whole, for all readers at once.

A table is divided by one column, ``part_column``. Each write puts its rows into a new folder, ``data/<write>``,
and then a manifest, ``manifests/<version>``, that says for every part which folder holds it now. Readers take
the newest manifest, so they see a write whole or not at all, and parts that it leaves alone are not copied.
Replaced folders stay for readers that began before.
"""

from __future__ import annotations

import json
import uuid

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.sources.sinks import HadoopFs


def bucket_of(column: str, buckets: int) -> Column:
    """One of ``buckets`` parts for each value of a column."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])


class PartedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part_column: str) -> None:
        """``schema`` includes ``part_column``, which must not be NULL in any row."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part_column = part_column
        self._fs = HadoopFs(spark, self.root)

    def _name(self, part) -> str:
        return f"{self.part_column}={part}"

    def versions(self) -> list[int]:
        return sorted(int(name) for name in HadoopFs(self.spark, f"{self.root}/manifests").children() if name.isdigit())

    def manifest(self, before: int | None = None) -> dict:
        """``version``, ``parts`` (the folder of each) and ``info`` of the newest version, or the newest one ``before`` another."""
        known = [version for version in self.versions() if before is None or version < before]
        if not known:
            return {"version": None, "parts": {}, "info": {}}
        return json.loads(self._fs.read_text(f"manifests/{known[-1]:012d}"))

    def replace(self, rows: DataFrame, version: int | None = None, info: dict | None = None,
                emptied: Sequence = ()) -> dict:
        """Replace every part that ``rows`` has rows of, and drop the parts ``emptied``; others stay. The new manifest.

        A version written again builds on the one before it, as at first, and replaces its own outcome.
        """
        before = self.manifest(version)
        if version is None:
            version = 0 if before["version"] is None else before["version"] + 1
        folder = f"data/{version:012d}-{uuid.uuid4().hex}"
        rows.write.partitionBy(self.part_column).parquet(f"{self.root}/{folder}")
        written = [name for name in HadoopFs(self.spark, f"{self.root}/{folder}").children() if "=" in name]
        gone = {self._name(part) for part in emptied}
        kept = {name: place for name, place in before["parts"].items() if name not in gone}
        manifest = {"version": version, "parts": kept | {name: folder for name in written},
                    "info": before["info"] | (info or {})}
        name = uuid.uuid4().hex
        self._fs.write_text(f"manifests/{name}.tmp", json.dumps(manifest))
        self._fs.replace(f"manifests/{name}.tmp", f"manifests/{version:012d}")
        return manifest

    def differing(self, rows: DataFrame) -> list:
        """The parts in which the table does not hold exactly ``rows``; all of those in ``rows`` before the first write."""
        def digest(some: DataFrame, name: str) -> DataFrame:
            total = F.sum(F.xxhash64(*self.schema.names).cast("decimal(38,0)"))
            return some.groupBy(self.part_column).agg(total.alias(name), F.count(F.lit(1)).alias(f"{name}_rows"))

        current = self.manifest()
        if not current["parts"]:
            return [row[0] for row in rows.select(self.part_column).distinct().collect()]
        both = digest(rows, "new").join(digest(self.read(current), "old"), self.part_column, "full")
        same = F.col("new").eqNullSafe(F.col("old")) & F.col("new_rows").eqNullSafe(F.col("old_rows"))
        return [row[0] for row in both.filter(~same).select(self.part_column).collect()]

    def read(self, manifest: dict | None = None, parts: list | None = None) -> DataFrame:
        """The table as of a manifest, by default the newest, or only some of its parts by their values."""
        manifest = manifest or self.manifest()
        wanted = None if parts is None else {self._name(part) for part in parts}
        paths = [f"{self.root}/{folder}/{name}" for name, folder in manifest["parts"].items()
                 if wanted is None or name in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([field for field in self.schema.fields if field.name != self.part_column])
        part = F.regexp_extract("_metadata.file_path", f"/{self.part_column}=([^/]*)/", 1)
        return (self.spark.read.schema(stored).parquet(*paths)
                .withColumn(self.part_column, part.cast(self.schema[self.part_column].dataType)).select(*self.schema.names))
