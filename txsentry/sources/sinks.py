"""Outputs: versioned tables, the alert CSV export and topic publishing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.schema import TOPIC_RECORD

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class HadoopFs:
    """Small file-system operations through the cluster's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, child: str | None = None):
        return self._path if child is None else self._jvm.org.apache.hadoop.fs.Path(self._path, child)

    def exists(self, child: str | None = None) -> bool:
        return bool(self._fs.exists(self.path(child)))

    def is_file(self) -> bool:
        return self.exists() and bool(self._fs.getFileStatus(self._path).isFile())

    def children(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._path)]

    def files(self, child: str | None = None) -> list[str]:
        target = self.path(child)
        if not self._fs.exists(target):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(target) if s.isFile()]

    def stamps(self) -> dict[str, str]:
        """Every data file of a table, which may be a single file, with its size and time of change."""
        found, files = {}, self._fs.listFiles(self._path, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                found[file.getPath().toString()] = f"{file.getLen()}-{file.getModificationTime()}"
        return found

    def rename(self, source: str, target: str) -> bool:
        return bool(self._fs.rename(self.path(source), self.path(target)))

    def delete_own(self, child: str) -> None:
        """Delete a folder this process created in this run."""
        self._fs.delete(self.path(child), True)

    def replace(self, source: str, target: str) -> None:
        """Rename a file, replacing the target if there is one."""
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf())
        overwrite = self._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = overwrite
        context.rename(self.path(source), self.path(target), options)

    def make_folder(self, child: str) -> None:
        self._fs.mkdirs(self.path(child))

    def read_text(self, child: str) -> str:
        stream = self._fs.open(self.path(child))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, child: str, text: str) -> None:
        stream = self._fs.create(self.path(child), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()


def export_name(at: dt.datetime) -> str:
    """File name of an alert export made at ``at``: alertes_YYYYMMDD_HHMM.csv."""
    return at.strftime("alertes_%Y%m%d_%H%M.csv")


# Text keeps its padding, quotes and backslashes.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def export_csv(df: DataFrame, folder: str, at: dt.datetime | None = None) -> str:
    """Write ``df`` as one CSV file with a header into ``folder``; returns its path.

    Only bounded report frames belong here: the rows are gathered into one
    task to produce one file. NULL is written as an empty field, timestamps
    to the microsecond with their offset. An existing export of the same
    minute is never replaced.
    """
    spark = df.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc)
    name = export_name(at)
    fs = HadoopFs(spark, folder)
    if fs.exists(name):
        raise FileExistsError(f"{folder}/{name} already exists; export into a new folder")
    staging = f"_staging-{uuid.uuid4().hex[:12]}"
    (df.coalesce(1).write.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
     .option("nullValue", "").option("emptyValue", '""').options(**EXACT_TEXT).csv(f"{folder.rstrip('/')}/{staging}"))
    parts = [n for n in fs.files(staging) if n.startswith("part-") and n.endswith(".csv")]
    if parts:
        fs.rename(f"{staging}/{parts[0]}", name)
    else:
        fs.write_text(name, ",".join(df.columns) + "\n")
    fs.delete_own(staging)
    return f"{folder.rstrip('/')}/{name}"


# Null text for reading exports back: a character no exported field holds. The
# CSV parser then reads an unquoted empty field as NULL and a quoted one ("")
# as the empty string, the two ways the export writes them.
_READ_NULL_TEXT = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an alert export back with its types; empty fields are NULL, quoted empty text is ''."""
    return (spark.read.options(multiLine=True, **EXACT_TEXT).option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("nullValue", _READ_NULL_TEXT).option("emptyValue", "").schema(schema).csv(path))


# Fields of a published transaction message, in the producer's order.
MESSAGE_FIELDS = ("transaction_id", "user_id", "amount", "currency", "timestamp", "country",
                  "merchant_category", "transaction_type", "ip_address", "device_fingerprint",
                  "latitude", "longitude", "is_fraud", "fraud_type", "fraud_score")


def to_messages(transactions: DataFrame) -> DataFrame:
    """Keyed JSON messages in the topic's record shape: key user_id, value the transaction.

    Timestamps keep microseconds and an explicit offset; NULL fields are
    written as JSON null; text is written unchanged. NaN and infinite numbers
    have no JSON form and are written as null.
    """
    doubles = {f.name for f in transactions.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    fields = [F.when(F.col(c).isNull() | F.isnan(c) | (F.abs(F.col(c)) == float("inf")), F.lit(None))
              .otherwise(F.col(c)).alias(c) if c in doubles else F.col(c) for c in MESSAGE_FIELDS]
    value = F.to_json(F.struct(*fields),
                      {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false", "timeZone": "UTC"})
    return transactions.select(F.encode(F.col("user_id"), "UTF-8").alias("key"),
                               F.encode(value, "UTF-8").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Publish to Kafka with the producer's settings (acks 1, snappy); needs the Kafka connector."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("kafka.acks", "1").option("kafka.compression.type", "snappy")
     .option("kafka.linger.ms", "5").option("kafka.retries", "5").save())


class VersionedOutputs:
    """Several tables written together as numbered versions.

    Version n holds one folder per named part and becomes visible only when
    its ``_COMPLETE`` marker is written after every part; readers take the
    newest complete version. Rerunning a job writes a new version that
    replaces the previous one for readers, never appending to it.
    """

    PREFIX = "v="
    MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFs(spark, self.root)

    def _numbers(self, complete_only: bool) -> list[int]:
        numbers = []
        for name in self._fs.children():
            if name.startswith(self.PREFIX) and name[len(self.PREFIX):].isdigit():
                if complete_only and not self._fs.exists(f"{name}/{self.MARKER}"):
                    continue
                numbers.append(int(name[len(self.PREFIX):]))
        return sorted(numbers)

    def begin(self) -> int:
        numbers = self._numbers(complete_only=False)
        return (numbers[-1] + 1) if numbers else 1

    def part_path(self, number: int, part: str) -> str:
        return f"{self.root}/{self.PREFIX}{number:08d}/{part}"

    def write(self, number: int, part: str, df: DataFrame) -> DataFrame:
        """Write one part of version ``number`` and return it read back from storage."""
        path = self.part_path(number, part)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def complete(self, number: int) -> None:
        self._fs.write_text(f"{self.PREFIX}{number:08d}/{self.MARKER}", dt.datetime.now(dt.timezone.utc).isoformat())

    def latest(self) -> int | None:
        numbers = self._numbers(complete_only=True)
        return numbers[-1] if numbers else None

    def read(self, part: str, number: int | None = None) -> DataFrame:
        version = number if number is not None else self.latest()
        if version is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(self.part_path(version, part))
