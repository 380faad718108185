"""Web archives: WARC files written and read by Spark, with repeated payloads as revisit records.

Spark's text writer puts the records of a partition into one file, each followed by
the two line ends that close a WARC record, so the files are WARC 1.1 (gzipped as a
whole, named ``part-*.txt.gz``). A file has a bounded number of records, as a task
reads it whole. Reading takes lengths from the record headers, so payloads may hold
anything.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 10_000
LEAST_REVISIT_BYTES = 100
CAPTURES = ("capture_id bigint, url string, captured_at string, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint")
END = "\r\n"


def write_archives(captures: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``captures`` (``capture_id``, ``url``, ``captured_at``, ``payload`` text) to WARC files in the new ``folder``.

    Of captures with an equal payload of at least 100 bytes, the one with the smallest id is
    a response, and the others refer to it without a body. Smaller payloads are always
    written out. A NULL payload is an empty one; a NULL URL stays empty.
    """
    payload = F.coalesce("payload", F.lit(""))
    captures = (captures.select("capture_id", F.coalesce("url", F.lit("")).alias("url"), "captured_at",
                                payload.alias("payload"))
                .withColumn("n_bytes", F.octet_length("payload").cast("bigint"))
                .withColumn("digest", F.sha2("payload", 256)))
    repeated = (captures.filter(F.col("n_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("capture_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    captures = captures.join(repeated, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("capture_id").eqNullSafe(F.col("first_id"))

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    http = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}")
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    one_line = F.regexp_replace("url", r"[\r\n]", "%0A")
    identifier = F.coalesce(F.col("capture_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), identifier, F.lit(">"))),
        line("WARC-Date", F.coalesce("captured_at", F.lit(""))), line("WARC-Target-URI", one_line),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.col("first_id").cast("string"), F.lit(">"))),
            line("X-Payload-Length", F.col("n_bytes").cast("string")))).otherwise(""),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    (captures.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file)
     .option("lineSep", END + END).option("compression", "gzip").text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in the archives of ``folder``: one row per record, lengths and digests of full payloads.

    Digests are computed from the payloads read; one that differs from its header raises ``ValueError``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CAPTURES.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for header, block in records(content.as_buffer()):
                    rows.append(_capture(header, block))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, SCHEMA).select(names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(read, CAPTURES)


SCHEMA = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("captured_at", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64())])


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of a gzipped archive, unpacked piece by piece."""
    unpack, at, data = zlib.decompressobj(wbits=31), 0, bytearray()
    archive = memoryview(archive)

    def have(n: int) -> bool:
        nonlocal at
        while len(data) < n and at < len(archive):
            data.extend(unpack.decompress(archive[at:at + (1 << 16)]))
            at += 1 << 16
        return len(data) >= n

    while have(1):
        size = 1 << 10
        while (end := data.find(b"\r\n\r\n")) < 0 and have(size):
            size *= 2
        if end < 0:
            raise ValueError("an archive ends inside a record's header")
        lines = bytes(data[:end]).decode("utf-8").split(END)[1:]
        header = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(header["Content-Length"])
        if not have(stop + 4):
            raise ValueError("an archive ends inside a record")
        yield header, bytes(data[end + 4:stop])
        del data[:stop + 4]


def _capture(header: dict[str, str], block: bytes) -> dict:
    def number(name: str) -> int | None:
        text = header.get(name, "<urn:capture:>")[len("<urn:capture:"):-1]
        return int(text) if text else None

    payload = block.partition(b"\r\n\r\n")[2]
    digest, kind = header["WARC-Payload-Digest"].removeprefix("sha256:"), header["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {header['WARC-Record-ID']} does not match its digest")
    return {"capture_id": number("WARC-Record-ID"), "url": header["WARC-Target-URI"], "captured_at": header["WARC-Date"],
            "payload_bytes": len(payload) if kind == "response" else int(header["X-Payload-Length"]),
            "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To")}
