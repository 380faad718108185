"""Token-id files: the ids of a corpus, Huffman-coded, in ascending document order.

A token set is a folder written by Spark:

* ``ids``: the ids of each document as encoded, kept so that texts are encoded once;
* ``codebook``: the code length of every id, from its count over the whole corpus;
* ``documents``: the coded ids, range-partitioned and sorted by document id, with
  the number of the partition, so that files and rows follow each other in order.

See :mod:`txsentry.llm.huffman` for the coding.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsentry.llm import huffman
from txsentry.llm.arrow import binary_column, text_slices
from txsentry.llm.word_tokens import SLICE_BYTES, worker_tokenizer

RUN_IDS = 1 << 20  # ids to code or decode at once


def id_type(tokenizer_file: str, end_id: int) -> str:
    return "<u2" if max(worker_tokenizer(tokenizer_file).library.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Ids of each whole text and ``end_id`` after them; NULL counts as empty.

    As little-endian binary, of 2 bytes an id where the vocabulary allows, else of 4; see :func:`id_type`.
    """
    kind = id_type(tokenizer_file, end_id)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = worker_tokenizer(tokenizer_file)
        for batch in batches:
            parts = []
            for part in text_slices(batch, SLICE_BYTES):
                ids, ends = words.encode(part)
                ids = np.insert(ids.astype(kind), ends, end_id)
                parts.append(binary_column(ids, ends + np.arange(1, len(ends) + 1)).cast(pa.binary()))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encode.asNondeterministic()(text)


def flat_ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a binary column without NULLs as one array, and where each row's ids end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    width = np.dtype(kind).itemsize
    ids = np.frombuffer(column.buffers()[2] or b"", kind, int(offsets[-1] - offsets[0]) // width, int(offsets[0]))
    return ids, (offsets[1:] - offsets[0]) // width


def count_ids(ids: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the binary column ``ids``: summed per task, then over the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(flat_ids(batch.column(0), kind)[0], minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    totals = ids.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = totals.toPandas()  # at most one row for each id of the vocabulary
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode the texts of ``docs`` and write them as a token set to the new folder ``folder``.

    Every row is a document, also rows that repeat an id; a NULL id sorts first.
    An empty table gives a set without documents.
    """
    spark = docs.sparkSession
    (docs.select(F.col(id_column).alias("doc_id"), token_ids(F.col(text_column), tokenizer_file, end_id).alias("ids"))
     .write.option("compression", "zstd").parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")
    kind = id_type(tokenizer_file, end_id)
    lengths = huffman.code_lengths(count_ids(ids, kind))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{folder}/codebook")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codebook = huffman.Codebook(lengths)
        for batch in batches:
            ids, ends = flat_ids(batch, kind)
            coded, row = [], 0
            while row < len(ends):
                begin = int(ends[row - 1]) if row else 0
                stop = max(row + 1, int(np.searchsorted(ends, begin + RUN_IDS, side="right")))
                coded += codebook.encode(ids[begin:ends[stop - 1]], ends[row:stop] - begin)
                row = stop
            yield pa.array(coded, pa.binary())

    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .select("doc_id", encode.asNondeterministic()("ids").alias("coded"), F.spark_partition_id().alias("part"))
     .write.option("compression", "uncompressed").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token set back: one row per document, in no particular order.

    ``doc_id``; ``start``, the number of ids of all documents before it; ``n_tokens``;
    ``ids_crc32`` of its ids as little-endian uint32.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codebook").first()["lengths"], np.uint8)

    @F.arrow_udf("struct<n_tokens: bigint, ids_crc32: bigint>")
    def summary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codebook = huffman.Codebook(lengths)
        for batch in batches:
            n_tokens, crcs, rows = [], [], batch.to_pylist()
            for some in _runs(rows, RUN_IDS):
                ids = codebook.decode(some)
                n_tokens += map(len, ids)
                crcs += [zlib.crc32(one.astype("<u4")) for one in ids]
            yield pa.StructArray.from_arrays([pa.array(n_tokens, pa.int64()), pa.array(crcs, pa.int64())],
                                             ["n_tokens", "ids_crc32"])

    # Written, as the totals of the partitions need it as well and decoding is the costly part.
    decoded = f"{folder}/read-{uuid.uuid4().hex}"
    (spark.read.parquet(f"{folder}/documents")
     .select("part", "doc_id", summary.asNondeterministic()("coded").alias("found"))
     .select("part", "doc_id", "found.*").write.parquet(decoded))
    read = spark.read.parquet(decoded)
    # Running sums inside each partition, then the totals of the partitions before it: a row for each partition.
    inside = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = read.withColumn("upto", F.sum("n_tokens").over(inside))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counted.groupBy("part").agg(F.max("upto").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return counted.join(parts, "part").select(
        "doc_id", (F.col("base") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def _runs(rows: list[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive rows of about ``max_bytes`` together, or single larger ones."""
    run, size = [], 0
    for row in rows:
        if run and size + len(row) > max_bytes:
            yield run
            run, size = [], 0
        run.append(row)
        size += len(row)
    if run:
        yield run
