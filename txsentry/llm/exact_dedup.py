"""Exact deduplication with keyed streaming state.

Documents arrive in batches. A streaming aggregation keeps, for every distinct
text ever seen, a state row of fixed size: the SHA-256 digest as key, the
smallest document id, the file that document came from, and the number of copies.
The state lives in RocksDB on disk, is saved with the stream's checkpoint, and
never expires, so a copy that arrives years later is still found. Texts are not
kept in the state. Where a digest is hit again, the full texts behind it are
compared, those of earlier batches fetched from their files, so two texts are equal
only if all their bytes are. A text that shares its digest with another one gets a
longer key of its own, and so a state row of its own.

Everything runs as DataFrame operations, without Python on the executors.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LOG = "doc_id bigint, digest string, file string, batch string"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
sha256 = functools.partial(F.sha2, numBits=256)


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def land_digests(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Append a batch of documents to the digest log that the stream reads: id, digest and file, no texts.

    Returns the batch's rows of the log. The digest of a text that an older or other text has too is made longer.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    text = normalised(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("doc_id"), digest(text).alias("digest"), F.input_file_name().alias("file"),
                       text.alias("text"))
    longer = longer_digests(rows, folder, id_column, text_column, digest)
    if longer is None:
        rows = rows.drop("text")
    else:
        rows = rows.join(longer, "text", "left").select("doc_id", F.coalesce("longer", "digest").alias("digest"), "file")
    rows.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{folder}/log")
    return spark.read.schema(LOG).parquet(f"{folder}/log").filter(F.col("batch") == batch)


def update_state(spark: SparkSession, folder: str) -> None:
    """Bring the keyed state up to date with the digest log. Can be run again after each batch, or after a failure."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # A store allocates megabytes ahead by default, which many small ones don't need.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # All stores of an executor share this memory, however many partitions the state has; it is free soon after the run.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "200")
    session.conf.set("spark.sql.streaming.stateStore.maintenanceInterval", "10s")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    log = session.readStream.schema(LOG).parquet(f"{folder}/log")
    # A NULL id counts as the largest.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file"))
    stream = (log.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n"))
              .writeStream.format("noop").outputMode("update").trigger(availableNow=True)
              .option("checkpointLocation", f"{folder}/state").start())
    stream.awaitTermination()


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed state as a table: ``digest``, ``keep_id``, ``file`` (where the kept text is) and ``group_size``."""
    state = spark.read.format("statestore").load(f"{folder}/state")
    first, size = (f"value.`{field.name}`" for field in state.schema["value"].dataType.fields)
    return state.select("key.digest", F.col(first)["doc_id"].alias("keep_id"), F.col(first)["file"].alias("file"),
                        F.col(size).alias("group_size"))


def earlier_texts(rows: DataFrame, folder: str, id_column: str, text_column: str,
                  digest: Callable[[Column], Column]) -> DataFrame | None:
    """``text`` and ``digest`` of the documents of earlier batches whose digests ``rows`` hit; None if there are none.

    Texts are read from the files that the state names. Documents that came from no file are known by digest only.
    """
    spark = rows.sparkSession
    if not has_state(spark, folder):
        return None
    hits = (read_state(spark, folder).filter("file != ''").join(rows.select("digest"), "digest", "left_semi")
            .select("digest", F.col("keep_id").alias("doc_id"), "file"))
    files = [unquote(row.file) for row in hits.select("file").distinct().toLocalIterator()]
    if not files:
        return None
    text = normalised(F.col(text_column))
    stored = spark.read.parquet(*files).select(F.col(id_column).alias("stored_id"), text.alias("text"),
                                               digest(text).alias("stored_digest"))
    same = (F.col("stored_digest") == F.col("digest")) & F.col("stored_id").eqNullSafe(F.col("doc_id"))
    return stored.join(hits, same, "left_semi").select("text", F.col("stored_digest").alias("digest"))


def has_state(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/state")
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def longer_digests(rows: DataFrame, folder: str, id_column: str, text_column: str,
                   digest: Callable[[Column], Column]) -> DataFrame | None:
    """``text`` and ``longer`` digest of texts that aren't the first with their digest; None unless digests collide.

    Copies are merged before the shuffle, so a text with very many copies costs no more than another.
    """
    texts = rows.select("text", "digest", F.lit(True).alias("new"))
    earlier = earlier_texts(rows, folder, id_column, text_column, digest)
    if earlier is not None:
        texts = texts.unionByName(earlier.withColumn("new", F.lit(False)))
    texts = texts.groupBy("text").agg(F.first("digest").alias("digest"), F.min("new").alias("new"))
    several = texts.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    if several.isEmpty():
        return None
    first = Window.partitionBy("digest").orderBy("new", "text")
    return (texts.join(several, "digest", "left_semi").withColumn("nth", F.row_number().over(first)).filter("nth > 1")
            .select("text", F.concat("digest", F.lit("-"), F.sha2("text", 512)).alias("longer")))


def find_copies(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Put ``docs`` through the stateful deduplication kept in ``folder``; one row per document, kept or not.

    ``doc_id``; ``keep_id``, the smallest id with an equal text in this or an earlier batch;
    ``group_size``, the number of documents with that text so far; ``kept``; ``digest``. Texts
    are equal when identical after merging white space, see :func:`normalised`. Rows that repeat
    an id with an equal text share its result. An empty table gives an empty result. What an
    earlier batch kept stays kept, also if a smaller id arrives later.
    """
    spark = docs.sparkSession
    landed = land_digests(docs, folder, id_column, text_column, digest)
    update_state(spark, folder)
    return landed.select("doc_id", "digest").join(read_state(spark, folder), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.substring_index("digest", "-", 1).alias("digest"))


def keep_once(docs: DataFrame, rows: DataFrame, row_id: Column, digest: Column) -> DataFrame:
    """One row of ``docs`` for each id and digest that ``rows`` marks as ``kept``, and none for those it does not.

    ``rows`` has ``doc_id``, ``digest``, ``kept`` and ``n``, the number of rows that share the two. Only rows
    that repeat both are shuffled by them; which one of these stays is open.
    """
    def same(name: str) -> Column:
        return row_id.eqNullSafe(F.col(f"{name}.doc_id")) & (digest == F.col(f"{name}.digest"))

    repeated = rows.filter("kept AND n > 1")
    single = docs.join(rows.filter("NOT kept OR n > 1").alias("others"), same("others"), "left_anti")
    if repeated.isEmpty():
        return single
    once = (docs.join(repeated.alias("repeated"), same("repeated"), "left_semi")
            .select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"), row_id.alias("doc_id"),
                    digest.alias("digest"))
            .dropDuplicates(["doc_id", "digest"]).select("row.*"))
    return single.unionByName(once)


def drop_copies(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, that with the smallest id, all columns unchanged.

    Rows that repeat an id with an equal text are copies too, as are equal texts without an id.
    """
    rows = (find_copies(docs, folder, id_column, text_column).groupBy("doc_id", "digest")
            .agg(F.min("kept").alias("kept"), F.count("*").alias("n")))
    return keep_once(docs, rows, docs[id_column], sha256(normalised(docs[text_column])))
