"""The corpus operators applied to the tables of a folder.

Each job is ``job(spark, tables_dir) -> DataFrame`` and covers its whole table.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names; outputs go to
new folders under the shared folder of :mod:`txsentry.workspace`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.llm import (
    balanced_shards, capture_index, decontamination, exact_dedup, language, packing, quality, simhash, surrogates,
    term_divergence, token_files, warc,
)
from txsentry.llm import token_counts as counting
from txsentry.sources.tables import read_table
from txsentry.workspace import application_folder

TOKEN_LIMIT = 4096
SHARDS = 24


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A folder that no other run uses."""
    return f"{application_folder(spark, job, tables_dir)}/{uuid.uuid4().hex}"


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = counting.token_counts(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return (docs.select("doc_id", counts.alias("found")).select("doc_id", "found.*")
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files and read back where each document's ids lie."""
    folder = new_folder(spark, "token_files", tables_dir)
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                  new_folder(spark, "packing", tables_dir),
                                  tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=TOKEN_LIMIT)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of an earlier one, but for white space."""
    found = exact_dedup.find_copies(read_table(spark, tables_dir, "documents"),
                                    new_folder(spark, "exact_dedup", tables_dir))
    return found.withColumnRenamed("digest", "text_sha256")


def personal_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates.

    The key comes from the setting ``spark.txsentry.surrogateKey``. Where that is unset, a
    new random key is drawn, and surrogates differ from run to run.
    """
    key = spark.conf.get("spark.txsentry.surrogateKey", None) or uuid.uuid4().hex
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"),
                                            new_folder(spark, "surrogates", tables_dir),
                                            surrogates.SurrogateSettings(key))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents: fingerprints of 4-word shingles, linked at up to 4 differing bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"),
                                    new_folder(spark, "near_duplicates", tables_dir), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def remainder(column: str, divisor: int) -> Column:
    """The CRC-32 of a value's text modulo ``divisor``, to hold rows out of training."""
    return F.crc32(F.col(column).cast("string")) % divisor


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 10-word windows of benchmark items, and of which items."""
    docs = read_table(spark, tables_dir, "documents")
    found = decontamination.find_matches(F.col("text"), read_table(spark, tables_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("matches")["item_id"])))
    n_hit = decontamination.words_covered(F.col("matches"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "matches")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.filter(remainder("doc_id", 5) != 0))
    return docs.select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                       language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = quality.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and index the captures by URL and time.

    Pages carry no capture time; a crawl of one page a second from 2026-01-01 on, in order of ``page_id``, stands in.
    """
    seconds = F.lit(1767225600) + F.coalesce("page_id", F.lit(0))
    captured_at = F.date_format(F.to_utc_timestamp(F.timestamp_seconds(seconds), F.current_timezone()),
                                "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("capture_id"), "url", captured_at.alias("captured_at"), F.col("html").alias("payload"))
    folder = new_folder(spark, "archives", tables_dir)
    warc.write_archives(pages, f"{folder}/warc")
    index = capture_index.merge_index(warc.read_archives(spark, f"{folder}/warc"), f"{folder}/index")
    return index.select(F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        "refers_to", "url_key", "captured_at", "part", "nth")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    placed = balanced_shards.shard_documents(read_table(spark, tables_dir, "documents"),
                                             new_folder(spark, "shards", tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source lie from those of the others in its language, and which words set it apart."""
    return term_divergence.source_divergence(read_table(spark, tables_dir, "documents"),
                                             new_folder(spark, "source_divergence", tables_dir))
