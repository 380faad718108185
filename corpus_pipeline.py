"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, applies one operator of
:mod:`txsentry.llm` to all of them, and is written as Parquet before the next one
reads it. So a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txsentry.llm import decontamination, exact_dedup, language, packing, simhash
from txsentry.llm.jobs import TOKEN_LIMIT, new_folder, remainder, tokenizer_file
from txsentry.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits clearly better than the others together."""
    model = language.train(docs.filter(remainder("doc_id", 5) != 0))
    return docs.filter(language.identify(docs["text"], model)["score"] >= LEAST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that are equal but for white space, keep the document with the smallest id."""
    return exact_dedup.drop_copies(docs, new_folder(spark, "pipeline_exact_dedup", tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 4-word shingles link at up to 4 differing bits."""
    return simhash.drop_near_duplicates(docs, new_folder(spark, "pipeline_near_duplicates", tables_dir),
                                        shingle_words=4, radius=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words, or all words, of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens; one row per piece."""
    return packing.pack_documents(docs, new_folder(spark, "pipeline_packing", tables_dir),
                                  tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=TOKEN_LIMIT)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; the packed pieces."""
    folder = new_folder(spark, "pipeline", tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
