"""How far the word use of each source lies from that of the other sources of its language.

Terms are runs of letters. Each language keeps the terms that enough of its documents hold.
A source gives a term the probability ``p`` (:func:`scaled_share`), and two sources differ
on it by ``floor((p - q)^2 / (p + q))``, in integers throughout.

The terms of a language are dealt into blocks by their hash, so that no task ever holds a
whole vocabulary. In a block, each source's counts are the leaves of a segment tree over the
terms. Trees are built from shared nodes: stretches with equal counts are one node,
whichever tree they lie in, and the many stretches without any count are all the same
one. Two trees are compared from the roots down, level by level. Equal pairs of nodes are
merged and counted, so each pair of subtrees is opened once, and each pair of counts priced once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.arrow import byte_words, text_slices

SCALE = 1_000_000_000
BLOCK_TERMS = 1 << 13
SLICE_BYTES = 1 << 23
LETTERS = np.array([chr(i).isalpha() or i >= 128 for i in range(256)])
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)

TERM_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def scaled_share(count: np.ndarray | int, total: int, terms: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * terms))``, exact for totals up to 10**15."""
    parts, rest = np.zeros_like(count), np.asarray(count) + 2
    for _ in range(3):  # three decimal places at a time, so that nothing overflows
        whole, rest = np.divmod(rest * 1000, total + 2 * terms)
        parts = parts * 1000 + whole
    return parts + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for batches of (lang, source, text)."""
    for batch in batches:
        group_codes = []
        for name in ("lang", "source"):
            coded = batch.column(name).dictionary_encode()
            group_codes.append((np.asarray(coded.indices).astype(np.int64), coded.dictionary))
        (lang, langs), (source, sources) = group_codes
        row = 0
        for texts in text_slices(batch.column("text"), SLICE_BYTES):
            words, before = byte_words(texts, LETTERS, LOWER)
            coded = words.dictionary_encode()
            width = max(len(coded.dictionary), 1)
            doc = np.repeat(np.arange(row, row + len(texts)), np.diff(before))
            row += len(texts)
            pairs, times = np.unique(doc * width + np.asarray(coded.indices), return_counts=True)
            doc, term = np.divmod(pairs, width)
            keys, place = np.unique((lang[doc] * max(len(sources), 1) + source[doc]) * width + term, return_inverse=True)
            group, term = np.divmod(keys, width)
            group_lang, group_source = np.divmod(group, max(len(sources), 1))
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(group_lang)).cast(pa.string()), sources.take(pa.array(group_source)).cast(pa.string()),
                coded.dictionary.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()),
                pa.array(np.bincount(place, times, len(keys)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(keys)))], ["lang", "source", "term", "n", "docs"])


class SharedTrees:
    """Segment trees over the same ``leaves`` terms that share equal nodes.

    ``tree``, ``leaf`` and ``count`` list the counts above zero, by tree and leaf. Node 0 of each level stands for no counts at all.
    """

    def __init__(self, trees: int, leaves: int, tree: np.ndarray, leaf: np.ndarray, count: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # the nodes below each node, from the leaves up
        self.depth = max(leaves - 1, 0).bit_length()
        self.padding = (1 << self.depth) - leaves
        self.counts, node = np.unique(np.concatenate([[0], count]), return_inverse=True)
        node = node[1:]
        for _ in range(self.depth):
            parents, place = np.unique(tree << self.depth | leaf >> 1, return_inverse=True)
            below = np.zeros((2, len(parents)), np.int64)
            below[leaf & 1, place] = node
            width = int(node.max(initial=0)) + 1
            kinds, node = np.unique(np.concatenate([[0], below[0] * width + below[1]]), return_inverse=True)
            node = node[1:]
            self.levels.append(np.divmod(kinds, width))
            tree, leaf = parents >> self.depth, parents & (1 << self.depth) - 1
        self.roots = np.zeros(trees, np.int64)
        self.roots[tree] = node

    def count_pairs(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of counts that two trees have for a term, and how many terms have each."""
        a, b, times = self.roots[[one]], self.roots[[other]], np.ones(1, np.int64)
        for left, right in reversed(self.levels):
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            width = int(b.max()) + 1
            pairs, place = np.unique(a * width + b, return_inverse=True)
            times = np.bincount(place, np.tile(times, 2)).astype(np.int64)
            a, b = np.divmod(pairs, width)
        times[(a == 0) & (b == 0)] -= self.padding
        return self.counts[a], self.counts[b], times


def compare_block(block: pd.DataFrame, sources: list[str], totals: np.ndarray, terms: int, top: int) -> pd.DataFrame:
    """What one block of a language's terms adds: the difference of each pair of sources, and each source's ``top`` terms.

    ``block`` has source, term and n; ``totals`` are the occurrences of all kept terms in each source and,
    last, in the language.
    """
    names, term = np.unique(block["term"].to_numpy(object), return_inverse=True)  # code points sort as UTF-8 does
    tree = pd.Index(sources).get_indexer(block["source"])
    count = block["n"].to_numpy(np.int64)
    whole = np.zeros(len(names), np.int64)
    np.add.at(whole, term, count)
    # Terms of like frequency lie together, so that more subtrees are equal.
    leaf = np.argsort(np.argsort(-whole, kind="stable"), kind="stable")
    trees = SharedTrees(len(sources), len(names), tree, leaf[term], count)
    found = []
    for one in range(len(sources)):
        for other in range(one + 1, len(sources)):
            a, b, times = trees.count_pairs(one, other)
            value = difference(scaled_share(a, totals[one], terms), scaled_share(b, totals[other], terms))
            found.append((sources[one], "pair", sources[other], int((value * times).sum())))
        own = np.flatnonzero(tree == one)
        p, q = scaled_share(count[own], totals[one], terms), scaled_share(whole[term[own]], totals[-1], terms)
        own, value = own[p > q], difference(p, q)[p > q]
        best = np.lexsort((term[own], -value))[:top]
        found += [(sources[one], "term", names[term[own[i]]], int(value[i])) for i in best]
    return pd.DataFrame(found, columns=["source", "part", "item", "value"])


def source_divergence(docs: DataFrame, folder: str, least_docs: int = 10, top: int = 10) -> DataFrame:
    """For each source of each language, all other sources by difference and the terms it uses more than its language.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty text. Returns ``lang``, ``source``, ``part``
    (``pair`` or ``term``), ``item``, ``value`` and ``rank``; a source without terms is compared as well. ``top``
    bounds the terms reported. Documents without an id, or that share one, each count. Terms are kept if at
    least ``least_docs`` documents of the language hold them; a language without such terms has differences of 0.
    An empty table gives no rows. Counts are kept in the new folder ``folder``.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    (docs.mapInArrow(count_terms, TERM_COUNTS).groupBy("lang", "source", "term")
     .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).write.parquet(f"{folder}/terms"))
    counts = spark.read.parquet(f"{folder}/terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    counts.join(kept.select("lang", "term"), ["lang", "term"]).drop("docs").write.parquet(f"{folder}/kept")
    counts = spark.read.parquet(f"{folder}/kept")

    # A row for each source of each language: few, as the result has one for each pair of them.
    groups = (docs.groupBy("lang", "source").agg(F.lit(0).alias("n"))
              .unionByName(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")))
              .groupBy("lang", "source").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "source"]))
    terms = dict(counts.select("lang", "term").distinct().groupBy("lang").count().toPandas().itertuples(index=False))
    languages = {lang: (own["source"].tolist(), np.append(own["n"], own["n"].sum()).astype(np.int64), terms.get(lang, 0))
                 for lang, own in groups.groupby("lang")}

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return compare_block(block, *languages[key[0]], top).assign(lang=key[0])

    blocks = spark.createDataFrame([(lang, -(-n // BLOCK_TERMS)) for lang, n in terms.items()], "lang string, blocks bigint")
    found = (counts.join(F.broadcast(blocks), "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
             .groupBy("lang", "block").applyInPandas(compare, "lang string, source string, part string, item string, value bigint"))
    found.write.parquet(f"{folder}/blocks")
    found = spark.read.parquet(f"{folder}/blocks")
    pairs = found.filter("part = 'pair'")
    names = spark.createDataFrame(groups[["lang", "source"]], "lang string, source string")
    every = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source <> item").select(
        "lang", "source", "item", F.lit(0).cast("bigint").alias("value"))
    both = pairs.select("lang", "source", "item", "value").unionByName(
        pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")).unionByName(every)
    both = both.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    return ranked(both).unionByName(ranked(found.filter("part = 'term'").select(*both.columns)).filter(F.col("rank") <= top))


def ranked(found: DataFrame) -> DataFrame:
    """Add ``rank``: from 1 for each source and part, highest value first, then by item."""
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return found.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
