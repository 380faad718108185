"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A text's 64-bit fingerprint has each bit by majority over the XXH64 hashes of its
word shingles. Two fingerprints link when at most ``radius`` bits differ. They then
agree in at least ``blocks - radius`` of ``blocks`` stretches of bits, so candidates
meet under the key of such stretches (all choices of them), and no link is missed.

Under a key, fingerprints are compared 64 at a time: their bits are stored as
planes, one machine word holding one bit of 64 fingerprints. Distances of all 64
grow together in a carry-save counter, and a word is abandoned once all its
distances exceed the radius. Keys with many fingerprints are cut into parts and
compared part against part in separate tasks. A task passes on only links that
join what it had not joined yet; these connect the same documents as all links do.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.operators.components import connected_components
from txsentry.llm.exact_dedup import keep_once, sha256

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PART_ROWS = 8192
WORDS_AT_ONCE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    import xxhash

    words = text.translate(LOWER).split()  # splits at the bytes 0x09 to 0x0D and 0x20
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())), np.uint64,
                         len(words) - last).astype(">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of each whole text as a signed 64-bit integer; 0 without words, as for NULL."""

    @F.arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(one.as_buffer().to_pybytes(), shingle_words) if one.is_valid else 0
                             for one in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return compute.asNondeterministic()(text)


def block_keys(radius: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` of the ``blocks`` stretches that make up 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    chosen = (sum(some) for some in itertools.combinations(masks, blocks - radius))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]


def join_groups(fingerprint: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by ``group``, the first row that each is linked to, directly or not, inside its group."""
    n = len(fingerprint)
    label = np.arange(n)
    if n == 0:
        return label
    # Every group begins a new 64-lane word.
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(first, n))
    words = -(-size // 64)
    word_base = np.cumsum(words) - words
    own = np.repeat(np.arange(len(first)), size)
    lane = 64 * word_base[own] + np.arange(n) - first[own]
    row_of_lane = np.full(64 * int(words.sum()), -1)
    row_of_lane[lane] = np.arange(n)
    bits = np.zeros((len(row_of_lane), 64), np.uint8)
    bits[lane] = np.unpackbits(fingerprint.astype(">u8").view(np.uint8)).reshape(-1, 64)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    queries = np.where(bits[lane].T > 0, ALL, np.uint64(0))
    # A row meets its own word and the later ones of its group.
    there = word_base[own] + words[own] - lane // 64
    upto = np.cumsum(there)
    row = 0
    while row < n:
        done = int(upto[row - 1]) if row else 0
        stop = max(row + 1, int(np.searchsorted(upto, done + WORDS_AT_ONCE, side="right")))
        count = there[row:stop]
        query = np.repeat(np.arange(row, stop), count)
        word = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + lane[query] // 64
        query, word, near = _within_radius(planes, queries, query, word, radius)
        hit, at = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = query[hit], row_of_lane[64 * word[hit] + at]
        real = right > left
        label = _join(label, left[real], right[real])
        row = stop
    return label


def _within_radius(planes: np.ndarray, queries: np.ndarray, query: np.ndarray, word: np.ndarray, radius: int):
    """Compare fingerprints with words of 64 others; the pairs with a near lane, and those lanes as bits."""
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # a counter that starts here overflows when the radius is exceeded
    counter = [np.full(len(word), ALL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    far = np.zeros(len(word), np.uint64)
    for plane in range(64):
        carry = planes[plane][word] ^ queries[plane][query]
        for i in range(width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        far |= carry
        if plane % 8 == 7:
            alive = far != ALL
            query, word, far = query[alive], word[alive], far[alive]
            counter = [one[alive] for one in counter]
    return query, word, ~far


def _join(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the labels of linked rows; a label is the smallest row of its class."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
    return label


def link_fingerprints(distinct: DataFrame, radius: int, blocks: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``fingerprint`` as all pairs within the radius do."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                     for i, mask in enumerate(block_keys(radius, blocks))])
    keyed = distinct.select("fingerprint", F.inline(keys))
    shared = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    # A row of part p meets those of every part q in the group of p and q.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    groups = (keyed.join(shared, ["choice", "key"]).withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("fingerprint", F.xxhash64("choice", "key", F.least("own", "other"), F.greatest("own", "other"))
                      .alias("group")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in itertools.chain(batches, [None]):
            rows, rest = rest, np.zeros((2, 0), np.int64)
            if batch is not None:
                rows = np.concatenate([rows, np.stack([np.asarray(column) for column in batch.columns])], axis=1)
                # The last group may go on in the next batch.
                cut = int(np.searchsorted(rows[1], rows[1][-1])) if rows.shape[1] else 0
                rows, rest = rows[:, :cut], rows[:, cut:]
            label = join_groups(rows[0].view(np.uint64), rows[1], radius)
            joined = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(rows[0][joined]), pa.array(rows[0][label[joined]])], ["a", "b"])

    return (groups.repartition("group").sortWithinPartitions("group")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def link_rows(rows: DataFrame, folder: str, radius: int, blocks: int = 6) -> DataFrame:
    """``rows`` of ``doc_id``, ``fingerprint`` and more, with the ``root`` and ``component_id`` of their component.

    ``root`` is a fingerprint that no other component has; ids can be repeated or missing.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/fingerprints")
    found = spark.read.parquet(f"{folder}/fingerprints")
    firsts = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = link_fingerprints(firsts.select("fingerprint"), radius, blocks)
    roots = connected_components(links, f"{folder}/components").withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    component = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return found.join(rooted.select("fingerprint", "root").join(component, "root"), "fingerprint")


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, radius: int = 4, blocks: int = 6,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links, itself included.
    Equal fingerprints are linked too, also those of texts without words. A text with fewer words than
    a shingle is one shingle. More ``blocks`` make keys longer and groups smaller, at the cost of more
    rows: 6 suit up to some hundred million distinct fingerprints, 8 a hundred times as many.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"),
                       fingerprints(F.col(text_column), shingle_words).alias("fingerprint"))
    return link_rows(rows, folder, radius, blocks).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, radius: int = 4,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, all columns unchanged.

    Rows are told apart by id and text, so those that repeat an id or have none are judged by their own text.
    """
    def digest(text: Column) -> Column:
        return sha256(F.coalesce(text, F.lit("")))

    rows = docs.select(F.col(id_column).alias("doc_id"), digest(F.col(text_column)).alias("digest"),
                       fingerprints(F.col(text_column), shingle_words).alias("fingerprint"))
    found = (link_rows(rows, folder, radius).groupBy("root", "doc_id", "digest")
             .agg(F.count("*").alias("n")))
    # A NULL id counts as the largest.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest")
    first = found.groupBy("root").agg(F.min(order).alias("first"))
    marked = found.join(first, "root").select("doc_id", "digest", "n", order.eqNullSafe(F.col("first")).alias("kept"))
    return keep_once(docs, marked, docs[id_column], digest(docs[text_column]))
