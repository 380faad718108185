"""Finding benchmark passages in training documents with suffix arrays.

The words of a shard of documents become integers: their places in the benchmark's
vocabulary, 0 for other words. A suffix array sorts the places of the shard where a
passage can begin by the words that follow. Every window of every benchmark item is
then looked up by binary search, which gives all its verbatim occurrences at once.
Windows that follow each other both in a document and in the item merge into the longest match.

Shards are runs of rows of a Spark task. The benchmark goes to every task, in blocks
of a bounded number of words, one search each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.llm.arrow import ranges, text_slices, utf8_bytes

SHARD_BYTES = 8 << 20
BLOCK_WORDS = 2_000_000
# A-Z as a-z; a-z, 0-9 and bytes beyond ASCII as they are; others separate words.
WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 0
                       for c in range(256)], np.uint8)
MATCHES = "array<struct<item_id: string, first_word: bigint, n_words: bigint, item_word: bigint>>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and where the words of each text end among them."""
    raw, offsets = utf8_bytes(texts)
    folded = WORD_BYTES[raw]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = inside[edges]
    letters = np.cumsum(inside)
    starts = np.flatnonzero(begins)
    word_offsets = np.append(letters[starts] - 1, letters[-1] if len(letters) else 0).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(word_offsets), pa.py_buffer(folded[inside])])
    return words, np.searchsorted(starts, offsets[1:])


class BenchmarkWindows:
    """The distinct windows of some benchmark items, as integers, and where in which items each stands."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        words, ends = split_words(pa.array(texts, pa.large_string()))
        coded = words.dictionary_encode()
        self.vocabulary, self.window = coded.dictionary, window
        codes, begins = np.asarray(coded.indices) + 1, np.concatenate([[0], ends[:-1]])
        sizes = ends - begins
        places = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        at, item = ranges(begins, places), np.repeat(np.arange(len(sizes)), places)
        length = np.minimum(sizes[item], window)
        rows = suffix_rows(codes, at, window) * (np.arange(window) < length[:, None])
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = np.count_nonzero(self.rows, axis=1)
        which = which.reshape(-1)
        order = np.argsort(which, kind="stable")
        self.items, self.item_places = item[order], (at - begins[item])[order]
        self.item_ids = np.array(item_ids, object)
        self.first = np.searchsorted(which[order], np.arange(len(self.rows) + 1))

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place in ``codes`` where a window occurs, and the window's number."""
        if not len(self.rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        breaks = np.append(np.flatnonzero(codes == 0), len(codes))
        known = np.flatnonzero(codes)
        known = known[breaks[np.searchsorted(breaks, known)] - known >= self.lengths.min()]
        keys = sort_keys(suffix_rows(codes, known, self.window))
        order = np.argsort(keys, kind="stable")
        suffixes, keys = known[order], keys[order]
        after = self.rows.copy()
        after[np.arange(len(after)), self.lengths - 1] += 1
        low, high = np.searchsorted(keys, sort_keys(self.rows)), np.searchsorted(keys, sort_keys(after))
        return suffixes[ranges(low, high - low)], np.repeat(np.arange(len(self.rows)), high - low)

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """How many words each text has, and its longest verbatim matches with each item."""
        words, ends = split_words(texts)
        codes = np.asarray(pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1)).astype(np.int64) + 1
        # A 0 behind each text keeps windows from running into the next.
        place, window = self.occurrences(np.insert(codes, ends, 0))
        gaps = ends + np.arange(len(ends))
        count = self.first[window + 1] - self.first[window]
        held = ranges(self.first[window], count)
        item, item_place = self.items[held], self.item_places[held]
        place, length = np.repeat(place, count), np.repeat(self.lengths[window], count)
        # Windows belong to one match if they are as far apart in the text as in the item.
        order = np.lexsort((place, shift := place - item_place, item, text := np.searchsorted(gaps, place)))
        place, length, item, text, shift = place[order], length[order], item[order], text[order], shift[order]
        new = np.ones(len(place), bool)
        new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1])
                   | (place[1:] > place[:-1] + length[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(place))[:len(first)] - 1
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        begins = np.concatenate([[0], gaps[:-1] + 1])
        for t, i, a, b, by in zip(text[first].tolist(), item[first].tolist(), place[first].tolist(),
                                  (place[last] + length[last]).tolist(), shift[first].tolist()):
            found[t].append({"item_id": self.item_ids[i], "first_word": a - int(begins[t]), "n_words": b - a,
                             "item_word": a - by})
        return np.diff(ends, prepend=0), found


def suffix_rows(codes: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The ``window`` codes from each place on, with 0 from the first 0 or the end on."""
    padded = np.append(codes, np.zeros(window, codes.dtype))
    rows = padded[at[:, None] + np.arange(window)]
    return rows * np.logical_and.accumulate(rows > 0, axis=1)


def sort_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of codes as byte strings that sort as the rows do."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").reshape(-1)


def benchmark_blocks(benchmark: DataFrame, window: int, item_column: str, text_column: str,
                     block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkWindows]:
    """The benchmark in blocks of about ``block_words`` words; rows without text hold nothing to find."""
    ids, texts, n_words = [], [], 0
    rows = benchmark.filter(F.col(text_column).isNotNull()).select(F.col(item_column).cast("string"), text_column)
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        n_words += len(text.split())
        if n_words >= block_words:
            yield BenchmarkWindows(ids, texts, window)
            ids, texts, n_words = [], [], 0
    yield BenchmarkWindows(ids, texts, window)


def find_matches(text: Column, benchmark: DataFrame, window: int = 10, item_column: str = "item_id",
                 text_column: str = "text") -> Column:
    """A struct of ``n_words`` and ``matches`` for each whole text.

    ``matches`` has, for every benchmark item with a window of ``window`` words in the text, the longest
    verbatim matches of at least that many words, with their places in the text (``first_word``) and in the
    item (``item_word``). An item with fewer words is one window. NULL has no words. An empty
    benchmark gives empty ``matches``.
    Items without an id are searched for too; their matches have a NULL ``item_id``.
    """

    def search(block: BenchmarkWindows) -> Column:
        shared = benchmark.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf(f"struct<n_words: bigint, matches: {MATCHES}>")
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                sizes, found = [], []
                for shard in text_slices(batch, SHARD_BYTES):
                    n, some = shared.value.matches(shard)
                    sizes.append(n)
                    found += some
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int64()),
                                           ("n_words", pa.int64()), ("item_word", pa.int64())]))
                n_words = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
                yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(found, kind)],
                                                 ["n_words", "matches"])

        return find.asNondeterministic()(text)

    found = F.array(*[search(block) for block in benchmark_blocks(benchmark, window, item_column, text_column)])
    return F.transform(F.array(found), lambda all_: F.struct(
        all_[0]["n_words"].alias("n_words"), F.flatten(all_["matches"]).alias("matches")))[0]


def words_covered(matches: Column) -> Column:
    """How many words lie in any of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["first_word"].alias("begin"), (m["first_word"] + m["n_words"]).alias("end"))))
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, F.struct(zero.alias("n"), zero.alias("end")), lambda done, span: F.struct(
        (done["n"] + F.greatest(zero, span["end"] - F.greatest(done["end"], span["begin"]))).alias("n"),
        F.greatest(done["end"], span["end"]).alias("end")), lambda done: done["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, all columns unchanged."""
    clean = F.size(find_matches(docs[text_column], benchmark, window)["matches"]) == 0
    return docs.filter(clean)
