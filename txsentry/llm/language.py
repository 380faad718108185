"""Language identification by prediction by partial matching (PPM).

Each language has a byte context tree: how often each byte followed each context of
up to three bytes in its training texts. A text costs each language the bits that its
frozen model needs to code it; the shortest code wins. A byte never seen after a
context is coded by an escape, whose probability follows from how many different bytes
the context has had, and by the next shorter context.

Texts are compared in lower case, with every run of ASCII characters that are not
letters as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txsentry.llm.arrow import text_slices, utf8_bytes

UNDETERMINED = "und"
DEPTH = 4  # bytes in a context and the byte after it
SLICE_BYTES = 1 << 20
FOLD = np.array([c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each folded byte of all texts with the three before it, as uint32, and where each text's grams end."""
    raw, offsets = utf8_bytes(pc.utf8_lower(texts))
    # A space stands before each text.
    folded = np.insert(FOLD[raw], offsets[:-1], 32)
    starts = offsets[:-1] + np.arange(len(texts))
    keep = folded != 32
    keep[1:] |= folded[:-1] != 32
    keep[starts] = True
    ends = np.cumsum(keep)[np.append(starts[1:], len(folded)) - 1] if len(texts) else np.zeros(0, np.int64)
    data = folded[keep].astype(np.uint32)
    grams = data.copy()
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    for back in range(1, DEPTH):
        before = np.concatenate([np.full(back, 32, np.uint32), data])[:len(data)]
        for into in range(min(back, 3)):
            edge = begins + into
            before[edge[edge < ends]] = 32
        grams |= before << np.uint32(8 * back)
    return grams, ends


def count_grams(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """``lang``, ``gram``, ``n`` over all rows: counted per task, then summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, pd.Series] = {}
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for part in text_slices(batch["text"].filter(pc.equal(batch["lang"], language)), 2 * SLICE_BYTES):
                    grams, n = np.unique(byte_grams(part)[0], return_counts=True)
                    found = pd.Series(n, index=grams)
                    total[language] = total[language].add(found, fill_value=0) if language in total else found
        for language, n in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(n)), pa.array(n.index.to_numpy(np.int64)), pa.array(n.to_numpy(np.int64))],
                ["lang", "gram", "n"])

    rows = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    return rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class CostTable:
    """Bits by language for byte strings, found through a hash table and, where two share a slot, by search."""

    def __init__(self, keys: np.ndarray, bits: np.ndarray):
        self.keys, self.bits = keys, bits
        self.shift = np.uint32(32 - min(22, max(8, int(len(keys)).bit_length() + 3)))
        self.slots = np.zeros(1 << (32 - int(self.shift)), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys * np.uint32(2654435761) >> self.shift

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for unknown ones."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        row = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[row] != keys)
        again = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        row[other] = np.where(self.keys[again] == keys[other], again, -1)
        return row


@dataclass
class LanguageModel:
    """Frozen context trees of some languages: for every depth, the costs of byte strings and of escapes."""

    languages: list[str]
    code: list[CostTable]  # by number of bytes, from 1
    escape: list[CostTable]  # of contexts, by number of bytes, from 0

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        languages = sorted(counts["lang"].unique())
        keys, row = np.unique(counts["gram"].to_numpy(np.uint32), return_inverse=True)
        n = np.zeros((len(keys), len(languages)))
        n[row, np.searchsorted(languages, counts["lang"].to_numpy(str)) if len(row) else row] = counts["n"]
        model = cls(languages, [], [])
        for depth in range(1, DEPTH + 1):
            mask = np.uint32((1 << 8 * depth) - 1)
            own, row = np.unique(keys & mask, return_inverse=True)
            seen = np.zeros((len(own), len(languages)))
            np.add.at(seen, row, n)
            contexts, row = np.unique(own >> np.uint32(8), return_inverse=True)
            total, different = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, row, seen)
            np.add.at(different, row, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + different) / different), 0)
                direct = np.log2((total + different)[row] / seen)
            model.escape.append(CostTable(contexts, escape.astype(np.float32)))
            shorter = model.bits(own, depth - 1)
            model.code.append(CostTable(own, np.where(seen > 0, direct, escape[row] + shorter).astype(np.float32)))
        return model

    def bits(self, grams: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """What each byte costs each language after the ``depth - 1`` bytes before it."""
        if depth == 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        grams = grams & np.uint32((1 << 8 * depth) - 1)
        table = self.code[depth - 1]
        row = table.rows(grams)
        found = table.bits[row] if len(table.keys) else np.zeros((len(grams), len(self.languages)), np.float32)
        if len(new := np.flatnonzero(row < 0)):
            found[new] = self.bits(grams[new], depth - 1)
            context = self.escape[depth - 1].rows(grams[new] >> np.uint32(8))
            known = context >= 0
            found[new[known]] += self.escape[depth - 1].bits[context[known]]
        return found

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each text (rows) in each language (columns)."""
        grams, ends = byte_grams(texts)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return np.add.reduceat(self.bits(grams), begins, axis=0, dtype=np.float64)

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and its share of the probability of all languages."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        lengths = self.code_lengths(texts)
        best = lengths.argmin(axis=1)
        score = 1 / np.exp2(np.minimum(lengths.min(axis=1, keepdims=True) - lengths, 0)).sum(axis=1)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        return (np.where(has_letter, np.array(self.languages, object)[best], UNDETERMINED),
                np.where(has_letter, score, 0.0))


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the byte contexts of all rows with a language.

    All strings of :data:`DEPTH` folded bytes reach the driver: some thousands for an alphabet, a few million
    for the largest scripts, however large the corpus is.
    """
    return LanguageModel.from_counts(count_grams(docs, text_column, language_column).toPandas())


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text; ``und`` and 0 for NULL and texts without letters."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.identify(part) for part in text_slices(batch, SLICE_BYTES)]
            languages, scores = map(np.concatenate, zip(*found)) if found else ([], [])
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return find.asNondeterministic()(text)
