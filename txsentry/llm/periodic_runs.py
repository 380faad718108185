"""Runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart
are equal) that spans at least two periods and :data:`LEAST_WORDS` words, and that no
neighbouring word extends. All runs of a text are found by block convolution:

1. Periods are searched in ranges that double. In a run whose period lies in a range, at
   least one block of half the range's least period recurs one period later.
2. For every block, the sum of squared differences of word numbers at all distances of the
   range comes from one product of number-theoretic transforms. Where it is zero, the block
   recurs. A block with a word that does not recur that soon needs no transform.
3. Each such distance is a seed: from there, equal words are followed to both sides, which
   also proves the block equal, as the transform works modulo a prime.

All texts of a batch lie behind one another in one array, in which equal words of
different texts have different numbers, so nothing matches across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from txsentry.llm.arrow import byte_words, text_slices

LEAST_WORDS = 12
SLICE_BYTES = 1 << 20
TRANSFORM_CELLS = 1 << 17
PRIME = 15 * 2**27 + 1  # so products of two residues fit 64 bits, and there are roots of unity up to order 2**27
GENERATOR = 31
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo the prime; ``n`` is a power of two."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), PRIME)) % np.uint64(PRIME)])
    return found


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two; the inverse is not divided by it."""
    count, n = rows.shape
    prime = np.uint64(PRIME)
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    twiddles = powers(pow(root, -1, PRIME) if inverse else root, max(n // 2, 1))
    stride = 1
    while stride < n:
        half = n // (2 * stride)
        pairs = rows.reshape(count, 2, half, stride)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.empty((count, half, 2, stride), np.uint64)
        rows[:, :, 0] = (low + high) % prime
        rows[:, :, 1] = (low + prime - high) * twiddles[::stride, None] % prime
        stride *= 2
    return rows.reshape(count, n)


def recurrences(words: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words at ``starts`` and the distances from ``low`` to ``high`` at which they recur."""
    window = high - low + size
    n = 1 << (window - 1).bit_length()
    prime, squares = np.uint64(PRIME), np.concatenate([[0], np.cumsum(words * words % np.uint64(PRIME))]).astype(np.uint64)
    scale = np.uint64(2 * pow(n, -1, PRIME) % PRIME)
    found = []
    for at in range(0, len(starts), max(1, TRANSFORM_CELLS // n)):
        some = starts[at:at + max(1, TRANSFORM_CELLS // n), None]
        block, after = np.zeros((2, len(some), n), np.uint64)
        block[:, :size] = words[some + np.arange(size - 1, -1, -1)]
        after[:, :window] = words[np.minimum(some + low + np.arange(window), len(words) - 1)]
        products = transform(transform(block) * transform(after) % prime, inverse=True)[:, size - 1:window]
        places = np.minimum(some + np.arange(low, high + 1), len(words) - size)
        own = squares[some + size] - squares[some] + squares[places + size] - squares[places]
        row, distance = np.nonzero(own % prime == products * scale % prime)
        found.append((some[row, 0], distance + low))
    blocks, distances = (np.concatenate(part) for part in zip(*found)) if found else np.zeros((2, 0), np.int64)
    there = blocks + distances + size <= len(words)
    return blocks[there], distances[there]


def equal_stretch(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which every word equals the one ``distance`` later."""
    last = len(words) - distance
    end, step = at, 16
    while end < last:
        differ = words[end:min(end + step, last)] != words[end + distance:min(end + step, last) + distance]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = end + len(differ), step * 2
    start, step = at, 16
    while start > 0:
        low = max(start - step, 0)
        differ = words[low:start] != words[low + distance:start + distance]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = low, step * 2
    return start, end


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of ``words`` as rows of start, length and period, by start and then period.

    ``words`` holds word numbers; none of the texts in it has more than ``longest`` words.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)  # to the next equal word
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = np.diff(order)[again]
    values = words.astype(np.uint64)
    known: dict[tuple[int, int], int] = {}
    # The known run that reaches furthest from each word, to skip multiples of its period.
    reach, period_there = np.zeros(n, np.int64), np.ones(n, np.int64)
    low, high, size = 1, 7, 3  # runs have LEAST_WORDS words, so at least 6 equal pairs in a row
    while 2 * low <= longest:
        starts = np.arange(0, n - size - low + 1, size)
        soon = gap[:len(starts) * size].reshape(-1, size).max(axis=1) <= high
        blocks, distances = recurrences(values, starts[soon], size, low, high)
        new = (reach[blocks] < blocks + distances + size) | (distances % period_there[blocks] != 0)
        seeds = np.sort(distances[new] * n + blocks[new])
        at = 0
        while at < len(seeds):
            distance, block = divmod(int(seeds[at]), n)
            start, end = equal_stretch(words, block, distance)
            at = max(at + 1, int(np.searchsorted(seeds, distance * n + end)))
            stop = end + distance
            if stop - start >= max(LEAST_WORDS, 2 * distance) and (start, stop) not in known:
                known[start, stop] = distance  # smaller periods come first, so this is the smallest
                further = start + np.flatnonzero(reach[start:stop] < stop)
                reach[further], period_there[further] = stop, distance
        low = high + 1
        high, size = 2 * low - 1, low // 2
    return np.array(sorted((start, stop - start, period) for (start, stop), period in known.items()),
                    np.int64).reshape(-1, 3)


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def runs_of_texts(texts: pa.Array) -> pa.StructArray:
    """The number of words, the runs and the collapsed text of each row of a large_string column without NULLs."""
    words, before = byte_words(texts, ~WHITE_SPACE)
    lengths = np.diff(before)
    coded = words.dictionary_encode()
    numbers = np.asarray(coded.indices).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    # One number for each word of each text.
    numbers = np.unique(text * max(len(coded.dictionary), 1) + numbers, return_inverse=True)[1].astype(np.int64)
    runs = find_runs(numbers, int(lengths.max(initial=0)))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    left = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)])[before].astype(np.int32),
                                    words.filter(pa.array(kept)).cast(pa.large_string()).cast(pa.string()))
    own = np.searchsorted(before, runs[:, 0], side="right") - 1  # the text of each run
    spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - before[own]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                       ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(lengths), pa.ListArray.from_arrays(np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32), spans),
         pc.binary_join(left, " ")], ["n_words", "runs", "collapsed"])


RESULT_OF_NONE = pa.array([], pa.struct([("n_words", pa.int64()), ("runs", RUNS), ("collapsed", pa.string())]))


def periodic_runs(text: Column) -> Column:
    """``n_words``, ``runs`` and ``collapsed`` of whole texts, words being divided by ASCII white space.

    ``runs`` has the first word (from 0), the length in words and the period of every run, by start and then
    period. ``collapsed`` is the text, with single spaces, after leaving out every word that lies in a run
    beyond the run's first period. NULL counts as an empty text, which has no words and no runs; an empty
    table gives no rows.
    """

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
                 "collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([RESULT_OF_NONE, *map(runs_of_texts, text_slices(batch, SLICE_BYTES))])

    return find(text)
