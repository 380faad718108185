"""Token ids of whole texts by the ``tokenizers`` library, each distinct word encoded once.

Both supported pre-tokenizers never join a word to a following space, so the
ids of a text are those of its space-separated words in turn, each word but the
first with the space before it. Encoding only distinct words and gathering
their ids gives the library's result for the whole text several times faster.
Texts with runs of white space around a space, where the space can belong to
the run, are encoded whole.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txsentry.llm.arrow import ranges, utf8_bytes

CACHED_WORDS = 1_000_000
SLICE_BYTES = 1 << 20  # texts to encode at once; memory in use is about twenty times as much
# A digit on a line of its own has an id that only this digit gives, so it can stand between words.
MARK_DIGIT = "7"
MARK = f"\n{MARK_DIGIT}\n"
# Words that can be joined by the mark: neither empty nor with the digit or white space at their ends.
PLAIN_WORD = r"^[^\s\x0b\x1c-\x1f\x{85}\pZ7](?:[^7]*[^\s\x0b\x1c-\x1f\x{85}\pZ7])?$"
# A space after white space belongs to the next word only if that begins with something else.
WHITE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\pZ] (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


class WordHasher:
    """Two independent 64-bit hashes of each word of a column: sums of its bytes, weighted by random numbers for each place."""

    def __init__(self) -> None:
        self.random = np.random.default_rng(20_260_101)
        self.weights = np.zeros((2, 0), np.uint64)

    def hash(self, words: pa.Array, spaced: bool) -> np.ndarray:
        """The hashes, a row each, of the words or, if ``spaced``, of the words with a space before them."""
        raw, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        while self.weights.shape[1] <= lengths.max(initial=0):
            more = self.random.integers(1, 2**63, (2, 1 << 12), np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            self.weights = np.concatenate([self.weights, more], axis=1)
        place = np.arange(1, len(raw) + 1) - np.repeat(offsets[:-1], lengths)  # place 0 is that of the space
        found = np.full((2, len(words)), self.weights[:, :1] if spaced else 0, np.uint64)
        some = np.flatnonzero(lengths)
        if len(some):
            for own, weights in zip(found, self.weights):
                own[some] += np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * weights[place], offsets[some])
        return found


class WordTokenizer:
    """Encodes text columns; remembers the ids of about ``cached_words`` distinct words between calls.

    Words are known by 128 bits of hashes, so a remembered word takes about 50 bytes. When more have
    come together than wanted, those met only once are forgotten.
    """

    def __init__(self, file: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(file)
        self.dtype = np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32
        self.cached_words = cached_words
        mark = self.library.encode(MARK, add_special_tokens=False).ids  # white space may have ids of its own
        self.mark_side, self.mark_id = len(mark) // 2, mark[len(mark) // 2]
        self.hasher = WordHasher()
        self._clear()

    def _clear(self) -> None:
        self.keys, self.number = np.zeros((2, 0), np.uint64), np.zeros(0, np.int32)  # in order of the first hash
        self.ids = np.zeros(0, self.dtype)
        self.start, self.length, self.met = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _forget_rare(self) -> None:
        kept = np.flatnonzero(self.met[self.number] > 1)
        if len(kept) > self.cached_words // 2:
            kept = kept[:0]
        numbers = self.number[kept]
        keys, ids, lengths = self.keys[:, kept], self.ids[ranges(self.start[numbers], self.length[numbers])], self.length[numbers]
        self._clear()
        self.keys, self.number = keys, self._store(ids, lengths).astype(np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of some texts, and how many each has."""
        ids = [found.ids for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.array(one, self.dtype) for one in ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encode`, for words without white space at their ends and without the mark: many to a text."""
        ids, _ = self._encode([MARK.join(words[at:at + 500]) + MARK for at in range(0, len(words), 500)])
        mark = np.flatnonzero(ids == self.mark_id)
        around = np.arange(-self.mark_side, self.mark_side + 1)
        own = np.ones(len(ids), bool)
        own[mark[:, None] + around] = False
        return ids[own], np.diff(mark, prepend=-1 - self.mark_side) - len(around)

    def _add(self, texts: pa.Array, spaced: bool = False) -> np.ndarray:
        """Encode texts, with a space before each if ``spaced``, and store their ids; the numbers of the new entries."""
        plain = np.asarray(pc.match_substring_regex(texts, PLAIN_WORD))
        numbers = np.zeros(len(texts), np.int64)
        for some, encode in ((plain, self._encode_joined), (~plain, self._encode)):
            chosen = np.flatnonzero(some)
            for at in range(0, len(chosen), 1 << 16):
                part = chosen[at:at + (1 << 16)]
                words = texts.take(pa.array(part)).to_pylist()
                numbers[part] = self._store(*encode([" " + word for word in words] if spaced else words))
        return numbers

    def _store(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        first = len(self.start)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(lengths) - lengths])
        self.length = np.concatenate([self.length, lengths.astype(np.int32)])
        self.met = np.concatenate([self.met, np.zeros(len(lengths), np.int32)])
        self.ids = np.concatenate([self.ids, ids])
        return np.arange(first, len(self.start))

    def _numbers(self, words: pa.Array, spaced: bool) -> np.ndarray:
        """The numbers of distinct words, encoding those not met before."""
        keys = self.hasher.hash(words, spaced)
        place = np.searchsorted(self.keys[0], keys[0])
        there = np.minimum(place, len(self.number) - 1)
        known = (self.keys[:, there] == keys).all(axis=0) if len(self.number) else np.zeros(len(words), bool)
        numbers = np.zeros(len(words), np.int64)
        numbers[known] = self.number[there[known]]
        new = np.flatnonzero(~known)
        numbers[new] = self._add(words.take(pa.array(new)), spaced)
        order = new[np.argsort(keys[0, new])]
        self.keys = np.insert(self.keys, place[order], keys[:, order], axis=1)
        self.number = np.insert(self.number, place[order], numbers[order])
        self.met[numbers] += 1
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end in it. NULLs are not allowed."""
        if len(self.start) > self.cached_words:
            self._forget_rare()
            pa.default_memory_pool().release_unused()
        whole = pc.match_substring_regex(texts, WHITE_RUN)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = np.asarray(words.offsets)[:-1] - words.offsets[0].as_py()
        flat = words.flatten()
        coded = flat.dictionary_encode()
        numbers = self._numbers(coded.dictionary, True)[np.asarray(coded.indices)]
        coded = flat.take(pa.array(first)).dictionary_encode()
        numbers[first] = self._numbers(coded.dictionary, False)[np.asarray(coded.indices)]
        numbers[first[np.asarray(whole)]] = self._add(texts.filter(whole))
        lengths = self.length[numbers]
        ends = np.cumsum(lengths, dtype=np.int64)
        after = np.concatenate([first[1:], [len(numbers)]]) - 1
        return self.ids[ranges(self.start[numbers], lengths)], ends[after]


@functools.lru_cache(maxsize=2)
def worker_tokenizer(file: str) -> WordTokenizer:
    """The tokenizer of this Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(file)
