"""Small helpers for Arrow-batched column functions."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

C_LIBRARY = ctypes.CDLL(None)


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of at most ``max_bytes`` of UTF-8, or one longer row; NULL becomes empty.

    Keeps the working memory of a task near ``max_bytes`` whatever the batch holds.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts)))
    row, done = 0, 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(row, stop - row)
        row, done = stop, int(ends[stop - 1])
    release_memory()


def release_memory() -> None:
    """Give memory that is free but held back for reuse to the other processes of the machine."""
    pa.default_memory_pool().release_unused()
    if hasattr(C_LIBRARY, "malloc_trim"):  # only some C libraries have it
        C_LIBRARY.malloc_trim(0)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without NULLs as one array, and the row offsets into it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data``, ending at the element positions ``ends``, as a binary column."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated integer ranges ``starts[i] .. starts[i] + lengths[i]``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def byte_words(texts: pa.Array, inside: np.ndarray, fold: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of a large_string column as one binary column, and the number of words before each row and in all.

    ``inside`` says for each of the 256 byte values whether it belongs to words; ``fold`` replaces byte values.
    """
    raw, offsets = utf8_bytes(texts)
    held = inside[raw]
    first, last = held.copy(), held.copy()
    first[1:] &= ~held[:-1]
    last[:-1] &= ~held[1:]
    begins = offsets[:-1][np.diff(offsets) > 0]  # words end with their row
    first[begins] = held[begins]
    last[begins[1:] - 1] = held[begins[1:] - 1]
    starts = np.flatnonzero(first)
    ends = np.cumsum(np.flatnonzero(last) - starts + 1)
    data = raw[held]
    return binary_column(data if fold is None else fold[data], ends), np.searchsorted(starts, offsets)
