"""Canonical, length-limited Huffman coding of integer ids, vectorised with NumPy.

Ids are coded in independent blocks. A block stores, besides its bits, how many
bits every ``STRIDE`` ids take: checkpoints from which decoding can begin. The
decoder walks all stretches between checkpoints in step, one table lookup for
each stretch at a time.

Layout of a coded sequence, little-endian: the number of ids (uint64); then for
each block of at most ``BLOCK`` ids its number of data bytes (uint32), the bits
of each stretch (uint16) and the data.
"""

from __future__ import annotations

import numpy as np

STRIDE = 64
BLOCK = 1 << 16
MAX_BITS = 16


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for ids with these counts (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes longer than {max_bits} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, row = [], leaves
    for _ in range(max_bits):
        single = np.zeros(len(row), bool) if levels else np.ones(len(row), bool)
        if levels:
            row = np.concatenate([leaves, row])
            order = np.argsort(row, kind="stable")
            single = order < len(leaves)
            row = row[order]
        levels.append(single)
        row = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken, depth = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for single in reversed(levels):
        chosen = int(np.count_nonzero(single[:taken]))
        depth[:chosen] += 1
        taken = 2 * (taken - chosen)
    lengths[used] = depth
    return lengths


class Codebook:
    """The canonical codes that a set of code lengths defines: by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self.bits = max(1, int(self.lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        spans = 1 << (self.bits - self.lengths[order].astype(np.int64))
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = (firsts // spans).astype(np.uint64)
        # For every possible next ``bits`` bits, the id in the high part and its code length in the low byte.
        self.table = np.zeros(1 << self.bits, np.int64)
        self.table[:int(spans.sum())] = np.repeat(order << 8 | self.lengths[order], spans)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Code several sequences together: those in ``ids`` that end at the places ``ends``."""
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        n_blocks = -(-(ends - begins) // BLOCK)
        begin = _steps(begins, n_blocks, BLOCK)
        size = np.minimum(BLOCK, np.repeat(ends, n_blocks) - begin)
        lengths = self.lengths[ids].astype(np.int64)
        if not lengths.all():
            raise ValueError("an id has no code")
        upto = np.concatenate([[0], np.cumsum(lengths)])
        n_bytes = (upto[begin + size] - upto[begin] + 7) // 8
        base = np.cumsum(n_bytes) - n_bytes
        # Each code lies in one or two 32-bit words, and no two codes share a bit, so sums of parts are the words.
        word, into = np.divmod(upto[:-1] + np.repeat(8 * base - upto[begin], size), 32)
        placed = self.codes[ids] << (64 - lengths - into).astype(np.uint64)
        n_words = int(n_bytes.sum()) // 4 + 2
        words = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n_words)
        words += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
        data = words.astype(">u4").tobytes()
        n_stretches = -(-size // STRIDE)
        stretches = np.add.reduceat(lengths, _steps(begin, n_stretches, STRIDE)) if len(ids) else lengths
        stretches = stretches.astype("<u2").tobytes()
        after = 2 * np.cumsum(n_stretches)
        blocks = [n.to_bytes(4, "little") + stretches[b - 2 * k:b] + data[a:a + n]
                  for n, k, b, a in zip(n_bytes.tolist(), n_stretches.tolist(), after.tolist(), base.tolist())]
        last = np.cumsum(n_blocks).tolist()
        return [total.to_bytes(8, "little") + b"".join(blocks[b - n:b])
                for total, n, b in zip((ends - begins).tolist(), n_blocks.tolist(), last)]

    def decode(self, coded: list[bytes]) -> list[np.ndarray]:
        """The ids of several coded sequences, decoded together."""
        begins, sizes, data, base = [], [], [], 0
        totals = []
        for one in coded:
            total, at = int.from_bytes(one[:8], "little"), 8
            totals.append(total)
            for left in range(total, 0, -BLOCK):
                n = min(left, BLOCK)
                n_stretches, n_bytes = -(-n // STRIDE), int.from_bytes(one[at:at + 4], "little")
                stretches = np.frombuffer(one, "<u2", n_stretches, at + 4).astype(np.int64)
                at += 4 + 2 * n_stretches
                begins.append(8 * base + np.cumsum(stretches) - stretches)
                sizes.append(np.minimum(STRIDE, n - STRIDE * np.arange(n_stretches)))
                data.append(one[at:at + n_bytes])
                at, base = at + n_bytes, base + n_bytes
        if not begins:
            return [np.zeros(0, np.uint32) for _ in coded]
        position, sizes = np.concatenate(begins), np.concatenate(sizes)
        raw = np.frombuffer(b"".join(data) + bytes(4), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]  # the 32 bits from each byte on
        # Longest stretches first, so that those still running are a prefix.
        order = np.argsort(-sizes, kind="stable")
        position, running = position[order], np.searchsorted(-sizes[order], -np.arange(STRIDE), side="left")
        out = np.zeros((STRIDE, len(sizes)), np.uint32)
        for step in range(int(sizes.max())):
            now = position[:running[step]]
            found = self.table[window[now >> 3] << (now & 7).astype(np.uint32) >> np.uint32(32 - self.bits)]
            out[step, :len(now)] = found >> 8
            now += found & 255
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        ids = out.T[back][np.arange(STRIDE) < sizes[:, None]]
        return np.split(ids, np.cumsum(totals)[:-1])


def _steps(begins: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """For each begin, ``counts`` places from it on, ``width`` apart."""
    nth = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(begins, counts) + width * nth
