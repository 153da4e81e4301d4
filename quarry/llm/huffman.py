"""Canonical, length-limited Huffman codes over integer ids, with NumPy.

A code is known from the lengths alone. Blocks are decoded by one table lookup
for each id; the bit offsets of every ``CHECKPOINT``-th id let many places of a
block be decoded side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Best code lengths of at most ``max_bits`` for positive counts, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids don't fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.int64)[order]
    level, leaves = weights, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        even = len(level) // 2 * 2
        merged = np.concatenate([weights, level[0:even:2] + level[1:even:2]])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        leaves.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(leaves):
        own = int(is_leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    return lengths[np.argsort(order, kind="stable")]


class HuffmanCode:
    def __init__(self, ids: np.ndarray, lengths: np.ndarray, max_bits: int = MAX_BITS):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        spans = 1 << (max_bits - lengths)
        self.max_bits = max_bits
        size = int(ids.max()) + 1 if len(ids) else 0
        self.codes, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (max_bits - lengths)
        self.lengths[ids] = lengths
        # One entry for each value of the next bits: the id, and its length in the low 5 bits.
        table = np.repeat(ids << 5 | lengths, spans).astype(np.uint32)
        self.table = np.concatenate([table, np.zeros((1 << max_bits) - len(table), np.uint32)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of the ids, and the checkpoints' bit offsets as 64-bit integers."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = np.zeros((int(ends[-1]) >> 6) + 1 if len(ids) else 0, np.uint64)
        if len(ids):
            codes, room = self.codes[ids], 64 - (starts & 63) - lengths
            split = room < 0
            first = np.where(split, codes >> np.where(split, -room, 0).astype(np.uint64), codes << np.where(split, 0, room).astype(np.uint64))
            at, places = np.unique(starts >> 6, return_index=True)
            words[at] = np.bitwise_or.reduceat(first, places)
            words[(starts[split] >> 6) + 1] |= codes[split] << (64 + room[split]).astype(np.uint64)
        return words.astype(">u8").tobytes(), starts[::CHECKPOINT].astype("<i8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        at = np.frombuffer(checkpoints, "<i8").copy()
        padded = bits + bytes(CHECKPOINT * self.max_bits // 8 + 8)  # the last checkpoint's ids may be fewer
        windows = np.ndarray((len(padded) - 3,), ">u4", padded, strides=(1,))
        out = np.empty((CHECKPOINT, len(at)), np.uint32)
        mask, spare = (1 << self.max_bits) - 1, 32 - self.max_bits
        for step in range(CHECKPOINT):
            entry = self.table[(windows[at >> 3].astype(np.int64) >> (spare - (at & 7))) & mask]
            out[step] = entry >> 5
            at += entry & 31
        return out.T.reshape(-1)[:count]
