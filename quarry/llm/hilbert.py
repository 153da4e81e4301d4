"""Positions of points along a Hilbert curve, with NumPy."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of unsigned ``bits``-bit coordinates, as a long.

    From the highest bit down, a cell's quadrant mirrors or swaps the axes of
    all finer bits; a Gray code of the turned coordinates then gives the order.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ axis) & finer)
            x[0] ^= np.where(high, finer, swapped)
            axis ^= swapped if axis is not x[0] else 0
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key
