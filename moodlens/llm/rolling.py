"""Vectorised rolling hashes over UTF-8 bytes.

A polynomial hash modulo 2**64 with an odd base has an inverse for every power
of the base, so the hash of any slice follows from two prefix sums. One pass
over the bytes therefore gives the hashes of all k-byte strings, all words and
all longer regions.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
# One fixed random 64-bit value per byte value.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=np.uint64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, grown by doubling and kept for the worker."""
    global _powers
    up, down = _powers
    while len(up) <= n:
        size = len(up)
        step, back = pow(_BASE, size, _MASK + 1), pow(_BASE, -size, _MASK + 1)
        up = np.concatenate([up, up * np.uint64(step)])
        down = np.concatenate([down, down * np.uint64(back)])
    _powers = (up, down)
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    x ^= x >> np.uint64(29)
    x *= _MIX
    return x ^ (x >> np.uint64(32))


class SliceHasher:
    """Hashes of arbitrary slices of one byte buffer."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_table(len(data) + 1)
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._prefix[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 64-bit hash per slice [start, end); equal content gives equal hashes."""
        return mix((self._prefix[ends] - self._prefix[starts]) * self._down[starts])

    def grams(self, k: int) -> np.ndarray:
        """The hash of every k-byte string of the buffer, in order."""
        n = len(self._prefix) - k
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._prefix[k:] - self._prefix[:n]) * self._down[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in linear time."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])
