"""Hashed word shingles of whole texts.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
text's shingles are all runs of ``size`` words; a text of fewer words has its
whole word sequence as its only shingle.
"""

from __future__ import annotations

import numpy as np

from moodlens.llm.rolling import SliceHasher, mix

_STEP = 0xC2B2AE3D27D4EB4F


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a buffer of consecutive texts."""
    inside = np.ones(len(data) + 1, bool)
    inside[-1] = False
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    end = np.append(False, inside[:-1] & ~inside[1:])
    edges = offsets[:-1][np.diff(offsets) > 0]
    start[edges] |= inside[edges]
    edges = edges[edges > 0]
    end[edges] |= inside[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word, and each text's first word (with the total at the end)."""
    upper = (data >= 65) & (data <= 90)
    start, end = word_spans(data, offsets)
    hashes = SliceHasher(data | (upper.astype(np.uint8) << 5)).slices(start, end)
    return hashes, np.searchsorted(start, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle in text order, repeats included, and each text's first shingle."""
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    total = np.zeros(len(words), np.uint64)
    for j in range(size):
        part = words[j:] * np.uint64(pow(_STEP, j + 1, 1 << 64))
        part[left[: len(part)] <= j] = 0
        total[: len(part)] += part
    keep = (left >= size) | ((counts[row] < size) & (left == counts[row]))
    return mix(total[keep]), np.append(0, np.cumsum(np.bincount(row[keep], minlength=len(counts))))
