"""Dictionary maximal-matching word segmentation for Thai text.

Thai is written without spaces between words. A Thai run is split into the
fewest dictionary words, leaving as few characters as possible outside any
word (those characters form unknown tokens). Non-Thai runs split into words,
numbers and single symbols; white space separates tokens and is kept as a
token only on request. The dictionary is a parameter (the caller's word list).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_THAI = "฀-๿"
_RUNS = re.compile(rf"[{_THAI}]+|[^\W\d_]+|\d+(?:[.,]\d+)*|\s+|\S", re.UNICODE)
_IS_THAI = re.compile(rf"^[{_THAI}]+$")
_SPACE = re.compile(r"^\s+$")


def segment_run(run: str, words: frozenset, max_len: int) -> list[str]:
    """Split one Thai run: fewest unknown characters first, then fewest tokens."""
    n = len(run)
    inf = (n + 1, n + 1)
    best = [inf] * (n + 1)
    back = [0] * (n + 1)
    best[0] = (0, 0)
    for i in range(n):
        if best[i] == inf:
            continue
        unk, cnt = best[i]
        for j in range(i + 1, min(n, i + max_len) + 1):
            if run[i:j] in words and (unk, cnt + 1) < best[j]:
                best[j] = (unk, cnt + 1)
                back[j] = i
        if (unk + 1, cnt + 1) < best[i + 1]:
            best[i + 1] = (unk + 1, cnt + 1)
            back[i + 1] = -(i + 1)  # a single unknown character
    pieces = []
    j = n
    while j > 0:
        b = back[j]
        i = -b - 1 if b < 0 else b
        pieces.append((run[i:j], b < 0))
        j = i
    pieces.reverse()
    out: list[str] = []
    for text, unknown in pieces:  # consecutive unknown characters form one token
        if unknown and out and out[-1][1]:
            out[-1] = (out[-1][0] + text, True)
        else:
            out.append((text, unknown))
    return [t for t, _ in out]


def segment(text: str | None, words: frozenset, max_len: int, keep_whitespace: bool = False):
    if text is None:
        return None
    tokens: list[str] = []
    for m in _RUNS.finditer(text):
        piece = m.group(0)
        if _SPACE.match(piece):
            if keep_whitespace:
                tokens.append(piece)
        elif _IS_THAI.match(piece):
            tokens.extend(segment_run(piece, words, max_len))
        else:
            tokens.append(piece)
    return tokens


def segment_column(text: Column, words_broadcast, keep_whitespace: bool = False) -> Column:
    """Thai segmentation of a (cleaned) text column; ``words_broadcast`` holds the word list."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def seg(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = frozenset(words_broadcast.value)
        max_len = max((len(w) for w in words), default=1)
        for s in batches:
            yield pd.Series([segment(t, words, max_len, keep_whitespace) for t in s], dtype=object)

    return seg(text)
