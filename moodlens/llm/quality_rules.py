"""Quality rules: base counts of a text and the fertility of a public tokenizer on it.

A tokenizer's vocabulary was fitted to ordinary text, so it spends more tokens
per character on encoded data, markup debris and mixed-up bytes, falls back to
single bytes where it knows no piece, and repeats few tokens over and over on
generated filler. Tokens without a letter or digit tell how much of a text is
marks. Each measure has a rejection band per script.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.batches import byte_column, chunks
from moodlens.llm.held import held
from moodlens.llm.rolling import SliceHasher, mix
from moodlens.llm.shingles import word_spans

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Accepted ranges per script: characters per token, share of byte-fallback tokens, share of tokens made of
# marks only, token entropy in bits.
# The floors lie below ordinary prose of each script; scripts with few or no pieces of their own are spelled in bytes.
BANDS = {
    "latin": {"chars_per_token": (1.6, 8.0), "byte_share": (0.0, 0.10), "mark_share": (0.0, 0.20),
              "entropy": (3.5, 15.0)},
    "vietnamese": {"chars_per_token": (0.9, 8.0), "byte_share": (0.0, 0.25), "mark_share": (0.0, 0.20),
                   "entropy": (3.5, 15.0)},
    "cyrillic": {"chars_per_token": (1.2, 8.0), "byte_share": (0.0, 0.25), "mark_share": (0.0, 0.25),
                 "entropy": (3.5, 15.0)},
    "greek": {"chars_per_token": (0.65, 8.0), "byte_share": (0.0, 0.30), "mark_share": (0.0, 0.25),
              "entropy": (3.5, 15.0)},
    "armenian": {"chars_per_token": (0.55, 8.0), "byte_share": (0.0, 0.60), "mark_share": (0.0, 0.25),
                 "entropy": (3.5, 15.0)},
    "hebrew": {"chars_per_token": (0.6, 8.0), "byte_share": (0.0, 0.40), "mark_share": (0.0, 0.25),
               "entropy": (3.5, 15.0)},
    "arabic": {"chars_per_token": (0.6, 8.0), "byte_share": (0.0, 0.50), "mark_share": (0.0, 0.25),
               "entropy": (3.5, 15.0)},
    "syllabic": {"chars_per_token": (0.3, 4.0), "byte_share": (0.0, 1.0), "mark_share": (0.0, 0.60),
                 "entropy": (3.0, 15.0)},
    "wide": {"chars_per_token": (0.4, 4.0), "byte_share": (0.0, 0.50), "mark_share": (0.0, 0.35),
             "entropy": (3.0, 15.0)},
}
# Code points of each script. South and Southeast Asian, Ethiopic, Georgian and similar scripts are "syllabic".
_RANGES = [("wide", 0x800, 0xFFFF), ("syllabic", 0x700, 0x10FF), ("syllabic", 0x1200, 0x1DFF), ("greek", 0x1F00, 0x1FFF),
           ("greek", 0x380, 0x3FF), ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F), ("hebrew", 0x590, 0x5FF),
           ("arabic", 0x600, 0x6FF), ("latin", 0x1E00, 0x1E7F), ("latin", 0x2000, 0x2BFF), ("vietnamese", 0x1E80, 0x1EFF),
           ("vietnamese", 0x102, 0x103), ("vietnamese", 0x110, 0x111), ("vietnamese", 0x1A0, 0x1A1),
           ("vietnamese", 0x1AF, 0x1B0)]
_NAMES = list(BANDS)
# Chinese, Japanese, Thai, Lao, Khmer and Burmese texts have few spaces or none.
_UNSPACED = ["wide", "syllabic"]
# The script that a character's first two UTF-8 bytes tell.
_SCRIPT_OF = np.zeros(1 << 16, np.uint8)
for _name, _first, _last in _RANGES:
    for _point in range(_first, _last + 1, 64 if _first >= 0x800 else 1):
        _SCRIPT_OF[int.from_bytes(chr(_point).encode("utf-8", "surrogatepass")[:2])] = _NAMES.index(_name)
# Vietnamese has about one letter in seven that few other languages use.
_VIETNAMESE_ONE_IN = 16
_CACHED_WORDS = 200_000  # per worker; the cache starts anew beyond that


class Fertility:
    """Token measures of texts under a SentencePiece vocabulary, remembered by word."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._size = self._model.get_piece_size()
        self._bytes = np.array([self._model.is_byte(i) for i in range(self._size)])
        self._marks = np.array([not self._bytes[i] and not any(c.isalnum() for c in self._model.id_to_piece(i))
                                and self._model.id_to_piece(i).strip("\u2581") != "" for i in range(self._size)])
        self._words: dict[bytes, bytes] = {}

    def measure(self, text: bytes) -> tuple[int, int, int, float]:
        """Tokens, byte-fallback tokens, tokens of marks and the entropy of the token distribution."""
        words = text.split()
        new = set(words).difference(self._words)
        if new:
            if len(self._words) + len(new) > _CACHED_WORDS:
                self._words.clear()
                new = set(words)
            new = list(new)
            found = self._model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self._words.update((w, np.array(ids, np.uint32).tobytes()) for w, ids in zip(new, found))
        known = self._words
        ids = np.frombuffer(b"".join([known[w] for w in words]), np.uint32)
        if not len(ids):
            return 0, 0, 0, 0.0
        counts = np.bincount(ids, minlength=self._size)
        share = counts[counts > 0] / len(ids)
        return len(ids), int(counts[self._bytes].sum()), int(counts[self._marks].sum()), float(-(share * np.log2(share)).sum())


def _fertility(path: str) -> Fertility:
    """The worker's own copy: a function nested in another would get a new, empty table with every task."""
    return held(("fertility", path), lambda: Fertility(path))


def _duplicates(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their row, and which of them are not the first there."""
    key = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, several = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return several, again


def base_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-word counts and the script of each text of a buffer."""
    n = len(offsets) - 1
    per_text = lambda places: np.diff(np.searchsorted(places, offsets))
    hasher = SliceHasher(data)
    start, end = word_spans(data, offsets)
    row = np.searchsorted(offsets, start, side="right") - 1
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    chars = per_text(np.flatnonzero(~blank & ((data & 0xC0) != 0x80)))
    symbols = per_text(np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))))

    words = hasher.slices(start, end)
    covered = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        window = np.flatnonzero(row[2:] == row[:-2])
        three = words[window] + mix(words[window + 1]) * np.uint64(3) + mix(mix(words[window + 2])) * np.uint64(5)
        several, _ = _duplicates(row[window], three)
        for j in range(3):
            covered[window[several] + j] = True
    repeat_words = np.bincount(row[covered[: len(words)]], minlength=n)

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_row = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, side="right") - 1]))
    line_end = np.sort(np.concatenate([breaks, offsets[1:]]))
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    _, again = _duplicates(line_row[worded], hasher.slices(line_start[worded], line_end[worded]))
    dup_lines = np.bincount(line_row[worded][again], minlength=n)

    lead = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] < 0xF0))
    kind = _SCRIPT_OF[(data[lead].astype(np.int64) << 8) | data[lead + 1]]
    where = np.searchsorted(offsets, lead, side="right") - 1
    counts = np.bincount(where * len(_NAMES) + kind, minlength=n * len(_NAMES)).reshape(n, len(_NAMES))
    counts[:, 0] = 0
    vietnamese = _NAMES.index("vietnamese")
    most = np.where(2 * counts.max(axis=1) > chars, counts.argmax(axis=1), 0)
    most[(most == 0) & (_VIETNAMESE_ONE_IN * counts[:, vietnamese] > chars)] = vietnamese
    script = np.array(_NAMES)[most]
    return {"n_words": np.bincount(row, minlength=n), "word_chars": chars, "n_symbols": symbols,
            "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "script": script}


def score_quality(docs: DataFrame, vocabulary_path: str | None = None, bands: dict | None = None,
                  min_unspaced_chars: int | None = None) -> DataFrame:
    """Judge every document by its base counts and by the fertility of a tokenizer.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    vocabulary defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR
    names, the accepted ranges to BANDS. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, script,
    chars_per_token, byte_share, mark_share, entropy and kept. A document fails the base
    rules with fewer than 50 words or with more than half of its words in
    repeated 3-word windows. A null or empty text has no words and fails.
    With ``min_unspaced_chars``, so many characters of a script that may do
    without spaces make up for missing words in base_failed and kept. Repeated
    rows are judged each; an empty table gives an empty result.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    bands = bands or BANDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = _fertility(path)
        for batch in batches:
            data, offsets = byte_column(batch, "text")
            for a, b in chunks(offsets):
                part = data[offsets[a]: offsets[b]]
                places = offsets[a: b + 1] - offsets[a]
                base = base_counts(part, places)
                whole = part.tobytes()
                tokens, fallback, marks, entropy = (np.array(x) for x in zip(*(
                    fertility.measure(whole[i:j]) for i, j in zip(places[:-1], places[1:]))))
                measured = {"chars_per_token": base["word_chars"] / np.maximum(tokens, 1),
                            "byte_share": fallback / np.maximum(tokens, 1),
                            "mark_share": marks / np.maximum(tokens, 1), "entropy": entropy.astype(float)}
                short = base["n_words"] < MIN_WORDS
                if min_unspaced_chars is not None:
                    short &= ~np.isin(base["script"], _UNSPACED) | (base["word_chars"] < min_unspaced_chars)
                failed = short | (
                    100 * base["n_repeat_words"] > MAX_REPEAT_PERCENT * base["n_words"])
                kept = ~failed
                for script, ranges in bands.items():
                    for name, (low, high) in ranges.items():
                        kept &= (base["script"] != script) | ((measured[name] >= low) & (measured[name] <= high))
                script = base.pop("script")
                columns = {**base, "base_failed": failed, "script": script, **measured, "kept": kept}
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(c) for c in columns.values())],
                    names=["doc_id", *columns])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                             "n_repeat_words long, base_failed boolean, script string, chars_per_token double, "
                             "byte_share double, mark_share double, entropy double, kept boolean"))
