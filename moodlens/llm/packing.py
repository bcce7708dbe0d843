"""Packing of tokenized documents by powers of two.

Each document is cut into pieces whose lengths are the powers of two of its
token count (with as many pieces of the maximum length as fit). A piece is a
training sequence of its own: no sequence crosses a document, none needs
padding, and pieces of equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.llm.held import held

MAX_LENGTH = 4096
END_ID = 2
_CACHED_WORDS = 600_000  # per worker; the cache starts anew beyond that
_CACHED_LENGTH = 100
_FLUSH_TOKENS = 1 << 21
_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([.,;:!?]*)")


class WordEncoder:
    """Ids of a tokenizer that drops white space, remembered by word.

    White space separates this tokenizer's words, so a text's ids are its
    words' ids in order. Ids are kept as little-endian unsigned 32-bit bytes.
    Strings of added tokens, such as an end-of-text mark, are ordinary text with
    ``encode_special_tokens`` and have their own ids without.
    """

    def __init__(self, path: str, encode_special_tokens: bool = True):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._model = tokenizer.model
        self._tokenizer = tokenizer
        # The tokenizer may look for them after lower-casing.
        added = [re.escape(t.content.encode()) for t in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added), re.I) if added and not encode_special_tokens else None
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[bytes, bytes] = {b"": b""}

    def _ids(self, pieces: list[str]) -> bytes:
        return np.array([t.id for p in pieces for t in self._model.tokenize(p)], "<u4").tobytes()

    def _part(self, part: bytes) -> bytes:
        """Ids of a run of ASCII letters, or of ASCII marks: one piece for the model as it stands."""
        found = self._parts.get(part)
        if found is None:
            found = self._ids([part.decode()])
            if len(part) <= _CACHED_LENGTH:
                self._parts[part] = found
        return found

    def _word(self, word: bytes) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain:
            return self._part(plain[1].lower()) + self._part(plain[2])
        return self._ids([p for p, _ in self._split(self._normalize(word.decode("utf-8", "replace")))])

    def encode(self, text: bytes) -> bytes:
        if self._added and self._added.search(text):
            found = self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
            return np.array(found.ids, "<u4").tobytes()
        words = text.split()  # bytes split at ASCII white space only
        known = self._words
        new = set(words).difference(known)
        if new:
            if len(known) + len(new) > _CACHED_WORDS:
                known.clear()
                self._parts = {b"": b""}
                new = set(words)
            for word in new:
                known[word] = self._word(word)
        ids = b"".join([known[w] for w in words])
        for word in new:
            if len(word) > _CACHED_LENGTH:
                del known[word]
        return ids


def _encoder(path: str, encode_special_tokens: bool) -> WordEncoder:
    return held(("words", path, encode_special_tokens), lambda: WordEncoder(path, encode_special_tokens))


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Cut n tokens into pieces of max_length and then the binary digits of the rest, longest first."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, max_length: int = MAX_LENGTH,
                   end_id: int = END_ID, encode_special_tokens: bool = True,
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut it into power-of-two sequences.

    ``docs`` needs ``doc_id`` and ``text``; the columns named in ``carried``
    go with every sequence of their document, others are ignored. The
    tokenizer file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR
    names. Returns one row per sequence: doc_id, start (tokens of the document
    before it), length (a power of two up to ``max_length``: its bucket), ids
    (binary, little-endian unsigned 32-bit), doc_tokens and sequence_id.
    ``encode_special_tokens`` has the tokenizers library's meaning: without it, the
    string of an added token in a text becomes that token's id.
    A null or empty text gives one sequence holding ``end_id`` alone. Repeated
    rows are packed each on its own; a null doc_id stays null.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path, encode_special_tokens)
        for batch in batches:
            rows, waiting = [], 0
            for row, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                ids = encoder.encode(text.as_py() or b"") + end
                total, at = len(ids) // 4, 0
                for length in piece_lengths(total, max_length):
                    rows.append((doc_id, at, length, ids[4 * at: 4 * (at + length)], total, row))
                    at += length
                waiting += total
                if waiting >= _FLUSH_TOKENS:
                    yield _as_batch(rows, batch, carried)
                    rows, waiting = [], 0
            if rows:
                yield _as_batch(rows, batch, carried)

    schema = T.StructType.fromDDL("doc_id long, start long, length long, ids binary, doc_tokens long")
    text = F.col("text").cast("binary").alias("text")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, *carried)
            .mapInArrow(run, T.StructType(schema.fields + [docs.schema[name] for name in carried]))
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def _as_batch(rows: list[tuple], docs: pa.RecordBatch, carried: tuple[str, ...]) -> pa.RecordBatch:
    doc_id, start, length, ids, total, row = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(ids, pa.binary()), pa.array(total, pa.int64())]
        + [docs.column(2 + i).take(pa.array(row)) for i in range(len(carried))],
        names=["doc_id", "start", "length", "ids", "doc_tokens", *carried])
