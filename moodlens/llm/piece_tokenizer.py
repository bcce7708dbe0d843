"""SentencePiece encoding by a streaming Viterbi search, and its exact inverse.

The search keeps the best way to reach each of the last few positions only, as
many as the longest piece has characters. Whenever all of their paths pass
through one boundary, the ids before it can no longer change and are committed.
A text of any length is therefore encoded in constant memory.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
_CACHED_WORDS = 400_000  # per worker; the cache starts anew beyond that
_CACHED_LENGTH = 64
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")  # a run of spaces with the word after it
_tokenizers: dict[str, "PieceTokenizer"] = {}


class PieceTokenizer:
    """The pieces and scores of a SentencePiece vocabulary with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self._byte_ids = [0] * 256
        self._pieces: dict[str, tuple[list[int], float]] = {}
        texts: list[bytes] = [b""] * len(every)
        for i in every:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._byte_ids[int(piece[3:5], 16)] = i
                texts[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)) and SPACE not in piece.lstrip(SPACE) and "\n" not in piece:
                # No piece has a space after another character, so words with their spaces can be searched one by one.
                self._pieces[piece] = ([i], model.get_score(i))
                texts[i] = piece.replace(SPACE, " ").encode()
        # A tree of characters; a node's entry "" is the piece that ends there.
        self._tree: dict = {}
        for piece, found in self._pieces.items():
            node = self._tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = found
        self._texts = np.array(texts, object)
        self._pairs = {p[n:n + 2] for p in self._pieces for n in range(len(p) - 1)}
        self._longest = max(map(len, self._pieces))
        self._fallback = min(s for _, s in self._pieces.values()) - 10.0  # per byte: dearer than any piece
        self._words: dict[str, bytes] = {}

    def stream(self, text: str) -> Iterator[int]:
        """Ids of the best-scoring segmentation, each yielded as soon as it is certain.

        Spaces are written as SPACE. Characters without a piece become their
        UTF-8 bytes. Among equal scores the longest last piece wins, but in a run of
        spaces the longest first one, so that the paths through a long run share
        their boundaries.
        """
        # The best path to each position since the last certain boundary: score, previous position, ids.
        paths: dict[int, tuple[float, int, list[int]]] = {0: (0.0, 0, [])}
        tree, longest, size, done = self._tree, self._longest, len(text), 0
        for start in range(size):
            so_far, node, end = paths[start][0], tree, start
            for char in text[start:start + longest]:
                node = node.get(char)
                if node is None:
                    break  # no piece begins like this
                end += 1
                if "" in node:
                    ids, score = node[""]
                    score += so_far
                    best = paths.get(end)
                    if best is None or score > best[0] or (score == best[0] and char == SPACE):
                        paths[end] = score, start, ids
            if text[start] not in self._pieces:
                raw = text[start].replace(SPACE, " ").encode("utf-8", "replace")
                score = so_far + self._fallback * len(raw)
                if start + 1 not in paths or score > paths[start + 1][0]:
                    paths[start + 1] = score, start, [self._byte_ids[b] for b in raw]
            if start + 1 < size and (start + 1) % longest:
                continue
            # Follow every path that can still go on back to the last boundary they share.
            heads = {size} if start + 1 == size else {p for p in paths if p > start}
            while len(heads) > 1:
                last = max(heads)
                heads.remove(last)
                heads.add(paths[last][1])
            meet = at = heads.pop()
            certain = []
            while at > done:
                _, at, ids = paths[at]
                certain.append(ids)
            for ids in reversed(certain):
                yield from ids
            if start + 1 < size:
                paths = {p: path for p, path in paths.items() if p >= meet}
                done = meet

    def _word(self, word: str) -> bytes:
        """Ids of a word, its stem's ids remembered where marks follow it."""
        known = self._words
        found = known.get(word)
        if found is None:
            stem = len(word)
            while stem > 1 and word[stem - 2:stem] not in self._pairs:
                stem -= 1  # no piece joins these two characters, as before a comma: there is a boundary between them
            if stem < len(word):
                found = b"".join([self._word(word[:stem]), *map(self._word, word[stem:])])
            else:
                found = array("i", self.stream(word)).tobytes()
            if len(word) <= _CACHED_LENGTH:
                known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, with the customary space put before it.

        No piece reaches from a word into the space or line end after it, so words
        are searched one by one, each with the spaces before it, and remembered. A
        SPACE character of the text itself is kept apart from a space by its bytes.
        """
        if not text:
            return np.zeros(0, np.int32)
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        own = array("i", [self._byte_ids[b] for b in SPACE.encode()]).tobytes()
        word, known, out = self._word, self._words, []
        for n, part in enumerate(text.split(SPACE)):
            if n:
                out.append(own)
            for m, line in enumerate(part.split("\n")):
                if m:
                    out.append(word("\n"))
                elif not n:
                    line = " " + line
                out += [known[w] if w in known else word(w) for w in _UNIT.findall(line.replace(" ", SPACE))]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The exact text that was encoded."""
        return b"".join(self._texts[ids].tolist())[1:].decode("utf-8", "replace")


def tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer for a vocabulary file."""
    if path not in _tokenizers:
        _tokenizers[path] = PieceTokenizer(path)
    return _tokenizers[path]


def _default(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every text: doc_id, n_tokens and ids (array of int).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    vocabulary defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR
    names. A null text has null ids and no tokens, an empty one an empty array.
    Repeated rows are each returned; an empty table gives an empty result.
    """
    path = _default(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(path).encode
        for batch in batches:
            ids = [None if text is None else encode(text) for text in batch.column(1).to_pylist()]
            counts = [0 if x is None else len(x) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                names=["doc_id", "n_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add the text that ``ids`` stand for; null ids give a null text."""
    path = _default(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer(path).decode
        for batch in batches:
            texts = [decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "n_tokens", "ids", "text"])

    return (encoded.select("doc_id", "n_tokens", "ids")
            .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, text string"))
