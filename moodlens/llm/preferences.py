"""Chat formatting of preference pairs.

A preferred and a rejected conversation usually share their first turns. The
longest common prefix of turns is rendered and tokenized once as the prompt;
what follows becomes two completions. Only the assistant's words in them are
trained on: a mask tells each token of the completions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
_tokenizers: dict[str, object] = {}
_SCHEMA = ("pair_id long, prompt_turns int, prompt string, chosen string, rejected string, prompt_ids array<int>, "
           "chosen_ids array<int>, chosen_mask array<int>, rejected_ids array<int>, rejected_mask array<int>")


def _tokenizer(path: str):
    if path not in _tokenizers:
        from tokenizers import Tokenizer

        _tokenizers[path] = Tokenizer.from_file(path)
        _tokenizers[path].encode_special_tokens = True
    return _tokenizers[path]


def _turns(turns) -> list[tuple[str, str]]:
    """(role, text) of every turn; a missing role is a user's, a missing text empty."""
    return [(t["role"] or "user", t["text"] or "") for t in turns or () if t is not None]


def common_turns(a: list, b: list) -> int:
    """How many first turns two conversations share."""
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


def _segments(turns: list[tuple[str, str]]) -> Iterator[tuple[str, bool]]:
    """Three segments a turn (opening mark, text with its end mark, new line), with whether the assistant wrote them."""
    for role, text in turns:
        yield f"{START}{role}\n", False
        yield text + END, role == "assistant"
        yield "\n", False


def format_preferences(pairs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Render preference pairs as one prompt and two masked completions.

    ``pairs`` needs ``pair_id`` and the arrays ``chosen`` and ``rejected`` of
    structs with ``role`` and ``text``. The tokenizer defaults to
    byte_bpe_50k.json in the folder TOKENIZER_DIR names. Returns pair_id,
    prompt_turns, the three texts, their ids, and a mask per completion that is
    1 for tokens of assistant turns. A prompt followed by each completion gives
    back the whole conversation. Equal conversations, and null or empty ones,
    leave empty completions. Repeated rows are each returned.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(path).encode_batch_fast  # without character offsets
        # The marks around turns are few and the same everywhere.
        mark = lru_cache(1000)(lambda text: encode([text], add_special_tokens=False)[0].ids)

        def rendered(turns: list) -> tuple[str, np.ndarray, np.ndarray]:
            parts = list(_segments(turns))
            written = iter(encode([text + END for _, text in turns], add_special_tokens=False) if turns else [])
            ids = [next(written).ids if n % 3 == 1 else mark(text) for n, (text, _) in enumerate(parts)]
            mask = np.repeat([own for _, own in parts], [len(i) for i in ids]).astype(np.int32)
            return "".join(text for text, _ in parts), np.fromiter(chain.from_iterable(ids), np.int32), mask

        for batch in batches:
            rows = []
            for pair_id, chosen, rejected in zip(*(c.to_pylist() for c in batch.columns)):
                chosen, rejected = _turns(chosen), _turns(rejected)
                n = common_turns(chosen, rejected)
                (prompt, ids, _), good, bad = rendered(chosen[:n]), rendered(chosen[n:]), rendered(rejected[n:])
                rows.append((pair_id, n, prompt, good[0], bad[0], ids, *good[1:], *bad[1:]))
            if rows:
                numbers = pa.list_(pa.int32())
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), *[numbers] * 5]
                names = [field.split()[0] for field in _SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return pairs.selectExpr("cast(pair_id as long) pair_id", "chosen", "rejected").mapInArrow(run, _SCHEMA)
