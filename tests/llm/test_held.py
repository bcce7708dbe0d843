"""A worker's memory over several stages."""

import os
import weakref

from moodlens.llm.packing import _encoder
from moodlens.llm.quality_rules import _fertility


def test_a_worker_keeps_only_the_tokenizer_in_use():
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert _encoder(words, True) is _encoder(words, True)
    packing = weakref.ref(_encoder(words, True))
    quality = weakref.ref(_fertility(pieces))
    assert packing() is None and quality() is not None
    assert _encoder(words, True).encode(b"some words") and quality() is None
