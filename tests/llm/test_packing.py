"""Power-of-two packing: exact token round trip against the tokenizer itself."""

import os

import numpy as np
from tokenizers import Tokenizer

from moodlens.llm.packing import pack_documents, piece_lengths

# Made-up texts with odd spacing, marks, digits, contractions, scripts and special-token strings.
TEXTS = [
    "Plain words, and More: words!?", None, "", "   \n\t ", "It's they'LL we'd 12345 a1b2 don't", "Ωδός ΟΔΟΣ Σ",
    "été été ÉTÉ straße İstanbul", "日本語のテキスト 한국어", "a b c\u0085d\x1ce", "<|endoftext|> x </s>",
    "😀😀 ###%%% a...b", "word " * 5000, "x" * 3000, "a\x0bb\x0cc", "﻿start", "ﬁne ｆｕｌｌ", "a\x00b", "no. No.. 'tis",
]


def test_ids_equal_the_tokenizers_and_each_lies_in_one_piece(spark, data_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    real = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    docs = list(enumerate(TEXTS + real)) + [(None, "no id"), (3, "   \n\t ")]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc_id, text in enumerate(TEXTS + real):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: (r["start"], r["sequence_id"]))
        if doc_id == 3:
            assert [bytes(r["ids"]) for r in pieces] == [b"\2\0\0\0"] * 2
            continue
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in pieces:
            assert (r["start"], r["doc_tokens"], 4 * r["length"]) == (at, len(ids), len(r["ids"]))
            at += r["length"]


def test_added_tokens_get_their_own_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts that hold the strings of added tokens.
    texts = ["The model stops at <|endoftext|> and goes on.", "a<|startoftext|>b<|ENDOFTEXT|>", "<|endoftext|>", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(df, encode_special_tokens=False).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == doc_id), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (49407 in ids) == ("<|endoftext|>" in text)


def test_piece_lengths():
    assert piece_lengths(1) == [1]
    assert piece_lengths(4096) == [4096]
    assert piece_lengths(2 * 4096 + 13) == [4096, 4096, 8, 4, 1]
    for n in range(1, 300):
        lengths = piece_lengths(n, 64)
        assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 64 for x in lengths)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, length int")).collect() == []
