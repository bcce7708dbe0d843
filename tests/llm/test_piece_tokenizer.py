"""Piece encoding: best segmentation by a full search, exact round trips, commits before the end."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from moodlens.llm.piece_tokenizer import SPACE, PieceTokenizer, decode_documents, encode_documents


@pytest.fixture(scope="module")
def pieces():
    return PieceTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def full_search_score(t, text):
    best = [0.0]
    for end in range(1, len(text) + 1):
        scores = [best[s] + t._pieces[text[s:end]][1] for s in range(end) if text[s:end] in t._pieces]
        if text[end - 1] not in t._pieces:
            scores.append(best[end - 1] + t._fallback * len(text[end - 1].encode()))
        best.append(max(scores))
    return best[-1]


def test_best_segmentation(pieces):
    rng = random.Random(1)
    score = {i[0]: s for i, s in pieces._pieces.values()}
    for _ in range(200):
        text = SPACE + "".join(rng.choice("aabeehinorstt\U0001f600é") for _ in range(rng.randint(0, 90)))
        ids = list(pieces.stream(text))
        assert sum(score.get(i, pieces._fallback) for i in ids) == pytest.approx(full_search_score(pieces, text))


def test_runs_of_spaces_take_the_best_pieces_of_the_whole_vocabulary(pieces):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    rng = random.Random(2)
    for _ in range(100):
        text = "".join(" " * rng.choice([1, 2, 3, 4, 8, 15, 16, 17, 40]) + rng.choice(["return", "x", "the", "if,", ""])
                       for _ in range(6))
        marked = SPACE + text.replace(" ", SPACE)
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[s] + scores[marked[s:end]] for s in range(end) if marked[s:end] in scores))
        ids = pieces.encode(text)
        assert sum(model.get_score(int(i)) for i in ids) == best[-1]
        assert pieces.decode(ids) == text
    assert len(pieces.encode("a" + " " * 16)) == 2


def test_long_runs_that_no_piece_joins(pieces):
    for run in ("天地玄黄宇宙洪荒" * 6250, "3141592653" * 5000, "\t" * 50_000, "😀" * 50_000, " " * 50_000):
        for text in (run, run + "ing", "so " + run + "."):
            assert pieces.decode(pieces.encode(text)) == text


def test_ids_are_committed_before_the_text_ends(pieces):
    read = 0

    class Text(str):
        def __getitem__(self, at):
            nonlocal read
            read = max(read, at.stop if isinstance(at, slice) else at)
            return super().__getitem__(at)

    next(pieces.stream(Text("understanding" * 1000)))
    assert read < 200


def test_round_trip(spark, data_dir, pieces):
    texts = [None, "", " ", "  two  spaces ", "a\nb\n\n c", f"{SPACE}own{SPACE} mark", "日本語 😀\x00\t", "x" * 50_000]
    texts += [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = decode_documents(encode_documents(df)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["text"] == texts[r["doc_id"]] and r["n_tokens"] == len(r["ids"] or [])
    assert encode_documents(df.limit(0)).collect() == []
