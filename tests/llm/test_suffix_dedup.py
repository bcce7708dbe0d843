"""Removal of repeated strings, against a direct search over small made-up corpora."""

import random

import numpy as np
import pyarrow as pa
import pytest

from moodlens.llm import suffix_dedup
from moodlens.llm.suffix_dedup import SuffixArrayFamily, remove_repeated_strings


def brute_force(docs, length):
    """Mark every byte of every string of the given length that was met before."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at: at + length]
            if window in seen:
                gone[at: at + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), kept, sum(gone), spans)
    return out


def made_up_corpus(seed, n=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(6)]
    docs = []
    for i in range(n):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 20):], word()]
        docs.append((i * 7 % 101, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, "x" * 500), (203, "x" * 130), (204, "ab" * 90 + "c" + "ab" * 90),
             (205, docs[3][1]), (206, docs[3][1]), (207, "short"), (208, "y" * 99), (209, "y" * 100), (210, "y" * 101)]
    return docs


@pytest.mark.parametrize("seed,length,hot", [(1, 100, 1000), (2, 30, 1000), (3, 100, 1)])
def test_equals_direct_search(spark, monkeypatch, seed, length, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_SURROUNDINGS", hot)
    docs = made_up_corpus(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_removed"], r["n_spans"])
           for r in remove_repeated_strings(df, length).collect()}
    assert got == brute_force(docs, length)


def test_strings_of_a_hot_anchor_are_spread_one_by_one():
    texts = [f"{i:05d}" * 12 + "common passage " * 6 for i in range(200)]
    regions = [[{"anchor": 7, "place": (40 << 20) | (30 << 10) | 20, "hot": True}]] * len(texts)
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array([t.encode() for t in texts]), pa.array(regions)],
                                       names=["doc_id", "text", "open"])
    rows = [r for b in suffix_dedup._cut_regions(100)(iter([batch])) for r in b.to_pylist()]
    strings = {r["bytes"] for r in rows}
    assert len(rows) == 4000 and len({r["anchor"] for r in rows}) == len(strings) > 1000


def test_one_anchor_over_many_batches(spark):
    docs = [(i, f"{i:05d}" * 12 + "common passage " * 12 + f"{i:05d}") for i in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.createDataFrame(docs, "doc_id long, text string")
        got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_removed"], r["n_spans"])
               for r in remove_repeated_strings(df, 100).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_force(docs, 100)


def test_copies_of_a_row_missing_ids_and_extra_columns(spark):
    text = "one row stored twice " * 10
    df = spark.createDataFrame([(1, text, 5), (1, text, 6), (None, text, 7), (2, text, 8)],
                               "doc_id long, text string, anchor int")
    rows = remove_repeated_strings(df).collect()
    first = brute_force([(1, text)], 100)[1]
    assert [bytes(r["kept"]) for r in rows if r["doc_id"] == 1] == [first[1]] * 2
    assert [r["n_removed"] for r in rows if r["doc_id"] is None] == [0]
    assert [r["n_removed"] for r in rows if r["doc_id"] == 2] == [len(text)]


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_family_merges_equal_levels_and_finds_all():
    family, added = SuffixArrayFamily(), []
    for i in range(40):
        batch = np.sort(np.array([f"{(i * 37 + j * 11) % 5000:05d}" for j in range(10)], "S5"))
        family.add(batch)
        added.append(batch)
    assert len(family.levels) <= 9
    assert family.scan(np.sort(np.concatenate(added))).all()
    assert not family.scan(np.array([b"x"], "S5")).any()
