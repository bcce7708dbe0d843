"""Ranked lexical search against scores of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from moodlens.llm import lexical_search
from moodlens.llm.lexical_search import SlicedBlock, _index, search, terms_of

DOCS = "doc_id long, text string, item_id int, score string, terms int"
ITEMS = "item_id long, text string, doc_id int, weights string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k=20):
    docs = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(docs), sum(length for *_, length in docs)
    df = Counter(t for _, counts, _ in docs for t in counts)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    out = []
    for item, text in items:
        scores = []
        for i, counts, length in docs:
            m = 100 - 25 + (25 * length * n) // total
            score = sum(weight[t] * ((10 ** 9 * counts[t]) // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            scores += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def made_texts(n, seed=1):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÀB", "中文", "x1"]
    odds = [1 / (i + 1) for i in range(len(words))]
    return [(i, " ".join(draw.choices(words, odds, k=draw.choice([1, 5, 30, 30, 200])))) for i in range(n)]


def test_terms():
    text = "Don't STOP—Été ÉTÉ\x00a_b 3.5 中文。x" + "".join(map(chr, range(128)))
    assert [t.decode() for t in terms_of(text.encode())] == terms(text)


@pytest.mark.parametrize("part_bytes, together", [(8 << 20, 1024), (20_000, 4)])
def test_equals_scores_of_every_document(spark, monkeypatch, part_bytes, together):
    monkeypatch.setattr(lexical_search, "_PART_BYTES", part_bytes)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", together)
    docs = made_texts(600)
    docs += [(1000 + i, docs[7][1]) for i in range(60)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, " .,! "), (2003, "w5 " * 50_000), (None, "w7 w8"), (3, docs[3][1])]
    items = [(i, t) for i, t in made_texts(12, seed=2)] + [(20, docs[7][1]), (21, None), (22, "unseen"), (23, "w1 w1 W1")]
    got = search(spark.createDataFrame([(*d, 1, "s", 2) for d in docs], DOCS).repartition(3),
                 spark.createDataFrame([(*i, 1, "w") for i in items] + [(0, items[0][1], 2, "v"), (None, "w1", 2, "v")], ITEMS))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = brute_force(docs, items)
    assert len(want) > 200
    assert sorted(map(tuple, got.collect())) == want


def test_bounds_hold_and_exclude_most_documents():
    import pyarrow as pa
    docs = made_texts(900)
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in docs]), pa.array([t.encode() for _, t in docs])],
                                       names=["doc_id", "text"])
    rows = [row for part in _index(iter([batch])) for row in part.to_pylist() if row["slices"]]
    n, total = sum(r["n_docs"] for r in rows), sum(r["n_terms"] for r in rows)
    assert (n, total) == (900, sum(len(terms(t)) for _, t in docs))
    item = terms_of(b"w3 w40 w77 w120 w250")
    codes = np.array([lexical_search.xxhash.xxh3_64_intdigest(t) for t in item], np.uint64).view(np.int64)
    items = lexical_search.Items([codes.tolist()], [[1000] * 5])
    bound = {}
    for row in rows:
        block = SlicedBlock(row, n, total)
        bound |= dict(zip(block.ids.tolist(), block.bounds(items)[0]))
    exact = {}
    for i, text in docs:
        counts, length = Counter(terms(text)), len(terms(text))
        exact[i] = sum(1000 * lexical_search._gain(counts[t.decode()], length, n, total) for t in item)
    assert all(bound[i] >= exact[i] for i in exact)
    twentieth = sorted(exact.values())[-20]
    assert sum(b >= twentieth for b in bound.values()) < 60


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "s", 2)], DOCS), spark.createDataFrame([(1, "a", 1, "w")], ITEMS)
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
