"""Top-k search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.llm import topk_search
from moodlens.llm.topk_search import search_top_k


def brute_force(rows, every, k):
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in rows
             if v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-min(max(sum(a * b for a, b in zip(whole[q], v)), -2 ** 63), 2 ** 63 - 1), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 37])
def test_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=16) / 4]) for i in range(400)]
    rows += [(400 + i, rows[10][1]) for i in range(20)]  # ties
    rows += [(500, None), (510, []), (520, [None] * 16), (530, [float("nan")] * 16), (540, [float("inf")] * 16),
             (550, [0.0] * 16), (560, [0.5] * 3), (561, [1.5] * 3), (570, [9.0] * 5),
             (580, [1e14, 3.0]), (581, [2.0, 5.0]), (582, [-1e14, 3.0]), (590, [2.0, 7.0])]  # beyond exact doubles
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = search_top_k(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, score int")
    assert search_top_k(df, F.col("vec_id") % 10 == 0).collect() == []
