"""Hard negatives against all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.llm import hard_negatives
from moodlens.llm.hard_negatives import ThresholdIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector int"


def brute_force(rows, every):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in whole if i % every == 0):
        vector, label = whole[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (v, _) in whole.items()
                 if i != a and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == label][:5]:
            near = [i for i in order if whole[i][1] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 60])
def test_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 20))
    rows = []
    for i in range(400):
        vector = (centres[i % 4] + rng.normal(size=20)) / 6
        rows.append((i, [float(np.float32(x)) for x in vector], int(i % 4 if i % 7 else (i + 1) % 4)))
    rows += [(400 + i, rows[11][1], 2) for i in range(12)]  # ties
    rows += [(500, None, 1), (510, [], 1), (520, [None] * 20, 1), (530, [float("nan")] * 20, 1), (540, rows[3][1], None),
             (550, [0.0] * 20, 1), (560, [0.5] * 3, 1), (561, [1.5] * 3, 1), (562, [1.0] * 3, 2),
             (570, [float(2 ** 27)] * 2, 1), (571, [float(2 ** 18)] * 2, 1), (572, [float(2 ** 17)] * 2, 3)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:3]], SCHEMA).repartition(4)
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    want = brute_force(rows, 10)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_high_thresholds_leave_most_vectors_out():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(2000, 32)) * 50)
    anchors = vectors[:5]
    norms = np.sqrt((anchors ** 2).sum(axis=1))
    found = list(ThresholdIndex(vectors).reaching(anchors, 0.8 * norms ** 2))
    for i, rows in enumerate(found):
        assert set(np.flatnonzero(vectors @ anchors[i] >= 0.8 * norms[i] ** 2)) <= set(rows)
        assert len(rows) < 200


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect() == []
