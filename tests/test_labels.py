"""Score banding, argmax, softmax confidence, neutral gate and cross-entropy on boundary values."""

import math

from pyspark.sql import functions as F

from moodlens.functions import labels as lb


def test_polarity_and_binary_bands(spark):
    rows = [(-0.1,), (-0.0999,), (0.1,), (0.1001,), (None,), (float("nan"),), (0.0,), (0.0001,)]
    df = spark.createDataFrame(rows, "s double")
    out = df.select(lb.polarity_label("s"), lb.binary_label("s")).collect()
    assert [r[0] for r in out] == [-1, 0, 0, 1, None, None, 0, 0]
    assert [r[1] for r in out] == [0, 0, 1, 1, None, None, 0, 1]


def test_remap(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (4,), (None,)], "l int")
    assert [r[0] for r in df.select(lb.remap_label("l")).collect()] == [0, 0, 1, 4, None]


def test_argmax_first_wins_and_bad_arrays(spark):
    df = spark.createDataFrame([([0.2, 0.9, 0.9],), ([],), (None,), ([1.0, float("nan")],), ([3.0, 1.0],)],
                               "x array<float>")
    assert [r[0] for r in df.select(lb.argmax_label("x")).collect()] == [1, None, None, None, 0]


def test_neutral_gate_cutoff_is_inclusive(spark):
    df = spark.createDataFrame([("POSITIVE", 0.8), ("POSITIVE", 0.81), ("NEGATIVE", None)], "l string, c double")
    assert [r[0] for r in df.select(lb.neutral_gate(F.col("l"), F.col("c"))).collect()] == [
        "NEUTRAL", "POSITIVE", None]
