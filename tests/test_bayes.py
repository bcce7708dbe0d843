"""The worked Naive Bayes model, laws of the fit, and an independent check against MLlib."""

import math

import pytest
from pyspark.sql import functions as F

from moodlens.functions.labels import binary_label, polarity_label
from moodlens.operators import bayes, corpus

# A tiny training corpus made up for the test.
TRAIN = [(1, "good good fun", 1), (2, "good plot", 1), (3, "fun", 1), (4, "bad plot", 0), (5, "bad bad dull", 0)]
WEIGHTS = {"good": 1.290984, "fun": 1.003302, "plot": -0.095310, "dull": -0.788457, "bad": -1.481605}


def _valid(spark, rows):
    return spark.createDataFrame(rows, "post_id long, text string, class int")


def test_worked_model(spark):
    fitted = {r["token"]: r for r in bayes.fit(_valid(spark, TRAIN), []).collect()}
    assert set(fitted) == set(WEIGHTS)
    for tok, w in WEIGHTS.items():
        assert abs(fitted[tok]["weight"] - w) < 1e-6
        assert abs(fitted[tok]["logprior"] - math.log(1.5)) < 1e-12
    stats = bayes.corpus_stats(bayes.token_totals(_valid(spark, TRAIN), [])).first()
    assert (stats["v"], stats["n_pos"], stats["n_neg"]) == (5, 6, 5)


def test_swapping_classes_negates_weights_and_prior(spark):
    a = {r["token"]: (r["weight"], r["logprior"]) for r in bayes.fit(_valid(spark, TRAIN), []).collect()}
    swapped = [(i, t, 1 - c) for i, t, c in TRAIN]
    b = {r["token"]: (r["weight"], r["logprior"]) for r in bayes.fit(_valid(spark, swapped), []).collect()}
    for tok in a:
        assert abs(a[tok][0] + b[tok][0]) < 1e-12 and abs(a[tok][1] + b[tok][1]) < 1e-12


def test_one_class_fails_naming_the_class(spark):
    with pytest.raises(Exception, match="class 0"):
        bayes.class_prior(_valid(spark, [(1, "good", 1)])).collect()
    with pytest.raises(Exception, match="class 1"):
        bayes.fit(_valid(spark, [(1, "bad", 0), (2, "dull", 0)]), []).collect()


def test_weights_match_mllib_naive_bayes(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer

    df = _valid(spark, TRAIN).withColumn("tokens", F.split("text", " "))
    cv = CountVectorizer(inputCol="tokens", outputCol="features").fit(df)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="class").fit(
        cv.transform(df).withColumn("class", F.col("class").cast("double")))
    theta = nb.theta.toArray()
    ours = {r["token"]: r["weight"] for r in bayes.fit(_valid(spark, TRAIN), []).collect()}
    for i, tok in enumerate(cv.vocabulary):
        assert abs((theta[1][i] - theta[0][i]) - ours[tok]) < 1e-9


def test_validation_reasons(spark):
    rows = [(1, None, 1), (2, "x", None), (3, "x", 4), (4, "", -1), (5, "y", 0), (6, "z", 1)]
    df = spark.createDataFrame(rows, "post_id long, text string, label int")
    out = {r["post_id"]: (r["class"], r["reason"]) for r in corpus.validate_corpus(df).collect()}
    assert out == {1: (None, "missing_text"), 2: (None, "missing_label"), 3: (None, "unknown_label"),
                   4: (0, None), 5: (0, None), 6: (1, None)}
