"""Training runs: promotion, pinned versions of a stream, CSV input, and models over other tokens."""

import os
import tempfile

import pytest

from moodlens.plans import naive_bayes, training
from moodlens.sources.csv import CSV_WRITE, read_corpus
from moodlens.sources.store import ModelStore
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="training-"), name)


def test_retraining_promotes_the_better_version(spark, root):
    store = _folder("models")
    rows = training.retrain_and_promote(spark, root, store=store).orderBy("version").collect()
    tables = ModelStore.from_tables(spark, root)
    old, new = rows
    assert (old["version"], new["version"]) == (tables.production_version("polarity-nb"), tables.next_version("polarity-nb"))
    assert old["n"] == new["n"] > 0
    better = new["f1"] > old["f1"]
    assert (old["stage"], new["stage"]) == (("archived", "production") if better else ("production", "staging"))
    models = ModelStore.at(spark, store, extends=tables)
    assert models.production_version("polarity-nb") == (new if better else old)["version"]
    assert models.next_version("polarity-nb") == new["version"] + 1
    assert spark.read.parquet(os.path.join(store, "runs")).count() == 1


def test_csv_keeps_texts_and_gives_the_same_fit(spark, root):
    path = _folder("csv")
    posts = spark.read.parquet(f"{root}/labelled_posts.parquet").select("text", "label")
    odd = spark.createDataFrame([("", 1), (None, 0), (" a\n\"b\", c ", None), ("NA", -1), ("null", 0), ("007", 1)],
                                "text string, label int")
    posts.union(odd).repartition(3).write.options(**CSV_WRITE).csv(path)
    back = read_corpus(spark, path, row_id=None)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in posts.union(odd).collect()])
    plain = _folder("csv")
    posts.write.options(**CSV_WRITE).csv(plain)
    words = [r["word"] for r in spark.read.parquet(f"{root}/stop_words.parquet").collect()]
    fitted = training.train_from_csv(spark, plain, words, store=_folder("models"))
    assert_same_rows([tuple(r) for r in fitted.collect()],
                     [tuple(r) for r in naive_bayes.fit_naive_bayes(spark, root).collect()])


def test_models_over_other_tokens(spark, root):
    store = _folder("models")
    full, plain = training.train_full_text_model(spark, root, store=store).collect()
    assert full["n"] == plain["n"] > 0 and full["accuracy"] > 0.5
    assert ModelStore.at(spark, store).load("polarity-full-text", full["version"]).n_tokens == full["n_tokens"]
    thai = training.train_thai_polarity_model(spark, root, store=store).first()
    assert thai["n_train"] > 0 and ModelStore.at(spark, store).load("thai-polarity-nb", thai["version"]).n_tokens > 0
