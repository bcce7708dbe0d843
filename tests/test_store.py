"""Model versions round-trip through a folder store; missing versions fail clearly."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from moodlens.operators import bayes
from moodlens.plans import naive_bayes
from moodlens.sources.store import ModelStore, ModelVersionError


def test_save_load_round_trip(spark):
    store = ModelStore.at(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "models"))
    fitted = spark.createDataFrame([("good", 1.5), ("bad", -2.0)], "token string, weight double")
    assert store.next_version("m") == 1
    v1 = store.save("m", fitted, 0.25, {"seed": 20})
    v2 = store.save("m", fitted, 0.5)
    assert (v1, v2) == (1, 2)
    loaded = store.load("m", 2)
    assert loaded.logprior == 0.5 and loaded.n_tokens == 2
    assert sorted(tuple(r) for r in loaded.weights.collect()) == [("bad", -2.0), ("good", 1.5)]
    assert store.version_row("m", 1)["input_schema"]


def test_missing_version_and_missing_weights_fail(spark, sf001):
    store = ModelStore.from_tables(spark, sf001)
    with pytest.raises(ModelVersionError, match="version 9"):
        store.load("polarity-nb", 9)
    with pytest.raises(ModelVersionError, match="no stored weights"):
        store.load("polarity-nb", 4)
    assert isinstance(store.load("polarity-nb", 3), bayes.NaiveBayesModel)
    assert store.production_version("polarity-nb") == 3


def test_savers_at_the_same_time_get_different_versions(spark, tmp_path):
    def save(weight: float) -> tuple[int, float]:
        store = ModelStore.at(spark, str(tmp_path))
        fitted = spark.createDataFrame([("good", weight), ("bad", -weight)], "token string, weight double")
        return store.save("mood/one", fitted, weight), weight

    with ThreadPoolExecutor(3) as pool:
        saved = dict(pool.map(save, [1.0, 2.0, 3.0]))
    assert sorted(saved) == [1, 2, 3]
    for version, weight in saved.items():
        model = ModelStore.at(spark, str(tmp_path)).load("mood/one", version)
        assert model.logprior == weight
        assert sorted(map(tuple, model.weights.collect())) == [("bad", -weight), ("good", weight)]


def test_a_store_keeps_earlier_versions_and_runs(spark, sf001, tmp_path):
    store = str(tmp_path)
    first, second = (naive_bayes.save_model_version(spark, sf001, store=store).select("version").distinct().collect()
                     for _ in range(2))
    assert [first[0][0], second[0][0]] == [1, 2]
    before = naive_bayes.log_run(spark, sf001, store, run_name="a").collect()
    after = naive_bayes.log_run(spark, sf001, store, run_name="b").collect()
    assert [r["version"] for r in before] == [3]
    assert {r["run_name"]: r["version"] for r in after} == {"a": 3, "b": 4} and before[0] in after
