"""Scoring jobs use versions that training stored, and a stream job goes on from its folder."""

import datetime as dt
import os
import tempfile

from moodlens.plans import naive_bayes


def test_train_twice_and_score_with_the_second_version(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = os.path.join(tempfile.mkdtemp(prefix="trained-"), "models")
    runs = [naive_bayes.train_polarity_model_job(spark, root, test_ratio=r, store=store).first() for r in (0.2, 0.4)]
    assert [r["version"] for r in runs] == [1, 2]
    second = naive_bayes.predict_polarity(spark, root, ("polarity-nb", 2), store)
    first = naive_bayes.predict_polarity(spark, root, ("polarity-nb", 1), store)
    assert second.count() == first.count() > 0
    assert second.select("post_id", "score").exceptAll(first.select("post_id", "score")).count() > 0
