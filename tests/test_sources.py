"""CSV corpus reading keeps quoted new lines, quotes, spaces and file order."""

import os
import tempfile

import pandas as pd

from moodlens.sources.csv import read_corpus


def test_read_corpus_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Corpus rows made up for the test.
    rows = [("good day\nsecond line", 1), ('he said "fine"', -1), ("  spaced  ", 0), ("NA", 1), ("", 1)]
    pd.DataFrame(rows, columns=["text", "label"]).to_csv(os.path.join(folder, "corpus.csv"), index=False)
    df = read_corpus(spark, folder)
    got = [(r["text"], r["label"]) for r in df.orderBy("post_id").collect()]
    assert got[:4] == rows[:4]
    assert got[4][1] == 1 and got[4][0] in ("", None)
    assert df.select("post_id").distinct().count() == len(rows)
