"""Language identification: held-out accuracy and calibration on the documents table, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from moodlens.llm.language_id import identify_languages


def test_held_out_accuracy_and_calibration(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2
    rows = (identify_languages(docs, known).join(docs.where(~known), "doc_id").where("n_chars > 100")
            .select("lang", "lang_pred", "score").collect())
    right = np.array([r["lang"] == r["lang_pred"] for r in rows])
    score = np.array([r["score"] for r in rows])
    assert len(rows) > 150 and right.mean() > 0.97
    assert (score >= 0).all() and (score <= 1).all() and abs(score.mean() - right.mean()) < 0.05


def test_odd_rows(spark):
    texts = ["the cat and the dog", "le chat et le chien", None, "", "123 !?", "the " * 90_000, "퟿"]
    rows = [(i, t, "en" if i == 0 else "fr" if i == 1 else None, 1.0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, score double")
    got = sorted((r["doc_id"], r["lang_pred"]) for r in identify_languages(df, F.lit(True)).collect())
    assert got[:6] == [(0, "en"), (0, "en"), (1, "fr"), (2, "und"), (3, "und"), (4, "und")] and got[6] == (5, "en")
    nothing = identify_languages(df, F.lit(False)).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)} and len(nothing) == 8


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(df, F.lit(True)).collect() == []
