"""Importance resampling: size of the draw, separation of good and bad documents, odd rows."""

from moodlens.llm import importance_resampling
from moodlens.llm.importance_resampling import good_share, resample


def test_keeps_good_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    known = labels.where("doc_id % 2 = 0 and quality = 1")
    rows = resample(docs, known).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    share = lambda q: sum(r["kept"] for r in rows if r["quality"] == q) / sum(r["quality"] == q for r in rows)
    assert share(1) > 0.97 and share(0) < 0.5


def test_share_from_labels_leaves_out_most_poor_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").selectExpr("doc_id", "quality = 1 and toxic = 0 good")
    known, held_out = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rows = resample(docs, known.where("good"), good_share(known)).join(held_out, "doc_id").collect()
    kept = {q: sum(r["kept"] for r in rows if r["good"] == q) / sum(r["good"] == q for r in rows) for q in (True, False)}
    assert kept[False] < 0.5 < 0.8 < kept[True]


def test_exact_size_of_the_draw(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "_BINS", 8)
    docs = spark.createDataFrame([(i, f"word{i % 7} and word{i % 3}") for i in range(500)], "doc_id long, text string")
    good = docs.where("doc_id % 7 = 1")
    for share, size in ((0.0, 0), (0.1, 50), (0.5, 250), (1.0, 500)):
        assert resample(docs, good, share).where("kept").count() == size
    chosen = lambda seed: {r["doc_id"] for r in resample(docs, good, 0.5, seed).where("kept").collect()}
    assert chosen(1) == chosen(1) != chosen(2)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a b", 1), (3, "a b", 1), (None, "a", 1)],
                               "doc_id long, text string, kept int")
    assert resample(df, df.limit(0), 1.0).where("kept and log_weight = 0").count() == 5
    assert resample(df.limit(0), df).collect() == []
