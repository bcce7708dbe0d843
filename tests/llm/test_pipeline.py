"""The corpus pipeline stage by stage on the small documents table."""

import random

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for name, stage in STAGES[:-1]:
        after = stage(spark, docs, root).cache()
        assert after.columns == COLUMNS and after.schema == docs.schema
        assert after.select("doc_id").distinct().count() == after.count() <= docs.count()
        if name in ("quality rules", "language identification"):
            clean = docs.where("n_chars > 800").join(labels.where("quality = 1"), "doc_id", "left_semi")
            assert clean.join(after, "doc_id", "left_anti").count() <= 0.01 * clean.count()
        docs = after
    assert 0 < docs.count()


def test_whole_pipeline(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert rows.count() > 0 and "sequence_id" in rows.columns


def test_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, "").count() == 0


WORDS = ("water house garden small bright river stone walked slowly under morning light people bread market street "
         "window evening carried letter winter summer friend quiet answer").split()


def prose(seed: int, n: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


def after(spark, rows, name):
    """What a stage keeps of (doc_id, text, lang) rows with columns whose names its operator uses too."""
    docs = spark.createDataFrame(
        [(i, t, lang, None, len(t or ""), "x", "y", 1) for i, t, lang in rows],
        "doc_id long, text string, lang string, source string, n_chars long, kept string, lang_pred string, component_id int")
    result = dict(STAGES)[name](spark, docs, "")
    assert result.columns == COLUMNS
    return sorted((r.doc_id, r.text, r.lang) for r in result.collect())


def test_documents_without_language_labels_stay(spark):
    rows = [(i, prose(i), None) for i in range(5)]
    assert after(spark, rows + [(7, None, None), (8, "1 2 3 ...", None)], "language identification") == rows


def test_texts_without_spaces_stay(spark):
    chinese = "今天早上我们去市场买了新鲜的水果和蔬菜，然后回家做饭。孩子们在院子里玩耍，老人坐在树下聊天。"
    more = "傍晚的时候，邻居送来一封信，说他们下个月要搬到海边的小城去住。大家都有些舍不得，也为他们感到高兴，约好夏天再见面。"
    thai = "เมื่อเช้านี้เราไปตลาดซื้อผลไม้สดและผักแล้วกลับบ้านทำอาหารเด็กๆเล่นอยู่ในสวนคนแก่นั่งคุยกันใต้ต้นไม้ใหญ่ตอนเย็นเพื่อนบ้านเอาจดหมายมาให้"
    rows = [(1, chinese + more, "zh"), (2, thai, None), (3, prose(1), "en")]
    assert after(spark, rows + [(4, "今天", "zh"), (5, "short text", "en"), (6, None, None)], "quality rules") == rows


def test_a_document_stored_twice_leaves_once(spark):
    rows = [(1, prose(1), "en"), (2, prose(2), None), (3, None, None)]
    assert after(spark, rows + rows[:2] + [(9, prose(1), "en"), (None, prose(4), None)], "near duplicates") == rows


def test_replacement_characters_outlive_a_cut(spark):
    # The last letters before the shared passage end in the same byte, which goes with the passage.
    rows = [(1, "\ufffd one é" + prose(3, 40), "en"), (2, "\ufffd two ĩ" + prose(3, 40), "en"), (3, None, None), (4, " ", None)]
    assert after(spark, rows, "repeated passages") == [rows[0], (2, "\ufffd two ", "en")]


def test_sequences_carry_the_recognised_language(spark):
    # Made-up prose in two languages; one label is missing, one is wrong and one is of a language seen once.
    german = "das haus und der garten sind heute schön wir gehen über die straße zum markt kaufen brot für kinder".split()
    draw = random.Random(5)
    rows = [(i, prose(i), "en") for i in range(200)]
    rows += [(i, " ".join(draw.choice(german) for _ in range(90)), "de") for i in range(200, 400)]
    rows[250], rows[260] = (250, rows[250][1], None), (260, rows[260][1], "en")
    rows[3] = (3, "Αυτό είναι ένα κείμενο.", "el")
    docs = spark.createDataFrame([(*r, "web", len(r[1])) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("language identification", "packing"):
        docs = dict(STAGES)[name](spark, docs, "")
    got = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").distinct().collect()}
    assert got == {i: "el" if i == 3 else "en" if i < 200 else "de" for i in range(400)}
