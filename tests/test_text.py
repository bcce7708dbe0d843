"""Cleaning profiles, plain tokens, stop words, punctuation and stems on literal cases."""

import pytest
from pyspark.sql import functions as F

from moodlens.functions import porter
from moodlens.functions import text as tx
from moodlens.functions.thai import segment

# Posts made up for the test.
CLEAN_CASES = [
    ("RT @bob $GE up 12% #win http://x.example/a", "@bob  up 12% win ", "  up % win ", " GE up 12% win "),
    ("$GE RT now", " RT now", " RT now", "GE RT now"),
    ("rt gr8 a@b.example", "rt gr8 a@b.example", "rt gr a.example", "rt gr8 a.example"),
    ("@josé ๑๒ ok", "@josé ๑๒ ok", "  ok", " ๑๒ ok"),
    ("123", "123", "", "123"),
    (None, None, None, None),
]


def test_clean_profiles(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEAN_CASES], "t string")
    out = df.select(*[tx.clean_text("t", p).alias(p) for p in ("train", "serve", "thai")]).collect()
    assert [tuple(r) for r in out] == [c[1:] for c in CLEAN_CASES]


def test_plain_tokens_example_and_edges(spark):
    rows = [("Gooood day :) at Café @ann 2day",), ("",), ("   ",), (None,), ("a@b x_y ΣΟΦΟΣ İ",)]
    df = spark.createDataFrame(rows, "t string")
    out = [r[0] for r in df.select(tx.plain_tokens(tx.clean_text("t", "serve"))).collect()]
    assert out[0] == ["gooood", "day", "at", "café", "day"]
    assert out[1] == [] and out[2] == [] and out[3] is None
    # The handle after '@' is dropped; Unicode case mapping as in Python's str.lower.
    assert out[4] == ["a", "x_y", "ΣΟΦΟΣ".lower(), "İ".lower()]


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("not the good, the good and no bad",)], "t string")
    out = df.select(tx.model_tokens("t", "train", ["the", "and", "not", "no"])).first()[0]
    assert out == ["good", "good", "bad"]


def test_punctuation_substring_rule(spark):
    df = spark.createDataFrame([("! () <=> :) :( ... a!",)], "t string")
    out = df.select(tx.drop_punctuation(tx.space_split("t"))).first()[0]
    assert out == [":)", ":(", "...", "a!"]


def test_space_split_unicode_spaces(spark):
    df = spark.createDataFrame([("a b　c\n\td ",)], "t string")
    assert df.select(tx.space_split("t")).first()[0] == ["a", "b", "c", "d"]


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"), ("motoring", "motor"),
    ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"), ("sized", "size"), ("hopping", "hop"),
    ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"),
    ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"), ("conditional", "condit"),
    ("rational", "ration"), ("valenci", "valenc"), ("digitizer", "digit"), ("conformabli", "conform"),
    ("radicalli", "radic"), ("differentli", "differ"), ("vileli", "vile"), ("analogousli", "analog"),
    ("vietnamization", "vietnam"), ("predication", "predic"), ("operator", "oper"), ("feudalism", "feudal"),
    ("decisiveness", "decis"), ("hopefulness", "hope"), ("callousness", "callous"), ("formaliti", "formal"),
    ("sensitiviti", "sensit"), ("sensibiliti", "sensibl"), ("triplicate", "triplic"), ("formative", "form"),
    ("formalize", "formal"), ("electriciti", "electr"), ("electrical", "electr"), ("hopeful", "hope"),
    ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"), ("inference", "infer"),
    ("airliner", "airlin"), ("gyroscopic", "gyroscop"), ("adjustable", "adjust"), ("defensible", "defens"),
    ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"),
    ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"), ("activate", "activ"),
    ("angulariti", "angular"), ("homologous", "homolog"), ("effective", "effect"), ("bowdlerize", "bowdler"),
    ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"),
    ("generalizations", "gener"), ("oscillators", "oscil"),
    ("café", "café"), ("2day", "2day"), ("x_y", "x_y"),
])
def test_porter_published_examples(word, stem):
    assert porter.stem(word) == stem


def test_stem_column_runs_on_executors(spark):
    df = spark.createDataFrame([("happy",), ("ponies",), (None,), ("naïve",)], "t string")
    assert [r[0] for r in df.select(porter.stem_column(F.col("t"))).collect()] == ["happi", "poni", None, "naïve"]


def test_social_tokens(spark):
    df = spark.createDataFrame([("RT @bob Sooooo haaappy :) see https://x.io/a #win ...",),
                                ("don't re-use gr8 2day 3.14 a.b@mail.example &amp; <b> --> ;-P",)], "t string")
    out = [r[0] for r in df.select(tx.social_tokens("t")).collect()]
    assert out[0] == ["rt", "sooo", "haaappy", ":)", "see", "https://x.io/a", "#win", "..."]
    assert out[1] == ["don't", "re-use", "gr8", "2day", "3.14", "a.b@mail.example", "&", "<b>", "-->", ";-P"]


def test_thai_maximal_matching():
    words = frozenset(["ป่าไม้", "ใน", "ประเทศ", "ไทย", "ประ", "เทศ"])
    out = segment("ป่าไม้ในประเทศไทย ok 12 :)", words, 6)
    assert out == ["ป่าไม้", "ใน", "ประเทศ", "ไทย", "ok", "12", ":", ")"]
    # Characters outside every word stay together as one unknown token.
    assert segment("ขขในค", words, 6) == ["ขข", "ใน", "ค"]
    assert segment(None, words, 6) is None
