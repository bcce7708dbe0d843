"""Only one complete JSON text counts as a message value or reply body; verdicts come from one mapping."""

import json

import pytest
from pyspark.sql import functions as F

from moodlens.operators import messages as msg
from moodlens.sources.store import ModelStore

# Made-up message values and the reason each is rejected for.
VALUES = [
    ('[{"snippet":"a"}]\n', None), ('\t[{"snippet":"a"}] \t', None), ('[{"snippet":"a","snippet":"b"}]', None),
    ('[{"snippet":"a"}] [1]', "malformed"), ('[{"snippet":"a"}]]', "malformed"), ('{"snippet":"a"} x', "malformed"),
    ('{"snippet":"a"}', "not_array"), ("3", "not_array"), ("[]", "empty"), ("[1]", "malformed"), ("", "malformed"),
    ('[{"snippet":"a"}],"x":1', "malformed"), ('[{"snippet":"a"}],"end of text":1', "malformed"),
    ('[{"snippet":"a"}],"value":[{"snippet":"b"}]', "malformed"), ('[{"snippet":"a"}],[1', "malformed"),
    ('[{"snippet":"a"}],1', "malformed"), ("null", "not_array"), (None, "null"),
]


def test_message_values(spark):
    rows = [(i, v) for i, (v, _) in enumerate(VALUES)]
    df = (spark.createDataFrame(rows, "offset long, value string")
          .withColumn("topic", F.lit("post-requests")).withColumn("partition", F.lit(0)))
    got = {r["offset"]: r["reason"] for r in msg.with_parsed(df).select("offset", "reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(VALUES)}


def test_numbers_keep_their_characters(spark):
    long = "12345678901234567890123456789012345678901234567890"
    value = ('[{"snippet":1.50,"query":1e2},{"snippet":%s},{"snippet":"a \\"5\\" \\\\","query":7},'
             '{"snippet":-0.0,"query":{"n":1}},{"snippet":"6","query":null}]' % long)
    df = spark.createDataFrame([("post-requests", 0, 1, value.encode())], "topic string, partition int, offset long, value binary")
    df = df.selectExpr("*", "binary('k') key", "timestamp'2026-03-01' timestamp", "0 timestampType")
    rows = msg.explode_records(df).orderBy("pos").select("text", "query").collect()
    assert [tuple(r) for r in rows] == [("1.50", "1e2"), (long, None), ('a "5" \\', "7"), ("-0.0", '{"n":1}'), ("6", None)]


@pytest.mark.parametrize("raw, text", [
    (b"a\xe2\x82b", "a\ufffd\ufffdb"), (b"\xff\xf0\x9f\x98\x80", "\ufffd\U0001f600"), (b"\xed\xa0\x80", "\ufffd" * 3),
    (b"\xc3\xa9\n", "\u00e9\n"), (b"", ""), (b"\xc3", "\ufffd"), (None, None)])
def test_bytes_outside_valid_sequences(spark, raw, text):
    df = spark.createDataFrame([(raw,)], "b binary")
    assert df.select(msg.decode_utf8(F.col("b"))).first()[0] == text


def test_store_behind_a_mount(spark, tmp_path):
    """A path that only Spark resolves, as on an object store."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.models.link./m", f"file://{tmp_path}")
    store = ModelStore.at(spark, "viewfs://models/m/store")
    for version, weight in ((1, 0.5), (2, 1.5)):
        fitted = spark.createDataFrame([("good", weight)], "token string, weight double")
        assert store.save("mood", fitted, 0.1 * version) == version
    model = store.load("mood", 2)
    assert model.logprior == 0.2 and [tuple(r) for r in model.weights.collect()] == [("good", 1.5)]
