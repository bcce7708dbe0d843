"""Message validation, records, packing and de-duplication on literal messages."""

import json

import pytest

from moodlens.operators import bayes, messages as msg
from moodlens.plans import messages, naive_bayes
from moodlens.sources.tables import TOPIC_MESSAGES, table

# Message values below are made up for the test, including the malformed ones.
CASES = [
    ('[{"snippet":"good"},{"snippet":"good"}]', None),
    ('[{"snippet":123}]', None),
    ('[]', "empty"),
    ("oops", "malformed"),
    ("[1]", "malformed"),
    (None, "null"),
    ('[{"query":"q"}]', "missing_text"),
    ("[null]", "missing_text"),
    ('{"snippet":"a"}', "not_array"),
    ('{"snippet":["a","b"]}', "not_array"),
    ('[{"snippet":["a","b"]}]', "missing_text"),
    ('[{"snippet":true}]', "missing_text"),
    ('[{"snippet":"a"', "malformed"),
    ('[{"snippet":"a"}] x', "malformed"),
    ('[{"snippet":"caf\\u00e9 \\"q\\"","query":null,"extra":1}, {"snippet":" sp ","query":"k"}]', None),
]


def _topic(spark, values, topic="post-requests", key=b"k"):
    rows = [(key, v.encode() if v is not None else None, topic, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_reasons(spark):
    df = _topic(spark, [c[0] for c in CASES])
    got = {r["offset"]: r["reason"] for r in msg.split_invalid(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_an_element_that_is_no_object_outweighs_a_missing_text(spark):
    df = _topic(spark, ['[{"query":"q"},1]', '[null,"a"]', '[null,{"snippet":"a"}]'])
    assert {r["offset"]: r["reason"] for r in msg.split_invalid(df).collect()} == {
        0: "malformed", 1: "malformed", 2: "missing_text"}


def test_relay_topic_uses_text_field(spark):
    df = _topic(spark, ['[{"text":"a"}]', '[{"snippet":"a"}]'], topic="relay-requests")
    got = {r["offset"]: r["reason"] for r in msg.split_invalid(df).collect()}
    assert got == {0: None, 1: "missing_text"}


def test_records_keep_text_and_positions(spark):
    df = _topic(spark, [CASES[1][0], CASES[-1][0]], key=None)
    recs = sorted((r["offset"], r["pos"], r["key"], r["text"], r["query"]) for r in msg.explode_records(df).collect())
    assert recs == [(0, 0, None, "123", None), (1, 0, None, 'café "q"', None), (1, 1, None, " sp ", "k")]


def test_pack_then_explode_round_trip(spark):
    df = _topic(spark, [c[0] for c in CASES])
    recs = msg.explode_records(df)
    packed = msg.pack_records(recs)
    values = {r["offset"]: json.loads(r["value"]) for r in packed.collect()}
    assert values[0] == [{"snippet": "good"}, {"snippet": "good"}]
    assert values[14] == [{"snippet": 'café "q"'}, {"snippet": " sp ", "query": "k"}]
    again = packed.selectExpr("key", "cast(value as binary) as value", "topic", "partition", "offset",
                              "cast(null as timestamp) as timestamp", "0 as timestampType")
    back = sorted(tuple(r) for r in msg.explode_records(again).collect())
    assert back == sorted(tuple(r) for r in recs.collect())


def test_dedupe_keeps_one_copy(spark):
    df = _topic(spark, ['[{"snippet":"a"}]', '[{"snippet":"b"}]'])
    assert msg.dedupe(df.unionByName(df).unionByName(df)).count() == 2


def test_few_messages_still_reach_every_part(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert msg.dedupe(_topic(spark, ['[{"snippet":"a"}]'] * 50)).rdd.getNumPartitions() == parts


def test_invalid_utf8_key_decodes_with_replacement(spark):
    rows = [(b"\xff\xfegadgets", b'[{"snippet":"x"}]', "post-requests", 0, 0, None, 0)]
    df = spark.createDataFrame(rows, TOPIC_MESSAGES)
    assert msg.decode_messages(df).first()["key"] == b"\xff\xfegadgets".decode("utf-8", "replace")


def _parsed_requests(spark, root):
    model = bayes.NaiveBayesModel(spark.createDataFrame([("good", 1.0)], "token string, weight double"), 0.0)
    return msg.with_parsed(msg.decode_messages(table(spark, root, "topic_messages"))), model, ["the"]


@pytest.mark.parametrize("job", [
    messages.explode_records,
    messages.vocabulary_coverage,
    messages.label_shares,
    messages.label_drift_by_day,
    naive_bayes.lookup_counts,
    messages.approx_top_tokens,
    messages.label_shares_by_key,
    messages.pack_records,
    messages.tag_with_key,
    messages.approx_distinct_texts_per_key,
])
def test_no_filter_repeats_the_parse(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan
    assert not [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter") and "parseJson" in line]


def test_many_records_in_one_message(spark):
    values = ["[" + ",".join(f'{{"snippet":{i}.50}}' for i in range(3000)) + "]"]
    rows = msg.explode_records(_topic(spark, values)).select("pos", "text").collect()
    assert sorted((r.pos, r.text) for r in rows) == [(i, f"{i}.50") for i in range(3000)]
