"""Jobs over the sf0.01 tables, checked against brute-force Python versions or exact laws."""

import json
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.plans import corpus, messages, naive_bayes, thai
from moodlens.sources.tables import table

TEXT_FIELD = {"post-requests": "snippet", "relay-requests": "text"}


def _reason(topic, raw):
    """Brute-force message validation with Python's json module."""
    if raw is None:
        return None, "null"
    try:
        v = json.loads(raw.decode("utf-8", "replace"))
    except ValueError:
        return None, "malformed"
    if not isinstance(v, list):
        return None, "not_array"
    if not v:
        return None, "empty"
    if any(e is not None and not isinstance(e, dict) for e in v):
        return None, "malformed"
    f = TEXT_FIELD.get(topic, "snippet")
    for e in v:
        t = None if e is None else e.get(f)
        if e is None or t is None or isinstance(t, bool) or not isinstance(t, (str, int, float)):
            return None, "missing_text"
    return v, None


@pytest.fixture(scope="module")
def landed(spark, sf001):
    rows = table(spark, sf001, "topic_messages").collect()
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}


def test_validation_and_records_match_python_json(spark, sf001, landed):
    want_reason, want_records = {}, {}
    for k, r in landed.items():
        v, reason = _reason(r["topic"], r["value"])
        want_reason[k] = reason
        if v is not None:
            f = TEXT_FIELD[r["topic"]]
            for pos, e in enumerate(v):
                t = e[f]
                q = e.get("query")
                want_records[k + (pos,)] = (t if isinstance(t, str) else str(t),
                                            None if q is None else (q if isinstance(q, str) else json.dumps(q)))
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in messages.split_invalid_messages(spark, sf001).collect()}
    assert got == want_reason
    recs = {(r["topic"], r["partition"], r["offset"], r["pos"]): (r["text"], r["query"])
            for r in messages.explode_records(spark, sf001).collect()}
    assert recs == want_records


def test_pack_explodes_back(spark, sf001):
    packed = messages.pack_records(spark, sf001).collect()
    recs = {(r["topic"], r["partition"], r["offset"], r["pos"]): r["text"]
            for r in messages.explode_records(spark, sf001).collect()}
    back = {}
    for r in packed:
        for pos, e in enumerate(json.loads(r["value"])):
            back[(r["topic"], r["partition"], r["offset"], pos)] = e.get("snippet", e.get("text"))
    assert back == recs


def _py_extract(backend, body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None
    try:
        out = v["choices"][0]["message"]["content"] if backend == "chat" else v["response"]
    except (KeyError, IndexError, TypeError):
        return None
    return out if isinstance(out, str) else None


def _py_verdict(reply):
    """Brute-force verdict parsing with Python's re, following the stated forms."""
    if reply is None:
        return None, None
    q = "['\"]"

    def num(s):
        try:
            x = float(s)
        except (TypeError, ValueError):
            return None
        return None if math.isnan(x) else x

    block = re.search(r"\{[^{}]*" + q + r"sentiment" + q + r"\s*:\s*" + q + r"([^'\"]*)" + q + r"[^{}]*\}", reply, re.S)
    score = re.search(r"\{[^{}]*" + q + r"confident_score" + q + r"\s*:\s*" + q + r"?([^,'\"}]*?)" + q + r"?\s*[,}]",
                      reply, re.S)
    if block and score:
        lab, sc = block.group(1).strip().lower(), num(score.group(1).strip())
    else:
        vals = {}
        for k in ("good", "bad", "neutral"):
            m = re.search(r"\{[^{}]*" + q + k + q + r"\s*:\s*" + q + r"?(-?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)",
                          reply, re.S)
            vals[k] = num(m.group(1)) if m else None
        if all(m is not None for m in vals.values()):
            top = max(vals.values())
            winners = [k for k, x in vals.items() if x == top]
            lab, sc = (winners[0], top) if len(winners) == 1 else (None, top)
        else:
            m = re.search(r"([^\W]+)[\s,]*confident\s*score\s*:\s*['\"]?([^\s,'\"}]+)", reply, re.I)
            if not m:
                return None, None
            lab, sc = m.group(1).strip().lower(), num(m.group(2))
    if lab in ("good", "bad", "neutral") and sc is not None and 0 <= sc <= 1:
        return lab, sc
    return None, None


def test_heavy_hitters_within_bound(spark, sf001):
    words = naive_bayes.stop_words(spark, sf001)
    from moodlens.functions.text import model_tokens
    from moodlens.operators.messages import explode_records
    recs = explode_records(table(spark, sf001, "topic_messages"))
    exact = Counter(r[0] for r in recs.select(F.explode(model_tokens(F.col("text"), "serve", words))).collect())
    n = sum(exact.values())
    got = {r["token"]: r["n"] for r in messages.approx_top_tokens(spark, sf001).collect()}
    kth = sorted(exact.values(), reverse=True)[99]
    e = 0.001 * n
    assert len(got) <= 100
    assert all(abs(got[t] - exact[t]) <= e for t in got)
    assert all(t in got for t, c in exact.items() if c > kth + 2 * e)
    assert all(exact[t] >= kth - 2 * e for t in got)


def test_distinct_texts_and_quantiles_within_bounds(spark, sf001):
    recs = messages.tag_with_key(spark, sf001).collect()
    texts = {}
    for r in recs:
        texts.setdefault(r["hashtag"], set()).add(r["snippet"])
    for r in messages.approx_distinct_texts_per_key(spark, sf001).collect():
        assert abs(r["distinct_texts"] - len(texts[r["key"]])) <= 0.05 * len(texts[r["key"]])
    scores = {}
    for r in messages.score_message_records(spark, sf001).where("topic = 'post-requests'").collect():
        scores.setdefault(r["key"], []).append(r["score"])
    for r in messages.approx_score_quantiles(spark, sf001).collect():
        s = sorted(scores[r["key"]])
        n = len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(s) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_cross_validation_covers_the_corpus(spark, sf001):
    folds = naive_bayes.cross_validate_naive_bayes(spark, sf001).collect()
    valid = corpus.load_labelled_corpus(spark, sf001).where("reason is null").count()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r["n_test"] for r in folds) == valid


def test_upsert_is_order_and_split_free(spark, sf001):
    import os
    import tempfile

    from moodlens.operators.upsert import LatestLabelTable

    logits = table(spark, sf001, "classifier_logits")
    a = LatestLabelTable(spark, os.path.join(tempfile.mkdtemp(prefix="up-"), "t"))
    a.merge(logits)
    b = LatestLabelTable(spark, os.path.join(tempfile.mkdtemp(prefix="up-"), "t"))
    half = F.abs(F.xxhash64("post_id", "scored_at")) % 3
    for part in (2, 0, 1):
        b.merge(logits.where(half == part))
    ta = {(r[0], r[1]): tuple(r)[2:] for r in a.read().collect()}
    tb = {(r[0], r[1]): tuple(r)[2:] for r in b.read().collect()}
    assert ta == tb
    a.merge(logits)
    twice = {(r[0], r[1]): tuple(r)[2:] for r in a.read().collect()}
    assert {k: v[:2] for k, v in twice.items()} == {k: v[:2] for k, v in ta.items()}
    assert all(twice[k][2] == 2 * ta[k][2] for k in ta)


def test_published_messages_give_back_the_corpus(spark, sf001):
    msgs = sorted(messages.publish_posts_as_messages(spark, sf001).collect(), key=lambda r: r["msg_no"])
    texts = [e["snippet"] for m in msgs for e in json.loads(m["value"])]
    posts = sorted(table(spark, sf001, "labelled_posts").select("post_id", "text").collect(), key=lambda r: r[0])
    assert texts == [p["text"] for p in posts]
    assert [m["msg_no"] for m in msgs] == list(range(len(msgs)))
    assert all(len(json.loads(m["value"])) == 3 for m in msgs[:-1])


def test_thai_segments_cover_the_cleaned_text(spark, sf001):
    from moodlens.functions.text import clean_text

    seg = {r["post_id"]: r["tokens"] for r in thai.segment_thai_posts(spark, sf001).collect()}
    cleaned = {r[0]: r[1] for r in table(spark, sf001, "thai_posts").select(
        "post_id", clean_text(F.col("snippet"), "thai")).collect()}
    for pid, text in cleaned.items():
        if text is None:
            assert seg[pid] is None
        else:
            assert "".join(seg[pid]) == re.sub(r"\s+", "", text)


def test_version_disagreement_against_brute_force(spark, sf001):
    out = {(r["model_name"], r["version"]): r for r in naive_bayes.version_disagreement(spark, sf001).collect()}
    labels = {}
    for v in (1, 2, 3):
        for r in naive_bayes.polarity_labels(spark, sf001, ("polarity-nb", v)).collect():
            if r["label"] is not None:
                labels.setdefault(v, {})[r["post_id"]] = r["label"]
    prod = labels[3]
    for v in (1, 2, 3):
        differ = sum(1 for p, lab in labels[v].items() if lab != prod[p])
        flips = sum(1 for p, lab in labels[v].items() if lab * prod[p] == -1)
        r = out[("polarity-nb", v)]
        assert (r["n_posts"], r["n_differ"], r["flips"]) == (len(prod), differ, flips)
    assert ("polarity-nb", 4) not in out and ("polarity-nb-small", 1) in out


def test_label_drift_by_day_counts_every_record(spark, sf001):
    rows = messages.label_drift_by_day(spark, sf001).collect()
    recs = messages.explode_records(spark, sf001).count()
    assert sum(r["n_records"] for r in rows) == recs
    assert all(abs(r["positive"] + r["neutral"] + r["negative"] - 1) < 1e-5 for r in rows)
