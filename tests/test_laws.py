"""Laws tying jobs without reference SQL to other jobs or to brute-force recomputation (sf0.01)."""

import math
import os
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from moodlens.functions import porter
from moodlens.operators import bayes
from moodlens.operators import corpus as corpus_ops
from moodlens.plans import corpus, messages, naive_bayes
from moodlens.sources.store import ModelStore
from moodlens.sources.tables import table


def test_stems_match_the_python_stemmer(spark, sf001):
    got = {r["token"]: r["stem"] for r in corpus.stem_tokens(spark, sf001).collect()}
    toks = set()
    for r in corpus.remove_stopwords(spark, sf001).collect():
        toks.update(r["train_tokens"] or [])
        toks.update(r["serve_tokens"] or [])
    assert got == {t: porter.stem(t) for t in toks}


def test_attached_weights_sum_to_scores(spark, sf001):
    scores = {r["post_id"]: r["score"] for r in naive_bayes.score_documents(spark, sf001).collect()}
    prior = naive_bayes.load_model_version(spark, sf001).first()["logprior"]
    sums = defaultdict(float)
    seen = set()
    for r in naive_bayes.attach_weights(spark, sf001).collect():
        seen.add(r["post_id"])
        sums[r["post_id"]] += r["weight"] or 0.0
    assert seen == set(scores)
    for pid, s in scores.items():
        if s is not None:
            assert abs(prior + sums[pid] - s) < 1e-5


def test_exported_and_registry_labels_follow_scores(spark, sf001):
    scores = {r["post_id"]: r["score"] for r in naive_bayes.score_documents(spark, sf001).collect()}
    exported = {r["id"]: r["target"] for r in naive_bayes.export_predictions(spark, sf001).collect()}
    assert exported == {p: (None if s is None else int(s > 0)) for p, s in scores.items()}
    reg = {r["post_id"]: (r["version"], r["label"]) for r in naive_bayes.score_corpus_with_registry(spark, sf001).collect()}
    band = lambda s: None if s is None else (-1 if s <= -0.1 else 0 if s <= 0.1 else 1)
    assert reg == {p: (3, band(s)) for p, s in scores.items()}


def test_saved_version_loads_back_unchanged(spark, sf001):
    valid = corpus_ops.valid_rows(table(spark, sf001, "labelled_posts"))
    words = naive_bayes.stop_words(spark, sf001)
    fitted = bayes.fit(valid, words).checkpoint(eager=True)
    want = {r["token"]: (r["weight"], r["logprior"]) for r in fitted.collect()}
    store = ModelStore.at(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "m"))
    v1 = store.save("polarity-nb", fitted, next(iter(want.values()))[1])
    v2 = store.save("polarity-nb", fitted, next(iter(want.values()))[1])
    assert (v1, v2) == (1, 2)
    got = {r["token"]: (r["weight"], r["logprior"]) for r in store.load_table("polarity-nb", 2).collect()}
    assert got == want


def test_training_run_laws(spark, sf001):
    base = tempfile.mkdtemp(prefix="train-")
    store = ModelStore.at(spark, os.path.join(base, "store"))
    posts = table(spark, sf001, "labelled_posts")
    words = naive_bayes.stop_words(spark, sf001)
    runs = os.path.join(base, "runs")
    a = naive_bayes.train_polarity_model(spark, posts, words, store, runs, os.path.join(base, "q"), test_ratio=0.25,
                                         run_name="a").first()
    b = naive_bayes.train_polarity_model(spark, posts, words, store, runs, os.path.join(base, "q2"), test_ratio=0.25,
                                         run_name="b").first()
    valid = posts.where("text is not null and label in (-1, 0, 1)")
    rows = valid.count()
    assert (a["version"], b["version"]) == (1, 2)
    assert a["n_sample"] == 2 * min(100_000, rows) and a["n_train"] + a["n_test"] == a["n_sample"]
    assert (a["n_test"], a["logprior"], a["f1"]) == (b["n_test"], b["logprior"], b["f1"])
    log = spark.read.parquet(runs).collect()
    assert sorted(r["run_name"] for r in log) == ["a", "b"]


def test_key_summaries_recount_from_records(spark, sf001):
    recs = messages.score_message_records(spark, sf001).collect()
    by_key = defaultdict(Counter)
    msgs = defaultdict(set)
    for r in recs:
        by_key[r["key"]][r["label"]] += 1
        msgs[r["key"]].add((r["topic"], r["partition"], r["offset"]))
    for r in messages.label_shares_by_key(spark, sf001).collect():
        c = by_key[r["key"]]
        n = sum(c.values())
        assert (r["n"], r["n_messages"]) == (n, len(msgs[r["key"]]))
        assert abs(r["positive"] - c[1] / n) < 1e-6 and abs(r["negative"] - c[-1] / n) < 1e-6
    reasons = {(r["topic"], r["partition"], r["offset"]): r["reason"]
               for r in messages.split_invalid_messages(spark, sf001).collect()}
    n_recs = Counter((r["topic"], r["partition"], r["offset"]) for r in messages.explode_records(spark, sf001).collect())
    decoded = {(r["topic"], r["partition"], r["offset"]): (r["key"], r["timestamp"])
               for r in messages.decode_messages(spark, sf001).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for k, reason in reasons.items():
        key, ts = decoded[k]
        g = want[(k[0], key, ts.replace(minute=0, second=0, microsecond=0))]
        g[0] += 1
        g[1] += reason is not None
        g[2] += n_recs[k]
    got = {(r["topic"], r["key"], r["hour"]): [r["n_messages"], r["n_invalid"], r["n_records"]]
           for r in messages.key_volume_by_hour(spark, sf001).collect()}
    assert got == dict(want)


def test_decoded_messages_match_python(spark, sf001):
    raw = table(spark, sf001, "topic_messages").collect()
    got = sorted((r["topic"], r["partition"], r["offset"], r["key"] or "", r["value"] or "")
                 for r in messages.decode_messages(spark, sf001).collect())
    dec = lambda b: None if b is None else bytes(b).decode("utf-8", "replace")
    want = sorted((r["topic"], r["partition"], r["offset"], dec(r["key"]) or "", dec(r["value"]) or "") for r in raw)
    assert got == want


def test_preprocessed_posts_equal_direct_stemming(spark, sf001):
    from moodlens.functions import text as tx

    got = {r["post_id"]: (r["train_stems"], r["serve_stems"]) for r in corpus.preprocess_posts(spark, sf001).collect()}
    words = naive_bayes.stop_words(spark, sf001)

    def toks(profile):
        return tx.drop_punctuation(tx.drop_stopwords(tx.social_tokens(tx.clean_text(F.col("text"), profile)), words))

    posts = corpus.posts(spark, sf001).dropDuplicates(["post_id"])
    want = {r["post_id"]: ([porter.stem(t) for t in (r["a"] or [])], [porter.stem(t) for t in (r["b"] or [])])
            for r in posts.select("post_id", toks("train").alias("a"), toks("serve").alias("b")).collect()}
    assert got == want
