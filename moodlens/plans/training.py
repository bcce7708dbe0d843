"""Training runs around the polarity model: from CSV, with promotion, before answering requests, on other tokens.

Each run keeps its model versions, rejected rows and run log in the folder
``store``; without one, in a new folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.labels import remap_label
from moodlens.functions.porter import stem_column
from moodlens.functions.text import clean_text, full_tokens
from moodlens.functions.thai import segment_column
from moodlens.operators import bayes, corpus
from moodlens.operators.common import column_values
from moodlens.plans import llm, streams
from moodlens.plans.common import set_aside_rejected, stop_words
from moodlens.plans.naive_bayes import append_run, eval_docs, evaluate_docs, fit_model, materialised, training_folder
from moodlens.session import job_folder, reliable_checkpoint
from moodlens.sources.committed import is_missing_path
from moodlens.sources.csv import read_corpus
from moodlens.sources.store import ModelStore
from moodlens.sources.tables import table

METRICS = ["accuracy", "precision", "recall", "f1"]


def train_from_csv(spark: SparkSession, path: str, words: list[str], model_name: str = "polarity-nb",
                   store: str | None = None) -> DataFrame:
    """Fit on every valid row of a folder of CSV files (text, label) and store the fit as the next version."""
    models, _, quarantine = training_folder(spark, store)
    valid = set_aside_rejected(corpus.validate_corpus(read_corpus(spark, path)), quarantine)
    model = fit_model(valid, words)
    models.save(model_name, model.weights, model.logprior, {"source": path})
    return model.weights


def _held_out_split(spark: SparkSession, root: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Valid corpus rows outside and inside the fixed evaluation set."""
    valid = set_aside_rejected(corpus.validate_corpus(table(spark, root, "labelled_posts")), quarantine)
    held = table(spark, root, "eval_posts").select("post_id")
    return valid.join(held, "post_id", "left_anti"), valid.join(held, "post_id", "left_semi")


def retrain_and_promote(spark: SparkSession, root: str, model_name: str = "polarity-nb",
                        store: str | None = None) -> DataFrame:
    """Fit a new version outside the evaluation set and make it the production version if its F1 there is higher.

    The store continues the registry tables under ``root``. Returns one row for
    the new version and one for the production version it was compared with.
    """
    models, runs, quarantine = training_folder(spark, store)
    models = ModelStore.at(spark, models.folder, extends=ModelStore.from_tables(spark, root))
    words = stop_words(spark, root)
    train, test = _held_out_split(spark, root, quarantine)
    new = fit_model(train, words)
    docs = reliable_checkpoint(eval_docs(test))
    result = evaluate_docs(docs, new, words).first()

    in_use = (models.versions_with_weights()
              .where((F.col("model_name") == model_name) & (F.col("stage") == "production") & F.col("has_weights"))
              .agg(F.max("version")).first()[0])
    old = in_use and evaluate_docs(docs, models.load(model_name, in_use), words).first()
    better = not in_use or result["f1"] > old["f1"]
    stage = "production" if better else "staging"
    version = models.save(model_name, new.weights, new.logprior, {"evaluation": "eval_posts"}, stage)
    rows = [(model_name, version, stage, result["n"], *(result[m] for m in METRICS))]
    if in_use:
        if better:
            models.set_stage(model_name, in_use, "archived")
        rows.append((model_name, in_use, "archived" if better else "production", old["n"], *(old[m] for m in METRICS)))
    out = spark.createDataFrame(rows, "model_name string, version int, stage string, n bigint, accuracy double, "
                                      "precision double, recall double, f1 double")
    logged = (out.where(F.col("version") == version)
              .withColumns({"n_sample": F.lit(train.count()) + F.col("n"), "seed": F.lit(None).cast("int"),
                            "test_ratio": F.lit(None).cast("double"), "logprior": F.lit(new.logprior)}))
    append_run(logged, runs, "retraining", f"{model_name}-v{version}", stage)
    return out


def train_and_answer_requests(spark: SparkSession, root: str, model_name: str = "request-polarity",
                              store: str | None = None, folder: str | None = None, max_files: int | None = None,
                              requests: DataFrame | None = None, sink=None) -> DataFrame:
    """Train on the whole valid corpus, then answer the request topic as a stream with exactly that version.

    ``folder`` keeps the version in use, progress, answers and rejects: a call
    with the same folder trains nothing and goes on where the last one ended.
    ``requests`` replaces the landed topic by another stream of broker records,
    ``sink`` the folder of answers by another sink with ``write`` and ``read``,
    and ``max_files`` bounds the files of one batch.
    """
    folder = folder or job_folder(spark, "train-and-answer")
    models, _, quarantine = training_folder(spark, store or os.path.join(folder, "models"))
    pinned, schema = os.path.join(folder, "model"), "model_name string, version int"
    try:
        chosen = spark.read.schema(schema).parquet(pinned).first()
    except AnalysisException as e:
        if not is_missing_path(e):
            raise
        chosen = None
    if chosen is None:
        valid = set_aside_rejected(corpus.validate_corpus(table(spark, root, "labelled_posts")), quarantine)
        model = fit_model(valid, stop_words(spark, root))
        chosen = model_name, models.save(model_name, model.weights, model.logprior, {"source": "labelled_posts"})
        spark.createDataFrame([chosen], schema).coalesce(1).write.mode("append").parquet(pinned)
    answers, _ = streams.run_scoring(spark, root, "post-requests", "snippet", True, tuple(chosen), store=models.folder,
                                     folder=folder, max_files=max_files, requests=requests, sink=sink)
    return answers


def _stemmed(tokens: DataFrame) -> DataFrame:
    """Distinct tokens with their stems; only the vocabulary passes through the stemmer."""
    return tokens.select("token", stem_column(F.col("token")).alias("stem"))


def train_full_text_model(spark: SparkSession, root: str, model_name: str = "polarity-full-text",
                          store: str | None = None) -> DataFrame:
    """Train on social-media tokens with emoticons, stemmed, and compare with plain tokens on the evaluation set.

    The stored weights are those of stems. Returns one row per kind of tokens;
    only the full-text model is stored, so the other has no version.
    """
    models, _, quarantine = training_folder(spark, store)
    words = stop_words(spark, root)
    train, test = _held_out_split(spark, root, quarantine)
    counts = reliable_checkpoint(bayes.token_totals(train, words, full_tokens))
    totals = (counts.join(_stemmed(counts), "token").groupBy(F.col("stem").alias("token"))
              .agg(F.sum("f_pos").alias("f_pos"), F.sum("f_neg").alias("f_neg")))
    full = materialised(bayes.fit_totals(reliable_checkpoint(totals), train), train)
    version = models.save(model_name, full.weights, full.logprior, {"tokens": "full"})

    docs = reliable_checkpoint(eval_docs(test))
    asked = docs.select(F.explode(full_tokens(F.col("text"), "serve", words)).alias("token")).distinct()
    weights = _stemmed(asked).join(full.weights.select(F.col("token").alias("stem"), "weight"), "stem")
    by_token = bayes.NaiveBayesModel(weights=weights, logprior=full.logprior)
    plain = fit_model(train, words)
    rows = []
    for tokens, stored, n_tokens, result in (
            ("full", version, full.n_tokens, evaluate_docs(docs, by_token, words, full_tokens).first()),
            ("plain", None, plain.n_tokens, evaluate_docs(docs, plain, words).first())):
        rows.append((tokens, model_name, stored, n_tokens, result["n"], *(result[m] for m in METRICS)))
    return spark.createDataFrame(rows, "tokens string, model_name string, version int, n_tokens bigint, n bigint, "
                                       "accuracy double, precision double, recall double, f1 double")


def train_thai_polarity_model(spark: SparkSession, root: str, model_name: str = "thai-polarity-nb",
                              store: str | None = None) -> DataFrame:
    """Train on segmented Thai posts that language models called good or bad; evaluate on posts people labelled.

    A post's verdicts vote; ties and neutral posts teach nothing. Posts of the
    human-labelled sample are kept out of training. Returns one row with the
    stored version, the number of training posts and the metrics.
    """
    models, _, _ = training_folder(spark, store)
    dictionary = spark.sparkContext.broadcast(column_values(table(spark, root, "thai_words"), "word"))
    segments = lambda text, profile, words: segment_column(clean_text(text, "thai"), dictionary)
    posts = (bayes.distinct_posts(table(spark, root, "thai_posts"), ["post_id", "snippet"])
             .where(F.col("snippet").isNotNull()).withColumnRenamed("snippet", "text"))
    people = table(spark, root, "thai_labels").select("post_id", "label").distinct()
    votes = (llm.verdicts(llm.stored_replies(spark, root)).where("ok").groupBy("post_id")
             .agg((F.count_if(F.col("sentiment") == "good") - F.count_if(F.col("sentiment") == "bad")).alias("votes"))
             .where("votes <> 0"))
    train = reliable_checkpoint(posts.join(votes, "post_id").join(people, "post_id", "left_anti")
                                .select("post_id", "text", (F.col("votes") > 0).cast("int").alias("class")))
    model = fit_model(train, [], segments)
    version = models.save(model_name, model.weights, model.logprior, {"labels": "language-model verdicts"})
    test = posts.join(people.where("label in (-1, 1)"), "post_id").select(
        "post_id", "text", remap_label("label").alias("truth"), F.lit(1).alias("copies"))
    found = evaluate_docs(test, model, [], segments)
    return found.select(F.lit(model_name).alias("model_name"), F.lit(version).alias("version"),
                        F.lit(train.count()).alias("n_train"), "n", *METRICS)
