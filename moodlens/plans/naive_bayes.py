"""Naive Bayes jobs: counting, fitting, scoring, evaluation, versions and training runs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import binary_label, polarity_label
from moodlens.functions.text import model_tokens
from moodlens.operators import bayes, corpus, metrics, sampling
from moodlens.plans import sqltext as _q
from moodlens.plans.messages import RECORD_TEXT_CTES
from moodlens.plans.common import DEFAULT_MODEL, registry, round_doubles, set_aside_rejected, stop_words
from moodlens.session import job_folder, reliable_checkpoint
from moodlens.sources.store import ModelStore
from moodlens.sources.tables import table


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return corpus.valid_rows(table(spark, root, "labelled_posts"))


# ---------------------------------------------------------------- fitting

def token_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return bayes.token_class_counts(_valid(spark, root), stop_words(spark, root))


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    return bayes.corpus_stats(bayes.token_totals(_valid(spark, root), stop_words(spark, root)))


def class_prior(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(bayes.class_prior(_valid(spark, root)))


def token_weights(spark: SparkSession, root: str) -> DataFrame:
    totals = bayes.token_totals(_valid(spark, root), stop_words(spark, root))
    return round_doubles(bayes.token_weights(totals))


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return round_doubles(bayes.fit(_valid(spark, root), stop_words(spark, root)))


def lookup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training count of every distinct request token in each class, 0 when absent."""
    from moodlens.operators.messages import explode_records

    words = stop_words(spark, root)
    records = explode_records(table(spark, root, "topic_messages"))
    tokens = records.select(F.explode(model_tokens(F.col("text"), "serve", words)).alias("token")).distinct()
    pairs = tokens.select("token", F.explode(F.array(F.lit(0), F.lit(1))).alias("class"))
    counts = bayes.token_class_counts(_valid(spark, root), words)
    return (pairs.join(counts, ["token", "class"], "left")
            .select("token", F.col("class").cast("int").alias("class"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# ---------------------------------------------------------------- scoring

def _model(spark: SparkSession, root: str, model: tuple[str, int],
           store: str | None = None) -> bayes.NaiveBayesModel:
    return registry(spark, root, store).load(*model)


def _distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    return bayes.distinct_posts(table(spark, root, "labelled_posts"))


def attach_weights(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                   store: str | None = None) -> DataFrame:
    m = _model(spark, root, model, store)
    return bayes.attach_weights(_distinct_posts(spark, root), ["post_id"], "text", m, stop_words(spark, root))


def _scores(spark: SparkSession, root: str, model: tuple[str, int], store: str | None = None) -> DataFrame:
    m = _model(spark, root, model, store)
    return bayes.score_texts(_distinct_posts(spark, root), ["post_id"], "text", m, stop_words(spark, root))


def score_documents(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                    store: str | None = None) -> DataFrame:
    return round_doubles(_scores(spark, root, model, store))


def polarity_labels(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                    store: str | None = None) -> DataFrame:
    s = _scores(spark, root, model, store)
    return round_doubles(s.select("post_id", "score", polarity_label("score").alias("label")))


def binary_labels(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                  store: str | None = None) -> DataFrame:
    s = _scores(spark, root, model, store)
    return round_doubles(s.select("post_id", "score", binary_label("score").alias("label")))


def predict_polarity(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                     store: str | None = None) -> DataFrame:
    """post_id, raw text, score and three-way label of every distinct post.

    ``store`` is a folder that training wrote versions to.
    """
    m = _model(spark, root, model, store)
    docs = _distinct_posts(spark, root)
    s = bayes.score_texts(docs, ["post_id"], "text", m, stop_words(spark, root))
    out = docs.join(s, "post_id").select("post_id", "text", "score", polarity_label("score").alias("label"))
    return round_doubles(out)


def eval_docs(valid: DataFrame) -> DataFrame:
    """One row per distinct valid post with its class and number of copies."""
    return valid.groupBy("post_id").agg(
        F.first("text").alias("text"), F.first("class").alias("truth"), F.count(F.lit(1)).alias("copies"))


def evaluate_docs(docs: DataFrame, m: bayes.NaiveBayesModel, words: list[str],
                  tokenize: bayes.Tokenize = model_tokens) -> DataFrame:
    """Binary metrics of ``m`` over (post_id, text, truth, copies) rows, copies weighted."""
    s = bayes.score_texts(docs, ["post_id"], "text", m, words, tokenize=tokenize)
    scored = docs.select("post_id", "truth", "copies").join(s, "post_id").withColumn(
        "pred", binary_label("score"))
    return metrics.binary_metrics(scored, "truth", "pred", weight="copies")


def evaluate_model(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                   store: str | None = None) -> DataFrame:
    m = _model(spark, root, model, store)
    res = evaluate_docs(eval_docs(_valid(spark, root)), m, stop_words(spark, root))
    return round_doubles(res.select(F.lit(model[0]).alias("model_name"), F.lit(int(model[1])).alias("version"),
                                    "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"))


def compare_model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every registered version evaluated on the same valid corpus in one pass.

    The corpus is tokenized once, and the tokens meet the weights of all
    versions in a single join. Posts without a token a version knows all get
    the label of its prior, so they are counted as the rest of their class
    instead of being paired with every version. Versions without weights get
    null metrics.
    """
    store = registry(spark, root)
    words = stop_words(spark, root)
    versions = store.versions_with_weights()
    priors = versions.where("has_weights").select("model_name", "version", "logprior")
    docs = eval_docs(_valid(spark, root)).where(F.col("text").isNotNull())
    toks = docs.select("post_id", "truth", "copies",
                       F.explode(model_tokens(F.col("text"), "serve", words)).alias("token"))
    weights = store.weights().select("model_name", "version", "token", "weight")
    seen = (toks.join(weights, "token").groupBy("model_name", "version", "post_id", "truth", "copies")
            .agg(F.sum("weight").alias("_sum")).join(priors, ["model_name", "version"])
            .groupBy("model_name", "version", "truth", binary_label(F.col("logprior") + F.col("_sum")).alias("pred"))
            .agg(F.sum("copies").alias("copies")))
    totals = docs.groupBy("truth").agg(F.sum("copies").alias("total"))
    rest = (priors.withColumn("truth", F.explode(F.array(F.lit(0), F.lit(1)))).join(totals, "truth")
            .join(seen.groupBy("model_name", "version", "truth").agg(F.sum("copies").alias("seen")),
                  ["model_name", "version", "truth"], "left")
            .select("model_name", "version", "truth", binary_label("logprior").alias("pred"),
                    (F.col("total") - F.coalesce("seen", F.lit(0))).alias("copies")))
    scored = seen.unionByName(rest)
    m = metrics.binary_metrics(scored, "truth", "pred", weight="copies", by=["model_name", "version"])
    out = versions.join(m, ["model_name", "version"], "left").select(
        "model_name", "version", "stage", "has_weights",
        *[F.when(F.col("has_weights"), F.col(c)).alias(c)
          for c in ("n", "accuracy", "precision", "recall", "f1")])
    return round_doubles(out)


def score_corpus_with_registry(spark: SparkSession, root: str, model_name: str = "polarity-nb",
                               output: str | None = None) -> DataFrame:
    """Label every post with the production version of a model and write the predictions table."""
    store = registry(spark, root)
    version = store.production_version(model_name)
    m = store.load(model_name, version)
    s = bayes.score_texts(_distinct_posts(spark, root), ["post_id"], "text", m, stop_words(spark, root))
    out = s.select("post_id", F.lit(model_name).alias("model_name"), F.lit(version).alias("version"),
                   "score", polarity_label("score").alias("label"))
    path = output or os.path.join(job_folder(spark, "predictions"), "predictions")
    out.write.mode("errorifexists").parquet(path)
    return round_doubles(spark.read.parquet(path))


def export_predictions(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                       output: str | None = None, store: str | None = None) -> DataFrame:
    """Write id and binary target of every distinct post as CSV (header id,target); read it back."""
    s = _scores(spark, root, model, store).select(F.col("post_id").alias("id"), binary_label("score").alias("target"))
    path = output or os.path.join(job_folder(spark, "export"), "predictions_csv")
    s.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)
    return spark.read.schema("id bigint, target int").option("header", True).option("nullValue", "").csv(path)


def load_model_version(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL) -> DataFrame:
    return registry(spark, root).load_table(*model)


def top_polar_tokens(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most positive and k most negative tokens of every stored version.

    The rank filter lets Spark keep a partial top-k per partition before the
    shuffle, so a large vocabulary never sorts in one task.
    """
    w = table(spark, root, "model_weights")
    key = ["model_name", "version"]
    pos = w.withColumn("rank", F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("weight"), F.asc("token")))).where(F.col("rank") <= k)
    neg = w.withColumn("rank", F.row_number().over(
        Window.partitionBy(*key).orderBy(F.asc("weight"), F.asc("token")))).where(F.col("rank") <= k)
    out = (pos.withColumn("side", F.lit("positive")).unionByName(neg.withColumn("side", F.lit("negative")))
           .select(*key, "side", F.col("rank").cast("int").alias("rank"), "token", "weight"))
    return round_doubles(out)


# ---------------------------------------------------------------- training runs

def fit_model(valid: DataFrame, words: list[str], tokenize: bayes.Tokenize = model_tokens) -> bayes.NaiveBayesModel:
    """Fit on valid rows; the weights are materialised, so storing and evaluating them does not fit again."""
    return materialised(bayes.fit(valid, words, tokenize), valid)


def materialised(fitted: DataFrame, valid: DataFrame) -> bayes.NaiveBayesModel:
    fitted = reliable_checkpoint(fitted)
    stats = fitted.agg(F.first("logprior").alias("p"), F.count(F.lit(1)).alias("v")).first()
    # Without a single token, only the prior is left.
    prior = stats["p"] if stats["p"] is not None else bayes.class_prior(valid).first()["logprior"]
    return bayes.NaiveBayesModel(weights=fitted, logprior=float(prior), n_tokens=int(stats["v"]))


def train_polarity_model(spark: SparkSession, posts: DataFrame, words: list[str], store: ModelStore,
                         run_log: str, quarantine: str, model_name: str = "polarity-nb",
                         limit: int = 100_000, test_ratio: float = 0.2, seed: int = 20,
                         experiment: str = "polarity", run_name: str | None = None,
                         tag: str = "candidate") -> DataFrame:
    """Sample, split, fit, evaluate, store a new version and append the run to the log.

    Returns the one-row run summary.
    """
    valid = set_aside_rejected(corpus.validate_corpus(posts), quarantine)
    sample = sampling.head_tail_sample(valid, "post_id", limit)
    sample = reliable_checkpoint(sample)
    sides = sampling.split_train_test(sample, "post_id", test_ratio, seed)
    rows = reliable_checkpoint(sample.join(sides, "post_id"))
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model = fit_model(train, words)
    prior = model.logprior
    res = evaluate_docs(eval_docs(test), model, words).first()
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "train").alias("tr")).first()
    params = {"limit": limit, "test_ratio": test_ratio, "seed": seed, "rows": counts["n"]}
    version = store.save(model_name, model.weights, prior, params)
    summary = spark.createDataFrame(
        [(model_name, version, counts["n"], counts["tr"], counts["n"] - counts["tr"], seed, float(test_ratio),
          prior, float(res["accuracy"]), float(res["precision"]), float(res["recall"]), float(res["f1"]))],
        "model_name string, version int, n_sample bigint, n_train bigint, n_test bigint, seed int, "
        "test_ratio double, logprior double, accuracy double, precision double, recall double, f1 double")
    append_run(summary, run_log, experiment, run_name or f"{model_name}-v{version}", tag)
    return summary


def append_run(summary: DataFrame, run_log: str, experiment: str, run_name: str, tag: str) -> None:
    """Append a one-row run summary to the run log."""
    row = summary.select(F.lit(experiment).alias("experiment"), F.lit(run_name).alias("run_name"),
                         F.lit(tag).alias("tag"), "model_name", "version", "n_sample", "seed",
                         "test_ratio", "logprior", "accuracy", "precision", "recall", "f1")
    row.coalesce(1).write.mode("append").parquet(run_log)


def training_folder(spark: SparkSession, store: str | None = None):
    base = store or job_folder(spark, "training")
    return ModelStore.at(spark, base), os.path.join(base, "runs"), os.path.join(base, "quarantine")


def train_polarity_model_job(spark: SparkSession, root: str, model_name: str = "polarity-nb",
                             test_ratio: float = 0.2, store: str | None = None) -> DataFrame:
    """Train the next version of a model.

    It goes to the folder ``store``, from which scoring jobs load it, with the
    run log and the rejected rows; without one, to a new folder.
    """
    models, runs, quarantine = training_folder(spark, store)
    out = train_polarity_model(spark, table(spark, root, "labelled_posts"), stop_words(spark, root), models,
                               runs, quarantine, model_name=model_name, test_ratio=test_ratio)
    return round_doubles(out)


def log_run(spark: SparkSession, root: str, store: str | None = None, experiment: str = "polarity",
            run_name: str = "baseline", tag: str = "baseline") -> DataFrame:
    """Train the next version, append the run to the log of the folder ``store`` and return the whole log.

    Without a folder, a new one is made.
    """
    models, runs, quarantine = training_folder(spark, store)
    train_polarity_model(spark, table(spark, root, "labelled_posts"), stop_words(spark, root), models, runs,
                         quarantine, experiment=experiment, run_name=run_name, tag=tag)
    return round_doubles(spark.read.parquet(runs))


def save_model_version(spark: SparkSession, root: str, model_name: str = "polarity-nb",
                       store: str | None = None) -> DataFrame:
    """Fit on the whole valid corpus, store it as the next version, and read that version back.

    The version goes to the folder ``store``, or to a new one.
    """
    models, _, _ = training_folder(spark, store)
    words = stop_words(spark, root)
    model = fit_model(_valid(spark, root), words)
    version = models.save(model_name, model.weights, model.logprior, {"source": "labelled_posts"})
    return models.load_table(model_name, version)


def cross_validate_naive_bayes(spark: SparkSession, root: str, k: int = 5, seed: int = 20) -> DataFrame:
    """k-fold cross-validation in one pass over the corpus.

    Token counts are taken per (token, fold) once; the training counts of a
    held-out fold are the totals minus that fold's counts, so the k models
    come from one aggregation instead of k re-fits.
    """
    words = stop_words(spark, root)
    valid = _valid(spark, root)
    folds = sampling.assign_folds(valid, "post_id", k, seed)
    rows = valid.join(folds, "post_id")
    occ = rows.select("fold", "class", F.explode(model_tokens(F.col("text"), "train", words)).alias("token"))
    per = occ.groupBy("token", "fold").agg(F.count_if(F.col("class") == 1).alias("fp"),
                                           F.count_if(F.col("class") == 0).alias("fn"))
    tot = per.groupBy("token").agg(F.sum("fp").alias("tp_all"), F.sum("fn").alias("tn_all"))
    all_folds = F.array(*[F.lit(i) for i in range(k)])
    excl = (tot.select("token", "tp_all", "tn_all", F.explode(all_folds).alias("fold"))
            .join(per, ["token", "fold"], "left")
            .select("fold", "token", (F.col("tp_all") - F.coalesce("fp", F.lit(0))).alias("f_pos"),
                    (F.col("tn_all") - F.coalesce("fn", F.lit(0))).alias("f_neg"))
            .where((F.col("f_pos") + F.col("f_neg")) > 0))
    stats = excl.groupBy("fold").agg(F.count(F.lit(1)).alias("v"), F.sum("f_pos").alias("n_pos"),
                                     F.sum("f_neg").alias("n_neg"))
    weights = excl.join(F.broadcast(stats), "fold").select(
        "fold", "token", bayes.weight_expr(F.col("f_pos"), F.col("f_neg"), F.col("n_pos"), F.col("n_neg"),
                                           F.col("v")).alias("weight"))
    docs_by_fold = rows.groupBy("fold").agg(F.count_if(F.col("class") == 1).alias("dp"),
                                            F.count_if(F.col("class") == 0).alias("dn"))
    totals = docs_by_fold.agg(F.struct(F.sum("dp").alias("dp"), F.sum("dn").alias("dn"))).scalar()
    priors = docs_by_fold.select(
        "fold", bayes.log_prior(totals["dp"] - F.col("dp"), totals["dn"] - F.col("dn")).alias("logprior"))
    docs = rows.groupBy("post_id").agg(F.first("fold").alias("fold"), F.first("text").alias("text"),
                                       F.first("class").alias("truth"), F.count(F.lit(1)).alias("copies"))
    toks = docs.select("post_id", "fold", F.explode(model_tokens(F.col("text"), "serve", words)).alias("token"))
    sums = toks.join(weights, ["fold", "token"]).groupBy("post_id").agg(F.sum("weight").alias("_sum"))
    scored = (docs.join(sums, "post_id", "left").join(F.broadcast(priors), "fold")
              .withColumn("score", F.col("logprior") + F.coalesce("_sum", F.lit(0.0)))
              .withColumn("pred", binary_label("score")))
    m = metrics.binary_metrics(scored, "truth", "pred", weight="copies", by=["fold"])
    return round_doubles(m.select(F.col("fold").cast("int").alias("fold"), F.col("n").alias("n_test"),
                                  "accuracy", "precision", "recall", "f1"))


def version_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each stored version's three-way label differs from its model's production version.

    The token sums of all versions for one post are gathered into one row, and
    its labels are compared there. Posts without a token any version knows get
    the labels of the priors, so they enter as a count. flips counts posts
    moving between positive and negative.
    """
    store = registry(spark, root)
    words = stop_words(spark, root)
    entry = F.struct("version", "logprior")
    models = (store.versions_with_weights().where("has_weights").groupBy("model_name")
              .agg(F.collect_list(entry).alias("versions"),
                   F.max(F.when(F.col("stage") == "production", entry)).alias("production"))
              .where(F.col("production").isNotNull()))
    docs = _distinct_posts(spark, root).where(F.col("text").isNotNull())
    toks = docs.select("post_id", F.explode(model_tokens(F.col("text"), "serve", words)).alias("token"))
    seen = (toks.join(store.weights(), "token").groupBy("model_name", "post_id", "version")
            .agg(F.sum("weight").alias("_sum")).groupBy("model_name", "post_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("version", "_sum"))).alias("sums"))
            .withColumn("posts", F.lit(1).cast("long")))
    rest = (models.select("model_name").join(seen.groupBy("model_name").count(), "model_name", "left")
            .select("model_name", F.lit(None).cast("bigint").alias("post_id"),
                    F.create_map().cast("map<int,double>").alias("sums"),
                    (docs.agg(F.count("*")).scalar() - F.coalesce("count", F.lit(0))).alias("posts")))

    def label(version: Column) -> Column:
        known = F.try_element_at("sums", version["version"])
        return polarity_label(version["logprior"] + F.coalesce(known, F.lit(0.0)))

    compared = (seen.unionByName(rest).join(models, "model_name")
                .select("model_name", "posts", "sums", "production", F.explode("versions").alias("v"))
                .select("model_name", "v.version", "posts", label(F.col("v")).alias("label"),
                        label(F.col("production")).alias("prod_label")))
    posts_where = lambda found: F.sum(F.when(found, F.col("posts")).otherwise(0))
    out = compared.groupBy("model_name", "version").agg(
        F.sum("posts").alias("n_posts"),
        posts_where(F.col("label") != F.col("prod_label")).alias("n_differ"),
        posts_where(F.col("label") * F.col("prod_label") == -1).alias("flips"))
    out = out.withColumn("share_differ", F.try_divide("n_differ", "n_posts"))
    return round_doubles(out.select("model_name", "version", "n_posts", "n_differ", "share_differ", "flips"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COUNTS = f"""{_q.STOP_CTE}, {_q.VALID_CTE},
occ AS (SELECT class, unnest({_q.model_tokens_sql('text', 'train')}) AS token FROM valid, sw)"""

TOKEN_CLASS_COUNTS_SQL = f"""WITH {_COUNTS}
SELECT token, CAST(class AS INTEGER) AS class, count(*) AS n FROM occ GROUP BY token, class"""

_TOTALS = f"""{_COUNTS},
totals AS (SELECT token, CAST(count_if(class = 1) AS BIGINT) AS f_pos, CAST(count_if(class = 0) AS BIGINT) AS f_neg
           FROM occ GROUP BY token),
stats AS (SELECT count(*) AS v, CAST(sum(f_pos) AS BIGINT) AS n_pos, CAST(sum(f_neg) AS BIGINT) AS n_neg FROM totals),
prior AS (SELECT CAST(count_if(class = 1) AS BIGINT) AS d_pos, CAST(count_if(class = 0) AS BIGINT) AS d_neg,
          ln(count_if(class = 1)) - ln(count_if(class = 0)) AS logprior FROM valid)"""

_WEIGHT = "ln((f_pos + 1.0) / (n_pos + v)) - ln((f_neg + 1.0) / (n_neg + v))"

CORPUS_STATS_SQL = f"WITH {_TOTALS} SELECT v, n_pos, n_neg FROM stats"

CLASS_PRIOR_SQL = f"WITH {_q.VALID_CTE}, " + """prior AS (SELECT CAST(count_if(class = 1) AS BIGINT) AS d_pos,
  CAST(count_if(class = 0) AS BIGINT) AS d_neg FROM valid)
SELECT d_pos, d_neg, round(ln(d_pos) - ln(d_neg), 6) AS logprior FROM prior"""

TOKEN_WEIGHTS_SQL = f"""WITH {_TOTALS}
SELECT token, f_pos, f_neg, round({_WEIGHT}, 6) AS weight FROM totals, stats"""

FIT_NAIVE_BAYES_SQL = f"""WITH {_TOTALS}
SELECT token, f_pos, f_neg, round({_WEIGHT}, 6) AS weight, round(prior.logprior, 6) AS logprior
FROM totals, stats, prior"""

SCORE_DOCUMENTS_SQL = f"WITH {_q.scores_cte()} SELECT post_id, round(score, 6) AS score FROM scores"

POLARITY_LABEL_SQL = f"""WITH {_q.scores_cte()}
SELECT post_id, round(score, 6) AS score, CAST({_q.polarity_sql('score')} AS INTEGER) AS label FROM scores"""

BINARY_LABEL_SQL = f"""WITH {_q.scores_cte()}
SELECT post_id, round(score, 6) AS score, CAST({_q.binary_sql('score')} AS INTEGER) AS label FROM scores"""

PREDICT_POLARITY_SQL = f"""WITH {_q.scores_cte()}
SELECT scores.post_id, posts.text, round(score, 6) AS score, CAST({_q.polarity_sql('score')} AS INTEGER) AS label
FROM scores JOIN posts ON scores.post_id = posts.post_id"""

EVALUATE_MODEL_SQL = f"""WITH {_q.scores_cte()}, {_q.VALID_CTE},
scored AS (SELECT valid.class AS truth, {_q.binary_sql('scores.score')} AS pred
           FROM valid JOIN scores ON valid.post_id = scores.post_id),
c AS (SELECT count(*) AS n, count_if(truth = 1 AND pred = 1) AS tp, count_if(truth = 0 AND pred = 1) AS fp,
             count_if(truth = 1 AND pred = 0) AS fn, count_if(truth = 0 AND pred = 0) AS tn FROM scored)
SELECT 'polarity-nb' AS model_name, CAST(3 AS INTEGER) AS version, CAST(n AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp,
  CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, {_q.metrics_select()} FROM c"""

LOAD_MODEL_VERSION_SQL = """SELECT w.model_name, w.version, w.token, w.weight, v.logprior
FROM model_weights w JOIN model_versions v ON w.model_name = v.model_name AND w.version = v.version
WHERE w.model_name = 'polarity-nb' AND w.version = 3"""

TOP_POLAR_TOKENS_SQL = """WITH r AS (
  SELECT model_name, version, token, weight,
    row_number() OVER (PARTITION BY model_name, version ORDER BY weight DESC, token) AS rp,
    row_number() OVER (PARTITION BY model_name, version ORDER BY weight ASC, token) AS rn
  FROM model_weights)
SELECT model_name, version, 'positive' AS side, CAST(rp AS INTEGER) AS rank, token, round(weight, 6) AS weight
FROM r WHERE rp <= 20
UNION ALL
SELECT model_name, version, 'negative' AS side, CAST(rn AS INTEGER) AS rank, token, round(weight, 6) AS weight
FROM r WHERE rn <= 20"""

COMPARE_MODEL_VERSIONS_SQL = f"""WITH {_q.STOP_CTE}, {_q.VALID_CTE},
docs AS (SELECT post_id, any_value(text) AS text, any_value(class) AS truth, count(*) AS copies
         FROM valid GROUP BY post_id),
toks AS (SELECT post_id, unnest({_q.model_tokens_sql('text', 'serve')}) AS token FROM docs, sw),
sums AS (SELECT w.model_name, w.version, toks.post_id, sum(w.weight) AS s
         FROM toks JOIN model_weights w ON toks.token = w.token GROUP BY ALL),
has AS (SELECT DISTINCT model_name, version FROM model_weights),
vers AS (SELECT v.model_name, v.version, v.stage, v.logprior, has.model_name IS NOT NULL AS has_weights
         FROM model_versions v LEFT JOIN has ON v.model_name = has.model_name AND v.version = has.version),
scored AS (SELECT vers.model_name, vers.version, docs.truth, docs.copies,
             {_q.binary_sql('vers.logprior + coalesce(sums.s, 0.0)')} AS pred
           FROM vers JOIN docs ON vers.has_weights
           LEFT JOIN sums ON sums.model_name = vers.model_name AND sums.version = vers.version
                         AND sums.post_id = docs.post_id),
c AS (SELECT model_name, version, sum(copies) AS n,
        sum(CASE WHEN truth = 1 AND pred = 1 THEN copies ELSE 0 END) AS tp,
        sum(CASE WHEN truth = 0 AND pred = 1 THEN copies ELSE 0 END) AS fp,
        sum(CASE WHEN truth = 1 AND pred = 0 THEN copies ELSE 0 END) AS fn,
        sum(CASE WHEN truth = 0 AND pred = 0 THEN copies ELSE 0 END) AS tn
      FROM scored GROUP BY model_name, version),
m AS (SELECT model_name, version, CAST(n AS BIGINT) AS n, {_q.metrics_select()} FROM c)
SELECT vers.model_name, vers.version, vers.stage, vers.has_weights, m.n, m.accuracy, m.precision, m.recall, m.f1
FROM vers LEFT JOIN m ON vers.model_name = m.model_name AND vers.version = m.version"""

LOOKUP_COUNTS_SQL = f"""WITH {_COUNTS}, {RECORD_TEXT_CTES},
counts AS (SELECT token, class, count(*) AS n FROM occ GROUP BY token, class),
vocab AS (SELECT DISTINCT token FROM toks),
pairs AS (SELECT token, 0 AS class FROM vocab UNION ALL SELECT token, 1 AS class FROM vocab)
SELECT pairs.token, CAST(pairs.class AS INTEGER) AS class, CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM pairs LEFT JOIN counts ON pairs.token = counts.token AND pairs.class = counts.class"""

EXPORT_PREDICTIONS_SQL = f"""WITH {_q.scores_cte()}
SELECT post_id AS id, CAST({_q.binary_sql('score')} AS INTEGER) AS target FROM scores"""

_PRODUCTION = "(SELECT max(version) FROM model_versions WHERE model_name = 'polarity-nb' AND stage = 'production')"

SCORE_CORPUS_WITH_REGISTRY_SQL = f"""WITH {_q.scores_cte('polarity-nb', _PRODUCTION)}
SELECT post_id, 'polarity-nb' AS model_name, CAST({_PRODUCTION} AS INTEGER) AS version, round(score, 6) AS score,
  CAST({_q.polarity_sql('score')} AS INTEGER) AS label
FROM scores"""

ATTACH_WEIGHTS_SQL = f"""WITH {_q.STOP_CTE}, {_q.model_cte()},
posts AS (SELECT DISTINCT ON (post_id) post_id, text FROM labelled_posts),
t AS (SELECT post_id, {_q.model_tokens_sql('text', 'serve')} AS toks FROM posts, sw),
e AS (SELECT post_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS token
      FROM t WHERE len(toks) > 0)
SELECT e.post_id, e.pos, e.token, mw.weight FROM e LEFT JOIN mw ON e.token = mw.token
UNION ALL
SELECT post_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE) FROM t
WHERE toks IS NULL OR len(toks) = 0"""

VERSION_DISAGREEMENT_SQL = f"""WITH {_q.STOP_CTE},
docs AS (SELECT DISTINCT ON (post_id) post_id, text FROM labelled_posts WHERE text IS NOT NULL),
toks AS (SELECT post_id, unnest({_q.model_tokens_sql('text', 'serve')}) AS token FROM docs, sw),
sums AS (SELECT w.model_name, w.version, toks.post_id, sum(w.weight) AS s
         FROM toks JOIN model_weights w ON toks.token = w.token GROUP BY ALL),
vers AS (SELECT * FROM model_versions v WHERE EXISTS (
         SELECT 1 FROM model_weights w WHERE w.model_name = v.model_name AND w.version = v.version)),
labels AS (SELECT vers.model_name, vers.version, docs.post_id,
             {_q.polarity_sql('vers.logprior + coalesce(sums.s, 0.0)')} AS label
           FROM vers JOIN docs ON true LEFT JOIN sums ON sums.model_name = vers.model_name
             AND sums.version = vers.version AND sums.post_id = docs.post_id),
prod AS (SELECT model_name, max(version) AS version FROM vers WHERE stage = 'production' GROUP BY model_name)
SELECT l.model_name, l.version, count(*) AS n_posts, CAST(count_if(l.label <> p.label) AS BIGINT) AS n_differ,
  count_if(l.label <> p.label) / count(*) AS share_differ, CAST(count_if(l.label * p.label = -1) AS BIGINT) AS flips
FROM labels l JOIN prod ON prod.model_name = l.model_name
JOIN labels p ON p.model_name = prod.model_name AND p.version = prod.version AND p.post_id = l.post_id
GROUP BY l.model_name, l.version"""
