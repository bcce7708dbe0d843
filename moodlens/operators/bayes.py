"""Two-class multinomial Naive Bayes over token counts, fitted and applied with Spark.

Training counts token occurrences per class with one ``groupBy`` (partial
aggregation collapses hot tokens before the shuffle) and turns them into
smoothed log-likelihood ratios. Scoring explodes each text's tokens, attaches
the weights with a join (broadcast only when the model's size is proven small)
and sums per document; the sum reuses the hash partitioning of the
de-duplication, so a scoring job shuffles the input once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.text import model_tokens

# Turns (text column, cleaning profile, stop words) into an array of tokens.
Tokenize = Callable[[Column, str, list[str]], Column]


@dataclass
class NaiveBayesModel:
    """A fitted model: token weights (token, weight) and the log prior ratio."""

    weights: DataFrame
    logprior: float
    name: str | None = None
    version: int | None = None
    n_tokens: int | None = None

    def weights_for_join(self) -> DataFrame:
        return self.weights.select("token", "weight")


# ---------------------------------------------------------------- training

def token_occurrences(valid: DataFrame, stop_words: list[str], profile: str = "train",
                      tokenize: Tokenize = model_tokens) -> DataFrame:
    """(class, token) for every model-token occurrence of the valid rows, copies included."""
    return valid.select(
        "class", F.explode(tokenize(F.col("text"), profile, stop_words)).alias("token"))


def token_class_counts(valid: DataFrame, stop_words: list[str]) -> DataFrame:
    """token, class, n: occurrences of each token in rows of each class."""
    return (token_occurrences(valid, stop_words)
            .groupBy("token", "class").agg(F.count(F.lit(1)).alias("n")))


def token_totals(valid: DataFrame, stop_words: list[str], tokenize: Tokenize = model_tokens) -> DataFrame:
    """token, f_pos, f_neg: one row per vocabulary token."""
    return (token_occurrences(valid, stop_words, tokenize=tokenize)
            .groupBy("token")
            .agg(F.count_if(F.col("class") == 1).alias("f_pos"),
                 F.count_if(F.col("class") == 0).alias("f_neg")))


def corpus_stats(totals: DataFrame) -> DataFrame:
    """One row: v distinct tokens, n_pos and n_neg token totals per class."""
    return totals.agg(
        F.count(F.lit(1)).alias("v"),
        F.coalesce(F.sum("f_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("f_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def class_prior(valid: DataFrame) -> DataFrame:
    """One row: d_pos, d_neg documents and the unsmoothed log prior ratio.

    Fails, naming the class, when either class has no rows.
    """
    d = valid.agg(F.count_if(F.col("class") == 1).alias("d_pos"),
                  F.count_if(F.col("class") == 0).alias("d_neg"))
    return d.select("d_pos", "d_neg", log_prior(F.col("d_pos"), F.col("d_neg")).alias("logprior"))


def log_prior(d_pos: Column, d_neg: Column) -> Column:
    """ln(d_pos) - ln(d_neg) over document counts; a class without documents fails."""
    return (F.when(d_pos == 0, F.raise_error(F.lit("class 1 (positive) has no rows")))
            .when(d_neg == 0, F.raise_error(F.lit("class 0 (negative) has no rows")))
            .otherwise(F.log(d_pos.cast("double")) - F.log(d_neg.cast("double")))).cast("double")


def weight_expr(f_pos: Column, f_neg: Column, n_pos: Column, n_neg: Column, v: Column) -> Column:
    """ln((f_pos + 1) / (n_pos + v)) - ln((f_neg + 1) / (n_neg + v))."""
    d = lambda c: c.cast("double")
    return (F.log((d(f_pos) + 1.0) / (d(n_pos) + d(v)))
            - F.log((d(f_neg) + 1.0) / (d(n_neg) + d(v))))


def token_weights(totals: DataFrame) -> DataFrame:
    """token, f_pos, f_neg, weight: the smoothed log likelihood ratio of each token."""
    # The one-row statistics enter as a scalar subquery; its aggregation reuses
    # the exchange of ``totals``, so the vocabulary is counted once.
    s = corpus_stats(totals).select(F.struct("v", "n_pos", "n_neg")).scalar()
    return totals.select("token", "f_pos", "f_neg",
                         weight_expr(F.col("f_pos"), F.col("f_neg"), s["n_pos"], s["n_neg"], s["v"]).alias("weight"))


def fit(valid: DataFrame, stop_words: list[str], tokenize: Tokenize = model_tokens) -> DataFrame:
    """token, f_pos, f_neg, weight, logprior over the given valid rows."""
    return fit_totals(token_totals(valid, stop_words, tokenize), valid)


def fit_totals(totals: DataFrame, valid: DataFrame) -> DataFrame:
    """The fit over token counts (token, f_pos, f_neg) taken from the valid rows."""
    weights = token_weights(totals)
    prior = class_prior(valid).select("logprior").scalar()
    return weights.select("token", "f_pos", "f_neg", "weight", prior.alias("logprior"))


# ---------------------------------------------------------------- scoring

def attach_weights(docs: DataFrame, id_cols: list[str], text_col: str, model: NaiveBayesModel,
                   stop_words: list[str], profile: str = "serve") -> DataFrame:
    """One row per token occurrence: ids, pos, token and weight (null if unknown).

    A document without tokens, or with null text, gives one row with pos,
    token and weight null.
    """
    exploded = docs.select(
        *id_cols, F.posexplode_outer(model_tokens(F.col(text_col), profile, stop_words)))
    exploded = exploded.select(*id_cols, F.col("pos").cast("int").alias("pos"), F.col("col").alias("token"))
    return exploded.join(model.weights_for_join(), "token", "left").select(*id_cols, "pos", "token", "weight")


def score_texts(docs: DataFrame, id_cols: list[str], text_col: str, model: NaiveBayesModel,
                stop_words: list[str], profile: str = "serve", tokenize: Tokenize = model_tokens) -> DataFrame:
    """ids, score (log-odds): prior plus the weights of known token occurrences.

    ``docs`` must hold one row per id. Unknown tokens add 0, a text without
    tokens scores the prior, null text scores null. Only the ids travel with
    the exploded tokens; join the result back to ``docs`` for other columns
    (both sides share the partitioning on the ids, so that join adds no shuffle
    when ``docs`` was de-duplicated on them).
    """
    toks = docs.select(
        *id_cols, F.col(text_col).isNotNull().alias("_has_text"),
        F.explode_outer(tokenize(F.col(text_col), profile, stop_words)).alias("token"))
    joined = toks.join(model.weights_for_join(), "token", "left")
    agg = joined.groupBy(*id_cols).agg(
        F.bool_and("_has_text").alias("_has_text"),
        F.sum("weight").alias("_sum"))
    score = F.when(F.col("_has_text"), F.lit(model.logprior) + F.coalesce(F.col("_sum"), F.lit(0.0)))
    return agg.select(*id_cols, score.cast("double").alias("score"))


def joint_weights(models: list[NaiveBayesModel]) -> DataFrame:
    """token, weights: each token once, with its weight under every model (null where unknown)."""
    rows = None
    for i, model in enumerate(models):
        one = model.weights_for_join().select("token", *[F.col("weight").alias(f"w{j}") if i == j
                                                         else F.lit(None).cast("double").alias(f"w{j}")
                                                         for j in range(len(models))])
        rows = one if rows is None else rows.unionByName(one)
    sums = rows.groupBy("token").agg(*[F.sum(f"w{j}").alias(f"w{j}") for j in range(len(models))])
    return sums.select("token", F.array(*[f"w{j}" for j in range(len(models))]).alias("weights"))


def score_with_each(docs: DataFrame, id_cols: list[str], text_col: str, weights: DataFrame, logpriors: list[float],
                    stop_words: list[str], profile: str = "serve") -> DataFrame:
    """ids, scores: the score that :func:`score_texts` gives under each of several models, in one pass.

    ``weights`` has each token once with an array of weights, so a frequent
    token meets one row however many models know it.
    """
    toks = docs.select(*id_cols, F.col(text_col).isNotNull().alias("_has_text"),
                       F.explode_outer(model_tokens(F.col(text_col), profile, stop_words)).alias("token"))
    sums = toks.join(weights, "token", "left").groupBy(*id_cols).agg(
        F.bool_and("_has_text").alias("_has_text"),
        *[F.sum(F.get("weights", F.lit(i))).alias(f"_sum{i}") for i in range(len(logpriors))])
    scores = F.array(*[F.lit(float(p)) + F.coalesce(F.col(f"_sum{i}"), F.lit(0.0)) for i, p in enumerate(logpriors)])
    return sums.select(*id_cols, F.when(F.col("_has_text"), scores).alias("scores"))


def scores_without_own_text(valid: DataFrame, stop_words: list[str]) -> DataFrame:
    """text, score: each distinct text scored by the model fitted on all rows with a different text.

    No model is fitted per text: what a text adds to the counts of its own
    tokens is subtracted again. Texts without which a class has no rows are
    left out. ``valid`` needs post_id, text and class; a post has one text.
    """
    totals = token_totals(valid, stop_words)
    whole = corpus_stats(totals).select(F.struct("v", "n_pos", "n_neg")).scalar()
    rows = valid.agg(F.struct(F.count_if(F.col("class") == 1).alias("pos"),
                              F.count_if(F.col("class") == 0).alias("neg"))).scalar()
    texts = valid.groupBy("text").agg(F.min("post_id").alias("doc"), F.count_if(F.col("class") == 1).alias("d_pos"),
                                      F.count_if(F.col("class") == 0).alias("d_neg"))
    # Learned occurrences count for the model, read ones for the score: the cleaning profiles differ.
    marked = lambda profile, learned: F.transform(
        model_tokens(F.col("text"), profile, stop_words),
        lambda t: F.struct(t.alias("token"), F.lit(int(learned)).alias("learned"), F.lit(int(not learned)).alias("read")))
    own = (texts.select("doc", "d_pos", "d_neg", F.explode_outer(F.concat(marked("train", True), marked("serve", False))))
           .select("doc", "d_pos", "d_neg", "col.*").groupBy("doc", "d_pos", "d_neg", "token")
           .agg(F.sum("learned").alias("learned"), F.sum("read").alias("read")))
    rest = {c: F.col(f"f_{c}") - F.col(f"d_{c}") * F.col("learned") for c in ("pos", "neg")}
    known = rest["pos"] + rest["neg"] > 0
    sums = own.join(totals, "token", "left").groupBy("doc", "d_pos", "d_neg").agg(
        F.coalesce(F.sum("learned"), F.lit(0)).alias("learned"),
        F.count_if(F.col("f_pos").isNotNull() & ~known).alias("vanished"),
        F.coalesce(F.sum(F.when(known, F.col("read"))), F.lit(0)).alias("read"),
        F.coalesce(F.sum(F.when(known, F.col("read") * (F.log(rest["pos"] + 1.0) - F.log(rest["neg"] + 1.0)))),
                   F.lit(0.0)).alias("ratios"))
    size = {c: F.log((whole[f"n_{c}"] - F.col(f"d_{c}") * F.col("learned") + whole["v"] - F.col("vanished"))
                     .cast("double")) for c in ("pos", "neg")}
    left = {c: rows[c] - F.col(f"d_{c}") for c in ("pos", "neg")}
    # Without a known token the sizes do not matter, and may be 0.
    tokens = F.when(F.col("read") > 0, F.col("ratios") - F.col("read") * (size["pos"] - size["neg"])).otherwise(0.0)
    scored = (sums.where((left["pos"] > 0) & (left["neg"] > 0))
              .select("doc", (F.log(left["pos"].cast("double")) - F.log(left["neg"].cast("double")) + tokens).alias("score")))
    return texts.select("text", "doc").join(scored, "doc").select("text", "score")


def distinct_posts(posts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per post_id (copies of a post are identical)."""
    cols = cols or ["post_id", "text"]
    # Whole equal rows are dropped within the partitioning on the id: one shuffle, hash aggregation, no sort.
    return posts.select(*cols).repartition("post_id").dropDuplicates()
