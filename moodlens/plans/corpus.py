"""Jobs over the labelled corpus: validation, cleaning, tokens, sampling and splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.functions.porter import stem_column
from moodlens.operators import corpus, sampling
from moodlens.plans import sqltext as _q
from moodlens.plans.common import stop_words
from moodlens.session import job_folder
from moodlens.sources.tables import table


def posts(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "labelled_posts")


def load_labelled_corpus(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every corpus row and write the rows that cannot be trained on to a quarantine table."""
    checked = corpus.validate_corpus(posts(spark, root))
    path = quarantine_path or os.path.join(job_folder(spark, "quarantine"), "rejected_posts")
    checked.where(F.col("reason").isNotNull()).write.mode("append").parquet(path)
    return checked


def remap_labels(spark: SparkSession, root: str) -> DataFrame:
    return corpus.remap_labels(posts(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """The post text under the train, serve and thai cleaning profiles."""
    t = F.col("text")
    return posts(spark, root).select(
        "post_id", tx.clean_text(t, "train").alias("train"), tx.clean_text(t, "serve").alias("serve"),
        tx.clean_text(t, "thai").alias("thai"))


def plain_tokens(spark: SparkSession, root: str) -> DataFrame:
    t = F.col("text")
    return posts(spark, root).select(
        "post_id", tx.plain_tokens(tx.clean_text(t, "train")).alias("train_tokens"),
        tx.plain_tokens(tx.clean_text(t, "serve")).alias("serve_tokens"))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """The model tokens of the train and serve profiles for every corpus row."""
    words = stop_words(spark, root)
    t = F.col("text")
    return posts(spark, root).select(
        "post_id", tx.model_tokens(t, "train", words).alias("train_tokens"),
        tx.model_tokens(t, "serve", words).alias("serve_tokens"))


def remove_punctuation(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root).select(
        "post_id", tx.drop_punctuation(tx.space_split(F.col("text"))).alias("tokens"))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Social-media tokens of the raw post text: post_id, tokens."""
    return posts(spark, root).select("post_id", tx.social_tokens(F.col("text")).alias("tokens"))


def preprocess_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clean (train and serve), tokenize socially, drop stop words and punctuation, then stem.

    Both profiles are exploded together with their positions, the distinct
    vocabulary is stemmed once, and the stems are joined back and regrouped
    per post in one aggregation, in order and with repeats.
    """
    words = stop_words(spark, root)
    p = posts(spark, root).dropDuplicates(["post_id"]).select("post_id", "text")

    both = F.array(*[F.struct(F.lit(pr).alias("profile"), tx.full_tokens(F.col("text"), pr, words).alias("toks"))
                     for pr in ("train", "serve")])
    ex = (p.select("post_id", F.explode(both).alias("_p"))
          .select("post_id", "_p.profile", F.posexplode_outer("_p.toks").alias("pos", "token")))
    vocab = ex.where(F.col("token").isNotNull()).select("token").distinct()
    stems = vocab.select("token", stem_column(F.col("token")).alias("stem"))
    joined = ex.join(stems, "token", "left")

    def stems_of(profile):
        picked = F.when((F.col("profile") == profile) & F.col("token").isNotNull(), F.struct("pos", "stem"))
        return F.transform(F.array_sort(F.collect_list(picked)), lambda s: s["stem"]).alias(f"{profile}_stems")

    return joined.groupBy("post_id").agg(stems_of("train"), stems_of("serve"))


def stem_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The Porter stem of every distinct train or serve model token of the corpus."""
    words = stop_words(spark, root)
    t = F.col("text")
    p = posts(spark, root)
    toks = p.select(F.explode(F.array_union(
        F.coalesce(tx.model_tokens(t, "train", words), F.array().cast("array<string>")),
        F.coalesce(tx.model_tokens(t, "serve", words), F.array().cast("array<string>")))).alias("token"))
    vocab = toks.distinct()
    return vocab.select("token", stem_column(F.col("token")).alias("stem"))


def select_text(spark: SparkSession, root: str, text_col: str = "snippet",
                keep: tuple[str, ...] = ("post_id", "query")) -> DataFrame:
    """Thai posts projected to the model input: kept columns and the text column as ``text``."""
    df = table(spark, root, "thai_posts")
    missing = [c for c in (text_col, *keep) if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*keep, F.col(text_col).alias("text"))


def take_edge(spark: SparkSession, root: str, n: int = 100_000, end: str = "head") -> DataFrame:
    return sampling.take_edge(posts(spark, root), "post_id", n, end)


def head_tail_sample(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    return sampling.head_tail_sample(posts(spark, root), "post_id", n)


def split_train_test(spark: SparkSession, root: str, test_ratio: float = 0.2, seed: int = 20) -> DataFrame:
    valid = corpus.valid_rows(posts(spark, root))
    return sampling.split_train_test(valid, "post_id", test_ratio, seed)


def split_stratified(spark: SparkSession, root: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    valid = corpus.valid_rows(posts(spark, root))
    return sampling.split_stratified(valid, "post_id", "class", train_share, seed)


def conflicting_label_texts(spark: SparkSession, root: str) -> DataFrame:
    return corpus.conflicting_texts(corpus.valid_rows(posts(spark, root)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REMAP_LABELS_SQL = """SELECT post_id, label, CAST(CASE WHEN label = -1 THEN 0 ELSE label END AS INTEGER) AS class
FROM labelled_posts"""

LOAD_LABELLED_CORPUS_SQL = """SELECT post_id, text,
  CAST(CASE WHEN text IS NULL OR label IS NULL OR label NOT IN (-1, 0, 1) THEN NULL
            WHEN label = 1 THEN 1 ELSE 0 END AS INTEGER) AS class,
  CASE WHEN text IS NULL THEN 'missing_text' WHEN label IS NULL THEN 'missing_label'
       WHEN label NOT IN (-1, 0, 1) THEN 'unknown_label' END AS reason
FROM labelled_posts"""

CLEAN_TEXT_SQL = f"""SELECT post_id, {_q.clean_sql('text', 'train')} AS train, {_q.clean_sql('text', 'serve')} AS serve,
  {_q.clean_sql('text', 'thai')} AS thai
FROM labelled_posts"""

PLAIN_TOKENS_SQL = f"""SELECT post_id, {_q.tokens_sql(_q.clean_sql('text', 'train'))} AS train_tokens,
  {_q.tokens_sql(_q.clean_sql('text', 'serve'))} AS serve_tokens
FROM labelled_posts"""

REMOVE_STOPWORDS_SQL = f"""WITH {_q.STOP_CTE}
SELECT post_id, {_q.model_tokens_sql('text', 'train')} AS train_tokens,
  {_q.model_tokens_sql('text', 'serve')} AS serve_tokens
FROM labelled_posts, sw"""

SELECT_TEXT_SQL = "SELECT post_id, query, snippet AS text FROM thai_posts"

TAKE_EDGE_HEAD_SQL = """SELECT post_id, created_at, text, label, source FROM labelled_posts
ORDER BY post_id LIMIT 100000"""

HEAD_TAIL_SAMPLE_SQL = """(SELECT post_id, created_at, text, label, source FROM labelled_posts ORDER BY post_id LIMIT 100000)
UNION ALL
(SELECT post_id, created_at, text, label, source FROM labelled_posts ORDER BY post_id DESC LIMIT 100000)"""

CONFLICTING_LABEL_TEXTS_SQL = f"""WITH {_q.VALID_CTE}
SELECT text, count(*) AS n_rows, CAST(count_if(class = 1) AS BIGINT) AS n_pos,
  CAST(count_if(class = 0) AS BIGINT) AS n_neg, count(DISTINCT post_id) AS n_ids
FROM valid WHERE regexp_replace(text, '{_q.SPACE}', '', 'g') <> ''
GROUP BY text HAVING count_if(class = 1) > 0 AND count_if(class = 0) > 0"""
