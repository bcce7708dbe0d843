"""Jobs over the landed request topic: validation, records, scoring and summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.labels import polarity_label
from moodlens.functions.time import utc_day, utc_hour
from moodlens.functions.text import model_tokens
from moodlens.operators import bayes, messages as msg, sampling
from moodlens.plans import sqltext as _q
from moodlens.plans.common import DEFAULT_MODEL, registry, round_doubles, stop_words
from moodlens.session import job_folder
from moodlens.sources.committed import CommittedFolders
from moodlens.sources.tables import table

RECORD_ID = msg.COORDS + ["pos"]
SCORES_SCHEMA = "topic string, partition int, offset bigint, pos int, key string, score double, label int"


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "topic_messages")


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.decode_messages(_topic(spark, root))


def split_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.split_invalid(_topic(spark, root))


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    return msg.explode_records(_topic(spark, root))


def pack_records(spark: SparkSession, root: str) -> DataFrame:
    return msg.pack_records(msg.explode_records(_topic(spark, root)))


def tag_with_key(spark: SparkSession, root: str) -> DataFrame:
    """Records of 'post-requests' with the message key copied to each as hashtag."""
    recs = msg.explode_records(_topic(spark, root).where(F.col("topic") == "post-requests"))
    return recs.select(*RECORD_ID, F.col("text").alias("snippet"), "query", F.col("key").alias("hashtag"))


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.dedupe(_topic(spark, root))


def score_records(records: DataFrame, model: bayes.NaiveBayesModel, words: list[str]) -> DataFrame:
    """topic, partition, offset, pos, key, score, label of every record."""
    s = bayes.score_texts(records, RECORD_ID + ["key"], "text", model, words)
    return s.select(*RECORD_ID, "key", "score", polarity_label("score").alias("label"))


def _scored_records(spark: SparkSession, root: str, model: tuple[str, int], topic: str | None = None) -> DataFrame:
    m = registry(spark, root).load(*model)
    t = _topic(spark, root)
    if topic is not None:
        t = t.where(F.col("topic") == topic)
    return score_records(msg.explode_records(t), m, stop_words(spark, root))


def score_message_records(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL,
                          output: str | None = None) -> DataFrame:
    """Score every valid record with a model version; (over)write that version's slice of a scores table."""
    scored = _scored_records(spark, root, model)
    scores = CommittedFolders(output or os.path.join(job_folder(spark, "scores"), "record_scores"),
                              "model_name string, version int")
    scores.write(scored, model_name=model[0], version=int(model[1]))
    back = scores.read(spark, SCORES_SCHEMA,
                       where=(F.col("model_name") == model[0]) & (F.col("version") == int(model[1])))
    return round_doubles(back.select(*RECORD_ID, "key", "score", "label"))


def _shares(label: F.Column, n: F.Column):
    return [F.try_divide(F.count_if(label == v).cast("double"), n.cast("double")).alias(name)
            for v, name in ((1, "positive"), (0, "neutral"), (-1, "negative"))]


def label_shares(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL) -> DataFrame:
    """Per valid message: records and the shares labelled positive, neutral and negative."""
    s = _scored_records(spark, root, model)
    out = s.groupBy(*msg.COORDS).agg(F.count(F.lit(1)).alias("n"),
                                     *_shares(F.col("label"), F.count(F.lit(1))))
    return out


def label_shares_by_key(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL) -> DataFrame:
    """Per request key (as sent): records, messages and label shares."""
    s = _scored_records(spark, root, model)
    per_msg = s.groupBy(*msg.COORDS, "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p"),
        F.count_if(F.col("label") == 0).alias("z"), F.count_if(F.col("label") == -1).alias("m"))
    by_key = per_msg.groupBy("key").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_messages"),
        F.sum("p").alias("p"), F.sum("z").alias("z"), F.sum("m").alias("m"))
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.col("n").cast("double"))
    out = by_key.select("key", F.col("n").cast("bigint").alias("n"), "n_messages",
                        share("p").alias("positive"), share("z").alias("neutral"), share("m").alias("negative"))
    return out


def key_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Messages, invalid messages and records per topic, key and UTC hour."""
    parsed = msg.with_parsed(msg.decode_messages(msg.dedupe(_topic(spark, root))))
    return (parsed.groupBy("topic", "key", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
                 F.coalesce(F.sum(F.array_size("_elems")), F.lit(0)).cast("bigint").alias("n_records"))
            .select("topic", "key", "hour", "n_messages", "n_invalid", "n_records"))


def _record_tokens(spark: SparkSession, root: str, words: list[str], topic: str | None = None) -> DataFrame:
    t = _topic(spark, root)
    if topic is not None:
        t = t.where(F.col("topic") == topic)
    recs = msg.explode_records(t)
    return recs.select(F.explode(model_tokens(F.col("text"), "serve", words)).alias("token"))


def vocabulary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of request token occurrences each stored version knows.

    Occurrences are first counted per distinct token, so the join with the
    weights sees the vocabulary, not every occurrence.
    """
    words = stop_words(spark, root)
    tc = _record_tokens(spark, root, words).groupBy("token").agg(F.count(F.lit(1)).alias("c"))
    total = tc.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint")).scalar()
    weights = table(spark, root, "model_weights").select("model_name", "version", "token")
    versions = weights.select("model_name", "version").distinct()
    known = weights.join(tc, "token").groupBy("model_name", "version").agg(F.sum("c").alias("n_known"))
    out = (versions.join(known, ["model_name", "version"], "left")
           .select("model_name", "version", total.alias("n_tokens"),
                   F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known")))
    out = out.withColumn("coverage", F.coalesce(
        F.try_divide(F.col("n_known").cast("double"), F.col("n_tokens").cast("double")), F.lit(0.0)))
    return round_doubles(out)


def publish_posts_as_messages(spark: SparkSession, root: str, size: int = 3, key: str | None = None,
                              query: str = "corpus", output: str | None = None) -> DataFrame:
    """Corpus rows in post order packed into messages of ``size`` records; written to a sink folder."""
    p = table(spark, root, "labelled_posts").select("post_id", "text")
    indexed = sampling.with_global_index(p, "post_id")
    grouped = indexed.groupBy((F.col("index") / F.lit(size)).cast("bigint").alias("msg_no")).agg(
        F.array_sort(F.collect_list(F.struct("index", "text"))).alias("_rs"))
    items = F.transform("_rs", lambda r: F.to_json(
        F.struct(r["text"].alias("snippet"), F.lit(query).alias("query")), {"ignoreNullFields": "false"}))
    out = grouped.select("msg_no", F.lit(key).cast("string").alias("key"),
                         F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")).alias("value"))
    path = output or os.path.join(job_folder(spark, "publish"), "outbox")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_texts_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Records and a HyperLogLog estimate (standard error 0.65%) of distinct texts per key."""
    recs = msg.explode_records(_topic(spark, root).where(F.col("topic") == "post-requests"))
    return recs.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("text", 14)).alias("distinct_texts"))


def approx_top_tokens(spark: SparkSession, root: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Heaviest request tokens with estimated counts, from a sketch that tracks ``tracked`` items."""
    tokens = _record_tokens(spark, root, stop_words(spark, root))
    top = tokens.agg(F.expr(f"approx_top_k(token, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("token", "n").withColumn("n", F.col("n").cast("bigint"))


def approx_score_quantiles(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL) -> DataFrame:
    """Median and 90th percentile of record scores per key: the scores at the nearest ranks.

    Ranks come from one range-partitioned index over key and score, so a key
    with a large share of the records is spread over many tasks.
    """
    s = _scored_records(spark, root, model, topic="post-requests")
    place = F.struct(F.col("key"), F.col("score"), *[F.col(c) for c in RECORD_ID])
    ranked = sampling.with_global_index(s.select("key", "score", place.alias("_place")), "_place")
    first = ranked.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("index").alias("first"))
    at = lambda q: F.greatest(F.lit(1), F.floor(F.col("n") * q + 0.5)) == F.col("index") - F.col("first") + 1
    found = (ranked.withColumnRenamed("key", "_key").join(first, F.col("_key").eqNullSafe(F.col("key")))
             .where(at(0.5) | at(0.9)))
    return found.groupBy("key", "n").agg(F.max(F.when(at(0.5), F.col("score"))).alias("p50"),
                                         F.max(F.when(at(0.9), F.col("score"))).alias("p90"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEDUPE_REDELIVERED_MESSAGES_SQL = """SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages"""


def label_drift_by_day(spark: SparkSession, root: str, model: tuple[str, int] = DEFAULT_MODEL) -> DataFrame:
    """Per topic and UTC day of the message timestamp: scored records and their label shares.

    A monitoring report: a shift in the shares from one day to the next hints
    at drift in the incoming posts or a problem with the model version.
    """
    m = registry(spark, root).load(*model)
    recs = msg.explode_records(_topic(spark, root), extra=["timestamp"])
    s = bayes.score_texts(recs, RECORD_ID + ["timestamp"], "text", m, stop_words(spark, root))
    lab = s.withColumn("label", polarity_label("score"))
    n = F.count(F.lit(1))
    out = lab.groupBy("topic", utc_day("timestamp").alias("day")).agg(
        n.alias("n_records"), F.count_distinct("partition", "offset").alias("n_messages"),
        *_shares(F.col("label"), n))
    return round_doubles(out)

_TEXT_TYPES_SQL = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

_PARSED_CTES = f"""m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS v
  FROM topic_messages),
e AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') END AS elems FROM m),
t AS (
  SELECT topic, "partition", "offset", v, elems,
    list_transform(elems, lambda x: json_type(x)) AS types,
    CASE WHEN topic = 'relay-requests' THEN list_transform(elems, lambda x: json_type(x, '$.text'))
         ELSE list_transform(elems, lambda x: json_type(x, '$.snippet')) END AS ftypes
  FROM e),
r AS (
  SELECT topic, "partition", "offset", elems,
    CASE WHEN v IS NULL THEN 'null'
         WHEN NOT json_valid(v) THEN 'malformed'
         WHEN json_type(v) <> 'ARRAY' THEN 'not_array'
         WHEN len(elems) = 0 THEN 'empty'
         WHEN list_bool_or(list_transform(types, lambda x: x NOT IN ('OBJECT', 'NULL'))) THEN 'malformed'
         WHEN list_bool_or(list_transform(ftypes, lambda x: x IS NULL OR x NOT IN {_TEXT_TYPES_SQL})) THEN 'missing_text'
    END AS reason
  FROM t)"""

SPLIT_INVALID_MESSAGES_SQL = f"""WITH {_PARSED_CTES}
SELECT topic, "partition", "offset", reason IS NULL AS valid, reason FROM r"""

# Valid records with their text, and their serve model-token occurrences (needs ``sw``).
RECORD_TEXT_CTES = f"""{_PARSED_CTES},
recs AS (
  SELECT topic, "partition", "offset", unnest(generate_series(0, len(elems) - 1)) AS pos, unnest(elems) AS x
  FROM r WHERE reason IS NULL),
texts AS (
  SELECT topic, "partition", "offset", pos,
    CASE WHEN topic = 'relay-requests' THEN json_extract_string(x, '$.text')
         ELSE json_extract_string(x, '$.snippet') END AS text
  FROM recs),
toks AS (SELECT topic, "partition", "offset", pos, unnest({_q.model_tokens_sql('text', 'serve')}) AS token
         FROM texts, sw)"""

LABEL_SHARES_SQL = f"""WITH {_q.STOP_CTE}, {_q.model_cte()}, {RECORD_TEXT_CTES},
sums AS (SELECT topic, "partition", "offset", pos, sum(mw.weight) AS s
         FROM toks JOIN mw ON toks.token = mw.token GROUP BY ALL),
lab AS (
  SELECT texts.topic, texts."partition", texts."offset",
    {_q.polarity_sql('(SELECT logprior FROM mv) + coalesce(sums.s, 0.0)')} AS label
  FROM texts LEFT JOIN sums ON texts.topic = sums.topic AND texts."partition" = sums."partition"
    AND texts."offset" = sums."offset" AND texts.pos = sums.pos)
SELECT topic, "partition", "offset", count(*) AS n,
  round(count_if(label = 1) / count(*), 6) AS positive, round(count_if(label = 0) / count(*), 6) AS neutral,
  round(count_if(label = -1) / count(*), 6) AS negative
FROM lab
GROUP BY topic, "partition", "offset"
"""

VOCABULARY_COVERAGE_SQL = f"""WITH {_q.STOP_CTE}, {RECORD_TEXT_CTES},
tc AS (SELECT token, count(*) AS c FROM toks GROUP BY token),
total AS (SELECT coalesce(sum(c), 0) AS n FROM tc),
vers AS (SELECT DISTINCT model_name, version FROM model_weights),
known AS (SELECT w.model_name, w.version, sum(tc.c) AS k FROM model_weights w JOIN tc ON w.token = tc.token
          GROUP BY w.model_name, w.version)
SELECT vers.model_name, vers.version, CAST((SELECT n FROM total) AS BIGINT) AS n_tokens,
  CAST(coalesce(known.k, 0) AS BIGINT) AS n_known,
  round({_q.ratio_sql('coalesce(known.k, 0)', '(SELECT n FROM total)')}, 6) AS coverage
FROM vers LEFT JOIN known ON vers.model_name = known.model_name AND vers.version = known.version"""
