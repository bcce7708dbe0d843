"""Readers for the standard input tables, with their declared schemas.

Every table is one Parquet dataset named ``<root>/<name>.parquet``. Reading
goes through :func:`table` so that column pruning and filter pushdown reach the
Parquet scan; no job reads columns it does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABELLED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

THAI_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("logprior", T.DoubleType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("stage", T.StringType()),
    T.StructField("params", T.StringType()),
])

MODEL_WEIGHTS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

LLM_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("backend", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("latency_ms", T.IntegerType()),
])

CLASSIFIER_LOGITS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("scored_at", T.TimestampType()),
])

POST_VECTORS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

WORDS = T.StructType([T.StructField("word", T.StringType())])

EVAL_POSTS = T.StructType([T.StructField("post_id", T.LongType())])

THAI_LABELS = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("label", T.IntegerType())])

SCHEMAS = {
    "eval_posts": EVAL_POSTS,
    "thai_labels": THAI_LABELS,
    "labelled_posts": LABELLED_POSTS,
    "topic_messages": TOPIC_MESSAGES,
    "thai_posts": THAI_POSTS,
    "thai_words": WORDS,
    "stop_words": WORDS,
    "model_versions": MODEL_VERSIONS,
    "model_weights": MODEL_WEIGHTS,
    "llm_replies": LLM_REPLIES,
    "classifier_logits": CLASSIFIER_LOGITS,
    "post_vectors": POST_VECTORS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one standard table under ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
