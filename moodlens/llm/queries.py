"""Corpus-preparation jobs over the standard tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import (html_extraction, importance_resampling, language_id, lexical_search, packing,
                          piece_tokenizer, quality_rules, sharding, suffix_dedup, topk_search)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into power-of-two training sequences, with a checksum of each one's ids."""
    return packing.pack_documents(_table(spark, root, "documents"), encode_special_tokens=False).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are removed."""
    return suffix_dedup.remove_repeated_strings(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Base counts, tokenizer fertility and verdict of every document."""
    return quality_rules.score_quality(_table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document and the text they decode to."""
    return piece_tokenizer.decode_documents(piece_tokenizer.encode_documents(_table(spark, root, "documents")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.identify_languages(_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The draw of documents that resemble those labelled as good."""
    labelled = _table(spark, root, "labels").selectExpr("doc_id", "quality = 1 and toxic = 0 as good")
    return importance_resampling.resample(_table(spark, root, "documents"), labelled.where("good"),
                                          importance_resampling.good_share(labelled))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return (html_extraction.extract_main_text(_table(spark, root, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return topk_search.search_top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_by_item(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that score highest for every benchmark item."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes, with a checksum of its text."""
    return sharding.shard_documents(_table(spark, root, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
