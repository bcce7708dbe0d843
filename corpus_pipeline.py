"""From raw documents to training sequences.

Each stage takes (spark, docs, root) and returns what it keeps, with the columns
of ``documents``; the last returns the packed sequences. Between stages the
documents are written as Parquet under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.jaccard_join import link_near_duplicates
from moodlens.llm.language_id import UNDETERMINED, identify_languages
from moodlens.llm.packing import pack_documents
from moodlens.llm.quality_rules import score_quality
from moodlens.llm.stored import stored
from moodlens.llm.suffix_dedup import remove_repeated_strings
from moodlens.operators.messages import decode_utf8

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Below this probability a language is a guess.
MIN_LANGUAGE_SCORE = 0.5
# From this probability on, a recognised language outweighs a stored one.
SURE_LANGUAGE_SCORE = 0.9
# As long as 50 words, in scripts that put no spaces between words.
MIN_UNSPACED_CHARS = 100


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, each as often as it is stored; rows without a doc_id or text go.

    Texts in scripts without spaces need a number of characters instead of words.
    """
    kept = score_quality(docs, min_unspaced_chars=MIN_UNSPACED_CHARS).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in a language, that is with at least one letter.

    A recognised language fills a missing ``lang`` and, where it is sure,
    replaces a wrong one; ``lang`` stays null where the language is a guess or no
    document has a label to learn from. Stored languages that the model does not
    recognise in most of their documents, such as very rare ones, are left alone.
    """
    one_language = F.min("lang_pred") == F.max("lang_pred")
    found = stored(identify_languages(docs, F.lit(True))
                   .where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
                   .groupBy("doc_id").agg(F.max("lang_pred").alias("lang_pred"),
                                          ((F.min("score") >= SURE_LANGUAGE_SCORE) & one_language).alias("sure")),
                   "languages")
    recognised = F.count_if(F.col("lang") == F.col("lang_pred"))
    well_known = (docs.select("doc_id", "lang").where("lang is not null").join(found, "doc_id", "left")
                  .groupBy("lang").agg((2 * recognised > F.count("*")).alias("well_known")))
    wrong = F.col("well_known") & F.col("sure")
    # The table of languages has a row each.
    return (docs.select(COLUMNS).where(F.col("text").rlike(r"\p{L}")).join(found, "doc_id", "left")
            .join(F.broadcast(well_known), "lang", "left")
            .withColumn("lang", F.when(wrong, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred")))
            .select(COLUMNS))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each near-duplicate component, once however often it is stored; rows without a doc_id go."""
    first = link_near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(COLUMNS).dropDuplicates(["doc_id"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier; those left blank, or without a text, go.

    Of a character cut in two by a removal, nothing stays.
    """
    cut = (remove_repeated_strings(docs).where("n_removed > 0").dropDuplicates(["doc_id"])
           .select("doc_id", decode_utf8(F.col("kept"), stray="").alias("rest")))
    return (docs.select(COLUMNS).join(cut, "doc_id", "left").withColumn("text", F.coalesce("rest", "text"))
            .where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Power-of-two training sequences of all documents, each with its language; a null text counts as empty.

    Training mixes languages in chosen shares by drawing sequences by ``lang``.
    """
    return pack_documents(docs, encode_special_tokens=False, carried=("lang",))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
