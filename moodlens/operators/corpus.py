"""Labelled corpus: validation, quarantine and label remapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import remap_label

# Raw labels a training row may carry: -1 and 0 are the negative class, 1 positive.
TRAINABLE_LABELS = [-1, 0, 1]


def validate_corpus(posts: DataFrame) -> DataFrame:
    """One row per input row: post_id, text, class and reason.

    reason is ``missing_text``, ``missing_label`` or ``unknown_label`` for rows
    that cannot be trained on (class null), else null with class 0 or 1.
    Empty or blank text is valid.
    """
    label = F.col("label")
    reason = (F.when(F.col("text").isNull(), F.lit("missing_text"))
              .when(label.isNull(), F.lit("missing_label"))
              .when(~label.isin(TRAINABLE_LABELS), F.lit("unknown_label")))
    return posts.select(
        "post_id", "text",
        F.when(reason.isNull(), remap_label(label)).cast("int").alias("class"),
        reason.alias("reason"),
    )


def valid_rows(posts: DataFrame) -> DataFrame:
    """The trainable rows (post_id, text, class); copies are kept."""
    return validate_corpus(posts).where(F.col("reason").isNull()).drop("reason")


def remap_labels(posts: DataFrame) -> DataFrame:
    """post_id, label as stored and class (-1 becomes 0, anything else unchanged)."""
    return posts.select("post_id", "label", remap_label("label").alias("class"))


def conflicting_texts(valid: DataFrame) -> DataFrame:
    """Texts that occur under both classes, with row, class and id counts.

    Texts compare exactly; empty and blank texts are left out.
    """
    rows = valid.where(F.trim(F.regexp_replace("text", r"[\t-\r\x1c-\x1f\x85\p{Z}]", "")) != "")
    return (rows.groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("class") == 1).alias("n_pos"),
                 F.count_if(F.col("class") == 0).alias("n_neg"),
                 F.count_distinct("post_id").alias("n_ids"))
            .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)))
