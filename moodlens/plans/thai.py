"""Thai post segmentation with the supplied word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import clean_text
from moodlens.functions.thai import segment_column
from moodlens.operators.common import column_values
from moodlens.sources.tables import table


def segment_thai_posts(spark: SparkSession, root: str, keep_whitespace: bool = False) -> DataFrame:
    """post_id, query and the tokens of the thai-profile-cleaned snippet (null snippet gives null)."""
    words = column_values(table(spark, root, "thai_words"), "word")
    bc = spark.sparkContext.broadcast(words)
    posts = table(spark, root, "thai_posts")
    return posts.select("post_id", "query",
                        segment_column(clean_text(F.col("snippet"), "thai"), bc, keep_whitespace).alias("tokens"))
