"""A keyed table that keeps the latest classifier label per (post_id, model_name).

Plain Parquet has no MERGE, so each merge writes a complete new snapshot of
the table as a committed piece; readers use the highest committed snapshot. A
failed merge leaves the previous snapshot current, and re-running it writes a
fresh one. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.labels import argmax_label
from moodlens.sources.committed import CommittedFolders

KEY = ["post_id", "model_name"]
SCHEMA = "post_id bigint, model_name string, scored_at timestamp, label int, n_scores bigint"


def _latest(rows: DataFrame) -> DataFrame:
    """One row per key: the latest scored_at wins, then the larger label (null lowest)."""
    order = F.struct(F.col("scored_at"), F.coalesce(F.col("label"), F.lit(-1)))
    return rows.groupBy(*KEY).agg(
        F.max_by(F.struct("scored_at", "label"), order).alias("_best"),
        F.sum("n_scores").alias("n_scores")).select(
        *KEY, "_best.scored_at", "_best.label", F.col("n_scores").cast("bigint").alias("n_scores"))


def _labelled(outputs: DataFrame) -> DataFrame:
    return outputs.select(*KEY, "scored_at", argmax_label(F.col("logits")).alias("label"),
                          F.lit(1).cast("bigint").alias("n_scores"))


def latest_labels(outputs: DataFrame) -> DataFrame:
    """The latest label of every (post_id, model_name) among classifier outputs."""
    return _latest(_labelled(outputs))


class LatestLabelTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = CommittedFolders(path, "snapshot int")

    def current_snapshot(self) -> int | None:
        row = self.snapshots.commits(self.spark).agg(F.max("snapshot").alias("s")).first()
        return None if row is None or row["s"] is None else int(row["s"])

    def read(self) -> DataFrame:
        s = self.current_snapshot()
        if s is None:
            return self.spark.createDataFrame([], SCHEMA)
        return self.snapshots.read(self.spark, SCHEMA, where=F.col("snapshot") == s).drop("snapshot")

    def merge(self, outputs: DataFrame) -> int:
        """Merge classifier outputs (post_id, model_name, logits, scored_at); return the new snapshot."""
        batch = _labelled(outputs)
        current = self.current_snapshot()
        rows = batch if current is None else self.read().unionByName(batch)
        nxt = 1 if current is None else current + 1
        self.snapshots.write(_latest(rows), snapshot=nxt)
        return nxt
