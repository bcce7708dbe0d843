"""Key-addressed table pieces that are replaced for readers without deleting anything.

``write(df, key)`` writes ``df`` to a fresh folder
``<path>/<k1>=<v1>/.../attempt=<id>`` and then appends one row (key, attempt,
sequence) to the commit table ``<path>/_commits``. ``read()`` returns, for
each key, the piece of its newest commit. A piece written again under the
same key (a replayed micro-batch, a re-scored model version) replaces the
earlier one for readers, while the earlier files stay where they are; a write
that fails before its commit row is never read.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_missing_path(e: Exception) -> bool:
    s = str(e)
    return "PATH_NOT_FOUND" in s or "UNABLE_TO_INFER_SCHEMA" in s or "does not exist" in s


class CommittedFolders:
    def __init__(self, path: str, key_schema: str, fmt: str = "parquet", options: dict | None = None):
        self.path = path
        self.key_schema = key_schema
        self.keys = [part.strip().split()[0] for part in key_schema.split(",")]
        self.fmt = fmt
        self.options = options or {}

    def _commits_path(self) -> str:
        return os.path.join(self.path, "_commits")

    def _folder(self, key: dict, attempt: str) -> str:
        parts = [f"{k}={key[k]}" for k in self.keys]
        return os.path.join(self.path, *parts, f"attempt={attempt}")

    def write(self, df: DataFrame, **key) -> str:
        """Write one piece under ``key`` and commit it; return the attempt id."""
        attempt = uuid.uuid4().hex
        (df.write.mode("errorifexists").format(self.fmt).options(**self.options)
         .save(self._folder(key, attempt)))
        spark = df.sparkSession
        row = [tuple(key[k] for k in self.keys) + (attempt, time.time_ns())]
        (spark.createDataFrame(row, f"{self.key_schema}, attempt string, seq bigint")
         .coalesce(1).write.mode("append").parquet(self._commits_path()))
        return attempt

    def commits(self, spark: SparkSession) -> DataFrame:
        """The newest committed attempt of every key."""
        try:
            c = spark.read.schema(f"{self.key_schema}, attempt string, seq bigint").parquet(self._commits_path())
            c.schema  # resolves the path
        except Exception as e:
            if is_missing_path(e):
                return spark.createDataFrame([], f"{self.key_schema}, attempt string")
            raise
        return c.groupBy(*self.keys).agg(F.max_by("attempt", "seq").alias("attempt"))

    def read(self, spark: SparkSession, schema: str, where=None) -> DataFrame:
        """Rows of the newest piece of every key (optionally of keys matching ``where``), with key columns.

        All pieces are listed by partition discovery and joined to the newest
        commit of each key, so the choice of pieces stays distributed however
        many keys (micro-batches, versions, snapshots) the table holds.
        """
        cols = [p.strip().split()[0] for p in schema.split(",")]
        latest = self.commits(spark)
        if where is not None:
            latest = latest.where(where)
        if not latest.take(1):
            return spark.createDataFrame([], f"{self.key_schema}, {schema}").select(*cols, *self.keys)
        full = f"{schema}, {self.key_schema}, attempt string"
        pieces = (spark.read.format(self.fmt).options(**self.options).schema(full)
                  .option("basePath", self.path).load(self.path))
        if where is not None:
            pieces = pieces.where(where)  # prunes the partition folders of other keys
        return pieces.join(latest, [*self.keys, "attempt"], "left_semi").select(*cols, *self.keys)
