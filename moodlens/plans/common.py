"""Shared pieces of the end-to-end jobs: inputs, defaults and output shaping."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.operators.common import column_values
from moodlens.sources.store import ModelStore
from moodlens.sources.tables import table

# The model every scoring job uses unless told otherwise.
DEFAULT_MODEL = ("polarity-nb", 3)


def stop_words(spark: SparkSession, root: str) -> list[str]:
    """The stop-word list (a parameter table)."""
    return column_values(table(spark, root, "stop_words"), "word")


def registry(spark: SparkSession, root: str, store: str | None = None) -> ModelStore:
    """The model store in folder ``store``, or the one formed by the tables under ``root``."""
    return ModelStore.at(spark, store) if store else ModelStore.from_tables(spark, root)


def set_aside_rejected(checked: DataFrame, quarantine: str) -> DataFrame:
    """Write the rows that have a reason to this run's part of the quarantine table; return the valid ones."""
    (checked.where(F.col("reason").isNotNull())
     .write.parquet(os.path.join(quarantine, f"run={uuid.uuid4().hex}")))
    return checked.where(F.col("reason").isNull()).drop("reason")


def round_doubles(df: DataFrame, digits: int = 6) -> DataFrame:
    """Round every double column of a report to ``digits`` places."""
    cols = [F.round(F.col(f.name), digits).alias(f.name) if isinstance(f.dataType, T.DoubleType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)
