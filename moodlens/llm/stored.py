"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodlens.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and read only the columns they use.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
