"""Small shared helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of one column of a parameter table, such as a word list."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
