"""Vectors of whole numbers, and exact inner products between them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole numbers below this size add up exactly in doubles.
EXACT_BELOW = float(1 << 53)
_LONG = np.iinfo(np.int64)


def whole_numbers(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector is null, empty or holds a null or non-finite component."""
    def usable(x: Column) -> Column:
        x = F.abs(x.cast("double") * scale)
        return x.isNotNull() & ~F.isnan(x) & (x < float("inf"))

    def floored(x: Column) -> Column:
        x = x.cast("double") * scale
        return F.when(F.abs(x) < EXACT_BELOW, F.floor(x).cast("double")).otherwise(x)  # larger doubles are whole

    return F.when((F.size(embedding) > 0) & F.forall(embedding, usable), F.transform(embedding, floored))


def one_row_per_vector(vectors: DataFrame, scale: int, *more: Column) -> DataFrame:
    """vec_id, the vector as whole numbers and ``more`` columns; a repeated vec_id counts once."""
    return (vectors.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), scale).alias("vector"), *more)
            .where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"]))


def matrices(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of a table's vectors, by number of components."""
    column = table.column("vector").combine_chunks()
    widths = column.value_lengths().to_numpy()
    values, ends = column.flatten().to_numpy(), np.cumsum(widths, dtype=np.int64)
    found = {}
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        found[width] = rows, values[(ends[rows] - width)[:, None] + np.arange(width)]
    return found


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The inner product of every row with ``query`` as a long; one beyond 64 bits becomes the nearest long."""
    with np.errstate(over="ignore"):
        if np.abs(vectors).max(initial=0) * np.abs(query).sum() < EXACT_BELOW:
            return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([min(max(sum(int(a) * b for a, b in zip(v, whole)), _LONG.min), _LONG.max) for v in vectors],
                    np.int64)
