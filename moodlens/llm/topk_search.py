"""Exact top-k inner-product search over an impact-ordered index.

Vectors are dealt into blocks. A block's index holds its components in
segments of descending quantised impact (the power of two below their size).
Queries add up one segment after the other, all candidates at once. What the
remaining segments can still add to a score is bounded by the product of the
norms; once that bound proves all but a few candidates out of the top k, the
rest are scored exactly. Without proof, every segment is processed and the
scores are exact anyway.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.vectors import exact_products

BLOCK_VECTORS = 4096
_QUERIES_AT_ONCE = 256
# Sums and norms are rounded; bounds get this share more.
_ROOM = 1e-9


def _quantise(scale: int):
    """Vectors as whole numbers in little-endian doubles; those with a null or non-finite component are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, flags = [], [], []
            for vec_id, vector, asked in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                values = vector.values
                if vec_id is None or values is None or values.null_count:
                    continue
                x = np.floor(scale * values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(x).all():
                    ids.append(vec_id)
                    vectors.append(x.astype("<f8").tobytes())
                    flags.append(bool(asked))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(vectors, pa.binary()), pa.array(flags, pa.bool_())],
                names=["vec_id", "vector", "asked"])
    return run


class ImpactIndex:
    """Components of a block of vectors in segments of descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        impact = np.frexp(np.abs(self.vectors))[1]
        self.segments = []
        for level in np.unique(impact[self.vectors != 0])[::-1]:
            segment = np.where(impact == level, self.vectors, 0.0)
            rest = np.sqrt((np.where(impact < level, self.vectors, 0.0) ** 2).sum(axis=1))
            self.segments.append((segment.T.copy(), rest))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, candidate ids, exact scores) of each query's best k, ties to the smaller id."""
        queries = queries.astype(np.float64)
        norms = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        whole = np.sqrt((self.vectors ** 2).sum(axis=1))
        own = self.ids[None, :] == query_ids[:, None]
        scores = np.where(own, -np.inf, 0.0)
        keep = min(k, len(self.ids)) - 1
        possible = ~own
        for segment, rest in self.segments:
            scores += queries @ segment
            slack = norms * (rest + _ROOM * whole) + 1
            kth = -np.partition(-(scores - slack), keep, axis=1)[:, keep: keep + 1]
            possible = (scores + slack >= kth) & ~own
            if possible.sum() <= 4 * k * len(queries):
                break
        for i, query_id in enumerate(query_ids):
            member = np.flatnonzero(possible[i])
            exact = exact_products(self.vectors[member], queries[i])
            best = np.argsort(~exact, kind="stable")[:k]  # ~x falls as x rises, without overflow
            yield query_id, self.ids[member[best]], exact[best]


def _search_blocks(k: int):
    """Rows arrive sorted by block and width, a block's candidates before the queries put to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, index, held = None, None, []
        for batch in batches:
            blocks, widths, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            ids, vectors = batch.column(3).to_numpy(), batch.column(4).to_pylist()
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(widths) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(ids))):
                if a == b:
                    continue
                if key != (blocks[a], widths[a]):
                    key, index, held = (blocks[a], widths[a]), None, []
                part = np.frombuffer(b"".join(vectors[a:b]), "<f8").reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids[a:b], part))
                    continue
                if index is None and held:
                    index, held = ImpactIndex(*(np.concatenate(x) for x in zip(*held))), []
                if index is None:
                    continue
                for at in range(0, b - a, _QUERIES_AT_ONCE):
                    found = list(index.search(ids[a:b][at: at + _QUERIES_AT_ONCE], part[at: at + _QUERIES_AT_ONCE], k))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([q for q, *_ in found], [len(c) for _, c, _ in found]), pa.int64()),
                        pa.array(np.concatenate([c for _, c, _ in found]), pa.int64()),
                        pa.array(np.concatenate([s for *_, s in found]).tolist(), pa.int64())],
                        names=["query_id", "vec_id", "score"])
    return run


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for every query vector.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    ``is_query`` marks the rows to search for, all rows but a query's own are
    its candidates. Components count as floor(scale * x). Returns query_id,
    rank (from 1), vec_id and score (long); ties go to the smaller vec_id, and
    fewer than k candidates are all returned. Vectors that are null or hold a
    null or non-finite component take no part; only vectors of equal length
    are compared. Rows that repeat a vec_id count once, other columns are ignored,
    an empty table gives an empty result, and a score beyond 64 bits counts as the
    nearest long.
    """
    ready = (vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asked"))
             .mapInArrow(_quantise(scale), "vec_id long, vector binary, asked boolean")
             .dropDuplicates(["vec_id"]))
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    width = F.length("vector").alias("width")
    candidates = ready.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), width,
                              F.lit(False).alias("asks"), "vec_id", "vector")
    queries = ready.where("asked").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
                                          .alias("block"), width, F.lit(True).alias("asks"), "vec_id", "vector")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (candidates.unionByName(queries).where("width > 0")
            .repartition(blocks, "block").sortWithinPartitions("block", "width", "asks")
            .mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
