"""Shards of near-equal bytes by histogram sort.

Every document gets a key: a hash of its text, then a hash of its id, so that
equal texts lie side by side. The bytes below candidate boundaries are counted
exactly over all partitions; around each target that no candidate meets yet,
finer candidates follow. Once every boundary stands, the documents are exchanged
once. The counts also give the number of rows before each boundary, so that rows
get gapless slots without another pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.stored import stored

# The last bits of a key come from the document's id, the others from its text.
_ID_BITS = 24
# Candidates a round for each boundary that is still open.
_PROBES = 16
# Tasks sort shards in pieces, whose own boundaries may be this far off, as a share of a piece.
_PIECE_TOLERANCE = 0.1


def _count_between(probes: np.ndarray):
    """Per batch: bytes, rows, lowest and highest key between each two neighbouring probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.argsort(keys, kind="stable")
            keys, sizes = keys[order], sizes[order]
            buckets, first = np.unique(np.searchsorted(probes, keys, side="right"), return_index=True)
            last = np.append(first[1:], len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (buckets, np.add.reduceat(sizes, first), last - first,
                                                   keys[first], keys[last - 1])],
                names=["bucket", "bytes", "n", "low", "high"])
    return run


def _candidates(low: int, high: int, wanted: int) -> list[int]:
    """About ``wanted`` boundaries that part the keys from ``low`` to ``high``, and the two around them.

    They lie between texts as long as there are several.
    """
    step = 1 << _ID_BITS if low >> _ID_BITS != high >> _ID_BITS else 1
    first, last = low // step + 1, high // step
    count = min(wanted, last - first + 1)
    inner = [(first + (last - first) * i // max(1, count - 1)) * step for i in range(count)]
    return [low, *inner, min(high + 1, np.iinfo(np.int64).max)]


def find_boundaries(keys: DataFrame, targets: list[float], tolerances: list[float]) -> list[tuple[int, int]]:
    """(key, rows below it) whose bytes below come within ``tolerances`` of ``targets``, or as near as rows allow.

    ``keys`` holds key and size (long) of every row. The driver keeps a few
    numbers per target.
    """
    total = keys.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).first()
    # A boundary lies between two known ones, given as (bytes below, key, rows below).
    start, end = (0, total[0], 0), (total[2], total[1] + 1, total[3])
    found: dict[int, tuple] = {}
    open_between = {(total[0], total[1], start, end): list(range(len(targets)))}
    while open_between:
        probes = np.unique(np.array([p for (low, high, *_), members in open_between.items()
                                     for p in _candidates(low, high, _PROBES * len(members))], np.int64))
        counts = {row.bucket: row for row in
                  keys.mapInArrow(_count_between(probes), "bucket long, bytes long, n long, low long, high long")
                  .groupBy("bucket").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"), F.min("low").alias("low"),
                                         F.max("high").alias("high")).collect()}
        filled = sorted(counts)
        below, edges = 0, []
        rows = 0
        for bucket in filled:
            edges.append((below, int(probes[bucket - 1]) if bucket else total[0], rows))
            below, rows = below + counts[bucket].bytes, rows + counts[bucket].n
        edges.append(end)
        upper = np.array([edge[0] for edge in edges[1:]])
        still_open = defaultdict(list)
        for member in (m for members in open_between.values() for m in members):
            at = min(int(np.searchsorted(upper, targets[member])), len(filled) - 1)
            near = min(edges[at], edges[at + 1], key=lambda edge: abs(edge[0] - targets[member]))
            low, high = counts[filled[at]].low, counts[filled[at]].high
            if abs(near[0] - targets[member]) <= tolerances[member] or low == high:
                found[member] = near
            else:
                still_open[low, high, edges[at], edges[at + 1]].append(member)
        open_between = still_open
    return [(found[i][1], found[i][2]) for i in range(len(targets))]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """Deal documents into ``shards`` of near-equal bytes.

    Returns the columns of ``docs`` (which needs doc_id and text) and size (UTF-8
    bytes of the text plus 1), shard (from 0) and slot (gapless from 0 within the
    shard); columns of ``docs`` with these three names are replaced. A shard's
    boundaries are off by at most ``tolerance`` of a shard, or half a document
    where documents are larger. Equal texts stay in one shard, unless that
    would break the tolerance. A null text counts as no bytes, an empty table
    gives an empty result, and rows that repeat id and text stay together.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    key = F.xxhash64("text").bitwiseAND(F.lit(-1 << _ID_BITS)).bitwiseOR(
        F.xxhash64("doc_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1)))
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    # Every shuffle partition gets a piece of a shard to sort.
    pieces = max(1, -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards))
    parts = shards * pieces
    boundaries = find_boundaries(
        keys, [total * i / parts for i in range(1, parts)],
        [total / shards * tolerance if i % pieces == 0 else total / parts * _PIECE_TOLERANCE
         for i in range(1, parts)]) if total else []
    splitters = np.array([k for k, _ in boundaries], np.int64)
    before = np.array([0] + [n for _, n in boundaries], np.int64)
    before -= np.repeat(before[::pieces], pieces)[: len(before)]

    @F.pandas_udf("part int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(splitters, key.to_numpy(), side="right")
        return pd.DataFrame({"part": part.astype(np.int32), "before": before[part]})

    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    in_part = Window.partitionBy("place.part").orderBy("key", "row.doc_id")
    return (docs.select(F.struct(*kept).alias("row"), size.alias("size"), key.alias("key"))
            .withColumn("place", place("key"))
            .withColumn("slot", F.col("place.before") + F.row_number().over(in_part) - 1)
            .select("row.*", "size", F.floor(F.col("place.part") / pieces).cast("int").alias("shard"), "slot"))
