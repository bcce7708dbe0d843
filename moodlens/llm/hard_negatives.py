"""Hard negatives by threshold joins over norm-pruned inverted indexes.

Vectors are dealt into blocks, and every anchor is put to every block. For a
threshold, a block's index leaves out the last dimensions of each vector as soon
as their norm alone cannot lift a score to the threshold. Anchors add up partial
scores over the indexed dimensions, drop the vectors that the norms of the
remaining dimensions cannot save, and score the rest exactly. An anchor's
threshold starts high and falls until its windows are full or their lower end is
reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.cells import meet
from moodlens.llm.stored import stored
from moodlens.llm.vectors import exact_products, matrices, one_row_per_vector

BLOCK_VECTORS = 8192
_ANCHORS_AT_ONCE = 256
# Dimensions are indexed in groups, so that a posting list is added to all anchors in one product.
_GROUP = 8
# A threshold falls by this factor, and after so many steps to the lower end of the windows.
_FALL, _STEPS = 0.7, 6
# Norms and partial sums are rounded; bounds get this much room.
_ROOM = 1e-9


def _norms_from(vectors: np.ndarray) -> np.ndarray:
    """For every row, the norm of the components from each group of dimensions on; the last column is 0."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], _GROUP), axis=1)
    sums = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([sums, np.zeros((len(vectors), 1))]))


class ThresholdIndex:
    """The vectors of one block, dimensions with the most weight first."""

    def __init__(self, vectors: np.ndarray):
        self.dimensions = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.dimensions]
        self.norms = _norms_from(self.vectors)

    def reaching(self, anchors: np.ndarray, thresholds: np.ndarray) -> Iterator[np.ndarray]:
        """For each anchor, the rows of all vectors that may reach its threshold."""
        anchors = anchors[:, self.dimensions]
        norms = _norms_from(anchors)
        # The weakest demand on a vector's norm among these anchors decides what the index must hold.
        demand = np.min(thresholds / np.maximum(norms[:, 0], 1)) * (1 - _ROOM)
        indexed = (~(self.norms[:, :-1] < demand)).sum(axis=1)
        order = np.argsort(-indexed, kind="stable")
        indexed = indexed[order]
        order = order[: np.count_nonzero(indexed)]
        indexed = indexed[: len(order)]
        partial = np.zeros((len(anchors), len(order)))
        for group in range(self.norms.shape[1] - 1):
            posting = order[: np.searchsorted(-indexed, -group, side="left")]
            held = slice(group * _GROUP, (group + 1) * _GROUP)
            partial[:, : len(posting)] += anchors[:, held] @ self.vectors[posting, held].T
        room = _ROOM * norms[:, :1] * self.norms[order, 0]
        bound = partial + norms[:, indexed] * self.norms[order, indexed] + room
        possible = ~(bound < thresholds[:, None])  # keeps sums too large for a double
        for row in possible:
            yield order[row]


def _fill(index: ThresholdIndex, ids: np.ndarray, labels: np.ndarray, anchors: list[dict], vectors: np.ndarray,
          want: int, same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, window, vector rows, scores) of the best ``want`` vectors of every window.

    An anchor holds its id, label and windows, which are (lowest, highest) scores.
    """
    highest = float(index.norms[:, 0].max()) * np.sqrt((vectors ** 2).sum(axis=1))
    lowest = np.array([float(min(low for low, _ in a["windows"])) for a in anchors])
    tops = np.array([float(max(high for _, high in a["windows"])) for a in anchors])
    start = np.minimum(highest, tops)
    waiting = np.arange(len(anchors))
    for step in range(_STEPS + 1):
        falling = start[waiting] * _FALL ** (step + 1) if step < _STEPS else np.full(len(waiting), -np.inf)
        thresholds = np.maximum(falling, lowest[waiting])
        unfilled = []
        for at, threshold, rows in zip(waiting, thresholds, index.reaching(vectors[waiting], thresholds)):
            anchor = anchors[at]
            rows = rows[((labels[rows] == anchor["label"]) == same_label) & (ids[rows] != anchor["vec_id"])]
            scores = exact_products(index.vectors[rows], vectors[at][index.dimensions])
            reached = scores >= threshold
            rows, scores = rows[reached], scores[reached]
            best = np.lexsort((ids[rows], ~scores))  # ~x falls as x rises, without overflow
            rows, scores = rows[best], scores[best]
            inside = [np.flatnonzero((scores >= low) & (scores <= high))[:want] for low, high in anchor["windows"]]
            if all(len(found) == want or threshold <= low for found, (low, _) in zip(inside, anchor["windows"])):
                for window, found in enumerate(inside):
                    yield at, window, rows[found], scores[found]
            else:
                unfilled.append(at)
        waiting = np.array(unfilled, int)
        if not len(waiting):
            return


def _search(want: int, same_label: bool, shares: tuple[int, int] | None):
    """Search one block for one part of the anchors; ``shares`` bounds scores in percent of the positive's."""
    everything = [(np.iinfo(np.int64).min, np.iinfo(np.int64).max)]

    def windows(positives: list[dict]) -> list[tuple[int, int]]:
        return [(-(-shares[0] * p["score"] // 100), shares[1] * p["score"] // 100) for p in positives]

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "window", "vec_id", "score")}
        if not (block.num_rows and asked.num_rows):  # such a side has no columns
            return pa.table({name: pa.array([], pa.int64()) for name in out})
        ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
        anchors = asked.drop_columns(["vector"]).to_pylist()
        for anchor in anchors:
            anchor["windows"] = everything if shares is None else windows(anchor["positives"])
        asked_by_width = matrices(asked)
        for width, (rows, vectors) in matrices(block).items():
            if width not in asked_by_width:
                continue
            with np.errstate(over="ignore", invalid="ignore"):
                index = ThresholdIndex(vectors)
                members, matrix = asked_by_width[width]
                for at in range(0, len(members), _ANCHORS_AT_ONCE):
                    part = [anchors[i] for i in members[at: at + _ANCHORS_AT_ONCE]]
                    for i, window, found, scores in _fill(index, ids[rows], labels[rows], part,
                                                          matrix[at: at + _ANCHORS_AT_ONCE], want, same_label):
                        out["anchor_id"] += [part[i]["vec_id"]] * len(found)
                        out["window"] += [window] * len(found)
                        out["vec_id"] += ids[rows][found].tolist()
                        out["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        min_share: int = 50, max_share: int = 95, scale: int = 256) -> DataFrame:
    """Vectors of another label that score almost as high as an anchor's best vectors of its own.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label`` (int); ``is_anchor`` marks the anchors. A score is the inner
    product of components floor(scale * x); higher scores come first, ties by
    smaller vec_id. An anchor's positives are its first ``positives`` other rows
    of its label. For each of them, the result holds the first ``negatives`` rows
    of other labels that score between ``min_share`` and ``max_share`` percent
    of the positive: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Fewer are all returned; a positive that
    scores below 0 has none.

    Rows with a null id or label, or a vector that is null, empty or holds a
    null or non-finite component take no part. Only vectors of equal length are
    compared, a repeated vec_id counts once, other columns are ignored, and an
    empty table gives an empty result. Scores beyond 64 bits count as the
    nearest long.
    """
    ready = stored(one_row_per_vector(vectors.where("label is not null"), scale, F.col("label").cast("long"),
                                      is_anchor.alias("asked")), "labelled-vectors")
    blocks, packs = (max(1, -(-n // BLOCK_VECTORS)) for n in ready.agg(F.count("*"), F.count_if("asked")).first())
    candidates, anchors = ready.drop("asked"), ready.where("asked").drop("asked")
    schema = "anchor_id long, window long, vec_id long, score long"

    def first(found: DataFrame, keep: int, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    own = first(meet(candidates, "vec_id", blocks, anchors, "vec_id", packs)
                .applyInArrow(_search(positives, True, None), schema), positives, "anchor_id")
    own = stored(own.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
                                              .alias("positives")), "positives")
    asked = anchors.join(own.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    other = first(meet(candidates, "vec_id", blocks, asked, "vec_id", packs)
                  .applyInArrow(_search(negatives, False, (min_share, max_share)), schema), negatives,
                  "anchor_id", "window")
    return (other.withColumnRenamed("score", "negative_score").join(own, "anchor_id")
            .withColumn("positive", F.get("positives", F.col("window").cast("int")))
            .select("anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank",
                    F.col("vec_id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                    "negative_score"))
