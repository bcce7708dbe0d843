"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are estimated, one
from all raw documents and one from documents known to be good. A document's
importance is the ratio of its probabilities under them, and documents are
drawn without replacement in proportion to it by the Gumbel top-k rule: add
Gumbel noise to the log ratio and keep the highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.batches import byte_column, chunks
from moodlens.llm.rolling import mix
from moodlens.llm.shingles import word_hashes
from moodlens.llm.stored import stored

BUCKETS = 10_000
# Good documents that describe the target, at most.
TARGET_SAMPLE = 20_000
# Share of the documents to draw if no labels tell it.
KEEP_SHARE = 0.9
_BINS = 4096


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: first row, each feature's row and bucket."""
    data, offsets = byte_column(batch, "text")
    for a, b in chunks(offsets):
        words, first = word_hashes(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
        row = np.repeat(np.arange(b - a), np.diff(first))
        pair = np.flatnonzero(row[1:] == row[:-1])
        pairs = mix(words[pair] * np.uint64(3) + words[pair + 1])
        buckets = (np.append(words, pairs) % np.uint64(BUCKETS)).astype(np.int64)
        yield a, np.append(row, row[pair]), buckets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for at, row, bucket in _features(batch):
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[good[at + row]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)],
                                     names=["bucket", "raw", "target"])


def _score(log_ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for at, row, bucket in _features(batch):
                part = np.bincount(row, weights=log_ratio[bucket])
                total[at: at + len(part)] += part
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], names=["doc_id", "log_weight"])
    return run


def _cut(scored: DataFrame, keep: int) -> tuple[float, int]:
    """The (draw, tie) pair of the last row kept, narrowed down by counts per bin."""
    low, high = scored.agg(F.min("draw"), F.max("draw")).first()
    inside = scored.select("draw", "tie")
    while True:
        total = inside.count()
        if total <= _BINS or low == high:
            break
        width = (high - low) / _BINS
        if not width or low + width == low:
            break
        bins = {r[0]: r[1:] for r in inside.groupBy(F.least(F.floor((F.col("draw") - low) / width), F.lit(_BINS - 1)))
                .agg(F.count("*"), F.min("draw"), F.max("draw")).collect()}
        for b in sorted(bins, reverse=True):
            count, low, high = bins[b]
            if keep <= count:
                break
            keep -= count
        inside = scored.select("draw", "tie").where(F.col("draw").between(low, high))
    # What is left fits one bin; only equal draws can be more, and they differ by their tie-breaker.
    last = inside.orderBy(F.desc("draw"), "tie").limit(keep).orderBy("draw", F.desc("tie")).first()
    return last["draw"], last["tie"]


def good_share(labelled: DataFrame) -> float:
    """The share of good documents among labelled ones, which is the share worth drawing.

    ``labelled`` needs ``doc_id`` and ``good`` (boolean); a null is no label.
    Without any label it is KEEP_SHARE.
    """
    share = labelled.select("doc_id", "good").distinct().agg(F.avg(F.col("good").cast("double"))).first()[0]
    return KEEP_SHARE if share is None else share


def resample(docs: DataFrame, good: DataFrame, keep_share: float = KEEP_SHARE, seed: int = 0) -> DataFrame:
    """Draw a share of the documents in proportion to their resemblance to good ones.

    ``docs`` needs ``doc_id`` and ``text``; ``good`` lists doc_ids of good
    documents, of which TARGET_SAMPLE at most describe the target. Returns
    doc_id, log_weight, draw (log_weight plus Gumbel noise) and kept. A null or
    empty text has log_weight 0. Without any good document all weights are 0
    and the draw is uniform. Repeated rows share weight and noise. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    target = (good.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE).withColumn("good", F.lit(True)))
    counts = (texts.join(F.broadcast(target), "doc_id", "left").select("doc_id", "text", F.coalesce("good", F.lit(False)))
              .mapInArrow(_count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_raw, in_target in counts:
        raw[bucket], wanted[bucket] = in_raw, in_target
    # The raw model is the prior of the target's, so a feature the target sample lacks tells little.
    common = (raw + 1) / (raw.sum() + BUCKETS)
    ratio = np.log((wanted / common + BUCKETS) / (wanted.sum() + BUCKETS))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(texts.mapInArrow(_score(ratio), "doc_id long, log_weight double")
                    .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
                    .withColumn("tie", F.xxhash64(F.lit(seed + 1), "doc_id")), "resampling")
    total = scored.count()
    keep = round(keep_share * total)
    if not keep:
        kept = F.lit(False)
    else:
        draw, tie = _cut(scored, keep)
        kept = (F.col("draw") > draw) | ((F.col("draw") == draw) & (F.col("tie") <= tie))
    return scored.select("doc_id", "log_weight", "draw", kept.alias("kept"))
