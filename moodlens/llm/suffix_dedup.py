"""Removal of long strings that already occur earlier in the corpus.

Every byte covered by a string of ``min_length`` bytes that also starts earlier
(in a document with a smaller id, or further left in the same document) is
removed. The repeated strings are found with a family of suffix arrays:

1. Of the ``min_length - k + 1`` k-byte strings inside each window of
   ``min_length`` bytes, the one with the smallest hash is the window's anchor.
   Equal windows have equal anchors, so suffixes need comparing only where
   their anchors are equal. Neighbouring windows share an anchor; they form a
   region, and about one byte in 35 starts one.
2. Regions are shuffled by anchor. A region whose whole content occurred before
   is a repeat as it stands. Anchors that occur once are dropped: most text
   ends here, after one narrow row per region.
3. What is left are anchors with several different surroundings, the ends of
   repeated passages. Their bytes are fetched, and each task keeps a
   logarithmic family of suffix arrays over its anchors: a new batch gets a
   sorted suffix array, is merge-scanned against the existing levels, and
   levels of equal size merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.batches import byte_column, chunks
from moodlens.llm.rolling import SliceHasher, mix, sliding_min
from moodlens.llm.stored import stored

MIN_LENGTH = 100
# The strings around an anchor met in more surroundings than this are spread over tasks one by one.
HOT_SURROUNDINGS = 1000
_FLUSH_ROWS = 20_000
_FIELD = 10  # bits for each of a region's anchor offset and window count, packed below its start
_PLACE = np.uint64((1 << 24) - 1)

_REGIONS = "anchor long, content long, doc_id long, place long"


def _anchor_length(min_length: int) -> int:
    return max(1, min_length // 3)


def _regions(data: np.ndarray, offsets: np.ndarray, min_length: int):
    """Regions of one chunk: row, anchor hash, content hash, start, anchor offset, window count."""
    k = _anchor_length(min_length)
    hasher = SliceHasher(data)
    grams = hasher.grams(k)
    width = min_length - k + 1
    if len(data) <= int(_PLACE):
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchor_of = (sliding_min(ranked, width) & _PLACE).astype(np.int64)
    else:
        anchor_of = _anchors_of_long_text(grams, width)
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)[: len(anchor_of)]
    start = np.flatnonzero(np.arange(len(anchor_of)) + min_length <= offsets[1:][row])
    anchor, row = anchor_of[start], row[start]
    if not len(start):
        return [np.zeros(0, np.int64)] * 6
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
    count = np.diff(np.append(new, len(start)))
    start, anchor, row = start[new], anchor[new], row[new]
    content = hasher.slices(start, start + count - 1 + min_length)
    return row, grams[anchor], content, start - offsets[row], anchor - start, count


def _anchors_of_long_text(grams: np.ndarray, width: int) -> np.ndarray:
    """The anchors of one very long text, in overlapping pieces that fit the packed positions."""
    step, found = int(_PLACE) - width, []
    for at in range(0, max(len(grams) - width + 1, 0), step):
        part = grams[at: at + step + width - 1]
        ranked = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        found.append((sliding_min(ranked, width) & _PLACE).astype(np.int64) + at)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _find_regions(min_length: int):
    """Map side: regions of each batch, repeats within the batch already settled.

    A settled span has no windows of its own (count 0) and carries its length
    as content, under a random anchor, so no hot anchor sends more than one row
    per distinct content and batch into the shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _settled_regions(batch, min_length)
    return run


def _settled_regions(batch: pa.RecordBatch, min_length: int) -> list[pa.RecordBatch]:
    """The regions of one batch; a function of its own, so that its arrays go before the next batch comes."""
    data, offsets = byte_column(batch, "text")
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    parts = []
    for a, b in chunks(offsets):
        row, anchor, content, start, inside, count = _regions(
            data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], min_length)
        parts.append((ids[row + a], anchor.astype(np.uint64), content.astype(np.uint64),
                      (start << 2 * _FIELD) | (inside << _FIELD) | count))
    if not parts:
        return []
    columns = [np.concatenate(x) for x in zip(*parts)]
    del parts
    order = np.lexsort((columns[3], columns[0], columns[1] ^ (columns[2] << np.uint64(1))))
    for i, column in enumerate(columns):
        columns[i] = column[order]
    del order, column
    doc, anchor, content, place = columns
    same = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]))
    copy = np.append(False, (doc[1:] == doc[:-1]) & (place[1:] >> 2 * _FIELD == place[:-1] >> 2 * _FIELD))
    repeat = same & ~copy
    start, count = place[repeat] >> 2 * _FIELD, place[repeat] & (1 << _FIELD) - 1
    first, last = _merged(doc[repeat], start, start + count - 1 + min_length)
    spans = doc[repeat][first], start[first], last
    live = ~same
    anchor = np.append(_signed(anchor[live]), _signed(mix((spans[0] * 31 + spans[1]).astype(np.uint64))))
    return [pa.RecordBatch.from_arrays([
        pa.array(anchor), pa.array(np.append(_signed(content[live]), spans[2] - spans[1])),
        pa.array(np.append(doc[live], spans[0])), pa.array(np.append(place[live], spans[1] << 2 * _FIELD)),
    ], names=["anchor", "content", "doc_id", "place"])]


def _merged(group: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Merge touching spans of each group: (index of each merged span's first row, its end).

    The group and start values at the returned indices belong to the merged spans.
    """
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    if not len(group):
        return order, end
    rank = np.cumsum(np.append(0, group[1:] != group[:-1]))
    room = int(end.max()) + 1
    reach = np.maximum.accumulate(end + rank * room)
    new = np.flatnonzero(np.append(True, (start + rank * room)[1:] > reach[:-1]))
    last = np.append(new[1:], len(group)) - 1
    return order[new], reach[last] - rank[last] * room


class SuffixArrayFamily:
    """Sorted suffix arrays whose sizes grow geometrically, each cut to fixed-width strings."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def scan(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the sorted suffixes match one in any level."""
        found = np.zeros(len(suffixes), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            found |= level[at] == suffixes
        return found

    def add(self, suffixes: np.ndarray) -> None:
        """Add a sorted array as a new level and merge levels until sizes differ by a factor of two."""
        if not len(suffixes):
            return
        self.levels.append(suffixes)
        while len(self.levels) > 1 and 2 * len(self.levels[-1]) > len(self.levels[-2]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)


def _cut_regions(min_length: int):
    """Fetch the bytes of the regions in question; split those of hot anchors into single strings by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for doc, text, regions in zip(*(batch.column(i) for i in range(3))):
                doc, text = doc.as_py(), text.as_py() or b""
                for region in regions.as_py() or ():
                    start, count = region["place"] >> 2 * _FIELD, region["place"] & (1 << _FIELD) - 1
                    if not region["hot"]:
                        rows.append((region["anchor"], doc, start, text[start: start + count - 1 + min_length]))
                    for at in range(start, start + count) if region["hot"] else ():
                        string = text[at: at + min_length]
                        # Equal strings have equal hashes, so they stay together.
                        key = int.from_bytes(blake2b(string, digest_size=8).digest(), signed=True)
                        rows.append((key, doc, at, string))
                    if len(rows) >= _FLUSH_ROWS:
                        yield _as_batch(rows)
                        rows = []
        if rows:
            yield _as_batch(rows)
    return run


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"anchor": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "bytes": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types.values())], names=list(types))


def _match_suffixes(min_length: int):
    """Report every suffix that has an earlier match; rows arrive sorted by anchor, document and start.

    Only suffixes with the same anchor can match, so the family is kept for as
    long as one anchor continues over batches, and starts anew with the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, current, previous = SuffixArrayFamily(), None, (None, None, None)
        for batch in batches:
            data, offsets = byte_column(batch, "bytes")
            anchors, docs, starts = (batch.column(i).to_numpy() for i in range(3))
            counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
            if len(counts):
                # A row stored twice sends its regions twice; the second matches nothing.
                copy = (anchors[1:] == anchors[:-1]) & (docs[1:] == docs[:-1]) & (starts[1:] == starts[:-1])
                counts[np.append((anchors[0], docs[0], starts[0]) == previous, copy)] = 0
                previous = anchors[-1], docs[-1], starts[-1]
            if not counts.sum():
                continue
            row = np.repeat(np.arange(len(counts)), counts)
            step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            windows = np.lib.stride_tricks.sliding_window_view(data, min_length)
            suffixes = np.ascontiguousarray(windows[offsets[row] + step]).view(f"S{min_length}").ravel()
            order = np.argsort(suffixes, kind="stable")
            ranked = suffixes[order]
            first = np.append(True, ranked[1:] != ranked[:-1])
            seen = ~first
            if anchors[0] == current:
                earlier = np.zeros(len(ranked), bool)
                earlier[first] = family.scan(ranked[first])
                seen |= earlier
            else:
                family = SuffixArrayFamily()
            if anchors[-1] != current and anchors[0] != anchors[-1]:
                family = SuffixArrayFamily()
            current = anchors[-1]
            family.add(ranked[~seen & (anchors[row[order]] == current)])
            hit = np.sort(order[seen])
            if not len(hit):
                continue
            doc, start = docs[row[hit]], starts[row[hit]] + step[hit]
            kept, end = _merged(doc, start, start + min_length)
            yield pa.RecordBatch.from_arrays([pa.array(doc[kept]), pa.array(start[kept]), pa.array(end)],
                                             names=["doc_id", "start", "end"])
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the union of each document's spans from its bytes."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, *lists in zip(*(batch.column(n) for n in ("text", "settled", "matched"))):
            text = text.as_py() or b""
            spans = sorted((s["start"], s["end"]) for found in lists for s in found.as_py() or ())
            parts, at, count = [], 0, 0
            for start, end in spans:
                if start > at or not count:
                    parts.append(text[at: start])
                    count += 1
                at = max(at, end)
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            runs.append(count)
        names = [n for n in batch.schema.names if n not in ("text", "settled", "matched")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64())], names=[*names, "kept", "n_removed", "n_spans"])


def remove_repeated_strings(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every string of at least ``min_length`` UTF-8 bytes that occurs earlier.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns doc_id, n_bytes, kept (binary: the remaining bytes, which may begin
    or end inside a character), n_removed and n_spans. A null text counts as
    empty. Rows that repeat a doc_id with the same text count as one document
    and are all returned; rows without a doc_id are returned whole and match
    nothing. An empty table gives an empty result.
    """
    if not 8 <= min_length < 1 << _FIELD:
        raise ValueError(f"min_length must be from 8 to {(1 << _FIELD) - 1}")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    regions = (texts.where(F.col("doc_id").isNotNull() & (F.length("text") >= min_length))
               .mapInArrow(_find_regions(min_length), _REGIONS))
    by_content = Window.partitionBy("anchor", "content")
    by_anchor = Window.partitionBy("anchor")
    count = F.col("place").bitwiseAND((1 << _FIELD) - 1)
    start = F.shiftright("place", 2 * _FIELD)
    settled = F.when(count == 0, F.struct(start.alias("start"), (start + F.col("content")).alias("end"))).when(
        F.col("nth") > 1, F.struct(start.alias("start"), (start + count - 1 + min_length).alias("end")))
    open_region = F.when(
        (count > 0) & (F.col("nth") == 1) & F.col("varies"),
        F.struct("anchor", "place", (F.col("surroundings") > HOT_SURROUNDINGS).alias("hot")))
    found = (regions.repartition("anchor")
             .withColumn("nth", F.rank().over(by_content.orderBy("doc_id", "place")))
             .withColumn("varies", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
             .withColumn("surroundings", F.count("*").over(by_anchor))
             .select("doc_id", settled.alias("settled"), open_region.alias("open"))
             .where("settled is not null or open is not null")
             .groupBy("doc_id").agg(F.collect_list("settled").alias("settled"), F.collect_set("open").alias("open")))
    found = stored(found, "repeats")

    # Both joins below read the documents through the same exchange.
    texts = texts.repartition("doc_id")
    matched = (texts.join(found.where(F.size("open") > 0).select("doc_id", "open"), "doc_id", "left")
               .where("open is not null").select("doc_id", "text", "open")
               .mapInArrow(_cut_regions(min_length), "anchor long, doc_id long, start long, bytes binary")
               .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
               .mapInArrow(_match_suffixes(min_length), "doc_id long, start long, end long")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("matched")))
    return (texts.join(found.select("doc_id", "settled"), "doc_id", "left").join(matched, "doc_id", "left")
            .select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "text", "settled", "matched")
            .mapInArrow(_cut_out, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long"))
