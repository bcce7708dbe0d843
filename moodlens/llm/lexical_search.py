"""Exact ranked search over bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms and of the levels their counts
reach. Documents with signatures of one width form blocks, stored by bit:
a slice tells which documents of the block set that bit. For an item, the slices
of its terms overestimate which documents hold a term and how often, so weighted
sums of them bound every document's score from above. The documents with the
highest bounds are scored first; then every document that their scores do not
provably exclude is scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.cells import every_part, meet, part_of, together
from moodlens.llm.rolling import mix
from moodlens.llm.stored import stored

BLOCK_DOCUMENTS = 1024
ITEMS_AT_ONCE = 256
_TERMS_AT_ONCE = 2048
_BLOCK_BITS = 1 << 23
_PART_BYTES = 8 << 20
# Wider signatures only fill up, which loosens the bounds of very long documents.
_MAX_WIDTH = 1 << 20
_BITS_PER_ENTRY, _BITS_SET = 12, 3
# Counts are told apart one by one up to 8, then in four steps for each doubling.
_LEVELS = np.unique(np.rint(2 ** (np.arange(41) / 4)).astype(np.int64))
# A task reports its document frequencies after this many different terms.
_TERMS_HELD = 200_000
# Letters and digits of ASCII, capitals made small, and all bytes beyond ASCII; others part terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split() if text else []


class _Codes(dict):
    """The 64-bit hash of each term, kept while a task runs."""

    def __missing__(self, term: bytes) -> int:
        if len(self) > _TERMS_HELD:
            self.clear()
        self[term] = code = xxhash.xxh3_64_intdigest(term)
        return code


def _slots(codes: np.ndarray, width: int, level: int) -> np.ndarray:
    """The bits that say a term's count reaches a level; one row per term."""
    spread = mix(codes + np.uint64(level))
    return np.stack([(spread >> np.uint64(21 * i)) & np.uint64(width - 1) for i in range(_BITS_SET)], -1).astype(np.int64)


class _Block:
    """Documents whose signatures have one width, before they are sliced."""

    def __init__(self, width: int):
        self.width, self.ids, self.lengths, self.codes, self.counts = width, [], [], [], []

    def full(self) -> bool:
        return len(self.ids) >= min(BLOCK_DOCUMENTS, max(1, _BLOCK_BITS // self.width))

    def row(self) -> dict:
        bits = np.zeros((self.width, len(self.ids)), bool)
        member = np.repeat(np.arange(len(self.ids)), [len(c) for c in self.codes])
        codes, counts = np.concatenate(self.codes), np.concatenate(self.counts)
        for level, least in enumerate(_LEVELS):
            reached = counts >= least
            bits[_slots(codes[reached], self.width, level), member[reached][:, None]] = True
        return {"width": self.width, "doc_ids": np.array(self.ids, "<i8").tobytes(),
                "lengths": np.array(self.lengths, "<i8").tobytes(), "slices": np.packbits(bits, axis=1).tobytes(),
                "n_docs": len(self.ids), "n_terms": sum(self.lengths)}


_INDEX = pa.schema([("width", pa.int32()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("slices", pa.binary()),
                    ("n_docs", pa.int64()), ("n_terms", pa.int64()),
                    ("terms", pa.list_(pa.binary())), ("holders", pa.list_(pa.int64()))])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sliced blocks, and rows of terms with the number of documents that hold them."""
    codes, holders, blocks = _Codes(), Counter(), {}

    def vocabulary() -> pa.RecordBatch:
        row = {"terms": list(holders), "holders": list(holders.values())}
        holders.clear()
        return pa.RecordBatch.from_pylist([row], _INDEX)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = terms_of(text.as_py())
            if not words or doc_id is None:
                continue
            counts = Counter(words)
            holders.update(counts.keys())
            times = np.fromiter(counts.values(), np.int64, len(counts))
            entries = int(np.searchsorted(_LEVELS, times, side="right").sum())
            width = min(_MAX_WIDTH, 1 << (_BITS_PER_ENTRY * entries).bit_length())
            block = blocks.setdefault(width, _Block(width))
            block.ids.append(doc_id)
            block.lengths.append(len(words))
            block.codes.append(np.fromiter(map(codes.__getitem__, counts), np.uint64, len(counts)))
            block.counts.append(times)
            if block.full():
                yield pa.RecordBatch.from_pylist([blocks.pop(width).row()], _INDEX)
            if len(holders) > _TERMS_HELD:
                yield vocabulary()
    for block in blocks.values():
        yield pa.RecordBatch.from_pylist([block.row()], _INDEX)
    if holders:
        yield vocabulary()


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text)."""
    return stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _index, "width int, doc_ids binary, lengths binary, slices binary, n_docs long, n_terms long, "
                "terms array<binary>, holders array<long>"), "signatures")


def _gain(count: np.ndarray | int, length: np.ndarray | int, n_docs: int, n_terms: int):
    """What ``count`` occurrences in a document of ``length`` terms add to its score, before the term's weight."""
    size = 75 + (25 * length * n_docs) // n_terms
    return (1_000_000_000 * count) // (1000 * count + 12 * size)


class Items:
    """Items as weights of the different terms they ask for."""

    def __init__(self, codes: list[list[int]], weights: list[list[int]]):
        self.n = len(codes)
        item = np.repeat(np.arange(self.n), [len(c) for c in codes])
        self.codes, term = np.unique(np.array([c for row in codes for c in row], np.int64), return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.item, self.term = item[order], term[order]
        self.weights = np.array([w for row in weights for w in row], np.float64)[order]

    def term_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Codes of some terms, and each item's weights for them."""
        for at in range(0, len(self.codes), _TERMS_AT_ONCE):
            codes = self.codes[at: at + _TERMS_AT_ONCE]
            member = slice(*np.searchsorted(self.term, (at, at + len(codes))))
            weights = np.zeros((self.n, len(codes)))
            weights[self.item[member], self.term[member] - at] = self.weights[member]
            yield codes.view(np.uint64), weights


class SlicedBlock:
    """A block of the index, ready for items."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        self.width, self.ids = row["width"], np.frombuffer(row["doc_ids"], "<i8")
        self.slices = np.frombuffer(row["slices"], np.uint8).reshape(self.width, -1)
        lengths = np.frombuffer(row["lengths"], "<i8")
        # The count may be anything below the next level; on the last, the whole document.
        most = np.minimum(np.append(_LEVELS[1:] - 1, lengths.max())[:, None], lengths)
        gains = _gain(most, lengths, n_docs, n_terms)
        # What reaching a level adds to the gain of the level below.
        self.steps = np.diff(gains, axis=0, prepend=0).astype(np.float64)

    def gains(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which terms the block may hold, and the most that each can add to each document, before its weight."""
        rows, held = np.arange(len(codes)), None
        for level, step in enumerate(self.steps):
            reached = np.bitwise_and.reduce(self.slices[_slots(codes[rows], self.width, level)], axis=1)
            held = reached if held is None else reached & held
            some = held.any(axis=1)
            rows, held = rows[some], held[some]
            bits = np.unpackbits(held, axis=1, count=len(self.ids))
            if level == 0:
                present, gains = rows, bits * step
            elif len(rows):
                gains[np.searchsorted(present, rows)] += bits * step
            else:
                break
        return present, gains

    def bounds(self, items: Items) -> np.ndarray:
        """By item and document: no document scores more than its bound. All values are whole and exact in doubles."""
        total = np.zeros((items.n, len(self.ids)))
        for codes, weights in items.term_groups():
            present, gains = self.gains(codes)
            total += weights[:, present] @ gains
        return total


def _possible(k: int, n_docs: int, n_terms: int):
    """For each item, the documents of a part of the index that may beat its least (score, id).

    Without such a least entry, the k documents with the highest bounds.
    """
    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"item_id": [], "doc_id": [], "bound": []}
        rows = asked.to_pylist()
        items = Items([row["codes"] for row in rows], [row["weights"] for row in rows])
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in rows]
        for at in range(index.num_rows if rows else 0):
            block = SlicedBlock(index.slice(at, 1).to_pylist()[0], n_docs, n_terms)
            for i, bounds in enumerate(block.bounds(items)):
                least = rows[i]["least"] or {"score": 0, "doc_id": 0}
                score, last = least["score"], least["doc_id"]
                keep = np.flatnonzero((bounds > score) | ((bounds == score) & (block.ids <= last) & (score > 0)))
                ids, bounds = np.append(best[i][0], block.ids[keep]), np.append(best[i][1], bounds[keep])
                if rows[i]["least"] is None and len(ids) > k:
                    top = np.lexsort((ids, -bounds))[:k]
                    ids, bounds = ids[top], bounds[top]
                best[i] = ids, bounds
        for row, (ids, bounds) in zip(rows, best):
            found["item_id"] += [row["item_id"]] * len(ids)
            found["doc_id"] += ids.tolist()
            found["bound"] += bounds.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})
    return run


def _score(n_docs: int, n_terms: int):
    """Exact scores of documents, each of which names the items it may match."""
    def run(docs: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"item_id": [], "doc_id": [], "score": []}
        if docs.num_rows and asked.num_rows:  # without rows there are no columns
            weights = {row["item_id"]: list(zip(row["terms"], row["weights"])) for row in asked.to_pylist()}
            for doc_id, items, text in zip(docs["doc_id"].to_pylist(), docs["item_ids"].to_pylist(), docs["text"]):
                words = terms_of(text.as_py())
                counts = Counter(words)
                for item in items:
                    found["item_id"].append(item)
                    found["doc_id"].append(doc_id)
                    found["score"].append(sum(weight * _gain(counts[term], len(words), n_docs, n_terms)
                                              for term, weight in weights[item] if term in counts))
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})
    return run


def _count_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(item_id, term, times) for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for term, times in Counter(terms_of(text.as_py())).items()]
        yield pa.RecordBatch.from_pylist(
            [{"item_id": i, "term": term, "times": times, "code": int(np.uint64(xxhash.xxh3_64_intdigest(term)).view(np.int64))}
             for i, term, times in rows],
            pa.schema([("item_id", pa.int64()), ("term", pa.binary()), ("times", pa.int64()), ("code", pa.int64())]))


def _weighted_items(items: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Per item, its terms that some document holds, their codes and their weights times repeats."""
    counted = (items.where("item_id is not null").groupBy("item_id").agg(F.min("text").cast("binary"))
               .mapInArrow(_count_item_terms, "item_id long, term binary, times long, code long"))
    holders = (index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "holders")).alias("of"))
               .select(F.col("of.terms").alias("term"), "of.holders")
               .join(counted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("n")))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1)))
    found = (counted.join(holders, "term")
             .select("item_id", F.struct("term", "code", (weight * F.col("times")).alias("weight")).alias("of"))
             .groupBy("item_id").agg(F.collect_list("of").alias("of")))
    return stored(found.select("item_id", F.col("of.term").alias("terms"), F.col("of.code").alias("codes"),
                               F.col("of.weight").alias("weights")), "weighted-items")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for the text of every item.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Terms are runs of
    ASCII letters and digits and of all characters beyond ASCII; only A-Z are
    lower-cased. A term's weight falls with the number of documents that hold it,
    and its gain grows with its count and falls with the document's length; a
    score is the sum over the item's terms, repeats included, in whole numbers.
    Returns item_id, rank (from 1), doc_id and score of the documents that score
    above 0; equal scores go by doc_id.

    Texts that are null or without terms are never found and do not count. Rows
    without an id are left out, a repeated item_id counts once (with its smallest
    text), a document stored twice counts and ranks twice, other columns are
    ignored, and an empty table on either side gives an empty result.
    """
    index = index_documents(docs)
    blocks = index.where("slices is not null").drop("terms", "holders")
    size, n_docs, n_terms = (x or 1 for x in blocks.agg(F.sum(F.octet_length("slices")), F.sum("n_docs"),
                                                        F.sum("n_terms")).first())
    weighted = _weighted_items(items, index, n_docs)
    parts, packs = -(-size // _PART_BYTES), max(1, -(-weighted.count() // ITEMS_AT_ONCE))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def candidates(asked: DataFrame) -> DataFrame:
        return meet(blocks, "doc_ids", parts, asked.drop("terms"), "item_id", packs).applyInArrow(
            _possible(k, n_docs, n_terms), "item_id long, doc_id long, bound long")

    def ranked(found: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy("item_id").orderBy(F.desc(by), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def scored(found: DataFrame) -> DataFrame:
        # A text travels once for all items of a part, however many it may match.
        wanted = found.groupBy("doc_id", part_of("item_id", packs).alias("ask_part")).agg(
            F.collect_set("item_id").alias("item_ids"))
        matched = texts.join(stored(wanted, "candidates"), "doc_id").withColumn("row_part", part_of("doc_id", parts))
        asked = weighted.select("item_id", "terms", "weights", every_part(parts).alias("row_part"),
                                part_of("item_id", packs).alias("ask_part"))
        return ranked(together(matched, asked, parts * packs)
                      .applyInArrow(_score(n_docs, n_terms), "item_id long, doc_id long, score long")
                      .where("score > 0"), "score")

    nothing = F.struct(F.lit(0).cast("long").alias("score"), F.lit(0).cast("long").alias("doc_id"))
    first = scored(ranked(candidates(weighted.withColumn("least", F.when(F.lit(False), nothing))), "bound"))
    least = first.where(F.col("rank") == k).select("item_id", F.struct("score", "doc_id").alias("least"))
    asked = stored(weighted.join(least, "item_id", "left").withColumn("least", F.coalesce("least", nothing)), "least-scores")
    return scored(candidates(asked)).select("item_id", "rank", "doc_id", "score")
