"""Shards of near-equal bytes."""

from collections import Counter, defaultdict

import pytest

from moodlens.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string, row int, part string, key string"


def shards_of(spark, texts, shards=8, **options):
    docs = spark.createDataFrame([(i, t, "old", 1, "p", "k") for i, t in texts], SCHEMA).repartition(5)
    result = shard_documents(docs, shards, **options)
    assert result.columns == ["doc_id", "text", "row", "part", "key", "size", "shard", "slot"]
    rows = result.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return rows


def bytes_by_shard(rows):
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    return sizes


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_bytes_are_near_equal_and_copies_stay_together(spark, shards):
    texts = [(i, f"é{i // 2 * 7919} " * (i // 2 % 20)) for i in range(6000)]
    rows = shards_of(spark, texts, shards)
    sizes = bytes_by_shard(rows)
    assert set(sizes) == set(range(shards))
    assert max(sizes.values()) <= 1.0202 * min(sizes.values())  # two boundaries, each off by 0.5 %
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert max(map(len, (home for text, home in homes.items() if text))) == 1


def test_many_rounds_of_candidates(spark):
    texts = [(i, f"{i} " * (1 + i * 31 % 997)) for i in range(20_000)]
    sizes = bytes_by_shard(shards_of(spark, texts, 40, tolerance=0.002))
    assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_a_group_larger_than_a_shard_is_split(spark):
    texts = [(i, "the same text" if i % 2 else f"another text {i}") for i in range(4000)]
    sizes = bytes_by_shard(shards_of(spark, texts))
    assert len(sizes) == 8 and max(sizes.values()) <= 1.02 * min(sizes.values())


def test_odd_rows(spark):
    texts = [(1, None), (1, None), (None, "a"), (2, ""), (3, "x" * 200_000), (4, "b"), (4, "b"), (5, "c")]
    shards_of(spark, texts)
    shards_of(spark, [(1, "one")])
    assert shards_of(spark, []) == []
