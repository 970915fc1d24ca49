"""Shards of equal bytes: nothing lost, gapless slots, small differences."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tickframe.llm import sharding


@pytest.mark.parametrize("hot", [0.0, 0.4])
def test_shards_are_even_and_slots_gapless(spark, hot):
    rng = random.Random(1)
    texts = ["copy of a text " * 3 if rng.random() < hot else "é" * int(rng.lognormvariate(3, 1)) for _ in range(3000)]
    texts += [None, "", None, "large " * 20000, "large " * 20000, "larger " * 900]
    rows = [(i if i % 500 else None, t, -1) for i, t in enumerate(texts)] + [(7, texts[7], -1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = sharding.size_balanced_shards(docs, shards=8).collect()
    size = lambda t: len((t or "").encode()) + 16
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, size(t), zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    slots, load = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = [n for n in load.values() if n < 120000]  # two records alone exceed an even share
    assert set(load) <= set(range(8)) and max(rest) - min(rest) <= sum(rest) / len(rest) / 32


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {r.shard for r in sharding.size_balanced_shards(docs).collect()} == {0, 1}
    assert sharding.size_balanced_shards(docs.limit(0)).count() == 0
