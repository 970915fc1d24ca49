"""Top-k search against scoring every pair."""

import math

import numpy as np
import pytest

from tickframe.llm import top_k as t


@pytest.mark.parametrize("scale", [3, 1 << 28])
def test_equals_scoring_every_pair(spark, monkeypatch, scale):
    monkeypatch.setattr(t, "QUERY_BLOCK", 16)
    monkeypatch.setattr(t, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(rng.normal(size=(300, 10)))]
    rows += [(300, None, 0), (301, [], 0), (302, [1.0] * 9 + [math.nan], 0), (303, [None] * 10, 0), (304, [math.inf] * 10, 0)]
    rows += [(305, rows[0][1], 0), (None, rows[1][1], 0), (310, [1.0, 2.0], 0)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = t.top_k(data, "vec_id % 5 = 0", top=7, scale=scale).collect()
    sound = {i: [math.floor(scale * x) for x in v] for i, v, _ in rows[:300] + rows[305:306]}
    expected = set()
    for q in (i for i in sound if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=True)), i) for i, v in sound.items() if i != q)
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:7])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_or_no_rows(spark):
    data = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in t.top_k(data, "vec_id = 0").collect()] == [(0, 1, 1, 64 * 128)]
    assert t.top_k(data.limit(0), "vec_id = 0").count() == 0
