"""Removed bytes against a scan that remembers every window."""

import random

import pytest

from tickframe.llm import repeats


def brute(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - window + 1):
            if data[at : at + window] in seen:
                gone[at : at + window] = [True] * window
            seen.add(data[at : at + window])
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("block", [16384, 8])
def test_removes_what_starts_earlier(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_RUNS", block)
    rng = random.Random(2)
    draw = lambda n: "".join(rng.choice("abcdefg é") for _ in range(n))
    line = draw(30)
    texts = [None, "", "short", "ab" * 90, "z" * 300, draw(5000)]
    texts += [draw(rng.randint(0, 60)) + line[rng.randint(0, 9) :] + draw(rng.randint(0, 60)) for _ in range(40)]
    texts += [texts[5][1000:1400], texts[5], draw(20) + texts[5][3000:3100] + draw(20), texts[8], texts[8]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, b"") for i, t in rows], "doc_id long, text string, kept binary")
    found = repeats.remove_repeats(docs, window=20, anchor=8).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute(rows, 20)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
