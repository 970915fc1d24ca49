"""Benchmark matches against a plain search over word lists."""

import random
import re

import pytest

from tickframe.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    doc, hit, ids = words(text), set(), set()
    for item, body in items:
        own = words(body)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at : at + window]
            for i in range(len(doc) - len(part) + 1):
                if doc[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    ids.add(str(item))
    return len(doc), sorted(hit), sorted(ids)


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_matches_equal_a_plain_search(spark, part_bytes):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["a", "B", "c1", "É", "é,", "x-y", "ß"]) for _ in range(n))
    items = [(i, draw(rng.choice([2, 3, 4, 6]))) for i in range(6)] + [(7, None), (8, ""), (9, " .. "), (None, "a")]
    texts = [None, "", "...", *[draw(n) for n in (1, 3, 8, 20, 60, 200)], "a b " * 500]
    texts += [texts[5], "pre " + items[0][1] + " post"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, result string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = d.find_benchmark_text(docs, bench, window=4, part_bytes=part_bytes).collect()
    assert len(found) == len(texts)
    known = [x for x in items if x[0] is not None]
    for r in found:
        n, hit, ids = brute(r.row.text, known, 4)
        assert r.row.result == "kept"
        assert r.result.n_words == n
        assert [i for a, b in r.result.spans for i in range(a, b)] == hit
        assert r.result["items"] == ids


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark_text(docs, bench).first().result.spans == []
    assert d.find_benchmark_text(docs.limit(0), bench).count() == 0
