"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from tickframe.llm import near_dedup as n
from tickframe.llm.components import connected_components


def brute(rows, words, similarity=0.8):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    top = {i: i for i in sets}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 100 * similarity * len(a | b):
                low, high = sorted((root(i), root(j)))
                top[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, words):
    rng = random.Random(5)
    draw = lambda k: [rng.choice("abcdefghijklmnopqrstuvwxyzé") * rng.randint(1, 9) for _ in range(k)]
    texts = [None, "", " \t", "A", "a", "A b", "x" * 9000, "x" * 9000 + "y", "w " * 30_000]
    for length in (12, 40, 40, 300):
        base = draw(length)
        for _ in range(45):  # a family of edits, many of them near the threshold
            own = list(base)
            for _ in range(rng.randint(0, max(1, length // 9))):
                own[rng.randrange(len(own))] = draw(1)[0]
            texts.append(" ".join(own))
    texts += texts[-30:]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in n.near_duplicate_groups(docs, words=words).collect()}
    assert found == brute(rows, words)


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(n, "BLOCK", 7)
    test_groups_equal_a_comparison_of_all_pairs(spark, 2)


def test_one_row_of_each_group_stays(spark):
    same, other = "one two three four five six seven", "a text of its own that nothing else resembles"
    rows = [(7, same), (3, same), (None, same), (None, other), (5, "x y z"), (5, "x y z"), (5, "u v w"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in n.keep_one_of_each_group(spark, docs, "").collect()]
    wanted = [(3, same), (None, other), (5, "x y z"), (5, "u v w"), (None, None), (None, "")]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    assert n.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 99), (5, 5)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}
