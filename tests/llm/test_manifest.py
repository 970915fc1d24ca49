"""The manifest agrees with a plain construction of the same trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tickframe.llm import manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, tree string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _leaf(doc, text) -> str:
    return _h(*map(_field, (doc[0], doc[3], doc[2], doc[4], text)))


def _levels(line: list[str]) -> list[list[str]]:
    levels = [line]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    steps = []
    for line in levels[:-1]:
        start = at - at % 3
        steps.append(("".join(line[start:at]), "".join(line[at + 1 : start + 3])))
        at //= 3
    return steps


def _expected(docs) -> dict:
    """Per (doc_id, leaf): subroot, root, proof, folded root."""
    groups = {}
    for d in docs:
        groups.setdefault(d[3], []).append((d[0], _leaf(d, d[1]), d))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([leaf for _, leaf, _ in sorted(groups[s], key=lambda r: r[:2])]) for s in order}
    above = _levels([trees[s][-1][0] for s in order])
    out = {}
    for n, s in enumerate(order):
        for at, (doc_id, leaf, d) in enumerate(sorted(groups[s], key=lambda r: r[:2])):
            steps = _siblings(trees[s], at) + _siblings(above, n)
            own = _leaf(d, d[5])
            for left, right in steps:
                own = _h(left, own, right)
            out[doc_id, leaf] = (trees[s][-1][0], above[-1][0], _h(*[x for step in steps for x in step]), own)
    return out


def _rows(spark, docs):
    return M.check_copies(spark.createDataFrame(docs, SCHEMA), "received").collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 100, None: 4, "é": 3, "b": 1}, {f"s{n:03}": 2 for n in range(90)}])
def test_equals_plain_trees(spark, sizes):
    # Made-up documents with nulls, line breaks and a column named like an inner one.
    docs, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = [None, "", "one\ntwo", "ünï\n", "plain"][n % 5]
            docs.append((n * 7919 % 10007, text, None if n % 4 else "en", source, n if n % 3 else None, text if n % 2 else "changed", "extra"))
    got = _rows(spark, docs)
    want = _expected(docs)
    assert len(got) == len(docs)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.doc_id, r.leaf]
        assert r.verified == (r.folded_root == r.root)


def test_repeated_ids_long_text_and_empty_table(spark):
    docs = [(5, "x" * 3_000_000, "en", "a", 1, "x", "")] + [(5, "same", "en", "a", 1, "same", "")] * 4 + [(None,) * 7]
    got = _rows(spark, docs)
    assert len(got) == 6 and len({r.root for r in got}) == 1
    empty = spark.createDataFrame([], "source string, doc_id long, digest string")
    assert M.manifest(empty, "source", ["doc_id"]).count() == 0


def test_fold_gives_the_root(spark):
    rows = spark.range(500).select((F.col("id") % 2).cast("string").alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    found = M.manifest(rows, "g", ["id"])
    assert found.where(M.fold(F.col("path"), F.col("digest")) != F.col("root")).count() == 0
