"""Near words, forms and roots agree with a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickframe.llm import spelling as S


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _grouped(count: dict[str, int]) -> dict:
    out, form = {}, {}
    for w, n in count.items():
        near = sorted((-m, v) for v, m in count.items() if _near(w, v))
        leads = bool(near) and -near[0][0] >= 5 * n
        form[w] = near[0][1] if leads else None
        out[w] = [form[w], None, n, len(near), -near[0][0] if leads else None]
    for w in out:
        root = w
        while form[root]:
            root = form[root]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def _vocabulary(seed: int) -> dict[str, int]:
    # Made-up words of few letters, so that many are near, with growing counts.
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randrange(6, 10))) for _ in range(500)}
    words |= {"aaaaaa" + "a" * k for k in range(6)} | {"abcdef" + c for c in "xyz"}
    return {w: 5 ** rng.randrange(1, 9) for w in sorted(words)}


@pytest.mark.parametrize("slice_words", [20_000, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, slice_words):
    monkeypatch.setattr(S, "SLICE", slice_words)
    count = _vocabulary(3)
    rows = S.group_variants(spark.createDataFrame(list(count.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == _grouped(count)
    assert len(rows) == len(count)


def test_words_of_documents(spark):
    # Made-up documents: nulls, empty and long texts, repeated rows, other scripts.
    rng = random.Random(8)
    some = ["Strasse", "strasse", "STRASSEN", "ÀÉÎÕÜÿ", "x×y÷abc", "kiİlogram", "short", "漢字kanjis", "don't"]
    texts = [" ".join(rng.choices(some, k=200)) for _ in range(60)] + [None, "", "lengthy " * 300_000] + ["repeated rows"] * 6
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    count = Counter(
        "".join(c.lower() if c < "\x80" else c for c in run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    want = _grouped({w: n for w, n in count.items() if len(w) >= 6 and n >= 5})
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in S.document_variants(docs).collect()}
    assert got == want and len(got) > 5


def test_empty_table(spark):
    assert S.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
