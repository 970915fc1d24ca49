"""Licence places agree with a plain search for the phrases."""

from __future__ import annotations

import random
import re

from tickframe.llm import licences as L

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _plain(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for t in L.PHRASES:
        key = t.key.split()
        found += [(i, t.label) for i in range(len(words)) if words[i : i + len(key)] == key]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in found})))


def _scan(spark, texts, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, licences string").write.parquet(str(tmp_path / "documents.parquet"))
    return {r.doc_id: r for r in L.document_licences(spark, str(tmp_path)).collect()}


def test_places_equal_plain_search(spark, tmp_path):
    # Made-up texts of licence words in random order, and odd rows.
    rng = random.Random(5)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "İ", "été", "cc-by-nc", "Apache License, Version 2.0", "under the MIT License", "\n\n"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "...", "cc by nc cc by nc", "under the mit license " * 20_000, texts[0], texts[0]]
    got = _scan(spark, texts, tmp_path)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_notices_need_their_key_phrase(spark, tmp_path):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    broken = "Redistribution and reuse in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    got = _scan(spark, [gpl, bsd, broken, "All rights reserved.", "rights of the public"], tmp_path)
    assert [got[i].labels for i in range(5)] == ["gpl-3", "bsd", "", "proprietary", ""]


def test_empty_table(spark, tmp_path):
    assert _scan(spark, [], tmp_path) == {}
