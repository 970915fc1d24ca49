"""Packed sequences against the tokenizer itself and against exact cover."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickframe.llm import packing as p


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_bins_hold_each_item_once_and_search_never_adds_bins(sizes):
    lengths = np.array(sizes, np.int64)
    of, offset = p.pack(lengths, 30)
    for b in set(of.tolist()):
        own = np.flatnonzero(of == b)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert lengths[own].sum() <= 30
    assert len(set(of.tolist())) <= len(p.best_fit(lengths, 30))


def test_exchanges_empty_a_bin():
    lengths = np.array([6, 2, 5, 3, 4])
    bins = p.local_search(lengths, [[0, 1], [2, 3], [4]], 10)
    assert sorted(map(sorted, bins)) == [[0, 4], [1, 2, 3]]


def test_pieces_round_trip(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", None, "a", "Über  été\n\n x", "word " * 3000, "a<|endoftext|>b", "　 \t\r\n'll 12½", "a"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = p.pack_documents(docs, capacity=64, tokenizer_dir=folder, with_ids=True).collect()
    for i, text in enumerate(texts):
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert own[0].start == 0 and sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:])
        assert [i for r in own for i in r.ids] == ids.tolist()
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert p.pack_documents(docs.limit(0), tokenizer_dir=folder).count() == 0
