"""The whole corpus pipeline on small tables."""

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_gives_sequences_to_train_on(spark, tiny_dir):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, tiny_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    sequences, pieces = {}, {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        sequences[r.sequence_id] = r.offset + r.length
        pieces.setdefault(r.doc_id, []).append((r.piece, r.ids))
    assert max(sequences.values()) <= 1024
    assert 0.3 * len(texts) < len(pieces) < len(texts) and set(pieces) <= set(texts)
    decode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).decode
    mail = re.compile(r"[\w.]+@[\w-]+\.[\w.]+\w")
    same = 0
    for doc_id, own in pieces.items():
        ids = [i for _, part in sorted(own) for i in part]
        text = decode(ids[:-1], skip_special_tokens=False)
        assert ids[-1] == 2 and not set(mail.findall(text)) & set(mail.findall(texts[doc_id] or ""))
        same += text == (texts[doc_id] or "")
    assert same > 0.5 * len(pieces)
