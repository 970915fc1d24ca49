"""Toxicity on small made-up texts; the insults are invented for the test."""

import random

import numpy as np

from tickframe.llm import toxicity as x


def corpus(n, seed):
    rng = random.Random(seed)
    plain = ["garden", "river", "walks", "under", "bright", "morning", "stones", "quiet"]
    texts, toxic = [], []
    for i in range(n):
        sentences = [" ".join(rng.choices(plain, k=6)) for _ in range(rng.randint(1, 12))]
        bad = i % 4 == 0
        if bad:
            sentences[rng.randrange(len(sentences))] += " zorkface" + rng.choice(["", "s", "ish"])
        texts.append(". ".join(sentences) + ".")
        toxic.append(int(bad))
    return texts, toxic


def test_finds_toxic_documents_and_their_sentences(spark):
    weights = x.fit(*corpus(400, 1))
    texts, toxic = corpus(200, 2)
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, "123"), (1003, texts[0]), (1004, "river stones " * 50_000)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    found = {r.row.doc_id: r.result for r in x.score_toxicity(docs, weights).collect()}
    assert len(found) == len(rows)
    assert np.mean([(found[i].score >= x.THRESHOLD) == bool(y) for i, y in enumerate(toxic)]) >= 0.98
    assert all("zorkface" in s for i, y in enumerate(toxic) if y for s in found[i].sentences)
    assert found[1000].score == found[1001].score == found[1002].score < x.THRESHOLD
    assert found[1003] == found[0]
    assert 0 <= found[1004].score <= 1


def test_score_is_the_noisy_or_of_sentences():
    weights = x.fit(*corpus(100, 3))
    score = x._scorer(weights, 0.3)
    one, two, both = score([b"zorkface river", b"quiet stones", b"zorkface river. quiet stones"])[0].to_pylist()
    end = score([b""])[0].to_pylist()[0]
    clean = (1 - one) * (1 - two)
    assert abs((1 - both) - clean) < 1e-9
    assert end < 0.3


def test_terms_inside_runs_without_spaces_count():
    """Clauses of plain Chinese words, with a made-up term of two letters in the middle."""
    rng = random.Random(4)
    clause = lambda n: "".join(rng.choices(["花园", "河流", "走路", "明亮", "早晨", "石头", "安静", "下面"], k=n))
    texts = [clause(20) + ("毒骂" if i % 3 == 0 else "") + clause(20) + "。" + clause(15) for i in range(300)]
    score = x._scorer(x.fit(texts[:200], [int(i % 3 == 0) for i in range(200)]), 0.3)
    scores, sentences = (a.to_pylist() for a in score([t.encode() for t in texts[200:]]))
    assert np.mean([(s >= 0.3) == (i % 3 == 0) for i, s in enumerate(scores, 200)]) >= 0.98
    assert all("毒骂" in s for i, found in enumerate(sentences, 200) if i % 3 == 0 for s in found)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, toxic int")
    weights = x.learn_toxicity(docs, labels)
    assert all(r.result.score < 0.3 for r in x.score_toxicity(docs, weights).collect())
    assert x.score_toxicity(docs.limit(0), weights).count() == 0
