"""Language labels: exact marginals, held-out accuracy and odd texts."""

import itertools

import numpy as np

from tickframe.llm import language as g

WORDS = {"aa": ["kalo", "kati", "lako", "tiko"], "bb": ["grund", "strand", "brunst", "drung"]}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "en"]) for _ in range(n))


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([3, 1, 4]), rng.random((2, 2)) + 0.1
    scores = rng.random((8, 2)) + 0.1
    found, pairs = g.marginals(scores, lengths, moves)
    expected, begin = [], 0
    expected_pairs = np.zeros((2, 2))
    for n in lengths:
        own, own_pairs, total = np.zeros((n, 2)), np.zeros((2, 2)), 0
        for path in itertools.product(range(2), repeat=int(n)):
            w = np.prod([scores[begin + i, y] for i, y in enumerate(path)])
            w *= np.prod([moves[a, b] for a, b in itertools.pairwise(path)])
            total += w
            own[np.arange(n), path] += w
            for a, b in itertools.pairwise(path):
                own_pairs[a, b] += w
        expected.append(own / total)
        expected_pairs += own_pairs / total
        begin += n
    assert np.allclose(found, np.vstack(expected))
    assert np.allclose(pairs, expected_pairs)


def test_labels_unseen_and_odd_texts(spark):
    rng = np.random.default_rng(2)
    langs = ["aa", "bb"] * 60
    model = g.fit([text(rng, x, 30) for x in langs], langs)
    mixed = text(rng, "aa", 30) + " " + text(rng, "bb", 10)
    odd = [None, "", "12 ½ ...", mixed, text(rng, "bb", 20_000), "x" * 100_000]
    rows = [(i, t, "no") for i, t in enumerate([text(rng, x, 8) for x in langs] + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [r.result for r in sorted(g.identify_language(docs, model).collect(), key=lambda r: r.row.doc_id)]
    assert np.mean([r.lang == x for r, x in zip(found, langs, strict=False)]) > 0.97
    assert [(r.lang, r.score) for r in found[120:123]] == [("und", 0.0)] * 3
    assert found[123].lang == "aa" and 0.65 < found[123].score < 0.85
    assert found[124].lang == "bb" and found[125].lang in WORDS


def test_every_part_of_a_long_run_counts():
    """Runs of letters that differ only far from both ends."""
    rng = np.random.default_rng(3)
    run = lambda letters: "".join(rng.choice(list("qrst"), 20)) + "".join(rng.choice(list(letters), 60)) + "".join(rng.choice(list("qrst"), 20))
    langs = ["aa", "bb"] * 60
    texts = [" ".join(run({"aa": "aeiou", "bb": "klmnp"}[x]) for _ in range(4)) for x in langs]
    label = g._labeller(g.fit(texts[:80], langs[:80]))
    assert label([t.encode() for t in texts[80:]])[0].to_pylist() == langs[80:]


def test_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = g.learn_languages(docs)
    assert g.identify_language(docs, model).first().result.lang == "und"
    assert g.identify_language(docs.limit(0), model).count() == 0
