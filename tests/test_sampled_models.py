"""Classifiers fitted side by side: held-out accuracy, and laws of small cases."""

import numpy as np
import pytest

from tickframe.operators import sampled_models as M

FAMILIES = {
    "tree": M.single_tree(), "forest": M.forest(20), "entropy": M.forest(20, 10, "entropy"), "boosted": M.boosted_trees(30),
    "stumps": M.boosted_stumps(), "logistic": M.logistic(), "network": M.network(epochs=40),
}


def drawn(n, seed):
    x = np.random.default_rng(seed).normal(size=(n, 4))
    return x, (x[:, 0] + 0.5 * x[:, 1] > 0.2).astype(float)


@pytest.mark.parametrize("name", FAMILIES)
def test_learns_a_slanted_border(name):
    model = FAMILIES[name]
    state = model.fit(*drawn(2000, 1), np.random.default_rng(3))
    x, y = drawn(1000, 2)
    assert (model.predict(state, x) == y).mean() > 0.88


def test_tree_repeats_its_rows():
    x, y = np.random.default_rng(5).integers(0, 9, (300, 3)).astype(float), None
    y = ((x[:, 0] * 7 + x[:, 1] * 3 + x[:, 2]) % 2).astype(float)
    tree = M.single_tree()
    assert (tree.predict(tree.fit(x, y, np.random.default_rng(0)), x) == y).all()


def test_every_row_is_scored_by_its_group(spark, monkeypatch):
    monkeypatch.setattr(M, "SCORE_ROWS", 40)
    x, y = drawn(300, 8)
    rows = [("a", i, 300, float(v), float(w)) for i, (v, w) in enumerate(zip(x[:, 0], x[:, 0] > 0))]
    rows += [("b", i, 30, float(v), 1.0) for i, v in enumerate(x[:30, 0])]  # one class only
    data = spark.createDataFrame(rows, "g string, i long, group_size long, v double, label double")
    models = {"one": M.single_tree(), "two": M.logistic()}
    found = M.score_models(M.fit_models(data, ["g"], ["v"], models), data, ["g"], ["v"], models, ["i", "label"]).collect()
    assert sorted((r.g, r.i, r.model_name) for r in found) == sorted((g, i, m) for g, i, *_ in rows for m in models)
    assert np.mean([r.prediction == r.label for r in found]) > 0.98
    assert all(r.prediction == 1.0 for r in found if r.g == "b")


def test_sample_keeps_small_groups_whole(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(M, "FIT_ROWS", 500)
    data = spark.range(5000)
    assert M.fit_sample(data.limit(500), F.lit(500), ["id"]).count() == 500
    assert 400 < M.fit_sample(data, F.lit(5000), ["id"]).count() < 600


def test_small_forests_begin_the_large_one():
    (x, y), (asked, _) = drawn(500, 1), drawn(200, 2)
    sizes = {"a": (20, 3), "b": (40, 8)}
    both = M.forests(sizes)
    found = both.predict(both.fit(x, y, np.random.default_rng(3)), asked)
    for (trees, depth), votes in zip(sizes.values(), found, strict=True):
        alone = M.forest(trees, depth)
        assert (alone.predict(alone.fit(x, y, np.random.default_rng(3)), asked) == votes).all()


def test_folds_are_judged_whole_and_without_stored_models(spark, monkeypatch):
    x, y = drawn(600, 8)
    rows = [("a", i, i % 3, 600, *map(float, v), float(w)) for i, (v, w) in enumerate(zip(x, y))]
    data = spark.createDataFrame(rows, "g string, i long, fold int, group_size long, p double, q double, r double, s double, label double")
    judge = lambda: sorted(M.fold_accuracy(data, ["g"], list("pqrs"), {"m": M.forest(20)}, ["i"]).collect())
    whole = judge()
    assert [(r.fold, r.n_test) for r in whole] == [(0, 200), (1, 200), (2, 200)] and min(r.score for r in whole) > 0.85
    monkeypatch.setattr(M, "JUDGED_ROWS", 150)
    assert judge() == whole
