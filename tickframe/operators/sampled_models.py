"""Classifiers of many instruments and folds, fitted side by side.

Each (group, model) pair is one task: it fits on a sample of about ``FIT_ROWS``
labelled rows at most, so no task grows with an instrument, and the number of Spark jobs does not
grow with the instruments. The fitted models are rows of a table. Scoring covers
every row: rows are dealt into parts of ``SCORE_ROWS``, each of which meets the
models of its group.

A model is a function from (features, labels, random generator) to a state, and
one from (state, features) to the predicted labels.
"""

from __future__ import annotations

import pickle
import sys
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.classifiers import discriminant_rule
from tickframe.operators.correlations import moments

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

#: Labelled rows that one fit sees: all, or a hash sample of about so many.
FIT_ROWS = 10_000
SCORE_ROWS = 50_000
#: Rows of a group that a task cross-validates at once.
JUDGED_ROWS = 200_000
#: Split candidates per feature, at quantiles of the fitted rows.
BINS = 128
#: Trees of a forest that grow together: enough for long numpy steps, few enough for the cache.
GROWN_TOGETHER = 10
LABEL_BITS = 26
LABELLED = 1 << LABEL_BITS


@dataclass(frozen=True)
class Model:
    """``parts`` names predictions of several models that one fit holds; ``predict``
    then returns a list of them."""

    fit: Callable
    predict: Callable
    parts: tuple[str, ...] = ()


# Trees ---------------------------------------------------------------------


def _edges(x: np.ndarray) -> list[np.ndarray]:
    return [np.unique(np.quantile(c, np.arange(1, BINS) / BINS, method="lower")) for c in x.T]


def _codes(edges: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1)


def _variance_purity(w: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Ranks splits as Gini impurity does for labels 0 and 1."""
    return s * s / np.maximum(w, 1e-300)


def _entropy_purity(w: np.ndarray, s: np.ndarray) -> np.ndarray:
    part = lambda a: a * np.log(np.maximum(a, 1e-300) / np.maximum(w, 1e-300))
    return part(s) + part(np.maximum(w - s, 0))


def grow_tree(codes, weight, target, depth, rng, tried=None, purity=_variance_purity) -> np.ndarray:
    """A tree as columns (feature or -1, cut, left child, value, gain), grown level by
    level; rows with a code above the cut go to the right child, left + 1.
    Each node tries ``tried`` random features (default: all)."""
    rows = np.flatnonzero(weight)
    w, s = weight[rows], (weight * target)[rows]
    d = codes.shape[1]
    k = min(tried or d, d)
    tree = [np.array([[-1, 0, 0, s.sum() / w.sum(), 0]])]
    level, at, size = np.zeros(1, int), np.zeros(len(rows), int), 1
    for _ in range(depth):
        m = len(level)
        if not m:
            break
        picked = np.argsort(rng.random((m, d)), axis=1)[:, :k] if k < d else np.tile(np.arange(d), (m, 1))
        cell = (codes.ravel().take(rows * d + picked.T.take(at, axis=1)) + (at * k + np.arange(k)[:, None]) * BINS).ravel()
        left_w, left_s = (np.bincount(cell, np.tile(v, k), m * k * BINS).reshape(m, k, BINS).cumsum(axis=2) for v in (w, s))
        all_w, all_s = left_w[:, :1, -1:], left_s[:, :1, -1:]
        right_w = all_w - left_w
        gain = purity(left_w, left_s) + purity(right_w, all_s - left_s) - purity(all_w, all_s)
        gain = np.where((left_w > 1e-12) & (right_w > 1e-12), gain, -np.inf).reshape(m, -1)
        best = gain.argmax(axis=1)
        splits = gain[np.arange(m), best] > -np.inf  # a split without gain can prepare one with gain
        feature, cut = picked[np.arange(m), best // BINS], best % BINS
        number = np.cumsum(splits) - 1
        above = np.concatenate(tree)
        above[level[splits], :3] = np.stack([feature, cut, size + 2 * number], axis=1)[splits]
        above[level[splits], 4] = np.maximum(gain[np.arange(m), best], 0)[splits]
        stay = splits[at]
        rows, w, s, at = rows[stay], w[stay], s[stay], at[stay]
        at = 2 * number[at] + (codes[rows, feature[at]] > cut[at])
        count = 2 * int(splits.sum())
        node_w, node_s = np.bincount(at, w, count), np.bincount(at, s, count)
        leaves = np.zeros((count, 5))
        leaves[:, 0], leaves[:, 3] = -1, node_s / np.maximum(node_w, 1e-300)
        tree = [above, leaves]
        mixed = (node_s != 0) & (node_s != node_w)
        level, size = size + np.flatnonzero(mixed), size + count
        stay = mixed[at]
        rows, w, s, at = rows[stay], w[stay], s[stay], (np.cumsum(mixed) - 1)[at[stay]]
    return np.concatenate(tree)


def leaf_of(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    feature, cut, left = tree[:, :3].T.astype(int)
    node, moving = np.zeros(len(codes), int), np.arange(len(codes))
    while len(moving := moving[feature[node[moving]] >= 0]):
        own = node[moving]
        node[moving] = left[own] + (codes[moving, feature[own]] > cut[own])
    return node


def grow_forest(codes, draws, target, depth, rng, tried=None, purity=_variance_purity) -> list[np.ndarray]:
    """Trees as from ``grow_tree`` for labels 0 and 1, one for each row of ``draws``,
    which says how often a tree sees each row. All trees grow
    together, and only cells that hold rows are looked at."""
    d, count = codes.shape[1], len(draws)
    k = min(tried or d, d)
    at, rows = np.nonzero(draws)
    w, y, flat = draws[at, rows].astype(np.int64), target[rows].astype(np.int64), codes.ravel()
    node_w, node_s = np.bincount(at, w, count), np.bincount(at, w * y, count)
    nodes, owners, level, size = [], [], np.zeros(0, int), 0
    for deep in range(depth + 1):
        leaves = np.zeros((len(node_w), 5))
        leaves[:, 0], leaves[:, 3] = -1, node_s / node_w
        nodes.append(leaves)
        owners.append(np.arange(count) if not deep else np.repeat(owners[-1][level], 2))
        size += len(leaves)
        mixed = (node_s != 0) & (node_s != node_w)
        level = np.flatnonzero(mixed)
        m = len(level)
        if deep == depth or not m:
            break
        stay = mixed[at]
        rows, w, y, at = rows[stay], w[stay], y[stay], (np.cumsum(mixed) - 1)[at[stay]]
        all_w, all_s = node_w[level], node_s[level]
        picked = np.argsort(rng.random((m, d)), axis=1)[:, :k] if k < d else np.tile(np.arange(d), (m, 1))
        tries = picked.T  # long rows make quick numpy steps
        cell = np.take(flat, rows * d + tries.take(at, axis=1)) + (at * k + np.arange(k)[:, None]) * BINS
        # One sum for both numbers: whole numbers stay exact in doubles.
        both = np.bincount(cell.ravel(), np.tile(w + y * w * LABELLED, k), m * k * BINS)
        cell = np.flatnonzero(both)
        both = both[cell].astype(np.int64)
        left_w, left_s = np.cumsum(both & LABELLED - 1), np.cumsum(both >> LABEL_BITS)
        slot = cell // BINS  # one for each node and tried feature
        ends = np.append(np.flatnonzero(slot[1:] != slot[:-1]), len(slot) - 1)
        left_w = (left_w - np.append(0, left_w[ends[:-1]])[slot]).astype(float)
        left_s = (left_s - np.append(0, left_s[ends[:-1]])[slot]).astype(float)
        node = slot // k
        right_w = all_w[node] - left_w
        gain = purity(left_w, left_s) + purity(right_w, all_s[node] - left_s) - purity(all_w, all_s)[node]
        gain[right_w == 0] = -np.inf
        most = np.maximum.reduceat(gain, np.append(0, ends[k - 1 : -1 : k] + 1))
        best = np.flatnonzero(gain == most[node])
        best = best[np.append(True, node[best[1:]] != node[best[:-1]])]
        splits = most > -np.inf  # a split without gain can prepare one with gain
        feature, cut = picked[np.arange(m), slot[best] % k], cell[best] % BINS
        level, number = level[splits], np.cumsum(splits) - 1
        leaves[level, :3] = np.stack([feature, cut, size + 2 * number], axis=1)[splits]
        leaves[level, 4] = np.maximum(most[splits], 0)
        stay = splits[at]
        rows, w, y, at = rows[stay], w[stay], y[stay], at[stay]
        at = 2 * number[at] + (flat.take(rows * d + feature[at]) > cut[at])
        if not len(level):
            break
        node_w, node_s = np.bincount(at, w, 2 * len(level)), np.bincount(at, w * y, 2 * len(level))
    table, owner = np.concatenate(nodes), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(count))
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order)) - starts[owner[order]]
    split = table[:, 0] >= 0
    table[split, 2] = place[table[split, 2].astype(int)]
    return np.split(table[order], starts[1:])


def _fit_forest(x, y, rng, trees, depth, purity, bootstrap=True):
    edges = _edges(x)
    codes, n = _codes(edges, x), len(y)
    if not bootstrap:
        return edges, grow_forest(codes, np.ones((trees, n), np.int64), y, depth, rng, purity=purity)
    tried, grown = max(1, int(np.sqrt(x.shape[1]))), []
    # Trees of a group depend on its number alone, so a small forest is the beginning of a large one.
    for own in rng.spawn(-(-trees // GROWN_TOGETHER)):
        draws = np.stack([np.bincount(own.integers(0, n, n), minlength=n) for _ in range(GROWN_TOGETHER)])
        grown += grow_forest(codes, draws, y, depth, own, tried, purity)
    return edges, grown[:trees]


def _votes(state, x, cuts: list[tuple[int, int]]) -> list[np.ndarray]:
    """Votes of the first ``trees`` trees, cut at ``depth``, for each such pair."""
    edges, trees = state
    codes, found = _codes(edges, x), [np.zeros(len(x)) for _ in cuts]
    starts = np.cumsum([0, *map(len, trees)])
    for first in range(0, len(trees), GROWN_TOGETHER):
        own = trees[first : first + GROWN_TOGETHER]
        table, base = np.concatenate(own), starts[first : first + len(own)] - starts[first]
        feature, cut, left = table[:, :3].T.astype(int)
        left += np.repeat(base, [len(t) for t in own])
        node = np.repeat(base, len(x))
        row, moving, deep = np.tile(np.arange(len(x)), len(own)), np.arange(len(node)), 0
        while True:
            moving = moving[feature[node[moving]] >= 0]
            for total, (count, depth) in zip(found, cuts, strict=True):
                if first < count and (deep == depth or deep < depth and not len(moving)):
                    total += table[node, 3].reshape(len(own), -1)[: count - first].sum(axis=0)
            if not len(moving):
                break
            at = node[moving]
            node[moving] = left[at] + (codes[row[moving], feature[at]] > cut[at])
            deep += 1
    return [total > min(count, len(trees)) / 2 for total, (count, _) in zip(found, cuts, strict=True)]


def _vote(state, x):
    return _votes(state, x, [(len(state[1]), sys.maxsize)])[0]


def forest(trees: int = 100, depth: int = 30, criterion: str = "gini") -> Model:
    """Bootstrapped trees that try the square root of the features per split."""
    purity = {"gini": _variance_purity, "entropy": _entropy_purity}[criterion]
    return Model(partial(_fit_forest, trees=trees, depth=depth, purity=purity), _vote)


def forests(sizes: dict[str, tuple[int, int]], criterion: str = "gini") -> Model:
    """Forests of (trees, depth), by name. The largest holds them all: a small one is
    its first trees, cut at the smaller depth."""
    trees, depth = (max(own) for own in zip(*sizes.values(), strict=True))
    return Model(forest(trees, depth, criterion).fit, partial(_votes, cuts=list(sizes.values())), tuple(sizes))


def importances(fitted: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """``keys``, ``feature`` and ``importance``: the mean share of the impurity
    decrease of each fitted forest, in percent; 0 for all without any split."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fitted.select(*keys).schema)

    def shares(state) -> np.ndarray:
        total = np.zeros(len(features))
        for tree in () if isinstance(state, float) else state[1]:
            gain = np.bincount(tree[:, 0].astype(int) + 1, tree[:, 4], len(features) + 1)[1:]
            total += gain / max(gain.sum(), 1e-300)
        return 100 * total / max(total.sum(), 1e-300)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                values = {"feature": features, "importance": shares(pickle.loads(row.state))}
                yield pd.DataFrame({**{k: getattr(row, k) for k in keys}, **values})

    return fitted.select(*keys, "state").mapInPandas(explain, f"{types}, feature string, importance double")


def single_tree(depth: int = 30) -> Model:
    return Model(partial(_fit_forest, trees=1, depth=depth, purity=_variance_purity, bootstrap=False), _vote)


def _fit_boosted(x, y, rng, rounds, depth, step):
    edges = _edges(x)
    codes, trees = _codes(edges, x), []
    start = np.log(y.mean() / (1 - y.mean()))
    margin = np.full(len(y), start)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        tree = grow_tree(codes, np.ones(len(y)), y - p, depth, rng)
        leaf = leaf_of(tree, codes)
        up, down = (np.bincount(leaf, v, len(tree)) for v in (y - p, p * (1 - p)))
        tree[:, 3] = step * up / np.maximum(down, 1e-9)
        margin += tree[leaf, 3]
        trees.append(tree)
    return edges, start, trees


def _fit_stumps(x, y, rng, rounds):
    """Discrete boosting: votes of stumps, weighted by their log odds."""
    edges = _edges(x)
    codes, trees, weight = _codes(edges, x), [], np.full(len(y), 1 / len(y))
    for _ in range(rounds):
        tree = grow_tree(codes, weight, y, 1, rng)
        leaf = leaf_of(tree, codes)
        wrong = (tree[leaf, 3] > 0.5) != (y > 0.5)
        error = weight[wrong].sum()
        if error >= 0.5 and trees:
            break
        vote = np.log((1 - error) / error) if 0 < error < 0.5 else 1.0
        tree[:, 3] = np.where(tree[:, 3] > 0.5, vote, -vote)
        trees.append(tree)
        if not 0 < error < 0.5:
            break
        weight = weight * np.exp(vote * wrong)
        weight /= weight.sum()
    return edges, 0.0, trees


def _add_up(state, x):
    edges, start, trees = state
    codes = _codes(edges, x)
    return start + sum(t[leaf_of(t, codes), 3] for t in trees) > 0


def boosted_trees(rounds: int = 100, depth: int = 3, step: float = 0.1) -> Model:
    return Model(partial(_fit_boosted, rounds=rounds, depth=depth, step=step), _add_up)


def boosted_stumps(rounds: int = 50) -> Model:
    return Model(partial(_fit_stumps, rounds=rounds), _add_up)


# Other families --------------------------------------------------------------


def _fit_logistic(x, y, rng, c, steps):
    """Newton steps for the L2-penalised log loss; the intercept is free."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.append(np.full(x.shape[1] - 1, 1 / c), 1e-9)
    loss = lambda b: np.logaddexp(0, x @ b).sum() - y @ (x @ b) + penalty @ b**2 / 2
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (p - y) + penalty * beta
        move = np.linalg.lstsq((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope, rcond=None)[0]
        size, now = 1.0, loss(beta)
        while size > 1e-6 and not loss(beta - size * move) < now:
            size /= 2
        if size <= 1e-6:
            break
        beta = beta - size * move
    return beta


def _predict_logistic(beta, x):
    return x @ beta[:-1] + beta[-1] > 0


def logistic(c: float = 1.0, steps: int = 50) -> Model:
    return Model(partial(_fit_logistic, c=c, steps=steps), _predict_logistic)


def _fit_network(x, y, rng, hidden, epochs, batch=200, rate=1e-3):
    """One hidden layer of rectified units on standardised features, by Adam."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    x, d = (x - mean) / scale, x.shape[1]
    p = [rng.normal(0, np.sqrt(2 / d), (d, hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    first, second, t = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        mixed = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            own, t = mixed[at : at + batch], t + 1
            layer = np.maximum(x[own] @ p[0] + p[1], 0)
            off = (1 / (1 + np.exp(-np.clip(layer @ p[2] + p[3], -500, 500))) - y[own]) / len(own)
            back = np.outer(off, p[2]) * (layer > 0)
            for i, g in enumerate([x[own].T @ back, back.sum(axis=0), layer.T @ off, off.sum(keepdims=True)]):
                first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
                p[i] = p[i] - rate * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    return mean, scale, p


def _predict_network(state, x):
    mean, scale, p = state
    return np.maximum((x - mean) / scale @ p[0] + p[1], 0) @ p[2] + p[3] > 0


def network(hidden: int = 100, epochs: int = 60) -> Model:
    return Model(partial(_fit_network, hidden=hidden, epochs=epochs), _predict_network)


def _fit_bayes(x, y, rng, smoothing):
    """Share, means and variances of each class."""
    added = smoothing * x.var(axis=0).max()
    own = [x[y == c] for c in (0, 1)]
    return [(len(rows) / len(x), rows.mean(axis=0), np.maximum(rows.var(axis=0) + added, 1e-300)) for rows in own]


def _predict_bayes(state, x):
    sell, buy = (np.log(share) - 0.5 * (np.log(var) + (x - mean) ** 2 / var).sum(axis=1) for share, mean, var in state)
    return buy > sell


def gaussian_bayes(smoothing: float = 1e-9) -> Model:
    return Model(partial(_fit_bayes, smoothing=smoothing), _predict_bayes)


def _fit_discriminant(x, y, rng):
    return discriminant_rule(moments(x[y == 0]), moments(x[y == 1]))


def _predict_discriminant(state, x):
    return x @ state[0] + state[1] > 0


def discriminant() -> Model:
    """One covariance for both classes, and their shares as priors."""
    return Model(_fit_discriminant, _predict_discriminant)


# Many fits as one job --------------------------------------------------------


def fit_sample(train: DataFrame, size: Column, id_cols: list[str]) -> DataFrame:
    """All rows of groups of up to ``FIT_ROWS`` rows, and about so many of
    larger ones; ``size`` is the row count of a row's group."""
    return train.where(in_sample(size, id_cols))


def in_sample(size: Column, id_cols: list[str]) -> Column:
    luck = F.pmod(F.xxhash64(*id_cols, F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    return luck * size < FIT_ROWS


def fit_models(
    train: DataFrame, keys: list[str], features: list[str], models: dict[str, Model], chosen: DataFrame | None = None
) -> DataFrame:
    """Rows (keys, ``model_name``, ``state``) of every model on every group of
    ``train`` (keys, ``label``, features), or of those that ``chosen`` (keys,
    ``model_name``) lists. A group with one class predicts it."""
    names = F.explode(F.array(*map(F.lit, models))).alias("model_name")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in train.select(*keys).schema)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", *features])  # results do not depend on the order of arrival
        x, y = rows[features].to_numpy(float), rows["label"].to_numpy(float)
        rng = np.random.default_rng(zlib.crc32(repr(tuple(map(str, key))).encode()))
        state = float(y[0]) if y[0] == y[-1] else models[key[-1]].fit(x, y, rng)
        return pd.DataFrame([[*key, pickle.dumps(state)]], columns=[*keys, "model_name", "state"])

    own = train.select(*keys, "label", *features)
    rows = own.select("*", names) if chosen is None else own.join(chosen, keys)
    return rows.groupBy(*keys, "model_name").applyInPandas(fit, f"{types}, model_name string, state binary")


def score_models(
    fitted: DataFrame, rows: DataFrame, keys: list[str], features: list[str], models: dict[str, Model], keep: list[str]
) -> DataFrame:
    """Keys, ``keep``, ``model_name`` and ``prediction`` of every row by every
    model of its group. ``rows`` has ``group_size``, an upper bound of the rows
    of its group."""
    parts = F.ceil(F.col("group_size") / SCORE_ROWS)
    dealt = rows.select(*keys, *keep, *features, F.pmod(F.xxhash64(*features), parts).cast("long").alias("part"))
    met = dealt.select(*keys, "part").distinct().join(fitted, keys)
    met = met.select(*[F.col(c).alias(c) for c in met.columns])  # new columns, distinct from those of ``dealt``
    fields = rows.select(*keys, *keep).schema
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def score(known: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        x, out = own[features].to_numpy(float), []
        for name, state in zip(known["model_name"], known["state"], strict=True) if len(own) else ():
            state = pickle.loads(state)
            found = state if isinstance(state, float) else models[name].predict(state, x).astype(float)
            out.append(own[fields.names].assign(model_name=name, prediction=found))
        return pd.concat(out) if out else own[fields.names].head(0).assign(model_name="", prediction=0.0)

    by = [*keys, "part"]
    return met.groupBy(*by).cogroup(dealt.groupBy(*by)).applyInPandas(score, f"{types}, model_name string, prediction double")


def fold_accuracy(train: DataFrame, keys: list[str], features: list[str], models: dict[str, Model], id_cols: list[str]) -> DataFrame:
    """Keys, ``model_name``, ``fold``, ``n_test`` and ``score``: the accuracy on each
    ``fold`` of models fitted on the other folds, or on a sample of them as by ``fit_sample``.
    ``train`` has ``label`` and ``group_size``, an upper bound of the rows of its group.

    A task fits the models of all folds of a group and scores its rows, so rows are
    shuffled once and no model is stored. Groups of more than ``JUDGED_ROWS`` rows are
    dealt into parts; each part gets the sample, too, and fits the same models again.
    """
    parts = F.ceil(F.col("group_size") / JUDGED_ROWS)
    own = F.pmod(F.xxhash64(*id_cols), parts).cast("long")
    sampled = in_sample(F.col("group_size"), id_cols)
    rows = train.select(*keys, "fold", "label", *features, own.alias("own"), sampled.alias("sampled"), parts.cast("long").alias("parts"))
    to = F.when(F.col("sampled"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("own"))
    rows = rows.withColumn("part", F.explode(to)).withColumn("judged", F.col("part") == F.col("own")).drop("own", "parts")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in train.select(*keys).schema)

    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", *features])  # results do not depend on the order of arrival
        x, y = rows[features].to_numpy(float), rows["label"].to_numpy(float)
        fold, sampled, judged = (rows[c].to_numpy() for c in ("fold", "sampled", "judged"))
        out = []
        for k in np.unique(fold[judged]).tolist():
            fits, held = sampled & (fold != k), judged & (fold == k)
            if not fits.any():
                continue
            own_x, own_y = x[fits], y[fits]
            for name, model in models.items():
                rng = np.random.default_rng(zlib.crc32(repr((*map(str, key[:-1]), str(k), name)).encode()))
                names = model.parts or (name,)
                if own_y[0] == own_y[-1]:
                    found = [np.full(held.sum(), own_y[0])] * len(names)
                else:
                    found = model.predict(model.fit(own_x, own_y, rng), x[held])
                    found = found if model.parts else [found]
                out += [[*key[:-1], n, k, len(f), int((f == y[held]).sum())] for n, f in zip(names, found, strict=True)]
        return pd.DataFrame(out, columns=[*keys, "model_name", "fold", "n_test", "right"])

    judged = rows.groupBy(*keys, "part").applyInPandas(judge, f"{types}, model_name string, fold int, n_test long, right long")
    return judged.groupBy(*keys, "model_name", "fold").agg(
        F.sum("n_test").alias("n_test"), (F.sum("right") / F.sum("n_test")).alias("score")
    )
