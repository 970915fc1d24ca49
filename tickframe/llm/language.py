"""Language identification by a linear-chain conditional random field.

Each word of a text is labelled with a language, so text that switches between
languages is handled word by word. A word's score per language comes from its
beginnings and endings, its letter triples, and the word itself, which acts as
a learnt lexicon. Transition scores between neighbouring words are learnt too.
The forward-backward recursion turns both into probabilities, and a document
gets the language with the largest expected share of its words.

Only whole documents carry a language in the training data. For transitions to
be learnt, training sequences are spliced from runs of documents in different
languages.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table
from tickframe.llm.letters import letter_codes, prefix_hashes, whole_runs
from tickframe.llm.toxicity import in_held_out_fold

UNKNOWN = "und"
#: The model is fitted on runs of words from at most this many documents.
FIT_DOCUMENTS = 4000
_WORD = re.compile(r"[^\W\d_]+")
_BITS = 17
_TRIPLES = 12

_RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def word_features(words: list[str]) -> np.ndarray:
    """Feature ids of each word; id 0 stands for none."""
    codes, lengths = letter_codes(words)
    ahead = prefix_hashes(codes, 3)
    back = prefix_hashes(letter_codes([w[::-1] for w in words])[0], 5)
    places = np.arange(_TRIPLES)
    triple = (codes[:, places] * np.uint64(0x9E3779B1) + codes[:, places + 1]) * np.uint64(0x85EBCA77) + codes[:, places + 2]
    parts = [
        (ahead[np.arange(len(words)), lengths - 1] * np.uint64(7))[:, None],
        ahead[:, :4] * np.uint64(11),
        back[:, :4] * np.uint64(13),
        (triple ^ (triple >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93),
    ]
    there = np.hstack(
        [np.ones((len(words), 1), bool), *[lengths[:, None] > np.arange(4)] * 2, lengths[:, None] > places + 2]
    )
    return np.where(there, 1 + (np.hstack(parts) >> np.uint64(64 - _BITS)), 0).astype(np.int64)


def _words(text: str) -> list[str]:
    """The words of a lower-cased text; long runs of letters, and those of
    scripts without spaces, come in pieces that share two letters."""
    return whole_runs(text, _WORD.findall(text), _TRIPLES + 2, _TRIPLES)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected label pairs, by the
    forward-backward recursion over sequences laid out one after the other.

    ``scores`` are exponentiated word scores, ``moves`` exponentiated
    transition scores. All sequences advance together, the longest first, so
    that those still running are always the first rows.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    begin = np.append(0, np.cumsum(running))
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = begin[step] + np.repeat(rank, lengths)
    by_step = np.empty_like(scores)
    by_step[place] = scores
    forward = np.empty_like(scores)
    now = np.ones((running[0], scores.shape[1]), scores.dtype)
    for t, n in enumerate(running):
        now = (now[:n] @ moves if t else now) * by_step[begin[t] : begin[t + 1]]
        now /= now.sum(axis=1, keepdims=True)
        forward[begin[t] : begin[t + 1]] = now
    behind, pairs = np.ones((running[0], scores.shape[1]), scores.dtype), np.zeros_like(moves)
    for t in range(len(running) - 1, -1, -1):
        own = slice(begin[t], begin[t + 1])
        n = running[t]
        here = by_step[own] * behind[:n]
        forward[own] *= behind[:n]
        forward[own] /= forward[own].sum(axis=1, keepdims=True)
        if t:
            before = forward[begin[t - 1] : begin[t - 1] + n]
            behind[:n] = here @ moves.T
            total = (before * behind[:n]).sum(axis=1, keepdims=True)
            pairs += moves * (before.T @ (here / total))
            behind[:n] /= behind[:n].sum(axis=1, keepdims=True)
    return forward[place], pairs


def spliced(texts: list[str], labels: np.ndarray, rng: np.random.Generator, length: int = 48) -> tuple[list[str], np.ndarray]:
    """Words and labels of sequences of ``length`` words, made of runs of 4 to
    ``length`` words from randomly chosen places of the texts."""
    runs, marks = [], []
    for at in rng.permutation(np.repeat(np.arange(len(texts)), 3)):
        words = _words(texts[at].lower())
        if words:
            start = rng.integers(max(1, len(words) - 3))
            runs += words[start : start + rng.integers(4, length + 1)]
            marks += [labels[at]] * (len(runs) - len(marks))
    whole = len(runs) // length * length
    return runs[:whole], np.array(marks[:whole], np.int64)


def fit(texts: list[str], langs: list[str], *, steps: int = 60, rate: float = 0.15, penalty: float = 1e-6) -> dict:
    """Weights of the field from texts of known language, by Adam on the
    conditional likelihood of the spliced sequences."""
    names = sorted(set(langs))
    labels = np.searchsorted(names, langs) if names else np.empty(0, np.int64)
    words, truth = spliced(texts, labels, np.random.default_rng(2))
    k = len(names)
    if not words:
        return {"names": names[:0], "weights": np.zeros((0, 0), np.float32), "moves": np.zeros((0, 0), np.float32)}
    index: dict[str, int] = {}
    at = np.array([index.setdefault(w, len(index)) for w in words])
    used, features = np.unique(word_features(list(index)), return_inverse=True)
    features = features.reshape(len(index), -1)
    lengths = np.full(len(words) // 48, 48)
    target, pairs_seen = np.eye(k)[truth], np.zeros((k, k))
    inner = np.arange(1, len(words)) % 48 != 0
    np.add.at(pairs_seen, (truth[:-1][inner], truth[1:][inner]), 1)
    own = np.zeros((len(used) + k, k))
    first, second = np.zeros_like(own), np.zeros_like(own)
    for step in range(1, steps + 1):
        scores = own[features].sum(axis=1)[at]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True)).clip(1e-30)
        found, pairs = marginals(scores, lengths, np.exp(own[-k:]))
        miss = found - target
        by_word = np.stack([np.bincount(at, miss[:, c], len(index)) for c in range(k)], axis=1)
        slope = np.vstack([np.zeros((len(used), k)), pairs - pairs_seen])
        for c in range(k):
            slope[: len(used), c] = np.bincount(features.ravel(), np.repeat(by_word[:, c], features.shape[1]), len(used))
        slope = slope / len(words) + penalty * own
        slope[: len(used)][used == 0] = 0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        own -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(((1 << _BITS) + 1, k), np.float32)
    weights[used] = own[:-k]
    return {"names": names, "weights": weights, "moves": own[-k:].astype(np.float32)}


def _labeller(model: dict, most: int = 400_000):
    names, weights, moves = model["names"], model["weights"], np.exp(model["moves"])
    index: dict[str, int] = {}
    table = np.empty((0, len(names)), np.float32)

    def scores_of(words: list[str]) -> np.ndarray:
        nonlocal table
        new = set(words).difference(index)
        if len(index) + len(new) > most:
            index.clear()
            table, new = table[:0], set(words)
        if new:
            own = list(new)
            scores = weights[word_features(own)].sum(axis=1)
            scores = np.exp(scores - scores.max(axis=1, keepdims=True)).clip(1e-30)
            index.update(zip(own, range(len(table), len(table) + len(own)), strict=True))
            table = np.vstack([table, scores])
        return table[np.fromiter(map(index.__getitem__, words), np.int64, len(words))]

    def label(texts: list[bytes | None]) -> list[pa.Array]:
        words: list[str] = []
        lengths = np.zeros(len(texts), np.int64)
        for at, text in enumerate(texts):
            lowered = (text or b"").decode().lower()
            if names and any(map(str.isalpha, lowered)):
                own = _words(lowered)
                words += own
                lengths[at] = len(own)
        langs, shares = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        full = np.flatnonzero(lengths)
        if len(full):
            found, _ = marginals(scores_of(words), lengths[full], moves)
            begin = np.cumsum(lengths[full]) - lengths[full]
            share = np.add.reduceat(found, begin, axis=0, dtype=float) / lengths[full][:, None]
            langs[full] = np.array(names, object)[share.argmax(axis=1)]
            shares[full] = share.max(axis=1).clip(0, 1)
        return [pa.array(langs, pa.string()), pa.array(shares)]

    return label


def learn_languages(docs: DataFrame, most: int = FIT_DOCUMENTS) -> dict:
    """Fit the field on at most ``most`` documents with text and ``lang``
    outside the held-out fold, drawn by a hash of their ids. One task fits
    this bounded sample."""
    drawn = (
        docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
        .select("doc_id", "lang")
        .orderBy(F.xxhash64("doc_id"), "lang")
        .limit(most)
        .groupBy("doc_id")
        .agg(F.min("lang").alias("lang"))
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")

    def model(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["doc_id", "text"])
        found = fit(sample["text"].tolist(), sample["lang"].tolist())
        return pd.DataFrame(
            {"names": [found["names"]], "weights": [found["weights"].tobytes()], "moves": [found["moves"].tobytes()]}
        )

    found = rows.groupBy().applyInPandas(model, "names array<string>, weights binary, moves binary").first()
    if not found:
        return fit([], [])
    k = len(found["names"])
    return {
        "names": found["names"],
        "weights": np.frombuffer(found["weights"], np.float32).reshape(-1, k) if k else np.zeros((0, 0), np.float32),
        "moves": np.frombuffer(found["moves"], np.float32).reshape(k, k),
    }


def identify_language(
    docs: DataFrame, model: dict, *, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``row`` (the document, or its columns ``keep``) and ``result`` with ``lang`` and ``score``, the
    expected share of its words in that language. A text without letters is
    ``und`` with score 0, as is a null one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, text_col, _RESULT, lambda: _labeller(shared.value), step_bytes=8 << 20, keep=keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled part of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_language(docs.select("doc_id", "text"), learn_languages(docs), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        in_held_out_fold(F.col("row.doc_id")).alias("held_out"),
        F.col("result.lang").alias("lang_pred"),
        "result.score",
    )
