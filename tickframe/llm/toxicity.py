"""Toxicity by multiple-instance learning.

Only documents are labelled, but what makes one toxic are single sentences.
The model scores each sentence with a logistic function of its words and word
beginnings, or of its pairs of letters in scripts without spaces. It combines
the sentences of a document by noisy-or: a document is toxic unless every one
of its sentences is not. Training maximises the likelihood of the document
labels, so the sentence scores come out by themselves and locate the offending
sentences.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table
from tickframe.llm.letters import TOKEN, WordTable, letter_codes, prefix_hashes, whole_runs

THRESHOLD = 0.3
#: At most this many labelled documents are used to fit the model.
FIT_DOCUMENTS = 6000
_PREFIXES = range(3, 8)
_BITS = 18
_ENDS = frozenset(".!?\n。！？")

_SCORES = T.StructType(
    [T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(T.StringType()))]
)


def word_features(words: list[str]) -> np.ndarray:
    """Feature ids of each word: the word itself, and its beginnings of 3 to 7
    letters (id 0 where the word is shorter)."""
    codes, lengths = letter_codes(words)
    hashes = prefix_hashes(codes, 17)
    whole = hashes[np.arange(len(words)), lengths - 1] * np.uint64(0xD6E8FEB86659FD93)
    ids = [1 + (whole >> np.uint64(64 - _BITS))]
    for n in _PREFIXES:
        own = 1 + (hashes[:, n - 1] * np.uint64(2 * n + 1) >> np.uint64(64 - _BITS))
        ids.append(np.where(lengths >= n, own, 0))
    return np.stack(ids, axis=1).astype(np.int64)


def _tokens(text: str) -> list[str]:
    """Words and sentence ends; where no spaces part the words, every two
    neighbouring letters count as one."""
    return whole_runs(text, TOKEN.findall(text), max(_PREFIXES), 1, unspaced=2)


def fit(texts: list[str], toxic: list[int], *, steps: int = 200, rate: float = 0.1, penalty: float = 2e-5) -> np.ndarray:
    """Weights by feature id, the last one the intercept, from document labels.

    Adam on the noisy-or likelihood with a lasso penalty. Without a document
    of either label, every sentence gets a probability near 0.
    """
    weights = np.zeros((1 << _BITS) + 2)
    weights[-1] = -6
    if not 0 < sum(toxic) < len(toxic):
        weights[-1] = -30
        return weights
    index: dict[str, int] = {}
    words, of_sentence, of_doc, n_sentences = [], [], [], 0
    for d, text in enumerate(texts):
        tokens = _tokens(text.lower())
        ends = np.fromiter((t in _ENDS for t in tokens), bool, len(tokens))
        own = np.fromiter((index.setdefault(t, len(index)) for t in tokens if t not in _ENDS), np.int32)
        words.append(own)
        of_sentence.append((n_sentences + np.cumsum(ends)[~ends]).astype(np.int32))
        of_doc.append(np.full(1 + ends.sum(), d, np.int32))
        n_sentences += len(of_doc[-1])
    if not index:
        weights[-1] = -30
        return weights
    words, of_sentence, of_doc = map(np.concatenate, (words, of_sentence, of_doc))
    features, y = word_features(list(index)), np.array(toxic, float)
    used, features = np.unique(features, return_inverse=True)
    features = features.reshape(len(index), -1)
    own = np.append(np.zeros(len(used)), weights[-1])
    first, second = np.zeros_like(own), np.zeros_like(own)
    for step in range(1, steps + 1):
        z = own[-1] + np.bincount(of_sentence, own[features].sum(axis=1)[words], len(of_doc))
        p = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        clean = np.exp(np.bincount(of_doc, -np.logaddexp(0, z), len(y)))
        pull = np.where(y > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)[of_doc] * p / len(y)
        by_word = np.bincount(words, pull[of_sentence], len(index))
        slope = np.append(np.bincount(features.ravel(), np.repeat(by_word, features.shape[1]), len(used)), pull.sum())
        slope[:-1] += penalty * np.sign(own[:-1])
        slope[:-1][used == 0] = 0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        own -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    weights[used], weights[-1] = own[:-1], own[-1]
    return weights


def _scorer(weights: np.ndarray, threshold: float):
    table = WordTable(lambda words: weights[word_features(words)].sum(axis=1).tolist())
    bar = np.log(threshold / (1 - threshold))

    def score(texts: list[bytes | None]) -> list[pa.Array]:
        lowered = [(t or b"").decode().lower() for t in texts]
        tokens: list[str] = []
        ends = []
        for text in lowered:
            tokens += _tokens(text)
            tokens.append("\n")
            ends.append(len(tokens))
        table.learn(tokens)
        table.update(dict.fromkeys(_ENDS, np.nan))
        values = np.fromiter(map(table.__getitem__, tokens), float, len(tokens))
        marks = np.flatnonzero(np.isnan(values))
        values[marks] = weights[-1]
        z = np.add.reduceat(values, np.append(0, marks[:-1] + 1))
        last = np.searchsorted(marks, np.array(ends) - 1)
        starts = np.append(0, last[:-1] + 1)
        scores = -np.expm1(np.add.reduceat(-np.logaddexp(0, z), starts))
        found = [
            _sentences(text, z[a : b + 1] >= bar) if s >= threshold else []
            for text, a, b, s in zip(lowered, starts, last, scores, strict=True)
        ]
        return [pa.array(scores), pa.array(found, pa.list_(pa.string()))]

    return score


def _sentences(text: str, offending: np.ndarray) -> list[str]:
    """The offending ones of a text's sentences."""
    found, at, start = [], 0, 0
    for token in TOKEN.finditer(text + "\n"):
        if token[0] in _ENDS:
            if offending[at]:
                found.append(text[start : token.end()].strip())
            at, start = at + 1, token.end()
    return found


def in_held_out_fold(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> np.ndarray:
    """Fit the model on at most ``most`` labelled documents outside the
    held-out fold, drawn by a hash of their ids. One task fits this bounded
    sample. A document with several labels counts as toxic if one says so;
    null labels and texts are left out."""
    drawn = (
        labels.where(F.col("toxic").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")

    def model(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.drop_duplicates("doc_id").sort_values("doc_id")
        weights = fit(sample["text"].tolist(), sample["toxic"].tolist())
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    found = rows.groupBy().applyInPandas(model, "weights binary").first()
    return np.frombuffer(found.weights, "<f4") if found else fit([], []).astype("<f4")


def score_toxicity(
    docs: DataFrame, weights: np.ndarray, *, text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Columns ``row`` (the document) and ``result`` for each row of ``docs``.

    ``result`` has ``score`` (0 to 1, higher for toxic) and ``sentences``: the
    lower-cased offending sentences of a document whose score reaches
    ``threshold``. A null text scores like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return annotate(docs, text_col, _SCORES, lambda: _scorer(shared.value, threshold))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled part of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = score_toxicity(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))
    return found.select(
        "row.doc_id",
        in_held_out_fold(F.col("row.doc_id")).alias("held_out"),
        "result.score",
        (F.col("result.score") >= THRESHOLD).cast("int").alias("predicted"),
        "result.sentences",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic."""
    weights = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, weights).where(F.col("result.score") < THRESHOLD).select("row.*")
