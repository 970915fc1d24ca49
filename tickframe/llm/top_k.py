"""Exact top-k search by inner product with multi-resolution segment bounds.

Vectors are cut into 1, 4, then 16 segments. The mean and deviation of each
segment bound what two vectors can score together:

    q . c <= sum over segments of n * (mean_q * mean_c + dev_q * dev_c)

A first guess of each query's k-th best score comes from the candidates with
the best coarse bounds. Candidates whose bound stays below it are dropped,
coarse to fine, and the survivors are scored exactly. Queries and candidates
are dealt into blocks; each pair of blocks is one task's work and returns at
most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, store

TOP = 20
SEGMENTS = (1, 4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Queries whose bounds and scores are computed together, as matrix products.
QUERY_BATCH = 64


def _profile(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations by segment; the product of two profiles is
    the bound."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)[:-1]
    n = np.diff(np.append(cuts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, cuts, axis=1) / n
    spread = np.add.reduceat((vectors - np.repeat(mean, n, axis=1)) ** 2, cuts, axis=1)
    return np.hstack([mean * np.sqrt(n), np.sqrt(spread)])


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` best candidates of each query, ties to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=names).astype("int64")
    candidates = candidates.sort_values("id")
    q, c = np.stack(queries["vector"]), np.stack(candidates["vector"])
    if float(np.abs(q).max()) * float(np.abs(c).max()) * q.shape[1] < 2**53:
        exact_q, exact_c = q.astype(float), c.astype(float)  # whole numbers, exact in this range
    else:
        exact_q, exact_c = q.astype(object), c.astype(object)
    profiles = [(_profile(q.astype(float), s), _profile(c.astype(float), s)) for s in SEGMENTS]
    ids, own, found = candidates["id"].to_numpy(), queries["id"].to_numpy(), []
    for start in range(0, len(own), QUERY_BATCH):
        at = slice(start, start + QUERY_BATCH)
        other = own[at, None] != ids
        bar = _first_bar(profiles[0][0][at] @ profiles[0][1].T, other, exact_q[at], exact_c, top)
        left = np.arange(len(ids))  # candidates that some query of the batch still needs
        for by_query, by_candidate in profiles:
            high = by_query[at] @ by_candidate[left].T
            needed = other[:, left] & (high >= bar[:, None] - 1e-9 * (1 + np.abs(high)))
            left = left[needed.any(axis=0)]
        scores = exact_q[at] @ exact_c[left].T
        for query, row, allowed in zip(own[at], scores, other[:, left], strict=True):
            mine = np.flatnonzero(allowed)
            if len(mine) > top:
                mine = mine[row[mine] >= np.partition(row[mine], -top)[-top]]
            best = mine[np.argsort(-row[mine], kind="stable")[:top]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[left[best]], "score": row[best]}))
    return pd.concat(found)[names].astype("int64")


def _first_bar(bound: np.ndarray, other: np.ndarray, exact_q: np.ndarray, exact_c: np.ndarray, top: int) -> np.ndarray:
    """A score that ``top`` candidates of each query reach: the ``top``-th best
    of those with the highest bounds."""
    tries = min(4 * top, bound.shape[1])
    tried = np.argpartition(-np.where(other, bound, -np.inf), tries - 1, axis=1)[:, :tries]
    bar = np.full(len(bound), -np.inf)
    for i, mine in enumerate(tried):
        mine = mine[other[i, mine]]
        if len(mine) >= top:
            bar[i] = np.sort(exact_c[mine] @ exact_q[i])[-top]
    return bar


def top_k(
    vectors: DataFrame, is_query: str, *, top: int = TOP, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the best
    candidates of every row for which the SQL condition ``is_query`` holds.

    Components become ``floor(scale * x)``. All rows are candidates, except
    those with the query's own id. Vectors that are null or empty or hold a
    null or non-finite component take no part, and only vectors of equal
    length meet. Fewer candidates than ``top`` give fewer rows.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform(F.col(f"`{vector_col}`"), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = store(
        vectors.where(F.col(f"`{id_col}`").isNotNull() & F.forall(F.col(f"`{vector_col}`"), sound))
        .where(F.size(F.col(f"`{vector_col}`")) > 0)
        .select(
            F.col(f"`{id_col}`").cast("long").alias("id"),
            F.size(F.col(f"`{vector_col}`")).alias("length"),
            F.expr(is_query).alias("asks"),
            whole.alias("vector"),
        )
    )
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    down, across = -(-asking // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1
    block = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("long")
    every = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(many - 1).cast("long")))
    queries = rows.where("asks").select("length", block(down).alias("i"), every(across).alias("j"), "id", "vector")
    candidates = rows.select("length", every(down).alias("i"), block(across).alias("j"), "id", "vector")
    keys = ["length", "i", "j"]
    found = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInPandas(lambda q, c: best_of_block(q, c, top), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
