"""Moments and Pearson correlations of many columns per group, from one pass over
the rows.

Each task reduces its rows to a count, the means and one matrix of centred
products per group. Only these small partial results are shuffled, so a group
with most of the rows costs no more than the others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

#: Groups that a task holds before it passes their partial results on.
HELD_GROUPS = 1_000

Moments = tuple[int, np.ndarray, np.ndarray]


def moments(x: np.ndarray) -> Moments:
    """Count, means and centred products. Values are taken from the first row, so
    that a constant column has products of exactly 0."""
    off = x - x[0]
    mean = off.mean(axis=0)
    off = off - mean
    return len(x), x[0] + mean, off.T @ off


def merged(a: Moments | None, b: Moments) -> Moments:
    if a is None:
        return b
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def merged_parts(parts: pd.DataFrame) -> Moments:
    """The moments of a group from rows of ``partial_moments``."""
    whole = None
    for n, mean, products in zip(parts["n"], parts["mean"], parts["products"], strict=True):
        whole = merged(whole, (n, mean, products.reshape(len(mean), -1)))
    return whole


def partial_moments(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys``, ``n``, ``mean`` and ``products`` of the rows that a task holds of a
    group; a group has several such rows. ``columns`` hold no nulls."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, Moments] = {}

        def passed_on() -> pd.DataFrame:
            rows = [[*key, n, mean, products.ravel()] for key, (n, mean, products) in held.items()]
            held.clear()
            return pd.DataFrame(rows, columns=[*keys, "n", "mean", "products"])

        for batch in batches:
            for key, rows in batch.groupby(keys, sort=False, dropna=False):
                held[key] = merged(held.get(key), moments(rows[columns].to_numpy(float)))
            if len(held) >= HELD_GROUPS:
                yield passed_on()
        if held:
            yield passed_on()

    return df.select(*keys, *columns).mapInPandas(reduce_rows, f"{types}, n long, mean array<double>, products array<double>")


def correlations(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys``, ``column_a``, ``column_b`` and ``corr`` for every ordered pair of
    ``columns``, which hold no nulls. Null for a constant column or a single row."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)

    def correlate(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        whole = merged_parts(parts)
        spread = np.sqrt(np.diag(whole[2]))
        scale = np.outer(spread, spread)
        corr = np.divide(whole[2], scale, out=np.full_like(scale, np.nan), where=scale > 0).clip(-1, 1)
        names = {"column_a": np.repeat(columns, len(columns)), "column_b": np.tile(columns, len(columns))}
        return pd.DataFrame({**dict(zip(keys, key, strict=True)), **names, "corr": corr.ravel()})

    return partial_moments(df, keys, columns).groupBy(*keys).applyInPandas(correlate, f"{types}, column_a string, column_b string, corr double")
