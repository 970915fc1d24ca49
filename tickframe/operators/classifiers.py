"""Classifiers with closed forms, fitted separately for every group (instrument,
or fold).

One aggregation computes every group's sufficient statistics at once; scoring is a
column expression over a join with the small per-group parameter table. No group
is ever gathered in one task.

Training and scoring frames hold the group keys, the feature columns and
``label`` (0.0/1.0).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.correlations import Moments, merged_parts, partial_moments

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

LOG_2PI = math.log(2.0 * math.pi)


# --------------------------------------------------------------------------
# Gaussian naive Bayes
# --------------------------------------------------------------------------


def gaussian_nb(train: DataFrame, score: DataFrame, keys: list[str], features: list[str],
                var_smoothing: float = 1e-9) -> DataFrame:
    """Posterior buy probability and prediction for the rows of ``score``.

    Per group and class: prior = class share; per feature the class mean and
    population variance, plus ``var_smoothing`` times the largest feature
    variance over the group's training rows.
    """
    per_class = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.greatest(*[F.var_pop(f) for f in features]).alias("_maxvar"),
        *[
            F.count_if(F.col("label") == c).alias(f"_n{int(c)}")
            for c in (0.0, 1.0)
        ],
        *[
            F.avg(F.when(F.col("label") == c, F.col(f))).alias(f"_m{int(c)}_{i}")
            for c in (0.0, 1.0)
            for i, f in enumerate(features)
        ],
        *[
            F.var_pop(F.when(F.col("label") == c, F.col(f))).alias(f"_v{int(c)}_{i}")
            for c in (0.0, 1.0)
            for i, f in enumerate(features)
        ],
    )
    j = score.join(per_class, keys, "inner")
    eps = F.lit(var_smoothing) * F.col("_maxvar")

    def loglik(c: int) -> Column:
        total = F.log(F.col(f"_n{c}") / F.col("_n"))
        for i, f in enumerate(features):
            var = F.greatest(F.col(f"_v{c}_{i}") + eps, F.lit(1e-300))
            d = F.col(f) - F.col(f"_m{c}_{i}")
            total = total - 0.5 * (F.lit(LOG_2PI) + F.log(var) + d * d / var)
        return total

    diff = loglik(0) - loglik(1)
    prob = F.when(F.col("_n0") == 0, F.lit(1.0)).when(F.col("_n1") == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(diff, F.lit(700.0))))
    )
    out = j.withColumn("prob_buy", prob).withColumn(
        "prediction", F.when(F.col("prob_buy") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return out.drop(*[c for c in out.columns if c.startswith("_")])


# --------------------------------------------------------------------------
# Linear discriminant analysis
# --------------------------------------------------------------------------


def discriminant_rule(sells: Moments, buys: Moments) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear rule between two classes."""
    (n0, m0, p0), (n1, m1, p1) = sells, buys
    s = (p0 + p1) / max(n0 + n1 - 2.0, 1.0)
    scale = np.sqrt(np.clip(np.diag(s), 0.0, None))
    scale[scale == 0] = 1.0
    # The features are nearly collinear: invert the correlation form with a
    # pseudo-inverse so that a singular covariance cannot fail.
    inv = np.linalg.pinv(s / np.outer(scale, scale), rcond=1e-10) / np.outer(scale, scale)
    return inv @ (m1 - m0), float(-0.5 * (m1 @ inv @ m1 - m0 @ inv @ m0) + math.log(n1 / n0))


def linear_discriminant(train: DataFrame, score: DataFrame, keys: list[str],
                        features: list[str]) -> DataFrame:
    """Two-class LDA: shared covariance, class shares as priors.

    Each task reduces its rows to one matrix per group and class. A group-wise
    ``applyInPandas`` over these turns them into a linear rule, which scores
    ``score`` as a column expression.
    """
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in train.select(*keys).schema)

    def solve(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        classes = {label: merged_parts(own) for label, own in parts.groupby("label")}
        if len(classes) == 1:
            rule = [[0.0] * len(features), 0.0, *classes]
        else:
            weights, intercept = discriminant_rule(classes[0.0], classes[1.0])
            rule = [weights.tolist(), intercept, None]
        return pd.DataFrame([[*key, *rule]], columns=[*keys, "coef", "intercept", "single_class"])

    parts = partial_moments(train, [*keys, "label"], features)
    rules = parts.groupBy(*keys).applyInPandas(solve, f"{types}, coef array<double>, intercept double, single_class double")
    j = score.join(rules, keys, "inner")
    margin = F.col("intercept")
    for i, f in enumerate(features):
        margin = margin + F.col("coef")[i] * F.col(f)
    pred = F.coalesce(F.col("single_class"), F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return j.withColumn("prediction", pred).drop("coef", "intercept", "single_class")
