"""The whole modelling run as one job, from raw bars to saved models.

Features are built once. Every later step reads stored rows, and publishes its
own table under the home of the input tables (see ``table_home``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import evaluation as ev
from tickframe.operators import sampled_models as M
from tickframe.operators.indicators import compute_indicators
from tickframe.operators.positions import position_bars
from tickframe.plans import models
from tickframe.plans.features import build_feature_table
from tickframe.plans.splits import label_rows
from tickframe.sources.published import publish, table_home

#: Tables that a run publishes, besides ``features``.
TABLES = ["model_scores", "forest_candidates", "signal_models", "validation_metrics", "signal_importances", "validation_backtest"]


def validation_backtest(predicted: DataFrame, closes: DataFrame) -> DataFrame:
    """Returns of following the label and the prediction over the validation rows
    in time order."""
    rows = predicted.join(closes, ["series_id", "ts"]).select(
        "series_id", "ts", "close", F.col("label").alias("signal"), F.col("prediction").alias("signal_pred")
    )
    found = compute_indicators(position_bars(rows), {"cum_market", "cum_actual", "cum_strategy"})
    returns = ["market_return", "actual_return", "strategy_return", "cum_market", "cum_actual", "cum_strategy"]
    return found.select("series_id", "ts", "close", "signal", "signal_pred", *returns)


def train_evaluate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build features, compare nine classifiers, tune the forest, fit and save the
    final one, and evaluate, explain and backtest it on validation rows.

    Returns one row per instrument: the best classifier family and forest by
    cross-validation, the final forest's accuracy and error on ``n_rows``
    validation rows, its most important feature, and the summed returns of the
    market, the label and the prediction.
    """

    def kept(table: DataFrame, name: str, order: list[str]) -> DataFrame:
        return publish(table, table_home(spark, tables_dir, name), "series_id", order)

    features = build_feature_table(spark, tables_dir)
    labelled = label_rows(features)
    train, valid = models.prepare(labelled)
    scores = kept(models.compare_on(train), "model_scores", ["model_name", "fold"])
    candidates = kept(models.tune_on(models.prepare(labelled, scaled=True)[0]), "forest_candidates", ["rank"])
    forests = kept(models.fit_signal_models(train), "signal_models", [])
    predicted = models.score_rows(forests, valid)
    metrics = kept(ev.summary_metrics(predicted, ["series_id"]), "validation_metrics", [])
    weights = kept(M.importances(forests, ["series_id"], models.FEATURES), "signal_importances", ["importance"])
    backtest = kept(validation_backtest(predicted, features.select("series_id", "ts", "close")), "validation_backtest", ["ts"])

    families = scores.groupBy("series_id", "model_name").agg(F.avg("score").alias("score"))
    # The first name wins a tie, whichever way the rows arrive.
    best = families.groupBy("series_id").agg(F.min(F.struct((-F.col("score")).alias("s"), "model_name")).alias("b"))
    best = best.select("series_id", F.col("b.model_name").alias("best_model"), (-F.col("b.s")).alias("best_model_score"))
    forest = F.concat_ws(" ", "criterion", "max_depth", "n_trees").alias("best_forest")
    top = weights.groupBy("series_id").agg(F.max(F.struct("importance", "feature"))["feature"].alias("top_feature"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(f"total_{c.removesuffix('_return')}")
    earned = backtest.groupBy("series_id").agg(*[total(c) for c in ("market_return", "actual_return", "strategy_return")])
    out = metrics.select("series_id", "n_rows", "accuracy", "mse")
    for part in (best, candidates.where("is_best").select("series_id", forest), top, earned):
        out = out.join(part, "series_id", "left")
    return out
