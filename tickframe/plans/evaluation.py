"""Hold-out evaluation and backtests of recorded model predictions.

Scored rows are the predictions table with exact repeats removed and, per
(run_id, series_id, ts), the latest scoring kept (ties: larger prediction),
restricted to keys that exist as clean bars. Their true label is the
crossover signal computed over all clean bars, joined on (series_id, ts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import evaluation as ev
from tickframe.operators import profiling
from tickframe.operators.indicators import compute_indicators
from tickframe.operators.positions import position_bars
from tickframe.plans.common import indicator_table
from tickframe.sources.catalog import read_table
from tickframe.sources.published import publish, table_home

PRED_KEY = ["run_id", "series_id", "ts"]


def latest_predictions(preds: DataFrame) -> DataFrame:
    """One prediction per (run_id, series_id, ts): the latest scoring."""
    g = preds.dropDuplicates().groupBy(*PRED_KEY).agg(
        F.max(F.struct("scored_at", "prediction", "prob_buy", "model_name")).alias("_w")
    )
    return g.select(
        *PRED_KEY,
        F.col("_w.model_name").alias("model_name"),
        F.col("_w.prediction").alias("prediction"),
        F.col("_w.prob_buy").alias("prob_buy"),
        F.col("_w.scored_at").alias("scored_at"),
    )


def scored_rows(spark: SparkSession, tables_dir: str, require_prediction: bool = True) -> DataFrame:
    """Latest predictions joined to clean bars: label, close and prediction."""
    labels = indicator_table(spark, tables_dir, {"label"}).select(
        "series_id", "ts", "close", F.col("signal").alias("label")
    )
    preds = latest_predictions(read_table(spark, tables_dir, "model_predictions"))
    if require_prediction:
        preds = preds.where(F.col("prediction").isNotNull())
    return preds.join(labels, ["series_id", "ts"], "inner")


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, error and per-class precision/recall per run."""
    return ev.summary_metrics(scored_rows(spark, tables_dir), ["run_id"])


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the metrics table, one row per run; return it as stored."""
    return publish(run_metrics(spark, tables_dir), table_home(spark, tables_dir, "run_metrics"), "run_id", [])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per run."""
    return run_metrics(spark, tables_dir).select("run_id", "accuracy")


def mean_squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of predictions per run."""
    return run_metrics(spark, tables_dir).select("run_id", "mse")


def accuracy_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each run per instrument."""
    return ev.summary_metrics(scored_rows(spark, tables_dir), ["run_id", "series_id"]).select(
        "run_id", "series_id", "n_rows", "accuracy"
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled actual x predicted counts per run."""
    return ev.confusion_counts(scored_rows(spark, tables_dir), ["run_id"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and averages, per run."""
    return ev.classification_report(confusion_matrix(spark, tables_dir), ["run_id"])


def backtest_predictions(scored: DataFrame) -> DataFrame:
    """Backtest of scored rows per (run_id, series_id) in time order.

    The (run, instrument) pair is the series of the blocked row plan, so a
    run over one long instrument is spread over many tasks; returns are taken
    between consecutive scored rows with the close filled forward.
    """
    seq = scored.select(
        F.concat_ws("\u0001", F.col("run_id").cast("string"), F.col("series_id")).alias("series_id"),
        "ts",
        "close",
        F.col("label").alias("signal"),
        F.col("prediction").alias("signal_pred"),
    )
    pos = position_bars(seq)
    bt = compute_indicators(pos, {"cum_market", "cum_actual", "cum_strategy"})
    parts = F.split(F.col("series_id"), "\u0001", 2)
    return bt.select(
        parts[0].cast("long").alias("run_id"),
        parts[1].alias("series_id"),
        "ts",
        "close",
        F.col("signal").alias("signal_actual"),
        "signal_pred",
        "market_return",
        "actual_return",
        "strategy_return",
        "cum_actual",
        "cum_strategy",
        "cum_market",
        "prev_signal_pred",
        "t",
    )


def scored_backtest(spark, tables_dir) -> DataFrame:
    return backtest_predictions(scored_rows(spark, tables_dir, require_prediction=False))


def prediction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the label- and prediction-following returns on scored bars, by run;
    return the table as stored."""
    table = scored_backtest(spark, tables_dir).drop("cum_market", "prev_signal_pred", "t")
    return publish(table, table_home(spark, tables_dir, "prediction_backtest"), "run_id", ["series_id", "ts"])


def strategy_summary_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed market, label and prediction returns per run and instrument."""
    bt = scored_backtest(spark, tables_dir)
    return bt.groupBy("run_id", "series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("market_return"), F.lit(0.0)).alias("total_market"),
        F.coalesce(F.sum("actual_return"), F.lit(0.0)).alias("total_actual"),
        F.coalesce(F.sum("strategy_return"), F.lit(0.0)).alias("total_strategy"),
        F.count_if(F.col("prev_signal_pred") == 1.0).alias("bars_in_market"),
    )


def cumulative_return_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of cumulative label and strategy returns, pooled."""
    bt = scored_backtest(spark, tables_dir)
    long = profiling.long_values(bt, [], ["cum_actual", "cum_strategy"])
    return profiling.histograms(long, [], bins)
