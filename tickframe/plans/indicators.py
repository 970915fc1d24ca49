"""Per-bar indicator, label and return tables over all clean bars.

Every function returns one row per clean bar (none dropped), keyed by
(series_id, ts), computed by the blocked window plan of
``tickframe.operators.indicators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.common import KEY, indicator_table
from tickframe.sources.published import publish, table_home


def _select(spark, tables_dir, want, cols) -> DataFrame:
    return indicator_table(spark, tables_dir, want).select(*KEY, *cols)


def label_crossover_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy (1.0) while the 10-bar mean close is above the 60-bar mean."""
    df = indicator_table(spark, tables_dir, {"label"})
    return df.select(
        *KEY,
        "close",
        F.col("mean_10").alias("short_mavg"),
        F.col("mean_60").alias("long_mavg"),
        "signal",
    )


def rolling_mean_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 10- and 60-bar mean close accepting partial windows."""
    return _select(spark, tables_dir, {"label"}, ["mean_10", "mean_60"])


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-window simple moving averages over 10, 30 and 200 bars."""
    return _select(spark, tables_dir, {"ma"}, ["ma_10", "ma_30", "ma_200"])


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight-normalised exponential means over spans 10, 30 and 200."""
    return _select(spark, tables_dir, {"ema"}, ["ema_10", "ema_30", "ema_200"])


def lag_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close one and ten bars back and the changes since."""
    return _select(spark, tables_dir, {"lag_diff"}, ["lag_1", "diff_1", "lag_10", "diff_10"])


def rate_of_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent change over n-1 bars for n = 10 and 30."""
    return _select(spark, tables_dir, {"roc"}, ["roc_10", "roc_30"])


def momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change over 10 and 30 bars."""
    return _select(spark, tables_dir, {"mom"}, ["mom_10", "mom_30"])


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-bar change split into a gain and a positive loss."""
    return _select(spark, tables_dir, {"gain_loss"}, ["delta", "gain", "loss"])


def wilder_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilder-smoothed average gains and losses over 10, 30 and 200 changes."""
    cols = [f"avg_{p}_{n}" for n in (10, 30, 200) for p in ("gain", "loss")]
    return _select(spark, tables_dir, {"wilder"}, cols)


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative strength index over 10, 30 and 200 changes."""
    return _select(spark, tables_dir, {"rsi"}, ["rsi_10", "rsi_30", "rsi_200"])


def rolling_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest low and highest high over full windows of 10, 30 and 200 bars."""
    cols = [f"{p}_{n}" for n in (10, 30, 200) for p in ("lowest_low", "highest_high")]
    return _select(spark, tables_dir, {"extremes"}, cols)


def stochastic_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stochastic %K for windows 10, 30 and 200."""
    return _select(spark, tables_dir, {"stoch_k"}, ["stoch_k_10", "stoch_k_30", "stoch_k_200"])


def stochastic_d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stochastic %D (three-bar mean of %K) for windows 10, 30 and 200."""
    return _select(spark, tables_dir, {"stoch_d"}, ["stoch_d_10", "stoch_d_30", "stoch_d_200"])


def market_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-bar fractional change of the forward-filled close."""
    return _select(spark, tables_dir, {"returns"}, ["close", "market_return"])


def position_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of holding while the previous bar's label says buy."""
    return _select(spark, tables_dir, {"position"}, ["market_return", "signal", "actual_return"])


def cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum of market returns (buy and hold, not compounded)."""
    return _select(spark, tables_dir, {"cum_market"}, ["market_return", "cum_market"])


def backtest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10/60 crossover rule backtested on every clean bar."""
    return _select(
        spark,
        tables_dir,
        {"cum_actual"},
        ["close", "signal", "market_return", "actual_return", "cum_actual"],
    )


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the backtest of the crossover rule by instrument; return it as stored."""
    path = table_home(spark, tables_dir, "crossover_backtest")
    return publish(backtest_rows(spark, tables_dir), path, "series_id", ["ts"])


def signal_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars where the crossover label flips, with the previous bar's time."""
    df = indicator_table(spark, tables_dir, {"signal_change"})
    flips = df.where(
        F.col("previous_signal").isNotNull() & (F.col("signal") != F.col("previous_signal"))
    )
    return flips.select(*KEY, "close", "signal", "previous_ts")
