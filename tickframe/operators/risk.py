"""Risk figures of return series that may be of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickframe.operators.blocks import DEFAULT_BLOCK_ROWS


def max_drawdowns(rows: DataFrame, keys: list[str], cumulative: str = "cumulative", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``keys`` and ``max_drawdown``: how far ``cumulative`` falls below its highest
    earlier value, or below 0 where it starts.

    ``rows`` are numbered by ``t`` inside ``keys``. The highest value is carried
    from block to block of rows, so no task sees a whole series.
    """
    value = F.col(cumulative)
    rows = rows.where(value.isNotNull()).withColumn("_block", F.floor((F.col("t") - 1) / block_rows))
    so_far = F.max(value).over(W.partitionBy(*keys, "_block").orderBy("t"))
    blocks = rows.withColumn("_fall", so_far - value).groupBy(*keys, "_block").agg(
        F.max("_fall").alias("_fall"), F.max(value).alias("_high"), F.min(value).alias("_low")
    )
    earlier = F.max("_high").over(W.partitionBy(*keys).orderBy("_block").rowsBetween(W.unboundedPreceding, -1))
    peak = F.greatest(earlier, F.lit(0.0))
    blocks = blocks.withColumn("_fall", F.greatest("_fall", peak - F.col("_low")))
    return blocks.groupBy(*keys).agg(F.max("_fall").alias("max_drawdown"))


def return_statistics(rows: DataFrame, keys: list[str], value: str = "return") -> DataFrame:
    """Count, mean, sample deviation, mean per deviation and winning share of the
    returns that are not null."""
    r = F.col(value)
    found = rows.groupBy(*keys).agg(
        F.count(r).alias("n_returns"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("std_return"),
        (F.min(r) == F.max(r)).alias("_equal"),
        F.try_divide(F.count_if(r > 0), F.count_if(r != 0)).alias("win_share"),
    )
    ratio = F.when(~F.col("_equal"), F.try_divide("mean_return", "std_return")).alias("return_per_risk")
    return found.select(*keys, "n_returns", "mean_return", "std_return", ratio, "win_share")
