"""Shared entry points: clean bars, positioned bars and the indicator frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.indicators import compute_indicators
from tickframe.operators.positions import position_bars
from tickframe.sources.bars import clean_bars, day_bucket, read_raw_bars

KEY = ["series_id", "ts"]


def clean_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars (one valid, latest version per key) of the raw feed."""
    return clean_bars(read_raw_bars(spark, tables_dir))


def positioned_bars(spark: SparkSession, tables_dir: str, sized: bool = False, drop: Sequence[str] = ()) -> DataFrame:
    """Clean bars with their global row counters (see ``position_bars``).

    Rows without a key have no position. They are left out first, so that rows and
    counts by day come from the same shuffle. ``drop`` may name ``volume_quote`` and
    ``source``, which don't decide between versions that differ in other values.
    """
    keyed = read_raw_bars(spark, tables_dir).where(F.col("series_id").isNotNull() & F.col("ts").isNotNull() & day_bucket().isNotNull())
    return position_bars(clean_bars(keyed.drop(*drop), keep_day=True), sized=sized)


def indicator_table(spark: SparkSession, tables_dir: str, want: set[str], **kw) -> DataFrame:
    return compute_indicators(positioned_bars(spark, tables_dir), want, **kw)
