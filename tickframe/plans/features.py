"""The modelling feature table and the reports built on it.

The feature table holds, per clean bar, the crossover label ``signal`` and 21
indicator features; rows with any missing value (the warm-up of each series,
flat stochastic windows, gaps around missing closes) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.config import checkpointer
from tickframe.operators import profiling
from tickframe.operators.correlations import correlations
from tickframe.operators.drift import column_drift
from tickframe.operators.indicators import FEATURE_COLUMNS, VALUE_COLUMNS, compute_indicators
from tickframe.operators.ranking import global_rank
from tickframe.plans.common import KEY, positioned_bars
from tickframe.sources.bars import day_bucket
from tickframe.sources.catalog import read_table
from tickframe.sources.published import publish, table_home

FEATURE_GROUPS = {"label", "ma", "ema", "roc", "mom", "rsi", "stoch_d"}


def features_from_positioned(positioned: DataFrame) -> DataFrame:
    needed = positioned.select(*KEY, "low", "high", "close", "volume_base", "t", "nn", "dv", "k", "group_size")
    return compute_indicators(needed, FEATURE_GROUPS, keep=[*KEY, *VALUE_COLUMNS]).na.drop("any")


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label plus 21 features per clean bar, complete rows only."""
    return features_from_positioned(positioned_bars(spark, tables_dir, sized=True, drop=["volume_quote", "source"]))


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table by instrument; return it as stored. A repeated
    (series_id, ts) fails the job before any window runs."""
    return publish(feature_rows(spark, tables_dir), table_home(spark, tables_dir, "features"), "series_id", ["ts"])


def stored_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table computed once and cut from its lineage.

    Jobs that read the feature rows several times (ranked splits, folds,
    per-fold fits) start from this reliable checkpoint, so the indicator
    windows run once per job instead of once per consumer.
    """
    return checkpointer(spark)(feature_rows(spark, tables_dir))


def latest_rows(df: DataFrame, n: int) -> DataFrame:
    """Rows whose ts is among the n greatest of their series.

    Planned with a per-task group limit ahead of the shuffle, so no task
    receives more than n rows per series from each input partition.
    """
    w = Window.partitionBy("series_id").orderBy(F.col("ts").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each instrument's most recent complete feature row."""
    return latest_rows(feature_rows(spark, tables_dir), 1)


def latest_days(df: DataFrame, n: int) -> DataFrame:
    """As ``latest_rows``, for a large ``n``: the rows of a series are counted by
    day from its end, whole days are kept, and only the day in which the n-th row
    lies is ranked. ``df`` is read twice: pass a stored table."""
    dated = df.withColumn("_day", day_bucket())
    later = Window.partitionBy("series_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("series_id", "_day").agg(F.count("*").alias("_rows"))
    days = days.withColumn("_left", n - F.coalesce(F.sum("_rows").over(later), F.lit(0))).where("_left > 0")
    kept = dated.join(days, ["series_id", "_day"])
    place = F.row_number().over(Window.partitionBy("series_id", "_day").orderBy(F.col("ts").desc()))
    last = kept.where("_rows > _left").withColumn("_place", place).where("_place <= _left").drop("_place")
    return kept.where("_rows <= _left").unionByName(last).select(*df.columns)


def modelling_subset(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The most recent n feature rows of each instrument."""
    return latest_days(stored_feature_table(spark, tables_dir), n)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics per instrument and feature-table column (exact quartiles)."""
    return profiling.exact_describe(stored_feature_table(spark, tables_dir), ["series_id"], VALUE_COLUMNS)


def approx_describe(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As describe_columns, with bounded-memory approximate quartiles."""
    return profiling.describe(stored_feature_table(spark, tables_dir), ["series_id"], VALUE_COLUMNS, accuracy)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows per instrument and label."""
    return (
        feature_rows(spark, tables_dir)
        .groupBy("series_id", "signal")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct label values of the feature table."""
    return feature_rows(spark, tables_dir).select("signal").distinct().orderBy("signal")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature-table columns per instrument."""
    return correlations(feature_rows(spark, tables_dir), ["series_id"], VALUE_COLUMNS)


def feature_histograms(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms per instrument and feature-table column."""
    long = profiling.long_values(stored_feature_table(spark, tables_dir), ["series_id"], VALUE_COLUMNS)
    return profiling.histograms(long, ["series_id"], bins)


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute correlation of each feature with the label per instrument."""
    c = profiling.correlation_with(
        feature_rows(spark, tables_dir), ["series_id"], FEATURE_COLUMNS, "signal"
    )
    return c.select("series_id", "feature", F.abs("corr").alias("abs_corr"))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the latest fifth of each instrument's feature rows has moved away
    from the rows before it, per feature: a model fitted on those may need
    retraining where ``distance`` is large."""
    rows = global_rank(stored_feature_table(spark, tables_dir), ["series_id"], ["ts"], day_bucket("ts"), "row")
    earlier = F.floor(4 * F.col("group_size") / 5)
    found = column_drift(rows.withColumn("n_earlier", earlier), ["series_id"], FEATURE_COLUMNS)
    return found.withColumnRenamed("column_name", "feature")


# Fixed rules that predict the label from one feature each: name, feature,
# threshold (predict buy when the feature is above it).
BASELINE_RULES = [
    ("mom_10_pos", "mom_10", 0.0),
    ("mom_30_pos", "mom_30", 0.0),
    ("rsi_30_above_50", "rsi_30", 50.0),
]


def rule_baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the fixed rules at recovering the label, per instrument."""
    ft = feature_rows(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, feature, threshold in BASELINE_RULES:
        pred = F.when(F.col(feature) > threshold, F.lit(1.0)).otherwise(F.lit(0.0))
        aggs.append(F.avg((pred == F.col("signal")).cast("double")).alias(name))
    wide = ft.groupBy("series_id").agg(*aggs)
    long = wide.unpivot(["series_id", "n_rows"], [r[0] for r in BASELINE_RULES], "rule", "accuracy")
    return long.select("series_id", "rule", "accuracy", "n_rows")


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority label and its share per instrument (ties go to 0.0)."""
    g = feature_rows(spark, tables_dir).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("signal") == 1.0).alias("_buys"),
    )
    sells = F.col("n_rows") - F.col("_buys")
    maj = F.when(F.col("_buys") > sells, F.lit(1.0)).otherwise(F.lit(0.0))
    return g.select(
        "series_id",
        maj.alias("majority_signal"),
        (F.greatest(F.col("_buys"), sells) / F.col("n_rows")).alias("share"),
        "n_rows",
    )


def normalise_symbol(col) -> F.Column:
    """Trimmed, upper-cased symbol with '-' written as '/'."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), "-", "/")


def instrument_feature_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest indicator state per instrument with listing and venue details."""
    snap = latest_indicator_snapshot(spark, tables_dir).select(
        "series_id", "ts", "close", "signal", "rsi_30", "stoch_k_30"
    )
    inst = read_table(spark, tables_dir, "instruments").select(
        "series_id", normalise_symbol(F.col("symbol")).alias("symbol"), "status", "venue_id"
    )
    venues = read_table(spark, tables_dir, "venues").select("venue_id", "venue_name")
    return snap.join(inst, "series_id", "left").join(venues, "venue_id", "left").select(
        "series_id", "ts", "close", "signal", "rsi_30", "stoch_k_30", "symbol", "status",
        "venue_id", "venue_name",
    )


def modelling_table_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature-row and buy-label counts per venue and quote asset.

    The feature rows are first reduced per instrument, so the join with the
    instrument and venue tables touches one row per instrument.
    """
    per_series = feature_rows(spark, tables_dir).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("signal").alias("_buys")
    )
    inst = read_table(spark, tables_dir, "instruments").select("series_id", "venue_id", "quote_asset")
    venues = read_table(spark, tables_dir, "venues").select("venue_id", "venue_name")
    j = per_series.join(inst, "series_id", "left").join(venues, "venue_id", "left")
    g = j.groupBy("venue_name", "quote_asset").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.sum("_rows").alias("n_rows"),
        (F.sum("_buys") / F.sum("_rows")).alias("buy_share"),
    )
    return g.select(
        "venue_name",
        "quote_asset",
        F.col("n_series").cast("long"),
        F.col("n_rows").cast("long"),
        "buy_share",
    )
