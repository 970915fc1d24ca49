"""Training/validation splits, cross-validation folds and scaling.

Every assignment is a fixed function of (seed, series_id, ts): a seeded
64-bit hash orders the feature rows of a series, so results do not depend
on file order, partitioning or cluster size, and different seeds give
different choices. Neighbouring bars may fall on both sides, as in a
shuffled split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.config import checkpointer
from tickframe.operators.indicators import FEATURE_COLUMNS
from tickframe.operators.ranking import global_rank, hash_bucket, seeded_hash
from tickframe.plans.features import feature_rows, stored_feature_table

DEFAULT_SEED = 42
VALIDATION_SHARE = 0.2
N_FOLDS = 10


def assign_split(features: DataFrame, seed: int = DEFAULT_SEED, share: float = VALIDATION_SHARE) -> DataFrame:
    """Add ``split``: exactly ceil(share * N) rows per series are 'validation'.

    The rows with the smallest hashes are validation; ``split_rank`` is the
    position in hash order (kept for fold assignment).
    """
    d = features.withColumn("_h", seeded_hash(seed, "series_id", "ts"))
    d = global_rank(d, ["series_id"], ["_h", "ts"], hash_bucket(F.col("_h")), "split_rank")
    # Rounded before ceil: 0.2 * N in floating point can land just above an integer.
    n_val = F.ceil(F.round(F.lit(share) * F.col("group_size"), 9))
    return d.withColumn(
        "split", F.when(F.col("split_rank") <= n_val, F.lit("validation")).otherwise(F.lit("train"))
    ).withColumn("n_validation", n_val.cast("long")).drop("_h")


def assign_folds(split: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` (0..k-1) to training rows, contiguous in hash order; it is
    null for validation rows.

    With N training rows, folds 0..(N mod k)-1 hold floor(N/k)+1 rows and
    the others floor(N/k), as in k-fold splitting of shuffled rows.
    """
    n = F.col("group_size") - F.col("n_validation")
    r = F.col("split_rank") - F.col("n_validation") - 1  # 0-based among training rows
    q, m = F.floor(n / k), n % k
    big = m * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(m + F.floor(F.try_divide(r - big, q)))
    return split.withColumn("fold", F.when(F.col("split") == "train", fold).cast("int"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 split of each instrument's feature rows."""
    return assign_split(stored_feature_table(spark, tables_dir), seed).select("series_id", "ts", "split")


def kfold_assignment(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten near-equal folds of each instrument's training rows."""
    split = assign_split(stored_feature_table(spark, tables_dir), seed)
    return assign_folds(split).where("fold IS NOT NULL").select("series_id", "ts", "fold")


def approx_split(features: DataFrame, seed: int, share: float = VALIDATION_SHARE) -> DataFrame:
    """Each row independently 'validation' with probability ``share``."""
    u = F.col("_h").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    d = features.withColumn("_h", seeded_hash(seed, "series_id", "ts"))
    return d.withColumn(
        "split", F.when(u < share, F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_h")


def approx_train_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cheaper 80/20 split: one hash comparison per row, no ranking."""
    return approx_split(feature_rows(spark, tables_dir), seed).select("series_id", "ts", "split")


def scaling_stats(train: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Mean and population standard deviation of each column per group."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return train.groupBy(*keys).agg(*aggs)


def apply_scaling(df: DataFrame, stats: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """(x - mean) / std per group, 0 where the std is 0."""
    j = df.join(stats, keys, "inner")
    scaled = {
        c: F.when(F.col(f"{c}__std") > 0, (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std"))
        .otherwise(F.lit(0.0))
        for c in columns
    }
    drop = [f"{c}__{s}" for c in columns for s in ("mean", "std")]
    return j.withColumns(scaled).drop(*drop)


def standard_scale(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Features standardised with the training rows' mean and population std."""
    split = assign_split(stored_feature_table(spark, tables_dir), seed)
    stats = scaling_stats(split.where(F.col("split") == "train"), ["series_id"], FEATURE_COLUMNS)
    return apply_scaling(split, stats, ["series_id"], FEATURE_COLUMNS).select(
        "series_id", "ts", *FEATURE_COLUMNS
    )


def label_rows(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feature rows with ``label`` (= signal), ``split``, ``group_size``,
    ``n_validation`` and, for training rows, ``fold``.

    Only keys are ranked. The validation rows and the folds of an instrument follow
    each other in hash order, so the last key of each of them tells where a feature
    row belongs, and the feature rows stay where they are. ``features`` is read
    twice: pass a stored table.
    """
    key = F.struct(seeded_hash(seed, "series_id", "ts").alias("h"), "ts")
    ranked = assign_folds(assign_split(features.select("series_id", "ts"), seed))
    sizes = ["group_size", "n_validation"]
    ends = ranked.groupBy("series_id", *sizes, "fold").agg(F.max(key).alias("end"))
    ends = ends.groupBy("series_id", *sizes).agg(F.sort_array(F.collect_list("end")).alias("_ends"))
    ends = checkpointer(features.sparkSession)(ends)  # one short row for each instrument
    rows = features.join(F.broadcast(ends), "series_id").withColumn("_h", seeded_hash(seed, "series_id", "ts"))

    def later(i: int) -> Column:
        """1 if the row comes after the i-th end."""
        end = F.get("_ends", F.lit(i))
        after = (F.col("_h") > end["h"]) | (F.col("_h") == end["h"]) & (F.col("ts") > end["ts"])
        return F.when(after, 1).otherwise(0)

    fold = sum((later(i) for i in range(1, N_FOLDS)), F.lit(0))
    rows = rows.withColumns({
        "split": F.when(later(0) == 0, F.lit("validation")).otherwise(F.lit("train")),
        "fold": F.when(later(0) == 1, fold),
        "label": F.col("signal"),
    })
    return rows.drop("_ends", "_h")


def labelled_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``label_rows`` of the feature table."""
    return label_rows(stored_feature_table(spark, tables_dir), seed)
