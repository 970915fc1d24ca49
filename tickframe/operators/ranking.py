"""Exact per-group ranks without sending a group to one task.

A rank by some ordering inside each group is computed inside (group, bucket)
sub-groups, where ``bucket`` is monotone in the ordering, and shifted by the
row counts of the earlier buckets (a prefix sum over a small table). This is
the same construction as the row positions of bars, for orderings other
than time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_SHIFT = 56  # 2^8 buckets over the signed 64-bit hash range


def seeded_hash(seed: int, *cols: str) -> Column:
    """64-bit hash of the seed and the given columns (stable across runs)."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def hash_bucket(h: Column) -> Column:
    return F.shiftright(h, HASH_BUCKET_SHIFT)


def global_rank(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, out: str = "rank"
) -> DataFrame:
    """Add ``out``: 1-based rank by ``order`` within ``keys``, plus ``group_size``.

    ``bucket`` must be non-decreasing in ``order``; ``order`` must be unique
    within a group.
    """
    d = df.withColumn("_rb", bucket)
    w = Window.partitionBy(*keys, "_rb").orderBy(*order)
    d = d.withColumn("_rl", F.row_number().over(w))
    counts = d.groupBy(*keys, "_rb").agg(F.count(F.lit(1)).alias("_rn"))
    wb = Window.partitionBy(*keys).orderBy("_rb")
    counts = counts.select(
        *keys,
        "_rb",
        F.coalesce(
            F.sum("_rn").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_roff"),
        F.sum("_rn").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    j = d.join(counts, [*keys, "_rb"], "inner")
    return j.withColumn(out, (F.col("_roff") + F.col("_rl")).cast("long")).drop(
        "_rb", "_rl", "_roff"
    )
