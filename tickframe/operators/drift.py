"""How far the distribution of columns has moved between earlier and recent rows.

The distance of two distributions is the greatest difference of their shares at
or below any value. That takes running counts over the sorted values of a group.
Distinct values are counted first, then sorted into ranges over all groups, so
that one large group spreads over many tasks. Each range passes on three numbers:
its total, and the highest and lowest running difference inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.config import checkpointer
from tickframe.functions.columns import significant
from tickframe.operators.profiling import long_values

#: Digits by which values are told apart; the rest is rounding error.
DIGITS = 9


def column_drift(ranked: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per group of at least two rows and column: row counts, means and
    ``distance`` of the first ``n_earlier`` rows and the rest.

    ``ranked`` has ``row`` (from 1) and ``group_size``, as from ``global_rank``,
    and ``n_earlier``, the same in all rows of a group. ``columns`` hold no nulls.
    Differences are counted in whole numbers, for groups of up to 7 billion rows.
    """
    cut = checkpointer(ranked.sparkSession)
    sizes = {"n_earlier": F.col("n_earlier").cast("long"), "n_recent": (F.col("group_size") - F.col("n_earlier")).cast("long")}
    rows = ranked.where("group_size >= 2").withColumns({**sizes, "recent": F.col("row") > F.col("n_earlier")})
    group = [*keys, *sizes]
    rows = cut(rows.select(*group, "recent", *columns))

    means = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.avg(F.when(~F.col("recent"), F.col(c))).alias("earlier_mean"),
            F.avg(F.when(F.col("recent"), F.col(c))).alias("recent_mean"),
        )
        for c in columns
    ]
    means = rows.groupBy(*keys).agg(F.array(*means).alias("means")).select(*keys, F.inline("means"))

    group.append("column_name")
    values = long_values(rows, [*group[:-1], "recent"], columns).withColumn("value", significant(F.col("value"), DIGITS))
    # A step up for each earlier row and down for each recent one, both over the common denominator.
    step = F.sum(F.when(F.col("recent"), -F.col("n_earlier")).otherwise(F.col("n_recent"))).alias("step")
    steps = values.groupBy(*group, "value").agg(step).repartitionByRange(*keys, "column_name", "value")
    steps = cut(steps.withColumn("range", F.spark_partition_id()))
    inside = Window.partitionBy(*group, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = steps.withColumn("height", F.sum("step").over(inside)).groupBy(*group, "range").agg(
        F.sum("step").alias("total"), F.max("height").alias("high"), F.min("height").alias("low")
    )
    before = F.coalesce(F.sum("total").over(Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    highest = F.max(F.greatest(F.abs(F.col("before") + F.col("high")), F.abs(F.col("before") + F.col("low"))))
    distances = ranges.withColumn("before", before).groupBy(*group).agg(highest.alias("highest"))
    distance = F.col("highest") / (F.col("n_earlier") * F.col("n_recent"))
    return distances.join(means, [*keys, "column_name"]).select(
        *keys, "column_name", "n_earlier", "n_recent", "earlier_mean", "recent_mean", distance.alias("distance")
    )
