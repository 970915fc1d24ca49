"""Global row positions per instrument without a per-instrument task.

Indicators count rows, not time: row t is the t-th clean bar of a series by
ts. A plain ``row_number()`` over ``partitionBy("series_id")`` would send a
whole instrument to one task, and one instrument may hold a large share of
all rows. Instead the rows are numbered inside (series_id, day) buckets, and a
small table of per-bucket counts supplies the offsets by a prefix sum.

The same pass derives the other running counters the indicators need from
the start of the series, each exact and global:

- ``t``: row position (1-based);
- ``nn``: number of non-null closes at or before the row;
- ``dv``: whether the one-row close change is defined (both closes present);
- ``k``: number of defined changes at or before the row;
- ``ffill_close``: the latest non-null close at or before the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.sources.bars import day_bucket

_RUNNING = (Window.unboundedPreceding, Window.currentRow)
_PRIOR = (Window.unboundedPreceding, -1)


def position_bars(clean: DataFrame, value: str = "close", sized: bool = False) -> DataFrame:
    """Add t, nn, dv, k and ffill_close to clean bars (see module doc); if
    ``sized``, also ``group_size``, the row count of the instrument.

    ``clean`` must hold one row per (series_id, ts); a repeated key fails the
    job when the plan runs. A ``_day`` column is reused when present (as left
    by ``clean_bars(keep_day=True)``), keeping the rows where the de-duplication
    already clustered them.
    """
    df = clean if "_day" in clean.columns else clean.withColumn("_day", day_bucket())
    w = Window.partitionBy("series_id", "_day").orderBy("ts")
    x = F.col(value)
    df = df.withColumns(
        {
            "_r": F.row_number().over(w),
            "_rk": F.rank().over(w),
            "_nn_in": F.count(x).over(w.rowsBetween(*_RUNNING)),
            "_ff_in": F.last(x, ignorenulls=True).over(w.rowsBetween(*_RUNNING)),
            "_prev_in": F.lag(x, 1).over(w),
        }
    )
    df = df.withColumn(
        "_dv_in",
        (F.col("_r") > 1) & x.isNotNull() & F.col("_prev_in").isNotNull(),
    ).withColumn(
        "_kv_in", F.sum(F.col("_dv_in").cast("long")).over(w.rowsBetween(*_RUNNING))
    )
    # A repeated (series_id, ts) makes rank and row_number disagree.
    df = df.withColumn(
        "_unique",
        F.assert_true(
            F.col("_r") == F.col("_rk"),
            F.lit("bars must be unique on (series_id, ts) before windows"),
        ),
    )

    days = df.groupBy("series_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(x).alias("_nn"),
        F.sum(F.col("_dv_in").cast("long")).alias("_kv"),
        F.min_by(x, F.col("ts")).isNotNull().alias("_first_present"),
        F.max_by(x, F.col("ts")).alias("_last_value"),
        F.max_by(x, F.when(x.isNotNull(), F.col("ts"))).alias("_last_present"),
    )
    wd = Window.partitionBy("series_id").orderBy("_day")
    days = days.withColumn(
        "_first_dv", F.col("_first_present") & F.lag("_last_value", 1).over(wd).isNotNull()
    )
    days = days.select(
        "series_id",
        "_day",
        "_first_dv",
        F.coalesce(F.sum("_n").over(wd.rowsBetween(*_PRIOR)), F.lit(0)).alias("_t_off"),
        F.coalesce(F.sum("_nn").over(wd.rowsBetween(*_PRIOR)), F.lit(0)).alias("_nn_off"),
        F.coalesce(
            F.sum(F.col("_kv") + F.col("_first_dv").cast("long")).over(wd.rowsBetween(*_PRIOR)),
            F.lit(0),
        ).alias("_k_off"),
        F.last("_last_present", ignorenulls=True).over(wd.rowsBetween(*_PRIOR)).alias("_ff_off"),
        *([F.sum("_n").over(Window.partitionBy("series_id")).alias("group_size")] if sized else []),
    )
    out = df.join(days, ["series_id", "_day"], "inner")
    dv = F.when(F.col("_r") == 1, F.col("_first_dv")).otherwise(F.col("_dv_in"))
    out = out.withColumns(
        {
            "t": (F.col("_t_off") + F.col("_r")).cast("long"),
            "nn": (F.col("_nn_off") + F.col("_nn_in")).cast("long"),
            "dv": dv,
            "k": (F.col("_k_off") + F.col("_kv_in") + F.col("_first_dv").cast("long")).cast("long"),
            "ffill_close": F.coalesce(F.col("_ff_in"), F.col("_ff_off")),
        }
    )
    keep = [c for c in clean.columns if c != "_day"] + ["group_size"] * sized
    return out.where(F.col("_unique").isNull()).select(*keep, "t", "nn", "dv", "k", "ffill_close")
