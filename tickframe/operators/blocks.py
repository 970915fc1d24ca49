"""Row blocks with a halo, and linear scans that carry across blocks.

Long series are cut into blocks of ``block_rows`` consecutive rows, keyed by
(series_id, block). Each block also receives a copy of the last ``halo`` rows
of the block before it, so any trailing frame of up to ``halo`` rows is
computed exactly inside one window partition; the copies are dropped after.
This bounds the work of a window partition by the block size, whatever the
length of the instrument.

Sums over a whole series are split the same way. Exponential ones follow
``s[r] = b^(e[r]-e[r-1]) * s[r-1] + z[r]``:

1. inside a block, ``local[r] = sum_{i<=r} b^(e[r]-e[i]) z[i]`` is a running
   sum of ``z * b^(ref-e)`` rescaled by ``b^(e-ref)``, where ``ref`` is the
   step count just before a stretch of rows so short that nothing overflows;
2. a small table holds each block's last local value ``T`` and step ``E``;
3. the carry into block k is ``sum_{m<k} T[m] b^(E[k-1]-E[m])``, and
   ``s = local + b^(e-ref) * carry``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2048


def block_window() -> Window:
    return Window.partitionBy("series_id", "_block").orderBy("t")


def frame(n: int) -> Window:
    """Trailing frame of n rows ending at the current row."""
    return block_window().rowsBetween(-(n - 1), Window.currentRow)


def running() -> Window:
    return block_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_halo_blocks(positioned: DataFrame, block_rows: int, halo: int) -> DataFrame:
    """Assign rows to blocks by position t and copy each block's tail forward.

    Adds ``_block`` and ``_halo`` (true on copies that belong to the block
    before). Windows over :func:`block_window` then see ``halo`` rows of
    history before the first row of every block.
    """
    if halo >= block_rows:
        raise ValueError("halo must be shorter than a block")
    blk = F.floor((F.col("t") - 1) / F.lit(block_rows)).cast("long")
    off = (F.col("t") - 1) - blk * F.lit(block_rows)
    copies = F.when(off >= block_rows - halo, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    df = positioned.withColumn("_copy", F.explode(copies))
    df = df.withColumns({"_block": blk + F.col("_copy"), "_halo": F.col("_copy") == 1}).drop("_copy")
    # Dealt once, before any window, so that all passes over the blocks share the shuffle.
    return df.repartition("series_id", "_block")


@dataclass(frozen=True)
class Scan:
    """An exponential sum over a series: ``step`` is the column that counts its
    steps (``t`` ages on every row, ``k`` on changes only), ``decay`` the factor per
    step."""

    out: str
    step: str
    decay: float


def block_carries(sums: DataFrame, scans: list[Scan]) -> DataFrame:
    """What each block and those before it carry into the next one, for every scan.

    ``sums`` has a row for each block: the steps at its end, and what its own rows
    add up to there.
    """

    def after(s: Scan) -> Column:
        """The sum at the end of a block."""
        # Beyond this distance a weight is 0 in double precision, so the whole history counts.
        horizon = math.ceil(745.0 / math.log(1.0 / s.decay)) if s.decay > 0 else 0
        by_step = Window.partitionBy("series_id").orderBy(s.step).rangeBetween(-horizon, 0)
        parts = F.collect_list(F.struct(F.col(s.out).alias("sum"), F.col(s.step).alias("step"))).over(by_step)
        weight = lambda x: F.pow(F.lit(s.decay), (F.col(s.step) - x["step"]).cast("double"))
        return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x["sum"] * weight(x))

    return sums.select("series_id", (F.col("_block") + 1).alias("_block"), *[after(s).alias(s.out) for s in scans])


def add_running_sums(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Drop halo rows and add each value's running sum over the whole series; null
    counts as 0.

    The sums of earlier blocks come from a table ``block_rows`` times smaller than
    the bars, joined back on the key by which the rows are already partitioned.
    """
    own = {name: F.sum(F.when(~F.col("_halo"), F.coalesce(v, F.lit(0.0))).otherwise(F.lit(0.0))).over(running()) for name, v in values.items()}
    rows = df.withColumns(own).where(~F.col("_halo"))
    blocks = rows.groupBy("series_id", "_block").agg(*[F.max_by(name, "t").alias(name) for name in values])
    before = Window.partitionBy("series_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum(name).over(before), F.lit(0.0)).alias(f"{name}_before") for name in values]
    rows = rows.join(blocks.select("series_id", "_block", *carried), ["series_id", "_block"])
    return rows.withColumns({name: F.col(name) + F.col(f"{name}_before") for name in values})
