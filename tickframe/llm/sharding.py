"""Balanced shards from sampled splitters.

Records are ordered by a hash of their text, so copies of a text lie side by
side. A sample of these keys, drawn in proportion to record size, gives
quantile boundaries, and the records are partitioned into the ranges between
them. A range that is still overfull, because a text has very many copies, is
subdivided by id. Running sums inside the ranges, on top of the sums of the
earlier ranges, give each record its place in the order of bytes, and the place
gives the shard.

Single records of more than a 64th of a shard would unbalance such a cut. There
are few of them by definition; they are dealt first, each into the emptiest
shard, and the ranges fill up the rest evenly.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import read_table, store

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Number of ranges: one for ROWS_PER_RANGE records, within these limits.
RANGES, ROWS_PER_RANGE = (64, 4096), 1 << 20
#: Keys sampled for each range.
SAMPLES = 64
LARGE_PART = 64


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` that are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    sorted_bounds = F.array(*map(F.lit, bounds))
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(sorted_bounds, at + step - 1) <= key, at + step).otherwise(at),
    )


def _splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries of ranges with about equal bytes, from a bounded sample in
    which a record's chance is proportional to its size."""
    luck = F.pmod(F.xxhash64("id", "key", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    each = total / (ranges * SAMPLES)
    drawn = records.where(luck < F.col("size") / each).select("key", F.greatest("size", F.lit(each)).alias("weight"))
    sample = sorted(map(tuple, drawn.collect()))
    step, gone, bounds = sum(w for _, w in sample) / ranges, 0.0, []
    for key, weight in sample:
        gone += weight
        if gone >= step * (len(bounds) + 1) and (not bounds or key > bounds[-1]):
            bounds.append(key)
    return bounds


def _deal_large(sizes: list[int], rest: int, shards: int) -> tuple[list[int], list[float]]:
    """Shard of each large record, and the places in the order of the other
    records' bytes at which the shards after the first begin."""
    heap, of = [(0, s) for s in range(shards)], [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + sizes[at], shard))
        of[at] = shard
    loads = sorted(load for load, _ in heap)
    for n in range(shards, 0, -1):  # the level to which the other bytes fill the shards
        level = (sum(loads[:n]) + rest) / n
        if level >= loads[n - 1]:
            break
    by_shard = {shard: load for load, shard in heap}
    starts, gone = [], 0.0
    for shard in range(shards - 1):
        gone += max(0.0, level - by_shard[shard])
        starts.append(gone)
    return of, starts


def size_balanced_shards(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS
) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``
    (gapless from 0 in each shard) of every row.

    The size is the text's UTF-8 bytes plus 16; a null text has none and
    counts as empty. Repeated rows each take a slot.
    """
    body = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary")
    records = store(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            (F.length(body) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body).alias("key"),
        )
    )
    total, rows = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    same = W.partitionBy("id", "key").orderBy("size")
    large = records.where(F.col("size") * LARGE_PART * shards > total).withColumn("copy", F.row_number().over(same))
    known = large.select("id", "key", "copy", "size").orderBy("key", "id", "copy").collect()
    of, starts = _deal_large([r.size for r in known], total - sum(r.size for r in known), shards)
    dealt = docs.sparkSession.createDataFrame(
        [(r.id, r.key, r.copy, s) for r, s in zip(known, of, strict=True)],
        large.select("id", "key", "copy").schema.add("shard", T.IntegerType()),
    )
    on = large["id"].eqNullSafe(dealt["id"]) & (large["key"] == dealt["key"]) & (large["copy"] == dealt["copy"])
    large = large.join(F.broadcast(dealt), on).select(
        large["id"], "size", "text_crc32", large["key"], F.lit(-1).alias("range"), F.lit(0).cast("long").alias("part"), "shard"
    )

    small = records.where(F.col("size") * LARGE_PART * shards <= total)
    ranges = min(max(RANGES[0], rows // ROWS_PER_RANGE), RANGES[1])
    small = small.withColumn("range", _range_of(F.col("key"), _splitters(small, total, ranges) if total else []))
    parts = small.groupBy("range").agg(F.ceil(F.sum("size") * ranges / (2 * max(total, 1))).alias("parts"))
    small = small.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    before = (
        small.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"))
        .withColumn("before", F.sum("bytes").over(W.orderBy("range", "part")) - F.col("bytes"))
        .drop("bytes")
    )
    order = [F.col(c) for c in ("key", "id", "size", "text_crc32")]
    running = F.sum("size").over(W.partitionBy("range", "part").orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    middle = F.col("before") + running - F.col("size") / 2
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= middle)) if starts else F.lit(0)
    placed = small.join(F.broadcast(before), ["range", "part"]).select(
        "id", "size", "text_crc32", "key", "range", "part", shard.cast("int").alias("shard")
    )
    placed = store(placed.unionByName(large))

    cell = ["shard", "range", "part"]
    counts = placed.groupBy(*cell).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(W.partitionBy("shard").orderBy("range", "part")) - F.col("n")
    return placed.join(F.broadcast(counts.select(*cell, earlier.alias("earlier"))), cell).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        "shard",
        (F.col("earlier") + F.row_number().over(W.partitionBy(*cell).orderBy(*order)) - 1).alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    found = size_balanced_shards(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
