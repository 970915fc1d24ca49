"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of 100 bytes that covers it also starts earlier: in a
document with a smaller id, or further ahead in the same one.

Every window of 100 bytes has an anchor: the substring of 32 bytes with the
smallest hash. Equal windows have equal anchors at equal places, so neighbouring
windows with one anchor travel together as a run, and only runs of an anchor
that occurs twice need a second look:

- runs with equal content repeat each other as a whole;
- different runs around one anchor are lined up at the anchor and sorted
  column by column from the right. Each round puts one more symbol in front of
  every run, and updates the order of the suffixes and the common prefixes of
  neighbours from the symbols in the previous order (the collection's
  Burrows-Wheeler transform). Neighbours with 100 bytes in common are repeats.

The columns of a block stay in memory, since blocks are bounded. An anchor
with more runs than a block holds is matched by the hashes of its windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table, store

WINDOW = 100
ANCHOR = 32
BLOCK_RUNS = 16384
_STEP = 2 << 20

_BYTES = np.random.default_rng(23).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_RUN = T.StructType(
    [
        T.StructField("anchor", T.LongType()),
        T.StructField("content", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("ahead", T.IntegerType()),
    ]
)
_RUNS = T.StructType([T.StructField("runs", T.ArrayType(_RUN))])
_CLEANED = T.StructType(
    [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept", T.BinaryType()),
    ]
)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(n, b, np.uint64))) for b in (_BASE, inverse))


def window_runs(data: np.ndarray, powers: tuple[np.ndarray, np.ndarray], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: the anchor's hash, the
    content's hash, first window, number of windows, bytes ahead of the anchor."""
    n, up, down = len(data), *powers
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * up[:n]))
    hashes = (sums[anchor:] - sums[:-anchor]) * down[: n - anchor + 1]
    low = ((hashes * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, done = window - anchor + 1, 1
    while done < span:  # smallest value of ``span`` neighbours; the place breaks ties to the left
        step = min(done, span - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(start, len(place)))
    content = (sums[start + count + window - 1] - sums[start]) * down[start]
    return hashes[place[start]], content ^ count.astype(np.uint64), start, count, place[start] - start


def _run_finder(window: int, anchor: int):
    powers = _powers(1 << 16)

    def find(texts: list[bytes | None]) -> list[pa.Array]:
        nonlocal powers
        parts, counts = [], []
        for text in texts:
            if text is None or len(text) < window:
                counts.append(0)
                continue
            if len(text) > len(powers[0]) - 1:
                powers = _powers(2 * len(text))
            parts.append(window_runs(np.frombuffer(text, np.uint8), powers, window, anchor))
            counts.append(len(parts[-1][0]))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * 5
        kinds = (np.int64, np.int64, np.int64, np.int32, np.int32)
        flat = pa.StructArray.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True)], _RUN.names)
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), flat)]

    return find


def repeated_windows(runs: pd.DataFrame, window: int) -> pd.DataFrame:
    """Windows of the runs that equal an earlier window of another run with
    the same anchor, as ranges (doc_id, start, n)."""
    runs = runs.assign(place=runs["start"] + runs["ahead"]).sort_values(["doc_id", "place"], ignore_index=True)
    ahead, n = runs["ahead"].to_numpy(), runs["n"].to_numpy()
    lead, size = int(ahead.max()), n + window - 1
    width = int((lead - ahead + size).max())
    columns = np.zeros((width, len(runs)), np.uint8)
    for at, text in enumerate(runs["text"]):
        columns[lead - ahead[at] : lead - ahead[at] + size[at], at] = np.frombuffer(text, np.uint8)
    group_of = np.unique(runs["anchor"].to_numpy(), return_inverse=True)[1]
    group_of = group_of.astype(np.uint16 if group_of.max() < 1 << 16 else np.int64)  # short keys sort faster
    order = np.argsort(group_of, kind="stable")
    groups = group_of[order]  # the same in every round: anchors keep their places
    head = np.append(True, groups[1:] != groups[:-1])
    common = np.where(head, -1, 0)  # -1: another anchor
    repeated = np.zeros(columns.shape, bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        new = np.argsort(symbols, kind="stable")
        new = new[np.argsort(groups[new], kind="stable")]
        symbols = symbols[new]
        same = np.flatnonzero(~head[1:] & (symbols[1:] == symbols[:-1])) + 1
        # Shortest common prefix from the last suffix with this symbol to the next.
        between = np.stack([new[same - 1] + 1, new[same] + 1], axis=1).ravel()
        shared = np.where(head, -1, 0)
        if len(same):
            shared[same] = np.minimum.reduceat(np.append(common, 0), between)[::2] + 1
        common = shared
        order = order[new]
        if column < width - window + 1:
            inside = (column >= lead - ahead[order]) & (column < lead - ahead[order] + n[order])
            group = np.flatnonzero(common < window)
            earliest = np.minimum.reduceat(np.where(inside, order, len(order)), group)
            earliest = np.repeat(earliest, np.diff(np.append(group, len(order))))
            repeated[column, order] = inside & (order > earliest)
    edges = np.diff(np.pad(repeated.T, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (at, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    start = runs["start"].to_numpy()[at] + begin - (lead - ahead[at])
    return pd.DataFrame({"doc_id": runs["doc_id"].to_numpy()[at], "start": start, "n": end - begin})


def _cleaned(text: bytes, start: np.ndarray, n: np.ndarray, window: int) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, removed spans and the rest of a text."""
    if not len(start):
        return len(text), 0, 0, text
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + n + (window - 1), -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
    return len(text), int(np.count_nonzero(gone)), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _window_matches(runs: DataFrame, window: int) -> DataFrame:
    """As ``repeated_windows``, by hashes of single windows, for anchors with
    very many different runs."""
    each = runs.select(
        "anchor",
        "doc_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("n") - 1),
                lambda k: F.struct(
                    (F.col("start") + k).alias("start"),
                    F.xxhash64(F.substring(F.col("text"), k + 1, F.lit(window)), F.lit(1)).alias("h"),
                    F.crc32(F.substring(F.col("text"), k + 1, F.lit(window))).alias("g"),
                ),
            )
        ).alias("w"),
    ).select("anchor", "doc_id", "w.*")
    keys = ["anchor", "h", "g"]
    first = each.groupBy(*keys).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times"))
    return (
        each.join(first.where("times > 1"), keys)
        .where(F.struct("doc_id", "start") != F.col("first"))
        .select("doc_id", "start", F.lit(1).cast("long").alias("n"))
    )


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Ranges (doc_id, start, n) of windows that also start earlier, for
    documents (doc_id, text) with binary texts."""
    found = annotate(docs, "text", _RUNS, lambda: _run_finder(window, anchor), _STEP, keep=["doc_id"])
    runs = found.select("row.doc_id", F.inline("result.runs"))
    twice = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    runs = store(runs.join(twice, "anchor"))
    first = runs.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n", "ahead")).alias("first"))
    first = store(first)
    whole = (
        runs.join(first, ["anchor", "content"])
        .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
        .select("doc_id", "start", F.col("n").cast("long").alias("n"))
    )
    # Different runs around one anchor: fetch their bytes and line them up.
    mixed = first.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    mixed = first.join(mixed, "anchor").select("anchor", "contents", "first.*")
    cut = F.transform("runs", lambda r: r.withField("text", F.substring(F.col("text"), r["start"] + 1, r["n"] + window - 1)))
    wanted = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "contents", "start", "n", "ahead")).alias("runs"))
    pieces = store(docs.join(wanted, "doc_id").select("doc_id", F.explode(cut).alias("run")).select("doc_id", "run.*").distinct())
    blocks = pieces.count() * 2 // BLOCK_RUNS + 1
    small = F.col("contents") <= BLOCK_RUNS // 4
    partial = (
        pieces.where(small)
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"))
        .applyInPandas(lambda own: repeated_windows(own, window), "doc_id long, start long, n long")
    )
    return whole.union(partial).union(_window_matches(pieces.where(~small), window))


def remove_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes) of each document.

    A null text is empty. Ids are integers and tell documents apart; rows that
    repeat one with the same text are one document and get equal results.
    """
    own = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    ranges = repeated_ranges(own, window, anchor).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))

    def clean(batches):
        for batch in batches:
            for one in (batch[at : at + 64] for at in range(0, len(batch), 64)):
                found = one["ranges"]
                flat, ends = found.flatten(), np.cumsum(found.value_lengths().fill_null(0).to_numpy())
                start, n = (np.split(flat.field(i).to_numpy(), ends[:-1]) for i in (0, 1))
                texts = one["text"].to_pylist()
                rows = [_cleaned(text or b"", *own, window) for text, *own in zip(texts, start, n, strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([one["doc_id"], *columns], ["doc_id", *_CLEANED.names])

    return own.join(ranges, "doc_id", "left").mapInArrow(clean, T.StructType([own.schema["doc_id"], *_CLEANED]))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
