"""Near-duplicate groups of documents from fast similarity sketches.

1. Every document becomes the set of its hashed word shingles. Equal sets are
   represented by one document from here on.
2. A sketch has a fixed number of coordinates, and two sketches agree in a
   coordinate with a probability equal to the similarity of the sets. In each
   round every shingle is thrown into a hashed bin and the smallest value of a
   bin stays; later rounds only fill bins that are still empty, and the last
   rounds aim at each bin in turn, so none can stay empty.
3. Bands of coordinates are hashed into buckets. Instead of pairing all
   documents of a bucket, each is compared with one pivot, on the full sets.
4. What the pivots leave open are links between two documents that resemble
   the same pivot (the distance 1 - similarity is a metric, so both ends do if
   one is close to it), and links between two that are both far from it.
   Wherever such a group falls into several components, the documents of
   different components are compared, block by block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table, store
from tickframe.llm.components import connected_components

SHINGLE_WORDS = 2
SIMILARITY = 0.8
BANDS, BAND_ROWS = 40, 6
#: A document this similar to a pivot finds its links around that pivot.
SETTLED = 0.5
BLOCK = 1024

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_TURNS = np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
_POWERS = np.multiply.accumulate(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted, one text after the other,
    and where each text's begin (with the end of the last)."""
    joined = b"".join(part for t in texts for part in ((t or b"").translate(_LOWER), b" "))
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    solid = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid)).astype(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    values = np.where(solid, _BYTES[data] * _POWERS[place % 4096] + place.astype(np.uint64) // np.uint64(4096), 0)
    hashes = _mix(np.add.reduceat(values.astype(np.uint64), starts) + (stops - starts).astype(np.uint64))
    doc = np.searchsorted(ends, starts, side="right")
    counts = np.bincount(doc, minlength=len(texts))
    begin = np.append(0, np.cumsum(counts))
    rank = np.arange(len(doc)) - begin[doc]
    shingle = np.zeros(len(doc), np.uint64)
    for k in range(words):  # a text with fewer words is one shingle of all of them
        ahead = np.minimum(np.arange(len(doc)) + k, len(doc) - 1)
        inside = rank + k < counts[doc]
        shingle = np.where(inside, _mix(shingle * np.uint64(3) + hashes[ahead]), shingle)
    whole = (rank + words <= counts[doc]) | (rank == 0)
    doc, shingle = doc[whole], shingle[whole]
    order = np.lexsort((shingle, doc))
    doc, shingle = doc[order], shingle[order]
    new = np.append(True, (np.diff(doc) != 0) | (np.diff(shingle) != 0))
    return shingle[new], np.append(0, np.cumsum(np.bincount(doc[new], minlength=len(texts))))


def sketches(shingles: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; rows of empty sets stay unset."""
    n = len(begin) - 1
    unset = np.uint64(np.iinfo(np.uint64).max)
    out = np.full(n * size, unset)
    doc = np.repeat(np.arange(n), np.diff(begin))
    for turn in range(2 * size):
        if not len(doc):
            break
        h = _mix(shingles + _TURNS[turn])
        bins = h % np.uint64(size) if turn < size else np.full(len(h), turn - size, np.uint64)
        value = (np.uint64(turn) << np.uint64(48)) | (h >> np.uint64(16))
        np.minimum.at(out, doc * size + bins.astype(np.int64), value)
        unfilled = (out.reshape(n, size) == unset).any(axis=1)[doc]
        doc, shingles = doc[unfilled], shingles[unfilled]
    return out.reshape(n, size)


_SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ]
)
_SET = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])


def _sketcher(words: int):
    def sketch(texts: list[bytes | None]) -> list[pa.Array]:
        shingles, begin = shingle_sets(texts, words)
        band = sketches(shingles, begin, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
        bucket = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(texts), 0)
        for row in range(BAND_ROWS):
            bucket = _mix(bucket * np.uint64(5) + band[:, :, row])
        content = [
            hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest()
            for a, b in zip(begin[:-1], begin[1:], strict=True)
        ]
        flat = pa.array(bucket.astype(np.int64).ravel())
        return [
            pa.array(np.diff(begin)),
            pa.array(content, pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat),
        ]

    return sketch


def _set_maker(words: int):
    def sets(texts: list[bytes | None]) -> list[pa.Array]:
        shingles, begin = shingle_sets(texts, words)
        return [pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(shingles.view(np.int64)))]

    return sets


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (pivot, id) with their exact ``similarity``."""
    left = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("left"))
    common = F.size(F.array_intersect("left", "shingles"))
    return (
        pairs.join(left, "pivot")
        .join(sets, "id")
        .select("pivot", "id", (common / (F.size("left") + F.size("shingles") - common)).alias("similarity"))
    )


def _links_in_block(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between documents of different components, at least one of them
    a stray; one link for each two components is enough."""
    sets = rows["shingles"].tolist()
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    component, ids = rows["component"].to_numpy().copy(), rows["id"].to_numpy()
    found = []
    for x in np.flatnonzero(rows["stray"].to_numpy()):
        low, high = np.searchsorted(values, sets[x]), np.searchsorted(values, sets[x], side="right")
        runs = high - low
        at = np.repeat(low - np.append(0, np.cumsum(runs)[:-1]), runs) + np.arange(runs.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        near = np.flatnonzero((common >= similarity * (sizes + sizes[x] - common) - 1e-9) & (component != component[x]))
        for y in near:
            if component[y] != component[x]:
                found.append((ids[x], ids[y]))
                component[component == component[y]] = component[x]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _missing_links(groups: DataFrame, components: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the components that meet in a group (center, id)."""
    own = groups.join(components, "id", "left").select("center", "id", F.coalesce("component", "id").alias("component"))
    main = own.groupBy("center").agg(F.min("component").alias("main"), F.max("component").alias("last"))
    own = own.join(main.where("main != last"), "center").withColumn("stray", F.col("component") != F.col("main"))
    size = own.groupBy("center").agg(
        F.ceil(F.count("*") / BLOCK).alias("across"), F.ceil(F.sum(F.col("stray").cast("long")) / BLOCK).alias("down")
    )
    dealt = own.join(size, "center")
    some = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    strays = dealt.where("stray").withColumn("i", some("down")).withColumn("j", every("across"))
    rest = dealt.withColumn("stray", F.lit(False)).withColumn("j", some("across")).withColumn("i", every("down"))
    blocks = strays.unionByName(rest).select("center", "i", "j", "id", "component", "stray").join(sets, "id")
    return blocks.groupBy("center", "i", "j").applyInPandas(
        lambda rows: _links_in_block(rows, similarity), "a long, b long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity`` (0.7 or more). The
    component is the smallest id that links lead to. A text with fewer words
    is a single shingle; null and blank texts have none and are linked with
    nothing. Ids are integers; rows that share one are one document.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = store(annotate(own, "text", _SKETCH, lambda: _sketcher(words), keep=["doc_id"]).select("row.doc_id", "result.*"))
    filled = sketched.where("n_shingles > 0")
    classes = filled.groupBy("content").agg(F.min("doc_id").alias("id"))
    members = filled.select("doc_id", "content").join(classes, "content").select("doc_id", "id")
    buckets = filled.join(classes.select(F.col("id").alias("doc_id"), "content"), ["doc_id", "content"]).select(
        F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket")
    )
    pivots = buckets.groupBy("bucket").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot != last")
    met = store(buckets.join(pivots.drop("last"), "bucket").where("id != pivot").distinct())
    ids = met.select(F.col("id").alias("doc_id")).union(met.select("pivot")).distinct()
    sets = store(
        annotate(own.join(ids, "doc_id"), "text", _SET, lambda: _set_maker(words), keep=["doc_id"]).select(
            F.col("row.doc_id").alias("id"), "result.shingles"
        )
    )
    compared = store(_compared(met.select("pivot", "id").distinct(), sets))
    links = compared.where(F.col("similarity") >= similarity - 1e-9).select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    near = compared.where(F.col("similarity") >= SETTLED - (1 - similarity) - 1e-9)
    near = near.join(near.groupBy("pivot").count().where("count > 1"), "pivot")
    around = near.select("pivot", "id").union(near.select("pivot", "pivot").distinct())
    far = met.join(compared.where(F.col("similarity") < SETTLED), ["pivot", "id"])
    far = far.join(far.groupBy("bucket").count().where("count > 1"), "bucket")
    groups = around.select(F.struct(F.lit(True), "pivot").alias("center"), "id").union(
        far.select(F.struct(F.lit(False), "bucket").alias("center"), "id")
    )
    more = store(_missing_links(groups, connected_components(links), sets, similarity))
    components = connected_components(links.union(more))
    group = members.join(components, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component"))
    return sketched.select("doc_id", "n_shingles").join(group, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one to keep."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, by shingles of five
    words: the one with the smallest ``doc_id``. Rows count one by one, also if
    their ``doc_id`` is null or repeats."""
    keyed = store(docs.withColumn("row_key", F.monotonically_increasing_id()))  # stored, so that keys stay
    groups = near_duplicate_groups(keyed, id_col="row_key", words=5).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first)
    return keyed.join(kept, "row_key", "left_semi").drop("row_key")
