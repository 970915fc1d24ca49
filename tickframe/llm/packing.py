"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once. What packing needs afterwards is one small row
per piece. These rows are dealt at random into groups of bounded size, and
each group is packed by best fit followed by a local search: items move
between underfull sequences one for one, two for one, one for two, or alone,
whenever that raises the sum of squared fills. That empties the least filled
sequences. A group holds thousands of pieces of all lengths, so little is lost
by not exchanging pieces between groups.
"""

from __future__ import annotations

import base64
import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table, store

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 8192
#: How far one step of the local search looks: the largest items of a sequence that
#: it tries to pass on alone and in pairs, and the sequences it asks for two items
#: back. Wider limits take longer; all items stay packed with any.
SINGLE_ITEMS, PAIRED_ITEMS, PAIRED_BINS = 32, 12, 64

#: The split pattern of the byte-level vocabulary.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"

_PIECES = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("crcs", T.ArrayType(T.LongType()))])
_IDS = T.StructField("ids", T.ArrayType(T.ArrayType(T.IntegerType())))


def encoder(folder: str):
    """Function from a text to its ids as an array, for the vocabulary
    ``byte_bpe_50k`` in ``folder``.

    The rank file gives the same ids as the tokenizer file several times
    faster; only texts that spell a special token need the latter.
    """
    import tiktoken
    from tokenizers import Tokenizer

    lines = Path(folder, "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> np.ndarray:
        if _SPECIAL in text:
            return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, disallowed_special=())

    return encode


def _piece_maker(folder: str, capacity: int, end_id: int, with_ids: bool):
    encode = encoder(folder)

    def pieces(texts: list[bytes | None]) -> list[pa.Array]:
        counts, crcs, kept = [], [], []
        for text in texts:
            ids = np.append(encode(text.decode()) if text else np.empty(0, np.uint32), end_id).astype("<u4")
            cuts = range((len(ids) - 1) % capacity + 1, len(ids), capacity)
            counts.append(len(ids))
            parts = np.split(ids, cuts)
            crcs.append([zlib.crc32(part.tobytes()) for part in parts])
            if with_ids:
                kept.append([part.astype(np.int32) for part in parts])
        found = [pa.array(counts, pa.int64()), pa.array(crcs, pa.list_(pa.int64()))]
        return [*found, pa.array(kept, pa.list_(pa.list_(pa.int32())))] if with_ids else found

    return pieces


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin that has
    room. A bit mask of the free spaces in use finds that bin at once."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def local_search(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty underfull bins by exchanges that raise the sum of squared fills.

    From the least filled bin upwards, each tries to pass items to fuller
    bins: a move of one item, an exchange for a smaller item, of two items for
    a smaller one, or of one item for two smaller ones. A bin that can pass
    nothing on is left; the search ends when no bin can, or when as few bins
    are left as the total length needs.
    """
    sizes = lengths.tolist()
    fill = np.array([sum(sizes[i] for i in b) for b in bins])
    least = -(-int(fill.sum()) // capacity)
    left = int((fill > 0).sum())
    stuck = np.zeros(len(bins), bool)
    home = np.empty(len(lengths), np.int64)
    for at, own in enumerate(bins):
        home[own] = at
    while left > least:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(open_bins):
            break
        source = int(open_bins[np.argmin(fill[open_bins])])
        swap = _exchange(lengths, bins, fill, home, source, capacity)
        if swap is None:
            stuck[source] = True
            continue
        out, target, back = swap
        bins[source] = [i for i in bins[source] if i not in out] + back
        bins[target] = [i for i in bins[target] if i not in back] + out
        home[out], home[back] = target, source
        moved = sum(sizes[i] for i in out) - sum(sizes[i] for i in back)
        fill[source] -= moved
        fill[target] += moved
        left -= fill[source] == 0
        stuck[target] = False
    return [b for b in bins if b]


def _exchange(lengths, bins, fill, home, source, capacity):
    """The exchange that passes most length from ``source`` to a bin at least
    as full: (items out, target bin, items back), or None."""
    room = capacity - fill
    room[(fill < fill[source]) | (fill == 0)] = 0
    room[source] = 0
    items = np.flatnonzero(room[home] > 0)
    if not len(items):
        return None
    own = sorted(bins[source], key=lambda i: -lengths[i])[:SINGLE_ITEMS]
    outs = [[i] for i in own] + [[a, b] for n, a in enumerate(own[:PAIRED_ITEMS]) for b in own[n + 1 : PAIRED_ITEMS]]
    best, found = 0, None
    space = room[home[items]]
    top = int(room.max())
    for out in outs:
        size = int(lengths[out].sum())
        if size <= top and size > best:
            target = int(np.argmin(np.where(room >= size, room, capacity + 1)))
            best, found = size, (out, target, [])
        gain = size - lengths[items]
        gain = np.where(gain <= space, gain, 0)
        at = int(np.argmax(gain))
        if gain[at] > best:
            best, found = int(gain[at]), (out, int(home[items[at]]), [int(items[at])])
    if found is None:
        for target in np.flatnonzero(room > 0)[:PAIRED_BINS].tolist():
            inner = sorted(bins[target], key=lambda i: lengths[i])[:PAIRED_ITEMS]
            for n, a in enumerate(inner):
                for b in inner[n + 1 :]:
                    for i in own:
                        gain = int(lengths[i] - lengths[a] - lengths[b])
                        if best < gain <= room[target]:
                            best, found = gain, ([i], target, [a, b])
    return found


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in it of each item; lengths are 1 to capacity."""
    of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for at, own in enumerate(local_search(lengths, best_fit(lengths, capacity), capacity)):
        of[own] = at
        offset[own] = np.cumsum(lengths[own]) - lengths[own]
    return of, offset


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its ids followed by ``end_id``; a null text is empty. Only
    documents longer than ``capacity`` are cut: into full pieces, after a
    first one with the rest. Rows that repeat an id are packed each alone.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    ``with_ids`` adds the token ids of each piece as ``ids``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    result = T.StructType([*_PIECES, *[_IDS] * with_ids])
    cut = annotate(own, "text", result, lambda: _piece_maker(folder, capacity, end_id, with_ids), keep=["doc_id"])
    each = F.arrays_zip("result.crcs", *["result.ids"] * with_ids)
    first = (F.col("n_tokens") - 1) % capacity + 1
    pieces = store(
        cut.select("row.doc_id", "result.n_tokens", F.posexplode(each).alias("piece", "own")).select(
            "doc_id",
            "piece",
            F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity).alias("start"),
            F.when(F.col("piece") == 0, first).otherwise(capacity).cast("long").alias("length"),
            F.col("own.crcs").alias("ids_crc32"),
            *["own.ids"] * with_ids,
        )
    )
    groups = pieces.count() // group_pieces + 1
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        of, rows["offset"] = pack(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows["group"] * (1 << 32) + of
        return rows[schema.names]

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(packed, schema)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_kept(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sequences of the documents that earlier steps kept, with their token
    ids: in the order of ``offset``, those of one ``sequence_id`` are ready to
    train on."""
    return pack_documents(docs, with_ids=True)
