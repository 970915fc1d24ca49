"""Benchmark decontamination with an Aho-Corasick automaton.

Benchmark items are cut into windows of consecutive normalised words. One
automaton over all windows scans each document once. Matches are mapped back
from the normalised text to word positions of the original document.

The automaton is broadcast, so its size is bounded: items are dealt into
parts of at most ``part_bytes`` of text. A benchmark beyond one part is
scanned part by part, and the matches of a document are merged afterwards.
"""

from __future__ import annotations

import bisect
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table

WINDOW_WORDS = 10
PART_BYTES = 16 << 20

#: ASCII letters (lower-cased) and digits stay, other ASCII separates words,
#: bytes of non-ASCII characters stay.
_FOLD = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)

_MATCHES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text; a null text has none."""
    return text.translate(_FOLD).split() if text else []


def item_windows(items: list[tuple[str, bytes]], window: int) -> dict[str, list[str]]:
    """Each window, as the automaton spells it, with the ids of its items."""
    found: dict[str, set[str]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            spelled = b" " + b" ".join(words[at : at + window]) + b" "
            found.setdefault(spelled.decode("latin-1"), set()).add(item)
    return {spelled: sorted(ids) for spelled, ids in found.items()}


def _scanner(windows):
    """Per-task function from texts to (n_words, spans, items)."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for spelled, ids in windows.value.items():
        automaton.add_word(spelled, (len(spelled), spelled.count(" ") - 1, ids))
    if len(automaton):
        automaton.make_automaton()

    def scan(texts: list[bytes | None]) -> list[pa.Array]:
        counts, spans, items = [], [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            spans.append([])
            items.append([])
            if not words or not len(automaton):
                continue
            line = (b" " + b" ".join(words) + b" ").decode("latin-1")
            matches = list(automaton.iter(line))
            if not matches:
                continue
            starts = [0]
            for word in words:
                starts.append(starts[-1] + len(word) + 1)
            ids: set[str] = set()
            for end, (length, n, of) in matches:
                first = bisect.bisect_left(starts, end - length + 1)
                ids.update(of)
                last = first + n
                while spans[-1] and first <= spans[-1][-1][1]:
                    first, last = min(first, spans[-1][-1][0]), max(last, spans[-1].pop()[1])
                spans[-1].append([first, last])
            items[-1] = sorted(ids)
        return [
            pa.array(counts, pa.int64()),
            pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            pa.array(items, pa.list_(pa.string())),
        ]

    return scan


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``row`` (the document, or its columns ``keep``) and ``result`` for each row of ``docs``.

    ``result`` has ``n_words``, ``spans`` (ranges of matching words, end
    excluded, in order and apart) and ``items`` (ids of the items found,
    sorted as strings). An item with fewer words than ``window`` is one
    window. Items without an id, without text or without words match nothing.
    Null and empty texts have no words. Repeated rows are judged each alone.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")
    ).where("item is not null and text is not null")
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(2 * n_bytes / part_bytes)) if n_bytes > part_bytes else 1

    def scanned(df: DataFrame, part: int, keep: list[str] | None = None) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part) if parts > 1 else items
        windows = spark.sparkContext.broadcast(item_windows([tuple(r) for r in own.collect()], window))
        return annotate(df, text_col, _MATCHES, lambda: _scanner(windows), keep=keep)

    found = scanned(docs, 0, keep if parts == 1 else None)
    for part in range(1, parts):
        both = scanned(found.select(F.struct("row", "result").alias("before"), F.col(f"row.{text_col}")), part)
        found = both.select(
            F.col("row.before.row").alias("row"),
            F.struct(
                F.col("result.n_words").alias("n_words"),
                _joined(F.concat("row.before.result.spans", "result.spans")).alias("spans"),
                F.array_sort(F.array_union("row.before.result.items", "result.items")).alias("items"),
            ).alias("result"),
        )
    return found


def _joined(spans):
    """Overlapping or touching ranges of an array made one."""
    return F.aggregate(
        F.array_sort(spans),
        F.array().cast("array<array<bigint>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(2)) >= s[0]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.array(done[F.size(done) - 1][0], F.greatest(done[F.size(done) - 1][1], s[1]))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_text(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"]
    )
    n_hit = F.aggregate("result.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "row.doc_id",
        "result.n_words",
        n_hit.alias("n_hit"),
        F.size("result.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("result.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("result.spans").alias("word_spans"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that hold benchmark text."""
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("result.spans") == 0).select("row.*")
