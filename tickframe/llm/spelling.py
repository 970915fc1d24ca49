"""Spelling variants: words that are one edit apart, led by the frequent form.

Near words are found by scanning the sorted vocabulary with banded rows of the
edit matrix. Sorted words that share a prefix form a range, so a row that
belongs to a prefix serves its whole range, and a range whose prefix is already
more than one edit away is left at once. The scan goes through the ranges level
by level, for many words side by side.

One edit leaves one half of a word as it is. Words are therefore dealt by their
first half and, reversed, by their last half, and each such group is scanned by
itself. No task needs the whole vocabulary, and no pair is missed.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.common import store

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a variant of a near word that is so many times as frequent.
DOMINANCE = 5
#: Words of one scan at most. Larger groups are scanned by pairs of slices.
SLICE = 20_000
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 400_000

#: [a-zÀ-ÿ]+ in UTF-8.
RUNS = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over whole texts; a null has none.

    Words are runs of Latin letters with A-Z in lower case.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[bytes, int] = defaultdict(int)

        def handed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.binary()).cast(pa.string()), pa.array(total.values(), pa.int64())], schema=schema
            )
            total.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                for run in RUNS.findall((text.as_py() or b"").lower()):
                    total[run] += 1
                if len(total) > HELD_WORDS:
                    yield handed()
        yield handed()

    texts = docs.select(F.col(f"`{text_col}`").cast("binary"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of each word, with two zeros after the longest."""
    longest = max(map(len, words)) + 2
    return np.array(words, dtype=f"<U{longest}").view(np.uint32).reshape(len(words), longest)


def near_pairs(words: list[str], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ordered pairs of distinct words one edit apart that are
    equal in ``shared`` (a number for each word).

    ``words`` are sorted by (shared, word). The state of a pair of a word and a
    range is three cells of the edit matrix: the range's prefix of length d
    against the word's prefixes of length d - 1, d and d + 1, capped at 2.
    """
    codes = _letters(words)
    size, length = len(words), np.array(list(map(len, words)))
    differs = np.ones((size, codes.shape[1]), bool)  # whether the prefix up to this letter is new
    same = shared[1:] == shared[:-1]
    differs[1:] = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1) | ~same[:, None]
    starts = np.flatnonzero(np.r_[True, ~same])
    ends = np.r_[starts[1:], size]
    group = np.repeat(np.arange(len(starts)), ends - starts)
    word = np.arange(size)
    low, high = starts[group], ends[group]
    row = np.tile(np.array([2, 0, 1], np.uint8), (size, 1))
    left, right = [], []
    for depth in range(codes.shape[1] - 1):
        # A word that ends here is the first of its range, since it is sorted.
        done = length[low] == depth
        gap = length[word] - depth
        cell = np.where(np.abs(gap) <= 1, row[np.arange(len(word)), np.clip(gap + 1, 0, 2)], 2)
        hit = done & (cell == 1)
        left.append(word[hit])
        right.append(low[hit])
        low = low + done
        open_ = low < high
        word, low, high, row = word[open_], low[open_], high[open_], row[open_]
        if not len(word):
            break
        # Branches of a range: places where the next letter begins a new prefix.
        new = np.flatnonzero(differs[:, depth])
        first = np.searchsorted(new, low, "right") - 1
        last = np.searchsorted(new, high, "left")
        count = last - first
        pair = np.repeat(np.arange(len(word)), count)
        branch = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + first[pair]
        begin = np.maximum(new[branch], low[pair])
        end = np.minimum(np.r_[new[1:], size][branch], high[pair])
        letter, own, before = codes[begin, depth], word[pair], row[pair]
        query = codes[own]
        earlier = query[np.arange(len(own)), depth - 1] != letter if depth else np.ones(len(own), bool)
        a = np.minimum(before[:, 0] + earlier, before[:, 1] + 1)
        b = np.minimum(np.minimum(before[:, 1] + (query[np.arange(len(own)), depth] != letter), before[:, 2] + 1), a + 1)
        c = np.minimum(before[:, 2] + (query[np.arange(len(own)), depth + 1] != letter), b + 1)
        row = np.minimum(np.stack([a, b, c], axis=1), 2).astype(np.uint8)
        near = row.min(axis=1) <= 1
        word, low, high, row = own[near], begin[near], end[near], row[near]
    return np.concatenate(left), np.concatenate(right)


def _best_near(words: list[str], n: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """For each word of ``left``: how many near words it has, and the most
    frequent one (ties: the first in code-point order)."""
    _, rank = np.unique(np.array(words), return_inverse=True)
    order = np.lexsort((rank[right], -n[right], left))
    left, right = left[order], right[order]
    at = np.flatnonzero(np.r_[True, left[1:] != left[:-1]]) if len(left) else np.zeros(0, int)
    names = np.array(words, dtype=object)
    count = np.diff(np.r_[at, len(left)])
    columns = [pa.array(names[left[at]], pa.string()), pa.array(count, pa.int64()), pa.array(names[right[at]], pa.string()), pa.array(n[right[at]], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near", "near_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words inside each (key, piece) of a sorted partition."""

    def scanned(rows: pa.Table) -> pa.RecordBatch:
        column = {c: rows[c].to_numpy() for c in ("shorter", "turned", "slice", "first", "second", "n")}
        texts, words = rows["text"].to_pylist(), rows["word"].to_pylist()
        key = np.cumsum(changes(rows)) if len(texts) else np.zeros(0, int)
        if not texts:
            return _best_near(words, column["n"], key, key)
        left, right = near_pairs(texts, key)
        length = np.array(list(map(len, words)))
        keep = np.minimum(length[left], length[right]) == column["shorter"][left]
        keep &= (column["first"] == column["second"])[left] | (column["slice"][left] != column["slice"][right])
        left, right = left[keep], right[keep]
        # Pairs with an equal first half are found by it, and not again by the last half.
        letters = _letters(words)
        common = np.logical_and.accumulate(letters[left] == letters[right], axis=1).sum(axis=1)
        keep = ~column["turned"][left] | (common < column["shorter"][left] // 2)
        return _best_near(words, column["n"], left[keep], right[keep])

    def changes(rows: pa.Table) -> np.ndarray:
        new = np.zeros(len(rows), bool)
        for c in ("key", "first", "second"):
            values = rows[c].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return new

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= SLICE:
            rows = pa.Table.from_batches(held)
            last = int(np.flatnonzero(np.r_[True, changes(rows)[1:]])[-1])
            if last:
                yield scanned(rows[:last])
            held = rows[last:].to_batches()
            size -= last
    if held:
        yield scanned(pa.Table.from_batches(held))


def _dealt(vocabulary: DataFrame) -> DataFrame:
    """Each word under the halves that it may share with a near word.

    ``shorter`` is the length of the shorter word of a pair. Groups beyond
    ``SLICE`` words are cut into slices, and every pair of slices is a piece.
    """
    length = F.char_length("word")
    keyed = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where(
        F.col("shorter") >= LEAST_LENGTH
    )
    keyed = keyed.withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("shorter") / 2).cast("int")
    kept = F.when(F.col("turned"), F.col("shorter") - half).otherwise(half)
    keyed = keyed.withColumn("text", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
    keyed = keyed.withColumn("key", F.concat_ws(" ", "shorter", "turned", F.substring(F.col("text"), F.lit(1), kept)))
    large = keyed.groupBy("key").count().where(F.col("count") > SLICE)
    slices = large.select("key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    keyed = keyed.join(slices, "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    keyed = keyed.withColumn("slice", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return keyed.withColumns({"first": F.least("slice", "other"), "second": F.greatest("slice", "other")})


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root`` of all words with a form. A form is ``DOMINANCE``
    times as frequent, which bounds a chain's length by ``most``, the greatest
    count; each turn doubles the steps taken."""
    links = store(forms.select("word", F.col("form").alias("root")))
    steps, count = 1, LEAST_COUNT * DOMINANCE**2
    while count <= most:
        count *= DOMINANCE
        steps += 1
    for _ in range((steps - 1).bit_length()):
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = store(links.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))
    return links


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``vocabulary`` has distinct words of ``LEAST_LENGTH`` letters or more and
    their counts ``n``. Near words differ by one letter put in, left out or
    replaced. The form is the near word of the largest ``n`` (ties: the first in
    code-point order) if that is ``DOMINANCE`` times the word's own; the root is
    where the forms lead, or the word itself.
    """
    vocabulary = vocabulary.select("word", "n")
    order = ["key", "first", "second"]
    pieces = _dealt(vocabulary).repartition(*order).sortWithinPartitions(*order, "text")
    pieces = pieces.select(*order, "text", "word", "n", "shorter", "turned", "slice")
    found = pieces.mapInArrow(_scan, "word string, n_near long, near string, near_n long").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    )
    leads = -F.col("best.minus") >= F.col("n") * DOMINANCE
    found = store(
        vocabulary.join(found, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.minus")).alias("form_n"),
        )
    )
    most = found.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form IS NOT NULL"), most)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the frequent words of all documents."""
    words = count_words(docs)
    return group_variants(store(words.where((F.char_length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))))
