"""Main text of web pages, with a suffix array of each host's pages.

The token streams of a host's pages are sorted by suffix, and what repeats over a long
stretch on another page of the host counts as boilerplate. The unique runs stay. A page's
markup then corrects this where it knows better: it often says what is a menu, a
footer or an advert, and where the article is, whose passages may repeat.

A task sorts the suffixes of one host. Those of a host with more characters of HTML
than ``HOST_CHARS`` are compared by Spark instead: suffixes that begin with the same
tokens meet in one aggregation over the whole host, with the same result.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.common import annotate, read_table, store

#: A stretch of this many tokens on two pages of a host is boilerplate; blocks
#: of fewer tokens count as a whole.
REPEATED_TOKENS = 8
HOST_CHARS = 150_000_000

# As in HTML5, a quote counts only after an equals sign, and what is left open at
# the end of the page belongs to its tag. So no part of a page is scanned twice.
_ATTRIBUTES = r"""((?:[^>=]+|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title|select)\b" + _ATTRIBUTES + r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)" + _ATTRIBUTES + r"|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role|aria-label)\s*+=\s*+(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+))", re.I)
#: Elements that hold others and are closed by name.
_CONTAINERS = frozenset("article main nav header footer aside form div section ul ol dl table figure fieldset head body".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_ARTICLE = frozenset(["article", "main"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same name closes.
_IMPLIED = frozenset("li dt dd tr td th option".split())
_APART = frozenset("nav footer aside form head button".split())
#: Words in a class, id or role that mark what isn't part of the article.
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe "
    "complementary contentinfo search disqus".split()
)

_PARTS = T.StructType(
    [T.StructField("article", T.StringType()), T.StructField("open", T.ArrayType(T.StringType())), T.StructField("apart", T.ArrayType(T.StringType()))]
)


def split_page(html: str) -> tuple[str | None, list[str], list[str]]:
    """Text of the article (None if the markup shows none), blocks that the
    markup leaves open, and blocks that it sets apart."""
    blocks: dict[str, list[str]] = {"article": [], "open": [], "apart": []}
    stack: list[tuple[str, str]] = []
    held: Counter[str] = Counter()  # names on the stack
    kind, parts, at, seen = "open", [], 0, False

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks[kind].append(text)
        parts.clear()

    def close(name: str) -> None:
        while True:
            last = stack.pop()[0]
            held[last] -= 1
            if last == name:
                return

    for tag in _TAG.finditer(html):
        parts.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[4] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block()
        own = None
        if tag[3]:
            if held[name]:
                close(name)
        elif name not in _VOID and not tag[5].endswith("/"):
            if stack and (stack[-1][0] == "p" and name not in _INLINE or name in _IMPLIED and stack[-1][0] == name):
                close(stack[-1][0])
            own = stack[-1][1] if stack else "open"
            names = {w for m in _NAMED.findall(tag[5]) for w in re.split(r"[^a-z]+", "".join(m).lower())} if tag[5] else set()
            marked = name in _APART or names & _APART_NAMES and name not in ("body", "article", "main")
            if own != "apart":
                if marked or name == "header" and own != "article":
                    own = "apart"
                elif name in _ARTICLE or name in _CONTAINERS and names & {"main", "article"} and name != "body":
                    own, seen = "article", True
            if marked or name in _CONTAINERS or held[name]:
                stack.append((name, own))
                held[name] += 1
        now = stack[-1][1] if stack else "open"
        if now != kind:
            end_block()
            kind = now
    parts.append(unescape(html[at:]))
    end_block()
    return (" ".join(blocks["article"]) if seen else None), blocks["open"], blocks["apart"]


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each key among the distinct ones, and the order of the keys."""
    order = np.argsort(keys)
    keys = keys[order]
    number = np.zeros(len(keys), np.int64)
    np.cumsum(keys[1:] != keys[:-1], out=number[1:])
    keys[order] = number
    return keys, order


def unique_runs(pages: pd.DataFrame, least: int) -> tuple[list[str], list[int]]:
    """Each page's text without the stretches that another page of its host
    repeats, and the number of words in such stretches. ``pages`` has host, page, the
    blocks of text ``own`` and ``rest``, and ``sure`` where the markup says that ``own``
    is the article: there, stretches that repeat are counted, but stay.

    Text repeats an article only if it is in an article, too: what a page without
    markup has in common with an article is not boilerplate."""
    words: dict[str, int] = {}  # every word once, by number
    tokens, sizes, rows, judged = array("i"), [], [], []
    for at, row in enumerate(pages.itertuples()):
        for blocks, is_own in ((row.own, True), (row.rest, False)):
            for block in blocks:
                before = len(tokens)
                tokens.extend([words.setdefault(w, len(words)) for w in block.split()])
                sizes.append(len(tokens) - before)
                rows.append(at)
                judged.append(is_own)
    if not tokens:
        return [""] * len(pages), [0] * len(pages)
    tokens, spelled = np.frombuffer(tokens, np.int32), np.array(list(words), object)
    del words
    page, stop = (np.repeat(np.array(v, np.int32), sizes) for v in (rows, np.cumsum(sizes)))
    judged = np.repeat(judged, sizes)
    article = judged & pages["sure"].to_numpy(bool)[page]
    ids = pd.factorize(pages["page"])[0].astype(np.int32)[page]
    rank = pd.factorize(pages["host"])[0][page] * len(spelled) + tokens
    depth, place = 1, np.arange(len(rank), dtype=np.int32)
    while depth < least:  # order of the suffixes by twice as many tokens
        step = min(depth, least - depth)
        ahead = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        ahead += 1
        ahead[place + step >= stop] = 0
        rank *= len(rank) + 2
        rank += ahead
        del ahead
        rank = _ranks(rank)[0]
        depth += step
    rank, suffixes = (v.astype(np.int32) for v in _ranks(rank))
    edge = np.append(0, np.flatnonzero(np.diff(rank[suffixes])) + 1)
    low, high = ids[suffixes], ids[suffixes]
    several = np.maximum.reduceat(high, edge) > np.minimum.reduceat(low, edge)
    low, high = np.where(article[suffixes], len(pages), low), np.where(article[suffixes], -1, high)
    among_others = np.maximum.reduceat(high, edge) > np.minimum.reduceat(low, edge)
    begin = np.append(True, stop[1:] != stop[:-1])
    starts = np.where(article, several[rank], among_others[rank]) & ((place + least <= stop) | begin)  # a shorter block counts as a whole
    change = np.zeros(len(rank) + 1, np.int32)
    np.add.at(change, place[starts], 1)
    np.add.at(change, np.minimum(place + least, stop)[starts], -1)
    repeated = np.cumsum(change)[:-1] > 0
    kept = np.flatnonzero(judged & (~repeated | article))
    ends = np.searchsorted(page[kept], np.arange(1, len(pages)))
    texts = [" ".join(spelled[tokens[own]].tolist()) for own in np.split(kept, ends)]
    return texts, np.bincount(page[judged & repeated], minlength=len(pages)).tolist()


def _large_hosts(pages: DataFrame, least: int) -> DataFrame:
    """As ``unique_runs``, for hosts of any size: ``row``, ``text`` and ``n_repeated``.
    ``pages`` is a stored table."""
    blocks = F.flatten(F.array(*[F.transform(c, lambda b: F.split(b, " ")) for c in ("own", "rest")]))
    blocks = pages.select("host", "page", "row", F.size("own").alias("n_own"), "sure", F.posexplode(blocks).alias("block", "tokens"))
    blocks = blocks.withColumn("article", F.col("sure") & (F.col("block") < F.col("n_own")))
    begins = lambda t, i: F.slice(t, i + 1, least)
    # The number of tokens tells a suffix that ends with its block from one that goes on.
    suffix = F.transform("tokens", lambda _, i: F.struct(i.alias("at"), F.xxhash64(begins(F.col("tokens"), i)).alias("a"), F.hash(begins(F.col("tokens"), i)).alias("b")))
    suffixes = store(blocks.select("host", "page", "row", "block", "article", F.size("tokens").alias("size"), F.inline(suffix)))
    key = ["host", "a", "b"]
    other = F.when(~F.col("article"), F.col("page"))
    several = suffixes.groupBy(*key).agg((F.min("page") != F.max("page")).alias("several"), (F.min(other) != F.max(other)).alias("among_others"))
    starts = suffixes.where((F.col("at") + least <= F.col("size")) | (F.col("at") == 0)).join(several.where("several"), key)
    starts = starts.where("article OR among_others")
    starts = starts.groupBy("row").agg(F.collect_list(F.struct("block", "at")).alias("starts"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, repeated = [], []
            for blocks, sure, starts in zip(batch["own"], batch["sure"], batch["starts"], strict=True):
                words = [b.split(" ") for b in blocks]
                change = [np.zeros(len(w) + 1, int) for w in words]
                for start in starts if starts is not None else ():
                    if start["block"] < len(words):
                        change[start["block"]][start["at"]] += 1
                        change[start["block"]][min(start["at"] + least, len(words[start["block"]]))] -= 1
                left = [w for own, c in zip(words, change, strict=True) for w, n in zip(own, np.cumsum(c), strict=False) if sure or n == 0]
                texts.append(" ".join(left))
                repeated.append(sum(int((np.cumsum(c)[:-1] > 0).sum()) for c in change))
            yield pd.DataFrame({"row": batch["row"], "text": texts, "n_repeated": repeated})

    return pages.select("row", "own", "sure").join(starts, "row", "left").mapInPandas(keep, "row long, text string, n_repeated long")


def _splitter():
    def split(pages: list[bytes | None]) -> list[pa.Array]:
        columns = zip(*(split_page((page or b"").decode()) for page in pages), strict=True)
        return [pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.list_(pa.string())] * 2), strict=True)]

    return split


def extract_main_text(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = REPEATED_TOKENS
) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_repeated`` of every row of ``pages``.

    All text of a host's pages is sorted together. The text of a page is put together
    from its unique runs; the markup then puts back those runs of an article that
    other pages repeat. ``n_repeated`` counts the words that repeat.

    White space inside a block becomes one space, and blocks are joined by one.
    A null or empty page has an empty text. Rows that repeat a page id are one
    page when repeats are counted, and each gets its text. Pages without a
    valid URL count as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    raw = pages.select(F.col(f"`{id_col}`").alias("page"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))
    raw = raw.withColumn("host", host)
    large = store(raw.groupBy("host").agg(F.sum(F.length("html")).alias("chars")).where(F.col("chars") > HOST_CHARS).select("host"))
    some = not large.isEmpty()
    schema = T.StructType([raw.schema["page"], raw.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_repeated", T.LongType())])

    def split(pages: DataFrame) -> DataFrame:
        parts = annotate(pages, "html", _PARTS, _splitter, keep=["page", "url", "host"]).select("row.*", "result.*")
        sure = F.col("article").isNotNull()
        own = F.when(sure, F.filter(F.array("article"), lambda text: text != "")).otherwise(F.col("open"))
        rest = F.when(sure, F.concat("open", "apart")).otherwise(F.col("apart"))
        return parts.select("page", "url", "host", sure.alias("sure"), own.alias("own"), rest.alias("rest"))

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        texts, repeated = unique_runs(group, least)
        return group.assign(text=texts, n_repeated=repeated)[schema.names]

    small = raw.join(F.broadcast(large), "host", "left_anti") if some else raw
    found = split(small).groupBy("host").applyInPandas(judge, schema)
    if some:
        crowded = store(split(raw.join(F.broadcast(large), "host")).withColumn("row", F.monotonically_increasing_id()))
        found = found.union(crowded.select("page", "url", "row").join(_large_hosts(crowded, least), "row").select(*schema.names))
    return found.withColumnRenamed("page", "page_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, its length in characters, and how many words
    of it other pages of the host repeat."""
    found = extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")
