"""Merkle manifest of a document collection.

Every document is a leaf of its source's hash tree, and the sources' roots are
the leaves of the tree above. A node carries the interval of leaf ranks that it
covers. A document's ancestors are the nodes whose interval contains its rank,
and within each ancestor the children that cover the rest of the interval are
the siblings: they prove that the document belongs to the manifest.

Levels are handled in bands of ``BAND``. A bucket holds all nodes of a band over
one run of leaves, so a containment join meets at most ``FAN_OUT ** BAND`` rows
a bucket, however many documents a source has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickframe.llm.common import store

FAN_OUT = 3
#: Levels that one bucket of nodes holds.
BAND = 4


def digest(*hex_parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*hex_parts), 256)


def field(value: Column) -> Column:
    """``-`` if null, else the UTF-8 length, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def ranked(rows: DataFrame, group: str, order: list[str]) -> tuple[DataFrame, int]:
    """A copy of ``rows`` with ``rank`` (from 0, by ``order``) inside ``group``,
    a number ``tree`` of the group (ascending in ``group``, null first) and the
    ``height`` of its tree; and the greatest height.

    Rows are sorted over all tasks, so that a group may be of any size. A rank
    is the row's place in its task plus the group's rows in earlier tasks.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = store(spread.withColumn("_place", F.monotonically_increasing_id()))
    cells = placed.groupBy(group, F.shiftright("_place", 33).alias("_task")).agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    whole = W.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_task")) - F.col("_rows")
    powers = F.array(*[F.lit(FAN_OUT**k) for k in range(40)])
    size = F.sum("_rows").over(whole)
    cells = store(
        cells.select(
            F.col(group).alias("_group"),
            F.col("_task").alias("_part"),
            (before - F.col("_first")).alias("_shift"),
            F.min("_first").over(whole).alias("tree"),
            size.alias("_size"),
        ).withColumn("height", F.size(F.filter(powers, lambda p: p < F.col("_size"))))
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_place", 33) == F.col("_part"))
    found = placed.join(cells, same).withColumn("rank", F.col("_place") + F.col("_shift"))
    return found.drop("_place", "_group", "_part", "_shift", "_size"), cells.agg(F.max("height")).first()[0] or 0


def _parents(line: Column) -> Column:
    """The nodes above a line of nodes: each run of ``FAN_OUT`` gives one, with
    its interval, digest and children."""

    def parent(start: Column) -> Column:
        run = F.slice(line, start, FAN_OUT)
        return F.struct(
            run[0]["lo"].alias("lo"),
            F.element_at(run, -1)["hi"].alias("hi"),
            F.sha2(F.array_join(F.transform(run, lambda c: c["digest"]), ""), 256).alias("digest"),
            F.transform(run, lambda c: F.struct(c["lo"].alias("lo"), c["hi"].alias("hi"), c["digest"].alias("digest"))).alias("children"),
        )

    return F.transform(F.sequence(F.lit(1), F.size(line), F.lit(FAN_OUT)), parent)


def _bands(leaves: DataFrame, top: int) -> list[DataFrame]:
    """Buckets of each band, lowest first: ``nodes`` are all inner nodes of the
    band over the bucket's interval, level by level, and ``lo``, ``hi`` and
    ``digest`` its one highest node."""
    children = "array<struct<lo:bigint,hi:bigint,digest:string>>"
    level = leaves.select("tree", "height", F.col("rank").alias("at"), F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "digest")
    bands = []
    for low in range(0, max(top, 1), BAND):
        node = F.struct("lo", "hi", "digest", F.array().cast(children).alias("children"))
        own = level.groupBy("tree", "height", F.floor(F.col("at") / FAN_OUT**BAND).alias("bucket")).agg(
            F.sort_array(F.collect_list(node)).alias("line")
        )
        own = own.withColumn("nodes", F.slice("line", 1, 0))
        for step in range(low, low + BAND):
            own = own.withColumn("line", F.when(F.col("height") > step, _parents(F.col("line"))).otherwise(F.col("line")))
            own = own.withColumn("nodes", F.when(F.col("height") > step, F.concat("nodes", "line")).otherwise(F.col("nodes")))
        highest = F.col("line")[0]
        own = store(own.select("tree", "height", "bucket", "nodes", *[highest[c].alias(c) for c in ("lo", "hi", "digest")]))
        bands.append(own)
        level = own.select("tree", "height", F.col("bucket").alias("at"), "lo", "hi", "digest")
    return bands


def _steps(nodes: Column, at: Column) -> Column:
    """Digests left and right of the path from ``at`` up through ``nodes``."""
    joined = lambda part: F.array_join(F.transform(part, lambda c: c["digest"]), "")
    return F.transform(
        F.filter(nodes, lambda n: (n["lo"] <= at) & (at < n["hi"])),
        lambda n: F.struct(
            joined(F.filter(n["children"], lambda c: c["hi"] <= at)).alias("left"),
            joined(F.filter(n["children"], lambda c: c["lo"] > at)).alias("right"),
        ),
    )


def _with_paths(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``path``, from the leaf to the root of all. ``above`` has
    each ``tree``'s path beyond its own root, and columns to hand down."""
    handed = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("at", F.lit(0).cast("long"))
    for n in reversed(range(len(bands))):
        beyond = above.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("path").alias("_path"), *handed)
        held = bands[n].select(F.col("tree").alias("_own"), "bucket", "nodes")
        held = held.join(beyond, (F.col("_own") == F.col("_tree")) & (F.col("bucket") == F.col("_at"))).drop("_tree", "_at")
        below = bands[n - 1].select("tree", F.col("bucket").alias("at"), "lo") if n else leaves.withColumns({"at": F.col("rank"), "lo": F.col("rank")})
        inside = (F.col("tree") == F.col("_own")) & (F.floor(F.col("at") / FAN_OUT**BAND) == F.col("bucket"))
        found = below.join(held, inside).withColumn("path", F.concat(_steps(F.col("nodes"), F.col("lo")), "_path"))
        above = found.drop("_own", "bucket", "nodes", "_path", "lo")
    return above.drop("at")


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``.

    ``leaves`` has a ``digest`` for each row. The rows of a ``group`` (null is
    one, and comes first) form a tree in the given order, equal rows in the order of their
    digests; the trees' roots form the tree above. ``path`` holds, for each node
    from the leaf to the root, the digests of its siblings on the left and on
    the right, each side concatenated. Without rows there is no root.
    """
    rows, top = ranked(leaves, group, [*order, "digest"])
    bands = _bands(rows, top)
    subroots = bands[-1].select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "digest")
    upper, upper_top = ranked(subroots, "all", ["source_tree"])
    upper_bands = _bands(upper, upper_top)
    end = F.array().cast("array<struct<left:string,right:string>>")
    root = upper_bands[-1].select("tree", end.alias("path"), F.col("digest").alias("root"))
    above = _with_paths(upper, upper_bands, root).select(
        F.col("source_tree").alias("tree"), "path", "root", F.col("digest").alias("subroot")
    )
    return _with_paths(rows, bands, above).drop("tree", "height", "rank")


def fold(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["left"], own, step["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def check_copies(docs: DataFrame, copy_col: str) -> DataFrame:
    """Manifest of all documents, and whether a copy of each still belongs to it.

    ``docs`` has the columns of ``documents`` and a copy of the text, whose leaf
    is folded with the siblings of the original. ``verified`` tells whether the
    root comes out again.
    """
    fields = [field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id",
        "source",
        digest(*fields, field(F.col("text"))).alias("digest"),
        digest(*fields, field(F.col(f"`{copy_col}`"))).alias("copy"),
    )
    found = manifest(leaves, "source", ["doc_id"]).withColumn("folded_root", fold(F.col("path"), F.col("copy")))
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
