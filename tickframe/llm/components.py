"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.config import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every end of the
    links in columns ``a`` and ``b``.

    Each pass hangs all neighbours of a node on its smallest neighbour, first
    the larger ones and then the smaller ones, until every component is a
    star. The number of passes grows with the logarithm of the longest path.
    Minima are combined before the shuffle, and the joins are inner joins that
    adaptive execution can split, so a node with very many links is no
    bottleneck.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, state = edges.checkpoint(), None
    while True:
        edges = _hang(_hang(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = now


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a > b) after linking each node's larger, or its smaller,
    neighbours to its smallest one."""
    around = edges.union(edges.select("b", "a")).toDF("node", "near") if larger else edges.toDF("node", "near")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    near = around.join(least, "node")
    moved = near.where("near > node" if larger else "near != least").select("near", "least")
    if not larger:
        moved = moved.union(least.select("node", "least"))
    return moved.where("near != least").distinct().toDF("a", "b")
