"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored


def _hung_on_least(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang each node's neighbours on the least node it sees.

    Edges point from the larger node ``a`` to the smaller ``b``. With
    ``keep_larger`` only larger neighbours move (the large star), else the
    node itself and its smaller neighbours (the small star).
    """
    if keep_larger:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select("v", "least")
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("v"), "least")
    return moved.where(F.col("v") != F.col("least")).select(F.col("v").alias("a"), F.col("least").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is its component's least node.

    Large and small stars take turns until nothing moves; the rounds grow with
    the logarithm of the longest chain. Every round is written to the shared
    folder, and no node's neighbours are ever gathered in one place.
    """
    edges = stored(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        edges = stored(_hung_on_least(_hung_on_least(edges, True), False), "links")
