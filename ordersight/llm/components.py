"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.storage import stored


def connected(links: DataFrame, rounds: int = 50) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b`` (ids of one type, in any order). Each
    round points every id at the smallest neighbour of its larger and then of
    its smaller neighbours, which turns every component into a star around its
    smallest id within a logarithmic number of rounds. A round aggregates
    before it shuffles and joins by id, so an id with very many links never
    meets them in one task's memory.
    """

    def pair(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))

    def hook(edges: DataFrame, to_larger: bool) -> DataFrame:
        if to_larger:
            near = edges.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
        else:
            near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = [pair("b", "m")] if to_larger else [pair("b", "m"), pair("a", "m")]
        near = near.where("b > a") if to_larger else near
        return near.join(least, "a").select(F.inline(F.array(*moved))).where("a <> b").distinct()

    def unsettled(edges: DataFrame) -> int:
        """Ids that point at several others, or point at one and are pointed at."""
        ends = edges.select(F.inline(F.array(*(F.struct(F.col(c).alias("id"), F.lit(up).alias("up")) for c, up in (("a", 1), ("b", 0))))))
        return ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 or up > low").count()

    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    for _ in range(rounds):
        edges = stored(hook(hook(edges, True), False), "links")
        if not unsettled(edges):
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
    raise RuntimeError(f"components did not settle in {rounds} rounds")
