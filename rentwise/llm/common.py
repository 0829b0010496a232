"""Helpers shared by the operators: written intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.sources.tables import written


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from each id that has an edge.

    ``edges`` has columns ``a`` and ``b`` of type long; direction, repeats and self-links do not matter.  Returns
    ``node``, ``component`` for every node of an edge between different ids (no rows for no edges).

    Alternates the large-star and small-star steps until the edges stop changing: each step links neighbours to the
    smallest id near them, so chains shrink by half or more.  Neighbourhoods are only ever reduced to their minimum,
    never gathered, so a node linked to a third of all others stays cheap.
    """
    def parts(df):
        low, high = F.least("a", "b"), F.greatest("a", "b")
        return df.where(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct()

    def star(links, large):
        """Move each link to the smallest id around its first end; ``links`` point from larger to smaller ids."""
        if large:
            around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            around = links
        lowest = written(around.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), name)
        moved = around.join(lowest, "a")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select("b", "m").unionByName(lowest.select(F.col("a").alias("b"), "m")).toDF("a", "b")
        return written(parts(moved), name)

    def state(links):
        return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    links = written(parts(edges), name)
    before, now = None, state(links)
    while now[0] and now != before:
        links = star(star(links, large=True), large=False)
        before, now = now, state(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
