"""Connected components of a graph given as links, computed without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import written


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Hang each node's larger (or, for ``small``, smaller) neighbours on its least neighbour."""
    if small:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = links.select("a", "b").union(links.select("b", "a")).toDF("u", "v")
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    if small:
        own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        return near.join(least, "u").where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(own)
    least = least.select("u", F.least("u", "m").alias("m"))
    return near.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is its least node.

    Alternates two steps that hang neighbours on ever smaller nodes until each component is a star.
    Their number grows with the logarithm of the graph's size, and each step only joins on nodes, so
    a node with very many links is split over tasks. Every step is written, which frees its shuffle files.
    """
    links = written(links.where("a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = written(_star(_star(links, small=False), small=True).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
