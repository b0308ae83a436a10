"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands the smallest
    node it sees to its larger neighbours, then to its smaller ones. Paths
    shrink to stars in a number of rounds that grows with the logarithm of
    their length. Minimums are aggregated before they are joined back, so a
    node with very many links is never gathered in one task.

    Returns (node, component) for the nodes that have a link to another node;
    links from a node to itself, or with a missing end, say nothing and are
    ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        wide = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = smallest.where("m < a").select("a", F.col("m").alias("b"))
        wide = wide.union(own).where("a <> b").distinct()
        smallest = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = narrow.union(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            break
    root = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(root)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
