"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.scratch import written


def component_labels(links: DataFrame) -> DataFrame:
    """For every node of the links (``a``, ``b``), the smallest node it is connected to.

    Each turn ties the larger neighbours of a node to its smallest one, then the smaller
    ones, until every component is a star around its smallest node.  The number of turns
    grows with the logarithm of the longest chain.  Returns node, component.
    """
    edges = written(_tidy(links.select("a", "b")), "links")
    before = _digest(edges)
    while True:
        edges = written(_tie(_tie(edges, larger=True), larger=False), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _tidy(links: DataFrame) -> DataFrame:
    """Links between different nodes, the smaller one first, once each."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _tie(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the other) neighbours of every node to the smallest of all of them and itself."""
    if larger:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    else:
        both = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    tied = both.join(least, "node")
    smallest = F.least("node", "least")
    if larger:
        return _tidy(tied.where("other > node").select(smallest.alias("a"), F.col("other").alias("b")))
    return _tidy(tied.select(smallest.alias("a"), F.col("other").alias("b")).unionByName(
        tied.select(smallest.alias("a"), F.col("node").alias("b"))))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
