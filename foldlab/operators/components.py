"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldlab.session import Steps


def connected_components(steps: Steps, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has the node ids ``a`` and ``b``. Large-star and small-star rounds take
    turns: each node hands its neighbours on to the smallest of them, until every
    component is a star around its smallest node. Minima are aggregated before they
    are shuffled and the joins are on stored tables, so that Spark can split the
    rows of a node with very many neighbours.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = steps.keep(links.where("a < b").distinct(), "links")
    before = None
    while True:
        for larger in (True, False):
            ends = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
            if larger:
                ends = ends.unionByName(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
            least = steps.keep(ends.groupBy("u").agg(F.least(F.min("v"), "u").alias("least")), "least")
            moved = ends.where("v > u" if larger else "v < u").join(least, "u")
            moved = moved.select(F.col("least").alias("a"), F.col("v").alias("b"))
            if not larger:
                moved = moved.unionByName(least.select(F.col("least").alias("a"), F.col("u").alias("b")))
            links = steps.keep(moved.where("a < b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        before = now
