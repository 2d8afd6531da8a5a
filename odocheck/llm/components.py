"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odocheck.llm.tables import saved


def _stars(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour, or to itself if it is smaller."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _gather(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them; links hold the larger node first."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return (links.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it reaches: columns ``node`` and ``component``.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeated links,
    links to oneself and links with a NULL end change nothing, and no links give
    no rows.  Two steps alternate until nothing changes: larger neighbours move
    to a node's smallest neighbour, then smaller ones do.  The number of rounds
    grows with the logarithm of the longest chain, and no node's neighbours ever
    meet in one task: only their minimum is aggregated, and joins may be split.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        links = saved(_gather(_stars(links)), "links")
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            break
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(ends.select("component", "component").distinct())
