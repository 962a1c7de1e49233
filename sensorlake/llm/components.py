"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rows import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    `links` has columns a and b.  Two steps alternate until nothing changes:
    every node points its larger neighbours at its smallest neighbour, then its
    smaller ones.  Components end up as stars around their smallest node, after
    a number of rounds that grows with the logarithm of their size.  Smallest
    neighbours are written before they are joined, so that Spark can split the join
    at a node that very many others point at.
    """
    edges = settled(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node <> to").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = settled(both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low")))
        larger = settled(both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        smallest = settled(larger.groupBy("node").agg(F.min("to").alias("low")))
        smaller = larger.join(smallest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
        edges = settled(smaller.where("node <> to").distinct())
    return edges.select("node", F.col("to").alias("component"))
