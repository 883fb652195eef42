"""Connected components of a large undirected graph, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulntrail.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a, b``) can reach: ``node, component``.

    Each round first links every larger neighbour of a node to its smallest neighbour, then every
    smaller neighbour likewise; both keep the components and pull them into stars. The smallest
    neighbour comes from an aggregate that combines before the shuffle, so no node's neighbours
    are gathered in one place. A round is written to the shared folder; the rounds end when one
    changes nothing. Nodes without edges aren't returned.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = large.filter("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        new = stored(small.filter("a <> b").distinct(), "links")
        if new.count() == links.count() and new.join(links, ["a", "b"], "left_anti").isEmpty():
            ends = new.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return ends.unionByName(new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = new
