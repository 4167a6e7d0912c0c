"""Connected components of very large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeats, nulls
    and links of a node to itself do not matter.  Nodes without links are absent.

    Each step points nodes to smaller ones: the large-star step gives every
    larger neighbour of a node the smallest neighbour, the small-star step does
    so for the smaller neighbours.  The number of links never grows, and the loop
    ends once every component is one star: no node has two parents or a parent that has one.
    Rounds are checkpointed, so a lost executor repeats one round at most.
    """
    work_root(links.sparkSession)
    stars = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    while True:
        places = (stars.select(F.col("node").alias("u"), F.lit(1).alias("parents"), F.lit(0).alias("children"))
                  .union(stars.select("parent", F.lit(0), F.lit(1)))
                  .groupBy("u").agg(F.sum("parents").alias("parents"), F.max("children").alias("children")))
        if not places.agg(F.count_if(F.col("parents") + F.col("children") > 1)).first()[0]:
            return (stars.select("node", F.col("parent").alias("component"))
                    .union(stars.select("parent", "parent").distinct()))
        both = stars.select(F.col("node").alias("u"), F.col("parent").alias("v")).union(stars.select("parent", "node"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("node"), F.col("m").alias("parent")).distinct())
        least = large.groupBy("node").agg(F.min("parent").alias("m"))
        small = large.join(least, "node")
        stars = (small.where("parent <> m").select(F.col("parent").alias("node"), F.col("m").alias("parent"))
                 .union(least.select("node", "m")).distinct().checkpoint())
