"""Connected components of links, by alternating star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import written


def smallest_neighbours(links: DataFrame) -> DataFrame:
    """``a`` and its smallest ``b`` as ``low``.

    Written, so that a join with it has no aggregate on either side and a node with very many links can be split.
    """
    return written(links.groupBy("a").agg(F.min("b").alias("low")), "smallest_neighbours")


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, from links (a, b).

    Each round hooks neighbours to the smallest one they know, so the number of rounds
    grows with the logarithm of the longest chain.  Links of a node to itself are ignored.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        # Large stars: every larger neighbour of a node links to the node's smallest neighbour.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest_neighbours(both).withColumn("low", F.least("a", "low"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small stars: a node and its smaller neighbours link to the smallest of them.
        least = smallest_neighbours(stars)
        stars = stars.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = written(stars.where("a <> b").distinct(), "stars")
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
