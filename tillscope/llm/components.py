"""Connected components of a link table, by joins and aggregations that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import written


def _hang_under_least(pairs: DataFrame) -> DataFrame:
    """For pairs (u, v), hang every v and u itself under the smallest v of each u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(least.select("u", F.col("low").alias("v"))).where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns node and label, for links (a, b).

    Alternates hanging larger and smaller neighbours under the smallest one until
    every component is a star around its smallest node, which takes a number of
    steps that grows with the logarithm of the component, not with its diameter.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        edges = written(_hang_under_least(larger))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
        before = state
