"""Connected components of a graph given as a table of links, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.operators.common import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, label) for every node of ``links``; label is the smallest node it reaches.

    Alternates two steps until nothing changes: link all larger neighbours of a node to its
    smallest neighbour, then all smaller ones. Rounds grow with the logarithm of the longest
    path. Each round is stored, so a lost executor costs at most one round. No links give no
    rows; repeated links, loops and nulls change nothing.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                   "links")
    near = Window.partitionBy("u")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.withColumn("m", F.least("u", F.min("v").over(near)))
                 .where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.withColumn("m", F.min("v").over(near))
        edges = stored(small.select(F.col("u"), F.col("m").alias("v"))
                       .unionByName(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .distinct(), "links")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("label")))
            .distinct())
