"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegraph.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge; a component is named by its smallest node.

    Alternates large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest node it knows, until the edges
    form stars.  Only smallest neighbours are aggregated, so a node of any
    degree is combined before the shuffle.  Null ends and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Every edge points from its larger to its smaller end.
    links = (edges.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct().checkpoint())
    state = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        large = (both.where("other > node").join(nearest, "node")
                 .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
        nearest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(nearest, "high")
        links = (small.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .union(nearest.select("high", F.col("root").alias("low"))).distinct().checkpoint())
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
