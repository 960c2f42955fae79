"""Connected components of a link table, by repeated grouped minima and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``); component is its smallest reachable node.

    Large-star and small-star steps in turn hang every node under its smallest
    known neighbour until nothing moves. Each step writes its links to the
    shared folder. Neighbourhoods are only reduced to their minimum, never
    gathered. Self links keep a node without partners; nulls are ignored.
    """
    edges = materialize(links.where("a is not null and b is not null")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = edges.where("a = b").select("a", "b")
    edges = edges.where("a > b")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node that is its own minimum keeps its larger neighbours, so every link survives in one direction.
        large = large.where("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = materialize(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.union(edges.select("b", "b")).union(nodes).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("component")))
