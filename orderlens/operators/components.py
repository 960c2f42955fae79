"""Connected components of a table of links, by contracting the links round after round.

In each round every node joins its smallest neighbour, if that is smaller than itself, and
the links are redrawn between the groups. Links inside a group vanish, so the table shrinks
quickly. A node with very many links costs no more than their number: its neighbours are
reduced to a minimum before they are shuffled, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.session import materialize


def _parents(links: DataFrame) -> DataFrame:
    """(node, parent) of the nodes that join a smaller one, which may itself have joined another."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")).where("parent < node")
    above = lowest.select(F.col("node").alias("parent"), F.col("parent").alias("_next"))
    return lowest.join(above, "parent", "left").select("node", F.coalesce("_next", "parent").alias("parent"))


def _moved(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their parents."""
    moved = parents.select(F.col("node").alias(column), "parent")
    return rows.join(moved, column, "left").withColumn(column, F.coalesce("parent", column)).select(*rows.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (long columns ``a`` and ``b``) that has another one.

    ``component`` names the node's group; it is one of the group's own nodes. Links with a
    null end and links of a node to itself connect nothing.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    found = (links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
             .withColumn("component", F.col("node")))
    while links.take(1):
        parents = materialize(_parents(links), "parents")
        found = materialize(_moved(found, "component", parents), "components")
        moved = _moved(_moved(links, "a", parents), "b", parents).where("a <> b")
        links = materialize(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return found
