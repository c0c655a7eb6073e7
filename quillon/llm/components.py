"""Connected components of an edge table, kept in Spark from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.session import stage_table


def _star(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    ``edges`` has rows ``(u, v)`` with ``u > v``.  With ``only_smaller`` a node
    moves its smaller neighbours and itself, else its larger neighbours.
    """
    around = edges if only_smaller else edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    moved = around.join(least, "u")
    if only_smaller:
        links = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
    else:
        links = moved.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return links.filter("u > v")


def components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node with an edge to a smaller node.

    ``edges`` holds rows ``(u, v)`` in either order.  The component of a node is
    the smallest node it can reach.  Large-star and small-star steps alternate
    (Kiveris et al., 2014) until the edges no longer change; a node's neighbours
    are reduced with ``min`` and never gathered, and each step is written to the
    shared folder, so a lost executor costs one step at most.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()
    edges, before = stage_table(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = stage_table(_star(_star(edges, only_smaller=False), only_smaller=True).distinct(), "components")
