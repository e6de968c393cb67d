"""Connected components of a graph that is too large for one machine.

Edges are replaced by stars around ever smaller node ids: in each step every
node's larger neighbours, then its smaller ones, are linked to the least
neighbour.  The number of edges never grows, and the number of steps is about
the logarithm of the longest path.  All work is in grouped minimums and joins,
so a node with very many neighbours is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.assembly import stage


def _to_least(edges: DataFrame) -> DataFrame:
    """Every edge ``(a, b)`` with the least ``b`` of its ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``edges``.

    ``edges`` has two columns of node ids; direction, repeats and loops do not
    matter, and edges with a null end are ignored.  No edges give no rows.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stage(edges.where("a > b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        )
        small = _to_least(large.distinct())
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stage(small.where("a > b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
