"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockwise.llm.tables import materialise


def _linked_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link neighbours of each node to the smallest node among them.

    ``edges`` holds (u, v) with u > v.  With ``larger_only`` every node sees all its
    neighbours and moves the larger ones; otherwise it sees the smaller ones
    and moves those and itself.
    """
    if larger_only:
        seen = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges
    smallest = seen.groupBy("u").agg(F.min("v").alias("m"))
    smallest = materialise(smallest.select("u", F.least("u", "m").alias("m")), "smallest")
    joined = seen.join(smallest, "u")
    if larger_only:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
    return materialise(moved.where(F.col("u") != F.col("v")).distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component is its smallest node.

    Alternates the two star steps until nothing changes, which takes a number of
    rounds logarithmic in the component size.  Every round is a grouped minimum and
    a join, written to the shared folder; no neighbour list is ever collected.
    Self-loops and repeated or reversed edges are allowed; edges with a null end
    are ignored.
    """
    current = materialise(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )

    def state(frame: DataFrame):
        return frame.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()

    before = None
    now = state(current)
    while now != before:
        before = now
        current = _linked_to_smallest(_linked_to_smallest(current, True), False)
        now = state(current)
    nodes = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.union(roots)
