"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.tables import kept


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest of its ``b`` and itself (``least``), beside each edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of ``edges`` (a, b): root is the smallest id that it is linked to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    number of edges never grows, and nodes with very many edges are only summed up and
    joined, never gathered.
    """
    edges = kept(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).head()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        linked = _least_neighbour(large)
        small = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            linked.select("a", F.col("least").alias("b"))
        )
        edges = kept(small.where("a <> b").distinct())
