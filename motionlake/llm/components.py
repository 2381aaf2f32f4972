"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlake.llm.store import written

_EDGES_PER_TASK = 500_000


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges with the least neighbour of u.  It is found before the shuffle and joined back, so
    that Spark can split the edges of a node that has very many."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of node and neighbours."""
    both = edges.union(edges.select("v", "u"))
    return _with_least(both).withColumn("least", F.least("u", "least")).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    rows = F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v"))))
    return _with_least(edges).select(rows.alias("e")).select("e.*").where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (u, v); the component is its least node.

    Two alternating steps turn each component into a star around its least node.
    The steps keep connectivity and never add edges beyond one a node and
    neighbour, and the number of rounds grows with the logarithm of the longest
    path.  Edges are stored after each round.
    """
    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    before, current = None, written(ordered, "edges")
    while True:
        state = current.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")).first()
        if state == before or not state["n"]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(current.select("v", "v").distinct())
        before = state
        tasks = 1 + state["n"] // _EDGES_PER_TASK
        current = written(_small_star(_large_star(current)).coalesce(tasks), "edges")
