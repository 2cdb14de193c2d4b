"""Connected components of a graph given as links, by star contraction.

Two steps alternate: every node's larger neighbours are linked to the node's
smallest neighbour, then every node's smaller neighbours are. Each keeps the
components and brings all nodes closer to the smallest one of theirs, so the
number of rounds grows with the logarithm of the graph. Both are grouped
minima and joins; the neighbours of a node are never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.session import cut_lineage


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Each linked node's component (``node``, ``root``: its smallest node), from links (``a``, ``b``)."""
    oriented = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = cut_lineage(oriented.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = cut_lineage(_to_smaller(_to_larger(links)))
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
