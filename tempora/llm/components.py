"""Connected components of a graph too large for one machine.

Alternates two rewrites of the edges until nothing changes: every node hands
its smallest neighbour to its larger neighbours, then to its smaller ones.
Both are an aggregate and an equi-join.  The aggregate is written first: Spark
then splits the join partition of a node with very many neighbours.  The number of rounds
grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.frames import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    around = _both_ways(edges)
    least = written(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "neighbours")
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = written(down.groupBy("a").agg(F.min("b").alias("m")), "neighbours")
    linked = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``edges`` (longs ``a``, ``b``).

    ``root`` is the component's smallest node.  Loops, repeated edges and
    either direction are allowed; edges with a null end are ignored.
    """
    current = written(edges.where("a != b").select("a", "b").distinct(), "components")
    before = None
    while True:
        larger = written(_large_star(current).where("a != b"), "components")
        current = written(_small_star(larger).where("a != b").distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
