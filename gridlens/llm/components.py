"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlens.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge ``a, b`` between two different nodes.

    A component is named by its smallest node, which is listed itself only as the name.  Each
    round links every node to the smallest neighbour it sees, first through larger and then
    through smaller neighbours, until nothing changes; the number of rounds grows with the
    logarithm of the graph, and each writes its edges to the shared folder.
    """
    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()

    pairs = written(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct(), "edges")
    before = state(pairs)
    while before[0]:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
                 .distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        small = (small.select("high", F.col("least").alias("low"))
                 .union(small.where("low <> least").select("low", "least")).distinct())
        pairs = written(small, "edges")
        now = state(pairs)
        if now == before:
            break
        before = now
    return pairs.toDF("node", "component")
