"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """Per linked ``node`` its ``root``, the smallest node that it reaches.

    ``links`` has the columns ``a`` and ``b``, in any order.  Each round gives every node the smallest root that one of its
    neighbours has, and then the root of that root.  So long chains shorten by half or more in each round.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    roots, before = cut_lineage(roots), None
    while True:
        state = roots.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return roots
        before = state
        near = both.join(roots, F.col("b") == F.col("node")).select("a", "root")
        # What a node learns also reaches its present root, so that whole groups move at once.
        learnt = near.join(roots.select(F.col("node").alias("a"), F.col("root").alias("own")), "a").select(
            F.explode(F.array_distinct(F.array("a", "own"))).alias("node"), "root")
        least = roots.union(learnt.select("node", "root")).groupBy("node").agg(F.min("root").alias("root"))
        ahead = least.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(least.join(ahead, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
