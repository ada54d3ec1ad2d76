"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes of
    ``links`` (columns ``a`` and ``b``, whole numbers). In each round every node takes the
    smallest root among its neighbours and then that root's own root, so the
    number of rounds grows with the logarithm of a component's width."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("was"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("jump"))
        moved = stored(lower.join(jump, "via").select("node", "was", F.least("via", "jump").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("was != root").isEmpty():
            return roots
