"""Connected components: everything that shares a group, directly or through a
chain of other groups, belongs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.sources.tables import written


def connected(members: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``members`` lists which ``node`` is in which ``group``; nodes and groups are
    of any type that can be ordered, and rows may repeat. Only nodes that share
    a group with another one are returned: all others are their own root.
    NULL nodes and groups connect nothing.

    A group is never expanded into pairs. In each round every group finds the
    smallest root among its members, which Spark reduces before the shuffle,
    every node takes the smallest root of its groups, and then that root's own
    root. Following roots halves the way that is left, so a chain of n nodes
    takes about log n rounds. Each round's roots are written to the shared
    folder, so neither plans nor recomputation grow with the rounds.
    """
    members = members.select("node", "group").filter("node IS NOT NULL AND group IS NOT NULL")
    shared = members.groupBy("group").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a != b").select("group")
    members = written(members.join(shared, "group", "left_semi").distinct(), "group-members")
    roots = written(members.select("node", F.col("node").alias("root")).distinct(), "roots")
    while True:
        rooted = members.join(roots, "node")
        lowest = rooted.groupBy("group").agg(F.min("root").alias("lowest"))
        via = written(members.join(lowest, "group").groupBy("node").agg(F.min("lowest").alias("via")), "next-roots")
        onward = via.select(F.col("node").alias("via"), F.col("via").alias("onward"))
        moved = via.join(onward, "via", "left").select("node", F.least("via", "onward").alias("root"))
        moved = written(moved.join(roots.withColumnRenamed("root", "was"), "node"), "roots")
        roots = moved.select("node", "root")
        if moved.filter("was != root").isEmpty():
            return roots
