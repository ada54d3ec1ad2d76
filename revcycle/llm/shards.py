"""Shards of near equal size on a consistent-hash ring with bounded loads.

Each shard has many virtual nodes on a ring. A text belongs at the place of its
hash and goes to the next virtual node clockwise; if that shard is full it goes
on to the next shard that has room. So shards are balanced by a set bound, equal
texts stay together unless they overflow, and another number of shards moves
little.

The ring is walked on the driver over a fixed number of arcs, never over rows:
each arc holds the texts whose hashes start alike. Arcs that hold too much, such
as thousands of copies of one text, are cut by document id first.
"""

from __future__ import annotations

from bisect import bisect

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.staging import small_table, stored

ARC_BITS = 15
#: No part of an arc is meant to hold more than this share of all bytes.
PART = 2.0**-14
VIRTUAL_NODES = 128
#: A shard takes at most this much more than the mean.
SLACK = 0.0005
#: What a row costs besides its text.
ROW_BYTES = 16


def ring(spark: SparkSession, shards: int, nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Place (64 bits) and shard of every virtual node, clockwise."""
    at = spark.range(shards * nodes).select((F.xxhash64(F.lit("node"), "id") ).alias("place"), F.floor(F.col("id") / nodes).alias("shard"))
    return sorted((r.place % 2**64, r.shard) for r in at.collect())


def place(parts: list[tuple[int, int, int]], nodes: list[tuple[int, int]], shards: int, slack: float = SLACK) -> list[int]:
    """The shard of each part (arc, cut, bytes). Large parts go first, so that
    small ones fill what is left. If no shard has room, the emptiest takes the part."""
    places = [p for p, _ in nodes]
    room = [(1 + slack) * sum(b for _, _, b in parts) / shards] * shards
    result = [0] * len(parts)
    for i in sorted(range(len(parts)), key=lambda i: (-parts[i][2], parts[i][:2])):
        arc, cut, size = parts[i]
        first = bisect(places, ((arc << (64 - ARC_BITS)) + cut * 0x9E3779B97F4A7C15) % 2**64)
        seen: set[int] = set()
        for k in range(len(nodes)):
            shard = nodes[(first + k) % len(nodes)][1]
            if room[shard] >= size or len(seen) == shards:
                break
            seen.add(shard)
        if room[shard] < size:
            shard = max(range(shards), key=lambda s: (room[s], -s))
        room[shard] -= size
        result[i] = shard
    return result


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 16),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard without gaps.

    A null text counts as empty. Null and repeated ids are fine; rows that are equal
    in all respects take their slots in any order. An empty table gives no rows."""
    spark = docs.sparkSession
    text = F.coalesce(docs[text_column], F.lit(""))
    arc = F.shiftrightunsigned(F.xxhash64(text), 64 - ARC_BITS)
    rows = stored(docs.select(docs[id_column].alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), arc.alias("arc")), "shard-sizes")

    loads = [(r.arc, r.size) for r in rows.groupBy("arc").agg(F.sum("size").alias("size")).collect()]
    most = max(1.0, PART * sum(s for _, s in loads))
    heavy = [(a, -int(-s // most)) for a, s in loads if s > most] or [(-1, 1)]
    cut: Column = F.when(F.col("cuts").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "cuts"))
    rows = rows.join(F.broadcast(small_table(spark, heavy, ["arc", "cuts"])), "arc", "left").withColumn("cut", cut).drop("cuts")

    counts = rows.groupBy("arc", "cut").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    parts = sorted((r.arc, r.cut, r.size, r.n) for r in counts)
    placed, filled = [], [0] * shards
    for (a, c, _, n), shard in zip(parts, place([p[:3] for p in parts], ring(spark, shards), shards)):
        placed.append((a, c, shard, filled[shard]))
        filled[shard] += n
    table = small_table(spark, placed or [(-1, 0, 0, 0)], ["arc", "cut", "shard", "before"])
    within = F.expr("row_number() over (partition by arc, cut order by doc_id, size, text_crc32)")
    return rows.join(F.broadcast(table), ["arc", "cut"]).select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("before") + within - 1).alias("slot"))


def balanced_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
