"""Mixing sources to target weights over a training run.

Every source has a weight that changes along the run. Its integral is the
source's cumulative demand for words: how much of it the run has used by a given
moment. A document stands somewhere in its source's (shuffled) sequence of words;
inverting the demand at that place gives the moment when it is due. Sorting all
documents by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: How a source's weight moves from the start of the run to its end: from 1 - tilt to 1 + tilt times its mean.
TILTS = (-0.5, 0.0, 0.5)
SHARE = 1.5
REPEATS = 2
#: Columns that the mix adds; it replaces others of these names.
MIXED = ("_source_size", "_target", "_rank", "_copies", "_middle")
#: Parts of each source whose words are summed on their own.
SLOTS = 4096


def _cycle(values: tuple, rank: Column) -> Column:
    return F.element_at(F.lit(list(values)), (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rank``, one row per source.

    Sources in order of their names (null last) weigh ``weights``, over and over.
    Together they get ``share`` of all words, none more than ``repeats`` times its own;
    what is above that goes to the others by weight. So each target is the smaller of
    its bound and weight times one common level, found by going through the sources
    in the order in which they reach their bounds."""
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1)
    ranked = ranked.withColumn("weight", _cycle(tuple(map(float, weights)), F.col("rank"))).withColumn("most", repeats * F.col("source_size"))
    by_bound = W.orderBy(F.col("most") / F.col("weight"), "rank")
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(by_bound.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_bound.rowsBetween(0, W.unboundedFollowing))
    found = ranked.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
    return found.select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"), "rank")


def mix(docs: DataFrame, size_column: str = "size", id_column: str = "doc_id", source_column: str = "source", **targets) -> DataFrame:
    """The rows of ``docs`` with ``_source_size``, ``_target``, ``_rank``, ``_copies``
    (how often the mix takes the row, 0 to 2) and ``_middle`` (the place of its middle
    word in its shuffled source).

    A source is shuffled by a hash of the ids, so reruns agree. A row is taken as often
    as its middle word lies below the target when the source is read again and again.
    A null source is a source of its own. A source may hold most rows: its words are
    first summed over 4,096 parts, and only within a part are rows put in order."""
    rows = docs.select(F.struct("*").alias("_row"), docs[size_column].alias("_size"), docs[id_column].alias("_id"), docs[source_column].alias("_named"), F.xxhash64(F.lit("shuffle"), docs[id_column]).alias("_hash"))
    rows = rows.withColumn("_slot", F.pmod("_hash", F.lit(SLOTS)))
    narrow = rows.select(F.col("_named").alias("source"), F.col("_size").alias("size"), "_slot")
    parts = narrow.groupBy("source", "_slot").agg(F.sum("size").alias("size"))
    before = F.coalesce(F.sum("size").over(W.partitionBy("source").orderBy("_slot").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    places = parts.select(F.col("source").alias("_source"), F.col("_slot").alias("_part"), before.alias("_before"))
    level = source_targets(parts, **targets).select(F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), F.col("rank").alias("_rank"))
    places = places.join(level, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    inside = W.partitionBy("_named", "_slot").orderBy("_hash", "_id", "_size").rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("_upto", F.sum("_size").over(inside))
    rows = rows.join(places, F.col("_named").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_part")))
    rows = rows.withColumn("_middle", F.col("_before") + F.col("_upto") - F.col("_size") / 2)
    copies = sum((F.col("_middle") + k * F.col("_source_size") < F.col("_target")).cast("int") for k in range(REPEATS))
    others = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c not in MIXED]
    return rows.withColumn("_copies", copies).select(*others, *MIXED)


def due(used: Column, tilt: Column) -> Column:
    """The moment (0 to 1) by which a source has used this share of its words. Its
    weight is 1 + tilt * (2t - 1) at moment t, its demand t + tilt * (t * t - t)."""
    slope = 1 - tilt
    return 2 * used / (slope + F.sqrt(slope * slope + 4 * tilt * used))


def moments(tilts: tuple = TILTS) -> Column:
    """For a row of the mix, the moments (0 to 1) when its copies are due, earliest first."""
    copies = F.when(F.col("_copies") > 0, F.sequence(F.lit(1), F.col("_copies"))).otherwise(F.array().cast("array<int>"))
    tilt = _cycle(tuple(map(float, tilts)), F.col("_rank"))
    return F.transform(copies, lambda copy: due((F.col("_middle") + (copy - 1) * F.col("_source_size")) / F.col("_target"), tilt))


def training_order(docs: DataFrame, size: Column, tilts: tuple = TILTS, position: str = "position", **columns) -> DataFrame:
    """The rows that the mix takes, repeats included, sorted by ``position``, the moment of
    the run (0 to 1) at which they are due. It follows the columns of ``docs`` and replaces one of the same name.

    ``size`` is a row's number of words. Only ids, sources and sizes go through the mix; texts
    join them at the end. Rows that agree in all three are mixed as one and have the same
    positions. Rows of size 0 are taken or left like any other; an empty table stays empty."""
    key = F.struct(docs[columns.pop("id_column", "doc_id")].alias("doc_id"), docs[columns.pop("source_column", "source")].alias("source"), size.alias("size"))
    mixed = mix(docs.select(key.alias("key")).distinct().select("key.*"), **columns)
    mixed = mixed.select(F.struct("doc_id", "source", "size").alias("place"), moments(tilts).alias("due")).filter(F.size("due") > 0)
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(mixed, F.col("key").eqNullSafe(F.col("place")))
    kept = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != position]
    rows = rows.select("doc", F.explode("due").alias("due"))
    return rows.repartitionByRange("due").sortWithinPartitions("due").select(*kept, F.col("due").alias(position))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, with its source's
    size and target, and the ``positions`` in the run (0 to 1) where it is due. Rows are sorted by the first of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    found = mix(sizes).select("doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("size") * F.col("_copies")).alias("taken"), moments().alias("positions"))
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))  # documents that the mix leaves out come last
    return found.repartitionByRange(first).sortWithinPartitions(first)
