"""Near duplicates: all pairs of texts whose sets of word n-grams are similar.

The join is exact. All n-grams are put in one order, rare ones first. Two similar
sets must share n-grams among their first few (their prefixes), so only prefixes
are compared, and how depends on size:

* Small sets share at least two n-grams of a prefix. All pairs of n-grams in the
  prefix are listed, and sets that list the same pair meet.
* Large sets would list too many pairs. They meet in the inverted lists of single
  prefix n-grams.

The boundary is where listing pairs begins to cost more than going through the
lists, both counted over all texts. Sets that meet are compared in full, unless
other links connect them already or their sketches, a few bits for each n-gram,
differ too much. The more texts there are, the more of them meet by chance, and
sketches tell nearly all of those apart without sending their sets. Equal sets are
one from the start, so thousands of copies cost as much as one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revcycle.llm.components import components
from revcycle.llm.staging import discard, stored
from revcycle.llm.text import BASE, RangeHash, blocks, mix, texts_by_id, utf8, word_bounds

#: The most frequent n-grams, which come last in the order. Which ones they are
#: changes the cost and not the result.
FREQUENT = 50_000
#: Texts whose n-grams are counted together, in bytes, and the least count that is reported.
CHUNK = 8 << 20
LEAST = 4
#: Sizes for which the cost of listing pairs is considered.
SMALL = 64


def ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct n-grams as sorted 63-bit hashes. A text with fewer
    words is one n-gram; one without words has none."""
    data, offsets = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    start, end, first = word_bounds(data, offsets)
    if not len(start):
        return [np.zeros(0, np.int64)] * (len(offsets) - 1)
    word = np.concatenate((RangeHash(data).of(start, end), np.zeros(words, np.uint64)))
    grams = np.zeros(len(start), np.uint64)
    for k in range(words):
        grams = grams * np.uint64(BASE) + word[k: k + len(start)]
    grams = (mix(grams) >> np.uint64(1)).view(np.int64)
    sets = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= words:
            sets.append(np.unique(grams[lo: hi - words + 1]))
        elif hi > lo:
            few = np.array([hi - lo], np.uint64)
            for w in word[lo:hi]:
                few = few * np.uint64(BASE | 2) ^ w
            sets.append((mix(few) >> np.uint64(1)).view(np.int64))
        else:
            sets.append(grams[:0])
    return sets


def digest(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that only equal sets share."""
    x = grams.view(np.uint64)
    return int(mix(x).sum(dtype=np.uint64).view(np.int64)), int(mix(x ^ np.uint64(BASE)).sum(dtype=np.uint64).view(np.int64))


def sketch(grams: np.ndarray) -> np.ndarray:
    """One to two bits for each n-gram, in a power of two of 64-bit numbers: whether an odd number
    of n-grams fall on the bit. Two sets differ in at least as many n-grams as their sketches in bits."""
    bits = 64 << (max(len(grams) - 1, 0) >> 6).bit_length()
    return np.packbits(np.bincount(grams & (bits - 1), minlength=bits) & 1 == 1, bitorder="little").view(np.int64)


def prefix_length(n: int, percent: int, shared: int) -> int:
    """Two similar sets, one of size ``n``, share ``shared`` of their first so many n-grams."""
    return n + n * -percent // 100 + shared


class Order:
    """Puts n-grams in order: by hash, the frequent ones behind all others, the most frequent last."""

    def __init__(self, frequent: list[int]):
        self.grams = np.array(sorted(frequent), np.int64)
        rank = {g: i for i, g in enumerate(reversed(frequent))}
        self.rank = np.array([rank[g] for g in self.grams.tolist()], np.int64)

    def first(self, grams: np.ndarray, n: int) -> np.ndarray:
        if not len(self.grams):
            return grams[:n]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        late = self.grams[at] == grams
        front = grams[~late][:n]
        if len(front) == n:
            return front
        back = grams[late]
        return np.concatenate((front, back[np.argsort(self.rank[at[late]])][: n - len(front)]))


def count_ngrams(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """What the order and the boundary need: ``gram`` with ``n``, the number of sets that
    have it, for n-grams that are frequent somewhere; and ``size`` with ``n`` sets of that
    size, their cost ``lists`` in inverted lists, and ``chunks``."""
    def report(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= LEAST
        cost: dict[int, list[int]] = {}
        for s in sets:
            if 0 < len(s) <= SMALL:
                front = s[: prefix_length(len(s), percent, 1)]
                c = cost.setdefault(len(s), [0, 0])
                c[0] += 1
                c[1] += int(n[np.searchsorted(grams, front)].sum()) - len(front)
        k, g = len(cost), int(often.sum())
        return pa.RecordBatch.from_pydict({
            "gram": pa.array([None] * k + grams[often].tolist(), pa.int64()), "size": pa.array([*cost] + [None] * g, pa.int64()),
            "n": pa.array([c[0] for c in cost.values()] + n[often].tolist(), pa.int64()), "lists": pa.array([c[1] for c in cost.values()] + [0] * g, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]):
        held, sets = 0, {}
        for batch in blocks(batches):
            for s in ngram_sets(batch.column("text"), words):
                sets.setdefault(digest(s), s)
            held += batch.nbytes
            if held > CHUNK:
                yield report(list(sets.values()))
                held, sets = 0, {}
        if sets:
            yield report(list(sets.values()))

    return texts.select("text").mapInArrow(run, "gram long, size long, n long, lists long")


def boundary(counts: list[tuple[int, int, int, int]], percent: int) -> int:
    """The largest size for which pairs are listed. ``counts``: size, sets, cost in lists within a chunk, chunks."""
    best = saved = total = 0
    for size, n, lists, chunks in sorted(counts):
        front = prefix_length(size, percent, 2)
        total += lists * chunks - n * (front * (front - 1) // 2 - prefix_length(size, percent, 1))
        if total > saved:
            best, saved = size, total
    return best


def keys(grams: np.ndarray, order: Order, percent: int, small: int) -> tuple[list[int], int]:
    """The keys by which a set meets others; so many of them, at the end, are pairs.
    Sets a little above the boundary have both kinds, since they may be similar to small ones."""
    n, single, pairs = len(grams), [], []
    if n > small:
        single = order.first(grams, prefix_length(n, percent, 1)).tolist()
    if 1 < n and n * percent <= 100 * small:
        front = order.first(grams, prefix_length(n, percent, 2))
        pairs = [int((a * 0x9E3779B97F4A7C15 ^ b * 0xC2B2AE3D27D4EB4F) % 2**62) - 2**62 for a, b in combinations(front.tolist(), 2)]
    return single + pairs, len(pairs)


def inverted_lists(sets: DataFrame) -> DataFrame:
    """``key``, ``row``, its size ``n``, the place ``at`` of the key's n-gram in the order of
    the set and the n-gram ``before`` it, for keys that more than one set has; and ``own``,
    how many keys of the set no other has. Most keys are in one set only, so a key is
    looked up with no more than its place, and what is shared gets the rest afterwards."""
    listed = sets.select("row", "keys").filter("size(keys) > 0 and keys is not null")
    places = listed.select("row", F.posexplode("keys").alias("at", "key"))
    places = places.withColumn("sets", F.count(F.lit(1)).over(W.partitionBy("key"))).filter("sets > 1")
    shared = listed.join(places.groupBy("row").agg(F.collect_list("at").alias("places")), "row")
    rows = shared.select("row", "keys", (F.size("keys") - F.size("places")).alias("own"), F.explode("places").alias("at"))
    rows = rows.select("row", "own", "at", F.get("keys", F.col("at")).alias("key"), F.when(F.col("at") > 0, F.get("keys", F.col("at") - 1)).alias("before"))
    single = F.col("key") >= 0
    return rows.join(sets.select("row", "n"), "row").select("key", "row", "n", "own", F.when(single, F.col("at")).otherwise(0).alias("at"), F.when(single, F.col("before")).alias("before"))


def _may_be_similar(percent: int) -> str:
    """Whether sets ``a`` and ``b`` may be similar by their sizes and what comes after the places where they meet."""
    shared = f"ceil({percent} * (a.n + b.n) / {100 + percent})"
    return f"least(a.n, b.n) * 100 >= greatest(a.n, b.n) * {percent} and a.n - a.at >= {shared} and b.n - b.at >= {shared} and a.root != b.root"


def pairs_with_leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Each set with the leaders of its lists. The set with the fewest n-grams of its own
    leads a list: among edited copies that is the original, which all of them resemble."""
    leader = F.min(F.struct("own", F.xxhash64("row").alias("rank"), "row", "n", "at", "root")).over(W.partitionBy("key"))
    met = lists.select(F.struct("row", "n", "at", "root").alias("a"), leader.alias("b")).filter(_may_be_similar(percent))
    return met.select(F.least("a.row", "b.row").alias("a"), F.greatest("a.row", "b.row").alias("b")).distinct()


def all_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that meet in a list and are not connected yet. Where the n-gram
    before is also the same, the pair has met there already."""
    root = W.partitionBy("key")
    open_ = lists.withColumn("varied", F.min("root").over(root) != F.max("root").over(root)).filter("varied")
    met = open_.alias("a").join(open_.alias("b"), F.expr(f"a.key = b.key and a.row < b.row and {_may_be_similar(percent)} and not (a.before <=> b.before and a.before is not null)"))
    return met.select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct()


def close_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose sketches (``row``, ``n``, ``sketch``) differ in more bits than similar sets do in n-grams."""
    def named(side: str) -> DataFrame:
        return sketches.select(F.col("row").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))

    met = pairs.join(named("a"), "a").join(named("b"), "b")
    larger = F.size("sketch_a") >= F.size("sketch_b")
    met = met.withColumn("long", F.when(larger, F.col("sketch_a")).otherwise(F.col("sketch_b"))).withColumn("short", F.when(larger, F.col("sketch_b")).otherwise(F.col("sketch_a")))
    for _ in range((-(-100 // percent) - 1).bit_length()):  # a larger set's sketch, folded, is the one it has in fewer bits
        half = (F.size("long") / 2).cast("int")
        folded = F.zip_with(F.slice("long", 1, half), F.slice("long", half + 1, half), lambda x, y: x.bitwiseXOR(y))
        met = met.withColumn("long", F.when(F.size("long") > F.size("short"), folded).otherwise(F.col("long")))
    bits = F.aggregate(F.zip_with("long", "short", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return met.filter(bits * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b")


def similar_pairs(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    compared = pairs.join(grams.select(F.col("row").alias("a"), F.col("grams").alias("grams_a")), "a").join(grams.select(F.col("row").alias("b"), F.col("grams").alias("grams_b")), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    return compared.filter(100 * shared >= percent * (F.size("grams_a") + F.size("grams_b") - shared)).select("a", "b").distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_texts``.

    Texts are linked when their sets of ``words``-word n-grams (A-Z in lower case) have a
    Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the smallest id
    that links lead to, ``n_texts`` the number of different sets in the component. Null and empty texts, and texts without words, are linked with nothing.
    Rows may repeat; a row without an id takes the component's id, or null if nothing in it
    has one."""
    spark, texts = docs.sparkSession, texts_by_id(docs, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    counts = stored(count_ngrams(texts, words, percent), "ngram-counts")
    frequent = counts.filter("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(FREQUENT)
    order = spark.sparkContext.broadcast(Order([r.gram for r in frequent.collect()]))
    small = boundary([tuple(r) for r in counts.filter("size is not null").groupBy("size").agg(F.sum("n"), F.sum("lists"), F.count(F.lit(1))).collect()], percent)

    def describe(batches):
        for batch in blocks(batches):
            sets = ngram_sets(batch.column("text"), words)
            listed = [keys(s, order.value, percent, small)[0] for s in sets]
            d = [digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([x for x, _ in d], pa.int64()), pa.array([y for _, y in d], pa.int64()), pa.array(listed, pa.list_(pa.int64())), pa.array([sketch(s) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n", "d1", "d2", "keys", "sketch"])

    rows = texts.mapInArrow(describe, f"doc_id {id_type}, n long, d1 long, d2 long, keys array<long>, sketch array<long>").withColumn("row", F.monotonically_increasing_id())
    listed = stored(rows, "ngram-sets")
    distinct = listed.filter("n > 0").groupBy("d1", "d2").agg(F.min("row").alias("row"), F.min("doc_id").alias("least_id"))
    distinct = stored(distinct, "distinct-sets")
    lists = stored(inverted_lists(listed.join(distinct.select("row"), "row", "left_semi")), "inverted-lists")
    rows = stored(listed.drop("keys"), "sketches")
    discard(listed)

    def whole_sets(batches):
        """Sets as 32-bit hashes, half as large to send; two of a pair's 1,000 n-grams are taken for one in about 1 of 10,000 pairs."""
        for batch in blocks(batches):
            sets = ngram_sets(batch.column("text"), words)
            same = [digest(s) == (x, y) for s, x, y in zip(sets, batch.column("d1").to_pylist(), batch.column("d2").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(same)), pa.array([((s >> 31) - (1 << 31)).astype(np.int32) for s, ok in zip(sets, same) if ok], pa.list_(pa.int32()))], ["row", "grams"])

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(close_pairs(pairs, rows.select("row", "n", "sketch"), percent), "candidates")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct().join(rows.select("row", F.col("doc_id").alias("id"), "d1", "d2"), "row")
        grams = texts.join(needed, F.col("doc_id").eqNullSafe(F.col("id"))).select("row", "d1", "d2", "text").mapInArrow(whole_sets, "row long, grams array<int>")
        grams = stored(grams, "whole-sets")
        found = stored(similar_pairs(pairs, grams, percent), "similar-pairs")
        discard(grams)
        discard(pairs)
        return found

    # Leaders connect most of a large group with few comparisons; then all pairs that are still apart are compared.
    links = similar(pairs_with_leaders(lists.withColumn("root", F.col("row")), percent))
    rooted = lists.join(components(links).withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    roots = components(links.union(similar(all_pairs(rooted, percent))))
    named = distinct.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    named = stored(named.select("d1", "d2", "root", "least_id"), "named-sets")
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count(F.lit(1)).alias("n_texts"))
    found = rows.select("doc_id", "n", "d1", "d2").join(named.join(least, "root").select("d1", "d2", "component_id", "n_texts"), ["d1", "d2"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), F.coalesce("n_texts", F.lit(1)).alias("n_texts"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that have a smaller id in their group."""
    groups = similar_groups(docs, words, percent, id_column, text_column)
    dropped = stored(groups.filter("component_id != doc_id").select(F.col("doc_id").alias(id_column)).distinct(), "similar-documents")
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the group they belong to when sets of 4-word n-grams that are 85 % alike are linked."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), words=4, percent=85)
