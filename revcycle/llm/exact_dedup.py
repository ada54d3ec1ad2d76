"""Exact duplicates, found in an extendible-hash index of text digests.

Each text, without its white space, gets a 64-bit key and a SHA-256 digest.
The leading bits of the key name a slot of a directory, and slots point to
buckets. Where a bucket holds too many texts the directory doubles: one more
bit tells its two halves apart. Entries go to the task that owns the key range of
their bucket, which chains those with equal keys; the chains are a table of files
in the shared folder. A text finds its group by going to its bucket and key and
comparing the bytes of its digest with those in the chain, so the texts
themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.staging import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Distinct texts in a bucket, at most, unless their keys are all equal.
BUCKET = 1 << 17
#: Bits by which one counting job looks ahead.
LOOK_AHEAD = 10


def slot(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = BUCKET) -> tuple[int, list[int]]:
    """The directory's depth, and for each of its slots the number of the bucket.
    ``keys`` has one row per text in column ``key``. Every bucket that is too full
    is split in two, and the directory doubles when it lacks the bit for that."""
    leaves: list[tuple[int, int]] = []
    full, depth = [0], 0
    while full:
        ahead = min(64, depth + LOOK_AHEAD)
        counts = dict(keys.filter(slot(F.col("key"), depth).isin(full)).groupBy(slot(F.col("key"), ahead).alias("s")).count().collect())
        halves, full = [(prefix, depth) for prefix in full], []
        while halves:
            prefix, bits = halves.pop()
            width = ahead - bits
            held = sum(counts.get(s, 0) for s in range(prefix << width, (prefix + 1) << width))
            if held <= capacity or bits == 64:
                leaves.append((prefix, bits))
            elif bits == ahead:
                full.append(prefix)
            else:
                halves += [(2 * prefix, bits + 1), (2 * prefix + 1, bits + 1)]
        depth = ahead
    depth = max(bits for _, bits in leaves)
    buckets: list[int] = []
    for number, (_, bits) in enumerate(sorted(leaves, key=lambda x: x[0] << (64 - x[1]))):
        buckets += [number] * (1 << (depth - bits))
    return depth, buckets


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = BUCKET) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``, ``n_chars``.

    Texts are equal when they are the same without white space; null counts as
    empty, and all empty texts are one group. The longest original text of a group
    stays, then the smallest id (null last). Of rows that repeat that id exactly one
    is kept. Columns other than the two named are ignored."""
    text = F.coalesce(docs[text_column], F.lit(""))
    solid = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(docs[id_column].alias("doc_id"), F.length(text).cast("long").alias("n_chars"), F.xxhash64(solid).alias("key"), F.unhex(F.sha2(solid, 256)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "text-digests")
    depth, buckets = directory(rows.select("key").distinct(), capacity)
    rows = rows.withColumn("bucket", F.element_at(F.lit(buckets), (slot(F.col("key"), depth) + 1).cast("int")))
    first = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    # Copies shrink to one entry before they go to their bucket; there, entries with equal keys form a chain.
    entries = rows.groupBy("bucket", "key", "digest").agg(F.min(first).alias("best"), F.count(F.lit(1)).alias("group_size"))
    entry = F.struct("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    chains = entries.repartition("bucket").groupBy("bucket", "key").agg(F.collect_list(entry).alias("chain"))
    index = stored(chains, "text-index")
    found = rows.join(index, ["bucket", "key"]).withColumn("entry", F.filter("chain", lambda e: e.digest == F.col("digest"))[0])
    return found.select("doc_id", "entry.keep_id", "entry.group_size", (F.col("row") == F.col("entry.keep_row")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"), "n_chars")


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of equal texts, whatever columns there are."""
    kept = duplicate_groups(docs, id_column, text_column).filter("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), docs[id_column].alias("id"), F.length(text).alias("n"), F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("digest"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256")))
    # A table may hold the row that stays several times.
    return rows.withColumn("repeat", F.expr("row_number() over (partition by id, digest order by n desc)")).filter("repeat = 1").select("doc.*")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the copy that stays, the number of copies, whether it stays itself, and the digest they share."""
    return duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("n_chars")
