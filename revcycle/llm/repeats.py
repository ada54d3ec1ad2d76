"""Passages that also stand earlier in the corpus, to the byte.

A suffix array of the whole corpus would find every repeated 100-byte string, but
neither fits one machine nor merges cheaply when each of many shards has to be
searched for every other's strings. So strings are sent to shards by content:

1. In every 100-byte window the 32-byte string with the least hash is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share one.
2. An anchor's stretch is all that its windows cover. Where the same stretch stood
   earlier, all of it is repeated; copies of any size need no more than that.
3. First stretches whose anchor also stands in other stretches may share some
   windows with these. Shards hold such stretches by anchor; each sorts its
   suffixes and finds equal windows by their common prefixes.
4. An anchor such as a very common line can have more stretches than a shard holds.
   Their windows are dealt out one by one, by hash, and the earliest place of each is
   found by a grouping, so no task needs all stretches of an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revcycle.llm.staging import stored
from revcycle.llm.suffixes import common_prefixes, suffix_array
from revcycle.llm.text import RangeHash, blocks, mix, runs, texts_by_id, utf8

LENGTH = 100
ANCHOR = 32
#: Bytes of stretches whose suffixes are sorted together.
SHARD = 2 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """For every anchor of the texts: the text's number, the first and the last start of
    its windows (within ``data``), its own place, and hashes of the anchor and the stretch."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = RangeHash(data)
    rank = (hashes.sums[anchor:] - hashes.sums[:-anchor]) * hashes.down[: n - anchor + 1]
    rank = (rank & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rank), dtype=np.uint64)
    inside, reach = length - anchor + 1, 1
    while 2 * reach <= inside:
        rank = np.minimum(rank[:-reach], rank[reach:])
        reach *= 2
    if reach < inside:
        rank = np.minimum(rank[: len(rank) - (inside - reach)], rank[inside - reach:])
    at = (rank & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(len(at), bool)
    for end in offsets[1:-1].tolist():
        whole[max(end - length + 1, 0): end] = False
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (at[1:] != at[:-1])
    ends = whole.copy()
    ends[:-1] &= ~whole[1:] | (at[1:] != at[:-1])
    low, high = np.flatnonzero(begins), np.flatnonzero(ends)
    at = at[low]
    stretch = mix(hashes.of(low, high + length) + (at - low).astype(np.uint64))
    return np.searchsorted(offsets, low, "right") - 1, low, high, at, hashes.of(at, at + anchor).view(np.int64), stretch.view(np.int64)


def repeated_windows(texts: list[bytes], order: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Runs (text, start, end) of bytes covered by ``length``-byte strings that stand earlier
    in another place. ``order`` has for each text a number by which its first byte is
    earlier or later than others'; the next bytes count on from it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.concatenate(([0], np.cumsum(sizes)))
    end = np.repeat(first[1:], sizes)
    sorted_ = suffix_array(data, end)
    group = np.cumsum(common_prefixes(data, first[:-1], end, sorted_, length) < length)
    time = (np.repeat(order - first[:-1], sizes) + np.arange(len(data)))[sorted_]
    earliest = np.minimum.reduceat(time, np.flatnonzero(np.diff(group, prepend=group[0] - 1)))
    later = np.zeros(len(data) + 1, bool)
    later[sorted_] = time > earliest[group - group[0]]
    low, high = runs(later)
    text = np.searchsorted(first, low, "right") - 1
    return list(zip(text.tolist(), (low - first[text]).tolist(), (high - 1 + length - first[text]).tolist()))


def _stretches_of(texts: DataFrame, id_type: str) -> DataFrame:
    def run(batches):
        for batch in blocks(batches):
            data, offsets = utf8(batch.column("text"))
            text, low, high, at, key, stretch = stretches(data, offsets)
            place = ((low - offsets[text]) << 16) | ((at - low) << 8) | (high - low)
            of = pa.array(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), batch.column("twin").take(of), pa.array(key), pa.array(stretch), pa.array(place)], ["doc_id", "twin", "key", "stretch", "place"])

    return texts.mapInArrow(run, f"doc_id {id_type}, twin long, key long, stretch long, place long")


def _compare(batches):
    """Rows sorted by key: removed runs of the stretches, one shard of keys at a time."""
    def flush(rows):
        found = repeated_windows(rows["bytes"].to_pylist(), (rows["doc"].to_numpy() << 32) + rows["start"].to_numpy())
        text = pa.array([t for t, _, _ in found], pa.int64())
        start = rows["start"].to_numpy()[text.to_numpy()]
        return pa.RecordBatch.from_arrays([rows["doc_id"].combine_chunks().take(text), rows["twin"].combine_chunks().take(text), pa.array(start + np.array([s for _, s, _ in found], np.int64)), pa.array(start + np.array([e for _, _, e in found], np.int64))], ["doc_id", "twin", "start", "end"])

    held = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.nbytes for b in held) < SHARD:
            continue
        rows = pa.Table.from_batches(held)
        last = int(np.searchsorted(rows["key"].to_numpy(), rows["key"][-1].as_py()))  # the last key may go on
        if last:
            yield flush(rows.slice(0, last))
            held = rows.slice(last).to_batches()
    if held:
        yield flush(pa.Table.from_batches(held))


def _windows_of(batches):
    """Every window of the stretches: its start and a hash of its bytes."""
    for batch in blocks(batches, "bytes", SHARD // 8):
        sizes = pc.binary_length(batch.column("bytes")).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
        n = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = (np.cumsum(sizes) - sizes)[row] + inside
        of = pa.array(row)
        start = batch.column("start").to_numpy()[row] + inside
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(of), batch.column("twin").take(of), batch.column("key").take(of), pa.array(start), pa.array(RangeHash(data).of(at, at + LENGTH).view(np.int64))], ["doc_id", "twin", "key", "start", "window"])


def repeated_in_large_groups(cuts: DataFrame) -> DataFrame:
    """What ``_compare`` finds, for anchors with any number of stretches."""
    id_type = cuts.schema["doc_id"].dataType.simpleString()
    windows = cuts.mapInArrow(_windows_of, f"doc_id {id_type}, twin long, key long, start long, window long")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "twin", "start")
    earliest = windows.groupBy("key", "window").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = windows.join(earliest, ["key", "window"]).filter(place > F.col("earliest"))
    return later.select("doc_id", "twin", "start", (F.col("start") + LENGTH).alias("end"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard: int = SHARD) -> DataFrame:
    """One row per input row: ``doc_id``, ``kept`` (the bytes that stay), ``n_bytes`` of the
    text, and ``removed``, the runs that went, as an array of start and end.

    A byte goes when a 100-byte string that covers it also starts earlier: in a text with a
    smaller id (null last), or further left. Null counts as empty. Different texts with one
    id are ordered by hash; rows that repeat both id and text count as one text, so each of
    them keeps what one would. Anchors whose different stretches take more than ``shard``
    bytes are compared window by window."""
    texts = texts_by_id(docs, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    alone = texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    texts = texts.withColumn("twin", F.lit(0).cast("long") if alone else F.xxhash64("text"))
    places = _stretches_of(texts, id_type).repartition("key")

    earlier: list[Column] = [F.col("doc_id").isNull(), F.col("doc_id"), F.col("twin"), F.col("place")]
    same = W.partitionBy("key").orderBy("stretch", *earlier)
    ranked = places.select("*", (F.lag("stretch").over(same) == F.col("stretch")).alias("again"), (F.max("stretch").over(W.partitionBy("key")) != F.min("stretch").over(W.partitionBy("key"))).alias("varied"))
    start = F.shiftright("place", 16)
    end = start + F.col("place").bitwiseAND(255) + LENGTH
    ranked = ranked.select("doc_id", "twin", "key", start.alias("start"), end.alias("end"), F.coalesce("again", F.lit(False)).alias("again"), "varied")
    ranked = stored(ranked.filter("again or varied"), "stretches")

    first = ranked.filter("not again")
    large = first.groupBy("key").agg(F.sum(F.col("end") - F.col("start")).alias("size")).filter(F.col("size") > shard)
    large = stored(large.select("key", F.lit(True).alias("large")), "large-groups")
    first = first.join(F.broadcast(large), "key", "left").withColumn("large", F.coalesce("large", F.lit(False)))
    first = first.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("key", "start", "end", "large")).alias("places"))
    same_text = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["twin"] == b["twin"])

    def cut(batches):
        for batch in blocks(batches):
            for doc_id, twin, text, found in zip(batch.column("doc_id"), batch.column("twin"), batch.column("text"), batch.column("places").to_pylist()):
                raw = text.as_py().encode()
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc_id.as_py()] * len(found), doc_id.type), "twin": pa.array([twin.as_py()] * len(found), pa.int64()), "key": pa.array([p["key"] for p in found], pa.int64()), "start": pa.array([p["start"] for p in found], pa.int64()), "bytes": pa.array([raw[p["start"]: p["end"]] for p in found], pa.binary()), "large": pa.array([p["large"] for p in found], pa.bool_())})

    located = texts.join(first, same_text(texts, first)).select(texts["doc_id"], texts["twin"], "text", "places")
    cuts = stored(located.mapInArrow(cut, f"doc_id {id_type}, twin long, key long, start long, bytes binary, large boolean"), "cuts")
    by_doc = W.partitionBy("key").orderBy(F.col("doc_id").isNull(), "doc_id", "twin")
    shards = cuts.filter("not large").drop("large").repartition("key").withColumn("doc", F.dense_rank().over(by_doc).cast("long"))
    compared = shards.sortWithinPartitions("key").mapInArrow(_compare, f"doc_id {id_type}, twin long, start long, end long")

    gone = ranked.filter("again").select("doc_id", "twin", "start", "end").union(compared).union(repeated_in_large_groups(cuts.filter("large")))
    gone = gone.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def remove(batches):
        for batch in blocks(batches):
            data, offsets = utf8(batch.column("text"))
            kept, removed = [], []
            for k, found in enumerate(batch.column("runs").to_pylist()):
                text = data[offsets[k]: offsets[k + 1]]
                cover = np.zeros(len(text) + 1, np.int64)
                if found:
                    np.add.at(cover, [r["start"] for r in found], 1)
                    np.add.at(cover, [r["end"] for r in found], -1)
                out = np.cumsum(cover)[:-1] > 0
                kept.append(text[~out].tobytes())
                removed.append([{"start": int(s), "end": int(e)} for s, e in zip(*runs(out))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "n_bytes", "removed"])

    marked = texts.join(gone, same_text(texts, gone), "left").select(texts["doc_id"], "text", "runs")
    return marked.mapInArrow(remove, f"doc_id {id_type}, kept binary, n_bytes long, removed array<struct<start: long, end: long>>")


def repeats_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document its size, what repeated passages took from it, and a digest of what stays."""
    found = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
