"""Phrases whose words occur together more often than their parts explain.

All runs of up to ``words`` words are counted from the longest ones alone, as a weighted
de Bruijn graph. An edge is a run of ``words`` words; it leads from the node of its first
words to the node of its last, so that edges that follow each other in a text meet in a
node. What flows out of a node is how often the node's own words occur, once the pieces
that end there are added. Shorter runs follow in the same way from the nodes.

Where one edge leads into a node, one leads out, and nothing begins or ends there, all
three have the same count: the node is only the inside of a longer phrase. Such unary
paths are compacted into one passage each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revcycle.llm.staging import stored
from revcycle.llm.text import BASE, RangeHash, blocks, utf8, word_bounds

#: Bytes of text whose edges are counted together before they are sent.
CHUNK = 2 << 20
#: Parts in which nodes are counted.
ROUNDS = 3
#: What ends a piece, and what separates words.
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
BETWEEN = ENDS.copy()
BETWEEN[[ord(" "), ord("\t")]] = True
EDGES = "lang string, node string, next string, n long"
COUNT = "decimal(15,0)"


def count_edges(langs: pa.Array, texts: pa.Array, words: int, part: int = 0, parts: int = 1) -> pa.RecordBatch:
    """The edges of some texts with their counts. From every word on, ``node`` has up to ``words`` - 1
    words and ``next`` the one after them, null where the piece ends before. Nodes are dealt to ``parts``
    by a hash of their words, and only the edges that leave the nodes of one ``part`` are counted."""
    data, offsets = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data)
    start, end, first = word_bounds(data, offsets, BETWEEN)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    piece = np.cumsum(ENDS[data])[start] + text_of if len(start) else start
    # The words one after another, without what is between them, are an Arrow column.
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    ends = np.concatenate(([0], np.cumsum(end - start)))
    column = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[np.cumsum(inside[:-1]) > 0]))
    coded = column.dictionary_encode()
    vocabulary, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    none, names = len(vocabulary), pc.fill_null(langs, "und").dictionary_encode()

    lang = names.indices.to_numpy().astype(np.int64)[text_of]
    following = []
    for k in range(words):
        word = np.full(len(code), none)
        word[: len(code) - k] = np.where(piece[k:] == piece[: len(piece) - k], code[k:], none) if k < len(code) else none
        following.append(word)
    if parts > 1:
        hashes, node_hash = np.zeros(none + 1, np.uint64), np.zeros(len(code), np.uint64)
        hashes[code] = RangeHash(data).of(start, end)
        for word in following[:-1]:
            node_hash = node_hash * np.uint64(BASE) + hashes[word]
        chosen = np.flatnonzero((node_hash >> np.uint64(32)) % np.uint64(parts) == part)
        lang, following = lang[chosen], [word[chosen] for word in following]
    run = lang
    for word in following:
        run = np.unique(run * (none + 1) + word, return_inverse=True)[1]  # numbered again, so that the next step fits 64 bits
    _, one, n = np.unique(run, return_index=True, return_counts=True)
    parts = [vocabulary.take(pa.array(word[one], mask=word[one] == none)) for word in following]
    node = pc.binary_join_element_wise(*parts[:-1], pa.scalar(" ", pa.large_string()), null_handling="skip")
    return pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(lang[one])).cast(pa.string()), node.cast(pa.string()), parts[-1].cast(pa.string()), pa.array(n)], ["lang", "node", "next", "n"])


def edges(docs: DataFrame, words: int, lang_column: str = "lang", text_column: str = "text", part: int = 0, parts: int = 1) -> DataFrame:
    """``count_edges`` for all documents, each edge once for every few megabytes of text."""
    def run(batches: Iterator[pa.RecordBatch]):
        held, size = [], 0
        for block in blocks(batches, size=CHUNK // 4):
            if held and size + block.nbytes > CHUNK:
                yield from count(held)
                held, size = [], 0
            held.append(block)
            size += pc.sum(pc.binary_length(block.column("text"))).as_py() or 0
        if held:
            yield from count(held)

    def count(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held).combine_chunks()
        found = count_edges(table.column("lang").combine_chunks(), table.column("text").combine_chunks(), words, part, parts)
        for at in range(0, found.num_rows, 50_000):
            yield found.slice(at, 50_000)

    return docs.select(docs[lang_column].cast("string").alias("lang"), docs[text_column].alias("text")).mapInArrow(run, EDGES)


def graph(docs: DataFrame, words: int, least: int, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The counts of nodes and edges: ``lang``, ``node``, ``next`` and ``n``. Where ``next`` is null, ``n``
    counts the node, and otherwise an edge that leaves it at least ``least`` times.

    Most edges occur once, and together they take more room than the texts. So the nodes are
    counted in ``ROUNDS`` parts, one after another, and only one part is on its way at a time."""
    parts = []
    for part in range(ROUNDS):
        counted = edges(docs, words, lang_column, text_column, part, ROUNDS).repartition("lang", "node").groupBy("lang", "node", "next").agg(F.sum("n").alias("n"))
        flows = F.array(F.struct(F.lit(None).cast("string").alias("next"), "n"), F.when((F.col("n") >= least) & F.col("next").isNotNull(), F.struct("next", "n")))
        counted = counted.select("lang", "node", F.explode(flows).alias("flow")).filter("flow IS NOT NULL")
        parts.append(stored(counted.groupBy("lang", "node", "flow.next").agg(F.sum("flow.n").alias("n")), "phrase-graph"))
    return reduce(DataFrame.union, parts)


def frequent_runs(nodes: DataFrame, words: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and count ``n``, for all runs of 1 to ``words`` words that occur ``least`` times."""
    longest = nodes.filter("next IS NOT NULL").select("lang", F.concat_ws(" ", "node", "next").alias("phrase"), F.lit(words).alias("size"), "n")
    alone = nodes.filter("next IS NULL").select("lang", "node", "n", (F.length("node") - F.length(F.translate("node", " ", "")) + 1).alias("size"))
    # A whole node is counted already. What begins several nodes is the sum of them.
    whole = alone.filter((F.col("size") == words - 1) & (F.col("n") >= least)).select("lang", "node", "size", "n")
    found = longest.union(whole)
    for k in range(1, words - 1):
        begin = alone.filter(F.col("size") >= k).groupBy("lang", F.substring_index("node", " ", k).alias("phrase")).agg(F.sum("n").alias("n"))
        found = found.union(begin.filter(F.col("n") >= least).select("lang", "phrase", F.lit(k).alias("size"), "n"))
    return found


def passages(runs_: DataFrame, words: int) -> DataFrame:
    """``lang``, ``phrase`` and ``passage``: the unary path on which each of the longest runs lies, written out.

    Every edge begins as a path of its own that knows the one before it. In each round a path
    is joined to what its predecessor has become, so that paths double in length."""
    edge = runs_.filter(F.col("size") == words).select("lang", "phrase", "n", F.substring_index("phrase", " ", words - 1).alias("begin"), F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("end"))
    node = runs_.filter(F.col("size") == words - 1).select("lang", F.col("phrase").alias("end"), F.col("n").alias("flow"))
    # Through a unary node goes all that its only edge in and its only edge out have.
    into = edge.select("lang", "end", F.col("phrase").alias("before"), "n")
    out = edge.select("lang", F.col("begin").alias("end"), "phrase", F.col("n").alias("m"))
    unary = into.join(node, ["lang", "end"]).filter("n = flow").join(out, ["lang", "end"]).filter("m = flow")
    path = edge.select("lang", "phrase").join(unary.select("lang", "phrase", "before"), ["lang", "phrase"], "left")
    path = stored(path.select("lang", "phrase", F.coalesce("before", "phrase").alias("head"), F.when(F.col("before").isNull(), 0).otherwise(1).alias("at")), "phrase-paths")
    while True:
        ahead = path.select("lang", F.col("phrase").alias("head"), F.col("head").alias("further"), F.col("at").alias("more"))
        longer = stored(path.join(ahead, ["lang", "head"]).select("lang", "phrase", F.col("further").alias("head"), (F.col("at") + F.col("more")).alias("at"), "more"), "phrase-paths")
        path = longer.drop("more")
        if longer.filter("more > 0").isEmpty():
            break
    last = F.struct("at", F.substring_index("phrase", " ", -1).alias("word"))
    whole = path.groupBy("lang", "head").agg(F.array_sort(F.collect_list(last)).alias("steps"))
    whole = whole.select("lang", "head", F.concat_ws(" ", "head", F.array_join(F.expr("transform(slice(steps, 2, size(steps)), s -> s.word)"), " ")).alias("passage"))
    return path.select("lang", "phrase", "head").join(whole, ["lang", "head"]).select("lang", "phrase", F.rtrim("passage").alias("passage"))


def phrases(docs: DataFrame, words: int = 3, least: int = 10, inside: int = 50, limit: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The best ``limit`` phrases of 2 to ``words`` words per language: ``lang``, ``rank``, ``phrase``,
    its count ``a``, ``l`` and ``r`` of its two parts, ``n`` words of the language, ``score`` and ``passage``, the
    longest text that always surrounds the phrase.

    The score is floor(1,000,000 a a / (l r)) at the cut where it is lowest. Phrases below ``least``
    occurrences are no candidates; those that lie inside a longer candidate in ``inside`` % of their
    occurrences are left out. Null texts are empty, a null language is ``und``."""
    nodes = graph(docs, words, least, lang_column, text_column)
    counts = stored(frequent_runs(nodes, words, least), "phrase-counts")
    total = nodes.filter("next IS NULL").groupBy("lang").agg(F.sum("n").cast("long").alias("total"))
    candidates = counts.filter("size > 1")

    # A longer candidate around a phrase is never more frequent than the one that adds a single word.
    around = candidates.filter("size > 2").select("lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"), "n")
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    alone = candidates.join(around, ["lang", "phrase"], "left").filter(100 * F.coalesce("around", F.lit(0)) < inside * F.col("n"))

    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    part = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = cuts.join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr(f"cast(1000000 * cast(cast(a as {COUNT}) * cast(a as {COUNT}) as decimal(31,0)) as decimal(38,0)) div (cast(l as {COUNT}) * cast(r as {COUNT}))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = stored(lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit), "best-phrases")
    found = best.join(total, "lang").join(passages(counts, words), ["lang", "phrase"], "left")
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score", F.coalesce("passage", "phrase").alias("passage"))


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return phrases(spark.read.parquet(f"{source_dir}/documents.parquet"))
