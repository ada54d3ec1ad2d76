"""Document fingerprints that add up.

A text is a multiset of passages: paragraphs, cut further at punctuation. Every
passage is hashed to a wide vector of zeros and ones, and the fingerprint is the
sum of these vectors, with the number of passages. So the order of passages
does not matter, and a passage is inserted or deleted by adding or subtracting its vector. Two fingerprints also tell how much the texts share:
seen as signs, the vectors of different passages are nearly orthogonal, so the
squared length of a difference counts the passages that differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: A passage ends after punctuation or a line end.
PASSAGE_END = r"(?<=[^\p{L}\p{N} ])(?=[\p{L}\p{N} ])"
#: Hashes of a passage. Each gives 56 entries. They are first summed over a few passages,
#: seven entries to a number, eight bits apart; no more passages than eight bits can count.
HASHES = 2
PLACES = (0, 8, 16, 24, 32, 40, 48)
SEVEN = sum(1 << place for place in PLACES)
FEW = 255
#: Equal steps of the id range that are put together to blocks, and a block's bytes.
CELLS = 1 << 14
BLOCK_BYTES = 32 << 20


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _sums(hashes: Column) -> Column:
    """The sums of 56 bits over all hashes, each a number of its own."""
    def sum_of_bits(few: Column, shift: Column) -> Column:
        return F.aggregate(few, F.lit(0).cast("long"), lambda total, x: total + F.call_function("shiftrightunsigned", x, shift).bitwiseAND(F.lit(SEVEN)))

    def add_up(parts: Column) -> Column:
        def entry(shift: Column, place: Column) -> Column:
            return F.aggregate(parts, F.lit(0).cast("long"), lambda total, sums: total + F.call_function("shiftright", sums[shift], place).bitwiseAND(F.lit(FEW)))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda shift: F.transform(F.lit(list(PLACES)), lambda place: entry(shift, place))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(FEW))
    parts = F.transform(starts, lambda start: _once(F.slice(hashes, start, F.lit(FEW)), lambda few: F.transform(F.sequence(F.lit(0), F.lit(7)), lambda shift: sum_of_bits(few, shift))))
    return _once(parts, add_up)


def fingerprint(text: Column) -> Column:
    """The number of passages, then the sums. An empty or null text has no passages."""
    def add_up(passages: Column) -> Column:
        def hashes(seed: int) -> Column:
            return F.transform(passages, lambda p: F.xxhash64(p, F.lit(seed)))

        return F.concat(F.array(F.size(passages).cast("long")), *[_once(hashes(seed), _sums) for seed in range(HASHES)])

    return _once(F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p != ""), add_up)


def written(print_: Column) -> Column:
    """Eight hexadecimal digits a number, enough for the passages of any string."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def signs(print_: Column) -> Column:
    """Every entry as a sum of -1 and 1."""
    return F.transform(F.slice(print_, 2, 56 * HASHES), lambda x: 2 * x - print_[0])


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing shared) to 1 (the same passages), for two arrays of signs."""
    def square(v: Column) -> Column:
        return F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)

    def compare(lengths: Column) -> Column:
        return F.when(lengths[1] == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - lengths[0] / lengths[1]))

    return _once(F.array(square(F.zip_with(a, b, lambda x, y: x - y)), square(a) + square(b)), compare)


def with_next(docs: DataFrame, id_column: str, carried: list[str], size: Column) -> DataFrame:
    """The rows with ``next_<name>`` for every carried column: its value in the next row
    by ascending id; the last row gets the first one's. Rows without an id come first,
    rows with equal ids follow each other by hash.

    The id range is cut into blocks of near equal bytes, each sorted on its own. The
    first row of a block is also sent to the block before it."""
    low, high = docs.agg(F.min(id_column), F.max(id_column)).first()
    low, high = low or 0, high or 0
    step = (high - low) // CELLS + 1
    key = F.coalesce(F.col(id_column), F.lit(low))
    cell = F.floor((key - low) / step).cast("int")
    cells = {r.cell: (r.bytes, r.first) for r in docs.groupBy(cell.alias("cell")).agg(F.sum(size).alias("bytes"), F.min(key).alias("first")).collect()}
    block_of, firsts, filled = [], [], BLOCK_BYTES
    for c in range((high - low) // step + 1):
        held, first = cells.get(c, (0, None))
        if first is not None and (filled >= BLOCK_BYTES or not firsts):
            firsts.append(first)
            filled = 0
        filled += held
        block_of.append(len(firsts) - 1)
    firsts = firsts or [low]
    rows = docs.withColumn("_key", key).withColumn("_block", F.element_at(F.lit(block_of), cell + 1))
    is_first = F.col("_key") == F.element_at(F.lit(firsts), F.col("_block") + 1)
    before = F.pmod(F.col("_block") - 1, F.lit(len(firsts)))
    rows = rows.withColumn("_place", F.explode(F.when(is_first, F.array(F.struct(F.lit(0).alias("copy"), F.col("_block").alias("block")), F.struct(F.lit(1).alias("copy"), before.alias("block")))).otherwise(F.array(F.struct(F.lit(0).alias("copy"), F.col("_block").alias("block"))))))
    order = W.partitionBy("_place.block").orderBy("_place.copy", "_key", F.col(id_column).isNotNull(), F.xxhash64(*carried))
    return rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried]).filter("_place.copy = 0").drop("_key", "_block", "_place")


def fingerprints_under_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, whose second half is the
    beginning of the next document, and how alike they are."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text")
    rows = with_next(docs.withColumn("print", fingerprint(F.col("text"))), "doc_id", ["text", "print"], size)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", fingerprint(F.col("edited")).alias("edited_print"), "next_print")
    rows = rows.select("*", *[signs(F.col(c)).alias(f"{c}_signs") for c in ("print", "edited_print", "next_print")])
    return rows.select("doc_id", "n_chars", "edited_sha256", written(F.col("print")).alias("fingerprint"), written(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print_signs"), F.col("edited_print_signs")).alias("near_edited"), likeness(F.col("print_signs"), F.col("next_print_signs")).alias("near_next"))
