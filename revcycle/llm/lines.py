"""Lines that stand in many documents: menus, notices, licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.staging import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(text: Column) -> Column:
    """The lines of a text as they are compared: A-Z in lower case, no white space at the ends."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(WHITE)))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``kept`` (the text without lines that stand elsewhere),
    ``n_lines`` and ``n_dropped``.

    A line of at least ``min_length`` code points that at least ``min_documents`` documents
    have stays only in the one with the smallest id, there as often as it stands. The lines
    are exploded, counted by a 128-bit hash, and each text is put together again from what
    lies between its dropped lines.

    A null or empty text is one empty line. Rows with the same id count as one document, and
    so do all rows without an id, which come after every other. Other columns are not used."""
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    # Rows are told apart by id and text: equal ones lose the same lines.
    row = F.struct("id", F.xxhash64("text").alias("text")).alias("row")
    lines = texts.select(row, F.posexplode(line_keys(F.col("text"))).alias("at", "line")).filter(F.char_length("line") >= min_length)
    lines = lines.select("row", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))

    document = F.struct(F.col("row.id").isNull().alias("last"), "row.id").alias("document")
    common = lines.select("h1", "h2", document).distinct().groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("document").alias("first"))
    common = stored(common.filter(F.col("n") >= min_documents).select("h1", "h2", F.col("first.id").alias("first")), "common-lines")
    dropped = lines.join(common, ["h1", "h2"]).filter(~F.col("row.id").eqNullSafe(F.col("first")))
    dropped = dropped.groupBy("row").agg(F.array_sort(F.collect_set("at")).alias("dropped"))

    found = texts.select("id", "text", row).alias("t").join(dropped.alias("d"), F.col("t.row").eqNullSafe(F.col("d.row")), "left")
    found = found.select("id", lines_of(F.col("text")).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    # Between dropped lines i - 1 and i lie the lines that stay.
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get("dropped", i - 1) + 1)
    end = lambda i: F.coalesce(F.get("dropped", i), F.size("lines"))
    stay = F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), lambda i: F.slice("lines", begin(i) + 1, end(i) - begin(i))))
    return found.select(F.col("id").alias(id_column), F.array_join(stay, "\n").alias("kept"), F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has, by digest."""
    found = drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
