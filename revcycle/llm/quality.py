"""A text quality classifier: logistic regression over hashed word n-grams.

Words count as they are and by their shape (``Word,`` is ``Aa,``), alone and in
pairs; a pair of equal words is one feature, whatever the word. All are hashed
into one table of weights. The weights are learnt by following the regularised
leader, one labelled text at a time, and a text's score is a sparse dot product
of its n-gram frequencies with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.text import RangeHash, blocks, mix, texts_by_id, utf8, word_bounds

BITS = 18
#: Labelled texts to learn from, at most; the rest of the labels are not needed.
SAMPLE = 4000
EPOCHS = 4
THRESHOLD = 0.3
#: Learning rate, its smoothing, and the two regularisers.
ALPHA, BETA, L1, L2 = 0.8, 1.0, 0.002, 0.02

#: Letters, also of other scripts, are ``a`` or ``A``, digits ``0``, all else is itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123] = 97
SHAPE[128:] = 97
SHAPE[65:91] = 65
SHAPE[48:58] = 48

#: Feature tables of a block: for each kind of n-gram the feature of every word's n-gram.
Features = tuple[list[np.ndarray], np.ndarray]


def features(texts: pa.Array) -> Features:
    """For each kind of n-gram one feature number per word, and the offsets of each text's words."""
    data, offsets = utf8(texts)
    start, end, first = word_bounds(data, offsets)
    if not len(start):
        return [np.zeros(0, np.int64)] * 4, first
    word = RangeHash(data).of(start, end)
    kinds = SHAPE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[start] = True
    upto = np.cumsum(keep)
    shape = RangeHash(kinds[keep]).of(upto[start] - 1, upto[end - 1])
    before = np.arange(len(word)) - 1
    before[first[:-1][first[:-1] < first[1:]]] = -1  # the first word of a text has none before it
    alone = before < 0
    pair = np.where(alone, np.uint64(7), np.where(word == word[before], np.uint64(8), mix(word[before] * np.uint64(3) + word)))
    shapes = np.where(alone, shape, mix(shape[before] * np.uint64(5) + shape))
    return [((x ^ np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64) for k, x in enumerate((word, shape, pair, shapes), 1)], first


def dot_products(found: Features, weights: np.ndarray) -> np.ndarray:
    """For each text the sum over all features of frequency times weight; 0 without words."""
    kinds, first = found
    sums = np.zeros(len(kinds[0]) + 1)
    np.cumsum(sum(weights[k] for k in kinds), out=sums[1:])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(first[1:] - first[:-1], 1)


def learn(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weights (the bias last) from labels with feature numbers and their frequencies."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(0)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for k in order.permutation(len(examples)):
            label, at, value = examples[k]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            more = n[at] + slope * slope
            z[at] += slope - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    return weights(slice(None))


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learnt from the rows' ``text`` and ``label`` (0 or 1). One task learns from
    all rows, so they must be few: ``SAMPLE`` at most. No rows give weights of zero."""
    def count(batches: Iterator[pa.RecordBatch]):
        for batch in blocks(batches):
            kinds, first = features(batch.column("text"))
            for row, label in enumerate(batch.column("label").to_pylist()):
                inside = slice(first[row], first[row + 1])
                at, n = np.unique(np.concatenate([k[inside] for k in kinds]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"id": batch.column("doc_id").slice(row, 1), "label": pa.array([label], pa.int32()), "at": [at.astype(np.int32)], "value": [(n / max(first[row + 1] - first[row], 1)).astype(np.float32)]})

    def fit(batches: Iterator[pa.RecordBatch]):
        examples = sorted(((i, label, np.append(at, 1 << BITS), np.append(value, 1.0)) for b in batches for i, label, at, value in zip(b["id"].to_pylist(), b["label"].to_pylist(), b["at"].to_numpy(False), b["value"].to_numpy(False))), key=lambda e: (e[0], len(e[2])))
        weights = learn([e[1:] for e in examples])
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"at": at, "weight": weights[at]})

    rows = labelled.mapInArrow(count, f"id {labelled.schema['doc_id'].dataType.simpleString()}, label int, at array<int>, value array<float>")
    learnt = rows.repartition(1).mapInArrow(fit, "at long, weight double").collect()
    weights = np.zeros((1 << BITS) + 1)
    for at, weight in learnt:
        weights[at] = weight
    return weights


def training_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``text``, ``label`` of at most ``size`` labelled documents, the same in
    every run: those with the smallest hashes. A document with both labels counts as good;
    null ids and labels are left out."""
    chosen = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return texts_by_id(docs).join(F.broadcast(chosen), "doc_id")


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1), one row per input row. A null or empty text gets
    the score of the bias alone."""
    return with_score(texts_by_id(docs, id_column, text_column), weights).drop("text")


def probabilities(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    sums = dot_products(features(texts), weights) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def with_score(docs: DataFrame, weights: np.ndarray, text_column: str = "text", name: str = "score") -> DataFrame:
    """The rows of ``docs`` with their score, which replaces a column of the same name."""
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches):
        for batch in blocks(batches, text_column):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probabilities(batch.column(text_column), shared.value))], [*batch.schema.names, name])

    return docs.mapInArrow(run, f"{schema}, `{name}` double")


def passing(docs: DataFrame, weights: np.ndarray, least: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged. Null and empty texts score as the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in blocks(batches, text_column):
            yield batch.filter(pa.array(probabilities(batch.column(text_column), shared.value) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """A fifth of all documents, by their ids, whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def trained(spark: SparkSession, source_dir: str) -> np.ndarray:
    """Weights from the labels of all documents that are not held out."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out())
    return train(training_sample(spark.read.parquet(f"{source_dir}/documents.parquet"), labels))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is a good one, and whether it passes."""
    scores = score(spark.read.parquet(f"{source_dir}/documents.parquet"), trained(spark, source_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
