"""Embedding whitening: directions that are uncorrelated and vary by one.

Covariances come from variances alone (polarisation): for two dimensions

    2 cov(a, b) = var(a + b) - var(a) - var(b)

so that Spark only adds up squares, of every dimension and of every sum of two.
Entries are whole numbers near their mean, which keeps all sums exact, in any order
and on any number of machines. The driver receives these sums, whose number depends on
the width of the vectors and not on their count, and solves for the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps per unit when entries are turned into whole numbers, and the number that zero becomes.
STEPS, ZERO = 64, 1_000_000
#: Rows whose squares are added up at once. With entries below LARGEST steps from the mean, 64 bits hold these sums.
ROWS = 4096
LARGEST = 2**23
WHOLE = "decimal(38,0)"


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the vector in whole steps, without vectors that are null or have
    entries that are null or not finite. Entries of 2**40 or more count as not finite. Of
    several lengths, the most frequent one is usable (of equally frequent ones the longest)."""
    entries = F.col("v").cast("array<double>")
    rows = vectors.select(vectors[id_column].alias("id"), vectors[vector_column].alias("v")).filter(F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40)) & (F.size("v") > 0))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    # Spark may compute steps before it filters, so entries that are too large give null instead of an overflow.
    steps = F.transform(entries, lambda c: F.when(F.abs(c) < 2.0**40, F.floor(c * STEPS) + ZERO))
    return rows.filter(F.size("v") == (length[0] if length else 0)).select("id", steps.alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1) - centre


def squares_of_sums(rows: DataFrame, centre: list[int]) -> DataFrame:
    """``a``, ``b`` and ``total``: the sum over all rows of (x[a] + x[b])**2, where ``x`` is
    taken from ``centre``. Where a = b the entry is squared alone."""
    middle = np.array(centre, np.int64)

    def add_up(batches):
        for _, x in _matrices(batches, middle):
            if np.abs(x).max() >= LARGEST:
                x = x.astype(object)  # Python's own whole numbers have no largest one
            for a in range(x.shape[1]):
                pairs = x[:, a:] + x[:, a: a + 1]
                pairs[:, 0] = x[:, a]
                total = (pairs * pairs).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([a] * len(total), pa.int32()), pa.array(range(a, x.shape[1]), pa.int32()), pa.array([str(t) for t in total.tolist()])], ["a", "b", "total"])

    sums = rows.select("x").mapInArrow(add_up, "a int, b int, total string")
    return sums.groupBy("a", "b").agg(F.sum(F.col("total").cast(WHOLE)).alias("total"))


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the whole number ``centre`` next to their mean, the ``sums`` of what
    they are off it, the ``components`` in columns, their variances and the total variance."""

    n: int
    centre: list[int]
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def covariance(n: int, sums: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix (divisor n) from exact sums; only the result is rounded."""
    d = len(sums)
    spread = {(a, b): n * total - ((sums[a] + sums[b]) if a != b else sums[a]) ** 2 for (a, b), total in squares.items()}
    result = np.empty((d, d))
    for (a, b), both in spread.items():
        exact = Fraction(both - spread[a, a] - spread[b, b], 2 * n * n) if a != b else Fraction(both, n * n)
        result[a, b] = result[b, a] = float(exact)
    return result


def fit(rows: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of ``usable_vectors`` with at most so many components, the one with the
    largest variance first. Directions in which the vectors do not vary are left out. None if there are no rows."""
    totals = rows.select(F.posexplode("x").alias("d", "x")).groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast(WHOLE)).alias("s")).orderBy("d").collect()
    if not totals:
        return None
    n = totals[0].n
    centre = [(2 * int(r.s) + n) // (2 * n) for r in totals]
    sums = [int(r.s) - n * c for r, c in zip(totals, centre)]
    v = covariance(n, sums, {(r.a, r.b): int(r.total) for r in squares_of_sums(rows, centre).collect()})
    variances, directions = np.linalg.eigh(v)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * v.trace()]
    return Whitening(n, centre, sums, directions[:, order], variances[order], float(v.trace()))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``whitened`` (one number per component) and ``deviation``, the squared distance of n x from the sum of all vectors."""
    middle, sums = np.array(model.centre, np.int64), np.array(model.sums, np.int64)
    mean, scaled = sums / model.n, model.components / np.sqrt(model.variances)
    kind = rows.schema["id"].dataType.simpleString()

    def project(batches):
        for batch, x in _matrices(batches, middle):
            w = (x - mean) @ scaled
            exact = x if np.abs(x).max() < LARGEST else x.astype(object)
            squares, products = (exact * exact).sum(axis=1), (exact * sums.astype(exact.dtype)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(list(w), pa.list_(pa.float64())), pa.array([str(q) for q in squares.tolist()]), pa.array([str(p) for p in products.tolist()])], ["id", "whitened", "q", "p"])

    found = rows.mapInArrow(project, f"id {kind}, whitened array<double>, q string, p string")
    n, rest = model.n, sum(s * s for s in model.sums)
    deviation = f"cast({n} as {WHOLE}) * {n} * cast(q as decimal(20,0)) - 2 * cast({n} as {WHOLE}) * cast(p as decimal(20,0)) + cast('{rest}' as {WHOLE})"
    return found.select("id", "whitened", F.expr(deviation).cast(WHOLE).alias("deviation"))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    def add_up(batches):
        for batch in batches:
            if batch.num_rows:
                w = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1)
                w = np.hstack((np.ones((len(w), 1)), w))
                yield pa.RecordBatch.from_arrays([pa.array(range(w.shape[1] ** 2), pa.int32()), pa.array((w.T @ w).ravel())], ["at", "total"])

    sums = whitened.select("whitened").mapInArrow(add_up, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    moments = np.array([r.total for r in sums]).reshape(int(len(sums) ** 0.5), -1)
    moments /= moments[0, 0]
    mean = moments[0, 1:]
    return float(np.abs(moments[1:, 1:] - np.outer(mean, mean) - np.eye(len(mean))).max(initial=0))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding in its 32 strongest whitened components, one row for each."""
    rows = usable_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    model = fit(rows)
    if model is None:
        return rows.selectExpr("id vec_id", "1 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    found = whiten(rows, model)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    error = identity_error(found)
    each = found.select(F.col("id").alias("vec_id"), F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
