"""Sorting, top-k and ranking.

Per-group limits use ``row_number`` filtered by the limit; Spark turns that
into a partial group limit before the shuffle, so a hot group is cut down on
the map side instead of being shipped whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_measure(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Descending on a measure (NULLs last), then the tie-breakers ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(c).asc() for c in tie_breakers])


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.orderBy(*order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))


def competition_rank(df: DataFrame, group: list[str], measure: str, rank_col: str = "rank") -> DataFrame:
    """1 + the number of rows of the group with a strictly larger measure (ties share a rank)."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))
