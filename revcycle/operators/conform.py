"""Conforming source extracts to the common model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def normalize_headers(df: DataFrame) -> DataFrame:
    """Header names of landed files: each space becomes ``_`` and letters go
    lower case. Other characters, tabs included, are kept."""
    return df.toDF(*[c.replace(" ", "_").lower() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to model names in one projection; others keep their names."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from an input is an error."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_by_position(*dfs: DataFrame) -> DataFrame:
    """Bag union by position (``UNION ALL``); names come from the first input."""
    return reduce(lambda a, b: a.union(b), dfs)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    Casts that cannot succeed give NULL rather than failing the job.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Whole-row de-duplication (NULLs compare equal), not de-duplication by key."""
    return (df.select(*cols) if cols else df).distinct()
