"""Row quality flags and the filters that consume them.

Bad rows are never dropped on the way into silver: they are kept with
``is_quarantined`` set, so they can be reviewed, and the gold layer leaves them
out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarantine_flag(required: list[Column] | list[str],
                    placeholders: dict[str, tuple[str, ...]] | None = None) -> Column:
    """True when a required column is NULL or, for the columns in
    ``placeholders``, holds one of the listed placeholder texts compared
    case-insensitively without trimming. Never NULL."""
    conds = [(F.col(c) if isinstance(c, str) else c).isNull() for c in required]
    for c, words in (placeholders or {}).items():
        conds.append(F.coalesce(F.lower(F.col(c)).isin(*[w.lower() for w in words]), F.lit(False)))
    return reduce(lambda a, b: a | b, conds)


def flag_quarantine(df: DataFrame, required: list[str],
                    placeholders: dict[str, tuple[str, ...]] | None = None,
                    flag: str = "is_quarantined") -> DataFrame:
    return df.withColumn(flag, quarantine_flag(required, placeholders))


def current_clean(df: DataFrame, current: str | None = "is_current",
                  quarantine: str | None = "is_quarantined") -> DataFrame:
    """Rows that are current and not quarantined (either test may be skipped)."""
    cond = F.lit(True)
    if current:
        cond = cond & F.col(current)
    if quarantine:
        cond = cond & ~F.col(quarantine)
    return df.filter(cond)


def filter_source(df: DataFrame, site: str, column: str = "Datasource") -> DataFrame:
    """One site's rows; rows with a NULL site never match."""
    return df.filter(F.col(column) == F.lit(site))


def quarantine_first(df: DataFrame, flag: str = "is_quarantined") -> DataFrame:
    """Quarantined rows first, for manual review."""
    return df.orderBy(F.col(flag).desc_nulls_last())
