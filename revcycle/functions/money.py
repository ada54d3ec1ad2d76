"""Money arithmetic.

Amounts are stored as doubles (EMR) or text (claim files). Report sums are
exact: each value becomes ``decimal(20,2)`` before summing, so totals do not
depend on summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A double amount as ``decimal(20,2)``."""
    return _col(c).cast(MONEY)


def text_money(c) -> Column:
    """Amount text as ``decimal(20,2)``; NULL when unreadable (such as ``NULL``)."""
    return _col(c).try_cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of a ``decimal(20,2)`` expression: NULLs ignored, 0 for an all-NULL group."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast(MONEY)).cast(MONEY)


def format_currency(c) -> Column:
    """Dashboard currency text: ``$1,234.50``; a negative reads ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))
