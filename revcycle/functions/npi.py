"""National Provider Identifier checks.

An NPI is ten digits whose last digit is a Luhn check digit computed over the
card-issuer prefix ``80840`` followed by the first nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix placed before the nine NPI base digits for the Luhn computation.
NPI_LUHN_PREFIX = "80840"
INT32_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def luhn_check_digit(payload) -> Column:
    """Luhn check digit of a digit string of fixed length (a Column of text).

    Digits are weighted from the right: the rightmost payload digit is doubled,
    then every second one; doubled values above 9 lose 9.
    """
    payload = _col(payload)
    n = len(NPI_LUHN_PREFIX) + 9
    total = None
    for pos in range(n):
        d = F.substring(payload, pos + 1, 1).cast("int")
        from_right = n - pos
        if from_right % 2 == 1:
            d2 = d * 2
            d = F.when(d2 > 9, d2 - 9).otherwise(d2)
        total = d if total is None else total + d
    return (F.lit(10) - total % 10) % 10


def npi_status(npi) -> Column:
    """``missing``, ``not_10_digits``, ``bad_check_digit`` or ``ok`` for a bigint NPI."""
    npi = _col(npi)
    text = npi.cast("string")
    payload = F.concat(F.lit(NPI_LUHN_PREFIX), F.substring(text, 1, 9))
    last = F.substring(text, 10, 1).cast("int")
    return (F.when(npi.isNull(), F.lit("missing"))
            .when((npi < F.lit(1000000000)) | (npi > F.lit(9999999999)), F.lit("not_10_digits"))
            .when(last != luhn_check_digit(payload), F.lit("bad_check_digit"))
            .otherwise(F.lit("ok")))


def over_int32(npi) -> Column:
    """True when the NPI does not fit a signed 32-bit integer; NULL for NULL."""
    return _col(npi) > F.lit(INT32_MAX)
