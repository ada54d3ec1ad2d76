"""Date and time expressions.

Source systems export dates as text, mostly month-first (``12/8/2021``) with a
few ISO values (``2021-12-08``) and some impossible ones (``2/30/2024``).
Parsing tries each format strictly and yields NULL when none fits, so a bad
value never fails a job (ANSI mode stays on).

Every expression here is independent of the session time zone: timestamps are
built from epoch seconds and dates from epoch days, so results are the same on
any cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text date layouts accepted by the source systems, tried in this order.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to date, trying ``formats`` in order; NULL when none parses."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def iso_date(c) -> Column:
    """Year-month-day text cast to a date; other text, ``M/d/yyyy`` included, gives NULL."""
    return _col(c).try_cast("date")


def midnight_utc(d) -> Column:
    """A date as the timestamp of its midnight in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * _SECONDS_PER_DAY)


def parse_timestamp(c, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text date to the timestamp of its midnight in UTC; NULL when unparseable."""
    return midnight_utc(parse_date(c, formats))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def month_label(d) -> Column:
    """``yyyy-MM`` of a date; NULL for NULL."""
    return F.date_format(_col(d), "yyyy-MM")


def monday_after(d) -> Column:
    """The Monday that follows the Monday-to-Sunday week holding ``d``."""
    return F.next_day(_col(d), "Mon")


def to_datetime_utc(value) -> _dt.datetime:
    """Coerce a date, naive datetime (read as UTC) or ISO text to an aware UTC datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return value.astimezone(_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    raise TypeError(f"not a point in time: {value!r}")


def to_date(value) -> _dt.date:
    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        return to_datetime_utc(value).date()
    if isinstance(value, _dt.date):
        return value
    raise TypeError(f"not a date: {value!r}")


def timestamp_lit(value) -> Column:
    """A timestamp literal for an instant given in UTC."""
    epoch = int(to_datetime_utc(value).timestamp())
    return F.timestamp_seconds(F.lit(epoch))


def date_lit(value) -> Column:
    """A date literal."""
    return F.lit(to_date(value))
