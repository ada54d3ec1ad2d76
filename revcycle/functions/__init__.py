"""Column expressions shared by every job. All are built from Spark built-ins,
so they stay inside whole-stage code generation."""

from revcycle.functions.dates import (
    DATE_FORMATS,
    date_lit,
    midnight_utc,
    month_label,
    monday_after,
    parse_date,
    parse_timestamp,
    timestamp_lit,
    utc_date,
)
from revcycle.functions.keys import provider_key, qualify_key, site_from_path
from revcycle.functions.money import format_currency, money, money_sum, text_money

__all__ = [
    "DATE_FORMATS",
    "date_lit",
    "format_currency",
    "midnight_utc",
    "monday_after",
    "money",
    "money_sum",
    "month_label",
    "parse_date",
    "parse_timestamp",
    "provider_key",
    "qualify_key",
    "site_from_path",
    "text_money",
    "timestamp_lit",
    "utc_date",
]
