import datetime as dt
import decimal

from pyspark.sql import functions as F

from revcycle.functions.dates import midnight_utc, month_label, monday_after, parse_date, utc_date
from revcycle.functions.keys import provider_key, qualify_key, site_from_path
from revcycle.functions.money import format_currency, text_money
from revcycle.functions.npi import npi_status, over_int32
from revcycle.operators.conform import normalize_headers


def test_parse_date_formats(spark):
    rows = spark.createDataFrame([("12/8/2021",), ("02/05/2024",), ("2024-01-05",), ("2/30/2024",),
                                  ("13/4/2023",), ("NULL",), (None,), ("",)], "s string")
    got = [r[0] for r in rows.select(parse_date("s")).collect()]
    assert got == [dt.date(2021, 12, 8), dt.date(2024, 2, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_time_zone_independent_helpers(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.date(2024, 3, 10),)], "d date")
        (r,) = df.select(F.unix_timestamp(midnight_utc("d")).alias("s"),
                         utc_date(midnight_utc("d")).alias("back"), monday_after("d").alias("m")).collect()
        assert r.s == int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp())
        assert r.back == dt.date(2024, 3, 10)
        assert r.m == dt.date(2024, 3, 11)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_label_and_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),), (None,)], "d date")
    got = df.select(month_label("d"), monday_after("d")).collect()
    assert [tuple(r) for r in got] == [("2024-01", dt.date(2024, 1, 8)), ("2024-01", dt.date(2024, 1, 8)),
                                       (None, None)]


def test_keys(spark):
    df = spark.createDataFrame([("P1", "hos-a"), ("P1", None), (None, "hos-b"), ("P2", "hos-b")], "i string, s string")
    got = df.select(qualify_key("i", "s"), provider_key("i", "s")).collect()
    assert [tuple(r) for r in got] == [("P1-hos-a", "H1-P1"), (None, "H2-P1"), (None, None), ("P2-hos-b", "H2-P2")]


def test_site_from_path(spark):
    df = spark.createDataFrame([("landing/claims/hospital1_claims_2024-01.csv",), ("x/hospital2_c.csv",),
                                ("manual/upload.csv",), ("x/HOSPITAL1.csv",)], "p string")
    assert [r[0] for r in df.select(site_from_path("p")).collect()] == ["hosa", "hosb", None, None]


def test_currency_and_text_money(spark):
    df = spark.createDataFrame([(decimal.Decimal("1234.5"),), (decimal.Decimal("-1234.5"),),
                                (decimal.Decimal("0"),)], "m decimal(20,2)")
    assert [r[0] for r in df.select(format_currency("m")).collect()] == ["$1,234.50", "$-1,234.50", "$0.00"]
    t = spark.createDataFrame([("10.0",), ("10.00",), ("NULL",), (None,)], "t string")
    assert [r[0] for r in t.select(text_money("t")).collect()] == [
        decimal.Decimal("10.00"), decimal.Decimal("10.00"), None, None]


def luhn_ok(npi: int) -> bool:
    digits = [int(c) for c in "80840" + str(npi)]
    total = 0
    for i, d in enumerate(reversed(digits)):
        if i % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def test_npi_status_against_plain_luhn(spark):
    cases = [1234567893, 1234567890, 1000000553, 2000095803, 52777, None, 9999999999, 3000026870]
    df = spark.createDataFrame([(c,) for c in cases], "n bigint")
    got = {r.n: (r.s, r.o) for r in df.select("n", npi_status("n").alias("s"), over_int32("n").alias("o")).collect()}
    for c in cases:
        if c is None:
            assert got[None] == ("missing", None)
        elif not 1000000000 <= c <= 9999999999:
            assert got[c][0] == "not_10_digits"
        else:
            assert got[c][0] == ("ok" if luhn_ok(c) else "bad_check_digit"), c
            assert got[c][1] == (c > 2147483647)
    assert got[1234567893][0] == "ok"


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`CPT Codes` int, `Code\tStatus` int, `a b c` int")
    assert normalize_headers(df).columns == ["cpt_codes", "code\tstatus", "a_b_c"]
