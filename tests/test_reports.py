"""Reports on hand-built report rows (made up for these tests) and report
laws on the real tables."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from revcycle.plans import reports as R

D = dt.date
REP_SCHEMA = ("TransactionID string, ClaimID string, ServiceDate date, PaidDate date, Charge_Amount double, "
              "Paid_Amount double, ProcedureCode string, VisitType string, AmountType string, "
              "Department_Name string, Patient_Gender string, Datasource string")


@pytest.fixture(scope="module")
def rep(spark):
    rows = [
        ("T1", "C1", D(2024, 1, 1), D(2024, 1, 31), 100.0, 80.0, "1", "Outpatient", "Insurance", "North", "F", "hos-a"),
        ("T2", "C1", D(2024, 1, 1), D(2024, 2, 1), 200.0, 200.0, "2", "Outpatient", "Insurance", "North", "M", "hos-a"),
        ("T3", "C2", D(2024, 2, 1), D(2024, 5, 1), 300.0, 200.0, "2", "Inpatient", "Medicare", "South", "F", "hos-b"),
        ("T4", "C3", D(2024, 3, 31), None, 400.0, 0.0, "3", "inpatient", "Co-Pay", "South", None, "hos-b"),
        ("T5", None, None, None, 50.0, 70.0, None, None, None, None, "F", "hos-a"),
    ]
    return spark.createDataFrame(rows, REP_SCHEMA)


def dec(x):
    return decimal.Decimal(x).quantize(decimal.Decimal("0.01"))


def test_headline_totals(rep):
    (k,) = R.kpi_overview_of(rep).collect()
    assert (k.total_charges, k.total_paid, k.total_outstanding, k.total_claims) == (
        dec(1050), dec(550), dec(500), 3)
    (d,) = R.kpi_overview_display_of(rep).collect()
    assert tuple(d) == ("$1,050.00", "$550.00", "$500.00", "3")


def test_monthly_revenue_sums_to_headline(rep):
    months = {r.Month: r for r in R.monthly_revenue_of(rep).collect()}
    assert sorted(months) == ["2024-01", "2024-02", "2024-03", "NaT"]
    assert sum(r.Charge_Amount for r in months.values()) == dec(1050)
    assert months["NaT"].Outstanding_Amount == dec(-20)


def test_measures_and_aging(rep):
    m = {r.TransactionID: r for r in R.ar_measures_of(rep, D(2024, 6, 30)).collect()}
    assert [(m[t].Days_in_AR, m[t].AR_Bucket) for t in ("T1", "T2", "T3", "T4", "T5")] == [
        (30, "0-30"), (31, "31-60"), (90, "61-90"), (91, ">90"), (None, None)]
    (p,) = R.pct_ar_over_90_of(rep, D(2024, 6, 30)).collect()
    assert p.pct == pytest.approx(80.0)
    aging = {r.AR_Bucket: (r.Days_in_AR, r.rows) for r in R.ar_aging_of(rep, D(2024, 6, 30)).collect()}
    assert aging == {"0-30": (30.0, 1), "31-60": (31.0, 1), "61-90": (90.0, 1), ">90": (91.0, 1)}


def test_department_reports(rep):
    out = [(r.Department_Name, r.Outstanding_Amount) for r in R.outstanding_by_department_of(rep).collect()]
    assert out == [("South", dec(500)), ("North", dec(20))]
    g = {(r.Department_Name, r.Patient_Gender): r.Count for r in R.gender_by_department_of(rep).collect()}
    assert g == {("North", "F"): 1, ("North", "M"): 1, ("South", "F"): 1}


def test_top_procedures_ties_and_mix(rep):
    top = [(r.rank, r.ProcedureCode, r.Charge_Amount) for r in R.top_procedures_of(rep).collect()]
    assert top == [(1, "2", dec(500)), (2, "3", dec(400)), (3, "1", dec(100))]
    top1 = [(r.rank, r.ProcedureCode) for r in R.top_procedures_of(rep, k=1).collect()]
    assert top1 == [(1, "2")]
    mix = {r.AmountType: (r.Paid_Amount, r.share) for r in R.payment_mix_of(rep).collect()}
    assert mix["Insurance"][0] == dec(280) and mix["Insurance"][1] == pytest.approx(280 / 480)
    assert mix["Co-Pay"] == (dec(0), 0.0)


def test_month_end_balance_brute_force(rep):
    got = {r.month_end: (r.balance, r.open_lines)
           for r in R.month_end_ar_balance_of(rep, D(2024, 1, 31), D(2024, 6, 30)).collect()}
    rows = [r for r in rep.collect() if r.ServiceDate is not None]
    for e, (bal, open_lines) in got.items():
        want = sum(dec(r.Charge_Amount) - (dec(r.Paid_Amount) if r.PaidDate and r.PaidDate <= e else 0)
                   for r in rows if r.ServiceDate <= e)
        lines = sum(1 for r in rows if r.ServiceDate <= e and (r.PaidDate is None or r.PaidDate > e))
        assert (bal, open_lines) == (want, lines), e
    assert len(got) == 6


def test_month_end_balance_with_payment_before_service(spark):
    rows = [("T", "C", D(2024, 3, 5), D(2024, 1, 10), 100.0, 60.0, "1", "x", "y", "d", "F", "hos-a"),
            ("U", "C", D(2024, 1, 5), D(2024, 2, 10), None, 60.0, "1", "x", "y", "d", "F", "hos-a"),
            ("V", "C", D(2024, 1, 5), D(2024, 2, 10), 90.0, None, "1", "x", "y", "d", "F", "hos-a")]
    df = spark.createDataFrame(rows, REP_SCHEMA)
    got = {r.month_end: (r.balance, r.open_lines) for r in
           R.month_end_ar_balance_of(df, D(2024, 1, 31), D(2024, 3, 31)).collect()}
    assert got == {D(2024, 1, 31): (dec(90), 2), D(2024, 2, 29): (dec(0), 0), D(2024, 3, 31): (dec(40), 0)}


def test_extract_round_trip(spark, rep, tmp_path_factory):
    # Text with commas, quotes, an empty string and a line break, made up for the test.
    odd = spark.createDataFrame(
        [("T9", 'C,"9"', D(2024, 1, 2), None, 1.1, 0.0, "", "Out,patient", 'say "hi"', "Line\nbreak", "", "hos-a")],
        REP_SCHEMA)
    rows = R.extract_rows(rep.unionByName(odd))
    path = str(tmp_path_factory.mktemp("extract") / "rcm")
    R.write_extract(rows, path)
    back = R.read_extract(spark, path)
    assert back.schema == R.EXTRACT_SCHEMA
    key = lambda r: r.TransactionID
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_monthly_law_on_real_tables(spark, sf001):
    rep = R.report_rows(spark, sf001)
    (k,) = R.kpi_overview_of(rep).collect()
    m = R.monthly_revenue_of(rep).agg(F.sum("Charge_Amount"), F.sum("Paid_Amount"), F.sum("Outstanding_Amount"))
    assert tuple(m.first()) == (k.total_charges, k.total_paid, k.total_outstanding)
    assert rep.count() == R.fact_rows(spark, sf001).count()


def test_written_extract_keeps_outer_spaces(spark, tmp_path):
    columns = [f"'{' Urology '}' as {f.name}" if f.dataType.simpleString() == "string" else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in R.EXTRACT_SCHEMA]
    rows = spark.sql("select " + ", ".join(columns))
    R.write_extract(rows, str(tmp_path / "extract"))
    assert R.read_extract(spark, str(tmp_path / "extract")).collect() == rows.collect()


def test_dashboard_reads_published_gold(spark, data_dir):
    from revcycle.plans import reports as R
    odd = f"{data_dir}/odd"
    got = {tuple(r)[:4]: r.value for r in R.dashboard_from_gold(spark, odd).collect()}
    rows = R.report_rows(spark, odd)
    want = {tuple(r)[:4]: r.value for name, report in R.DASHBOARD.items() for r in R.long_form(report(rows), name).collect()}
    assert got == want
    assert spark.table("npi_extract").count() > 0
