"""The dashboard kept up to date load by load, against its reports computed anew
from the gold tables of the same moment."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.dates import parse_date
from revcycle.plans import dashboard as D
from revcycle.plans import gold, reports
from revcycle.plans import loads as L
from revcycle.sources.tables import Lake

FIRST, SECOND, THIRD = (dt.datetime(y, m, d, tzinfo=dt.timezone.utc) for y, m, d in ((2024, 7, 1), (2025, 1, 10), (2025, 1, 17)))


def figures(long):
    rows = [((r.report, r.label, r.label2, r.measure), None if r.value is None else round(r.value, 6)) for r in long.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def computed_anew(lake, as_of=reports.AS_OF):
    rows = reports.published_report_rows(lake)
    made = {name: report(rows, as_of) if name == "ar_aging" else report(rows) for name, report in reports.DASHBOARD.items()}
    return figures(reduce(DataFrame.unionByName, [reports.long_form(report, name) for name, report in made.items()]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_after_each_load_equal_a_full_computation(spark, data_dir, folder):
    source, lake, config = os.path.join(data_dir, folder), Lake.fresh(spark, "test_dashboard"), L.emr_config(*D.LOADED_TABLES)
    audit, departments, now = L.empty_audit_log(spark, lake), gold.silver_departments_of(spark, source), L.site_sources(spark, source, config)
    then = {(e.datasource, e.tablename): now[(e.datasource, e.tablename)].filter(parse_date(e.watermark) < FIRST.date()) for e in config}
    before = D.load_and_report(spark, lake, then, departments, audit, FIRST)
    first = figures(before)
    assert first == computed_anew(lake)
    after = D.load_and_report(spark, lake, now, departments, audit, SECOND)
    second = figures(after)
    assert second == computed_anew(lake) and second != first
    moved = {tuple(r[:4]): (r.before, r.after) for r in D.moved_figures(before, after).collect()}
    assert set(moved) == set(first) | set(second)


CHARGE = ("TransactionID string, EncounterID string, PatientID string, ProviderID string, DeptID string, VisitDate string, "
          "ServiceDate string, PaidDate string, VisitType string, Amount double, AmountType string, PaidAmount double, ClaimID string, "
          "PayorID string, ProcedureCode int, ICDCode string, LineOfBusiness string, MedicaidID string, MedicareID string, "
          "InsertDate string, ModifiedDate string, Datasource string")
PERSON = ("PatientID string, FirstName string, LastName string, MiddleName string, SSN string, PhoneNumber string, Gender string, "
          "DOB string, Address string, ModifiedDate string, Datasource string")


def charge(number, day, amount=100.0, paid=0.0, paid_on=None, claim="C1", patient="P1", visit="1/1/2024"):
    return (number, "E1", patient, "V1", "D1", visit, "1/5/2024", paid_on, "Routine", amount, "Copay", paid, claim,
            "Y1", 99213, "I10", "Commercial", None, None, "1/6/2024", day, "hos-a")


def test_corrected_paid_and_quarantined_charges_and_a_changed_gender(spark):
    """Charges and a patient made up for the test, over three loads; the second
    one changes no patient and is stopped once before its reports."""
    lake = Lake.fresh(spark, "test_changes")
    audit = L.empty_audit_log(spark, lake)
    departments = spark.createDataFrame([("D1-hos-a", "D1", "Surgery", "hos-a", False)],
                                        "Dept_Id string, SRC_Dept_Id string, Name string, Datasource string, is_quarantined boolean")
    empty = spark.createDataFrame([], PERSON.replace("PatientID", "ID").replace("FirstName", "F_Name").replace("LastName", "L_Name")
                                  .replace("MiddleName", "M_Name").replace("ModifiedDate", "Updated_Date"))

    def sources(charges, gender, day):
        person = ("P1", "Ann", "Example", None, None, None, gender, "1/2/1980", "here", day, "hos-a")
        rows = spark.createDataFrame(charges, CHARGE)
        return {("hos-a", "dbo.patients"): spark.createDataFrame([person], PERSON), ("hos-b", "dbo.patients"): empty,
                ("hos-a", "dbo.transactions"): rows, ("hos-b", "dbo.transactions"): rows.filter(F.lit(False))}

    old = "6/1/2024"
    start = [charge("T1", old), charge("T2", old, claim="C2"), charge("T3", old, claim="C3"), charge("T4", old, claim=None, patient="P9")]
    shown = figures(D.load_and_report(spark, lake, sources(start, "F", old), departments, audit, FIRST))
    assert shown == computed_anew(lake)
    assert shown["kpi_overview", "", "", "total_claims"] == 3 and shown["gender_by_department", "Surgery", "F", "Count"] == 3

    new = "7/2/2024"
    changed = [charge("T1", new, amount=80.0), charge("T2", new, claim="C1", paid=100.0, paid_on="1/20/2024"),
               charge("T3", new, claim="C3", visit="soon"), charge("T5", new, claim="C5")]
    L.scheduled_load(spark, lake, sources(changed, "F", old), audit, SECOND, L.emr_config(*D.LOADED_TABLES))
    shown = figures(D.load_and_report(spark, lake, sources(changed, "F", old), departments, audit, SECOND))
    assert shown == computed_anew(lake)

    later = [charge("T3", "1/12/2025", claim="C3", visit=None), charge("T5", "1/12/2025", claim="C1")]
    shown = figures(D.load_and_report(spark, lake, sources(later, "M", "1/12/2025"), departments, audit, THIRD, as_of=dt.date(2024, 2, 1)))
    assert shown == computed_anew(lake, dt.date(2024, 2, 1))
    assert ("gender_by_department", "Surgery", "F", "Count") not in shown
    assert shown["kpi_overview", "", "", "total_claims"] == 1


def test_changes_are_read_without_the_unchanged_rows(spark, sf0001):
    lake, config = Lake.fresh(spark, "test_reads"), L.emr_config("transactions")
    audit, now = L.empty_audit_log(spark, lake), L.site_sources(spark, sf0001, config)
    then = {key: rows.filter(parse_date("ModifiedDate") < FIRST.date()) for key, rows in now.items()}
    L.scheduled_load(spark, lake, then, audit, FIRST, config)
    L.scheduled_load(spark, lake, now, audit, SECOND, config)
    history = lake.history("silver", "transactions")
    changes = history.changes(after=1)
    assert all("v=2/_part=opened" in f or "v=2/_part=closed" in f for f in changes.inputFiles())
    rows = history.read()
    opened, closed = rows.filter("audit_insertdate > '2024-12-31'").count(), rows.filter("NOT is_current").count()
    assert {r.change: r["count"] for r in changes.groupBy("change").count().collect()} == {k: v for k, v in ((1, opened), (-1, closed)) if v}
