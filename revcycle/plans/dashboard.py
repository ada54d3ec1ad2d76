"""The dashboard's reports, brought up to date from the rows that each load changed.

Every report is a sum over report rows, so a changed charge is taken out of
the sums with its old values and put in with its new ones. Three tables under
``reports`` hold what that needs:

* ``totals``: one small row per figure (a month, a department, a procedure, ...).
* ``claims``: how many charges name each claim. It tells when a claim appears
  for the first time or goes with its last charge.
* ``patients``: how many charges each patient has per department. It moves a
  patient's charges when only the gender on record changes.

The last two grow with the data, so a load adds only its differences to them
(``load=<n>``) and looks up only the keys it touched.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.dates import date_lit, month_label
from revcycle.functions.money import MONEY, money, money_sum
from revcycle.operators.conform import union_by_name
from revcycle.plans import gold as G
from revcycle.plans import loads
from revcycle.plans import reports as R
from revcycle.sources.tables import Lake

LOADED_TABLES = ("patients", "transactions")
FIGURE = ("figure", "label", "label2")
SUMS = ("charge", "paid", "outstanding")


def _signed(build: Callable[[DataFrame], DataFrame], changes: DataFrame) -> DataFrame:
    """``build`` over added and closed rows apart, which keeps their ``change``."""
    return union_by_name(*[build(changes.filter(F.col("change") == sign)).withColumn("change", F.lit(sign)) for sign in (1, -1)])


def _figure(name: str, label: Column, when: Column | None = None) -> Column:
    """The key of the sum that a row belongs to; NULL without a label."""
    label = label.cast("string")
    known = label.isNotNull() if when is None else label.isNotNull() & when
    return F.when(known, F.struct(F.lit(name).alias("figure"), label.alias("label"), F.lit("").alias("label2")))


def sums_of_changes(facts: DataFrame) -> DataFrame:
    """What changed fact rows add to every sum, or take from it. Unpaid charges
    are summed by service date, so that they can age to any day later."""
    paid_on, served_on = F.col("PaidDate"), F.col("ServiceDate")
    days = F.datediff(paid_on, served_on)
    figures = F.array(
        _figure("all", F.lit("")),
        _figure("month", F.coalesce(month_label("ServiceDate"), F.lit("NaT"))),
        _figure("paid after", R.aging_bucket(days)),
        _figure("open since", served_on, when=paid_on.isNull()),
        _figure("department", F.col("FK_DeptID")),
        _figure("procedure", F.col("ProcedureCode")),
        _figure("payment type", F.col("AmountType")),
        _figure("visit type", F.col("VisitType")))
    charge, paid = money("Amount"), money("PaidAmount")
    rows = facts.select("change", charge.alias("charge"), paid.alias("paid"), (charge - paid).alias("outstanding"),
                        days.alias("days"), F.explode(F.filter(figures, lambda f: f.isNotNull())).alias("f"))
    signed = [money_sum(F.when(F.col("change") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in SUMS]
    return (rows.groupBy("f.figure", "f.label", "f.label2")
            .agg(F.sum("change").alias("rows"), *signed, F.coalesce(F.sum(F.col("days") * F.col("change")), F.lit(0)).alias("days")))


def _counts_only(rows: DataFrame) -> DataFrame:
    """Figures that only count, in the columns of ``totals``."""
    return rows.select(*FIGURE, F.col("rows").cast("bigint"), *[F.lit(0).cast(MONEY).alias(c) for c in SUMS],
                       F.lit(0).cast("bigint").alias("days"))


def _add_counts(lake: Lake, name: str, load: int, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store by how much the count of each key changed. Returns these
    differences and the counts of all earlier loads, still to be summed."""
    path = lake.path("reports", name)
    changed.write.mode("overwrite").parquet(f"{path}/load={load}")
    log = lake.spark.read.parquet(path)
    return log.filter(F.col("load") == load).drop("load"), log.filter(F.col("load") < load).drop("load")


def _counted(facts: DataFrame, *keys: str) -> DataFrame:
    """Change in the number of fact rows per key; keys with a NULL don't count."""
    return facts.dropna(subset=list(keys)).groupBy(*keys).agg(F.sum("change").alias("rows")).filter("rows != 0")


def change_in_claims(lake: Lake, load: int, facts: DataFrame) -> DataFrame:
    """By how much the number of distinct claims changes."""
    now, before = _add_counts(lake, "claims", load, _counted(facts, "ClaimID"))
    touched = before.join(now, "ClaimID", "left_semi").groupBy("ClaimID").agg(F.sum("rows").alias("earlier"))
    known = F.coalesce("earlier", F.lit(0))
    return (now.join(touched, "ClaimID", "left")
            .agg(F.coalesce(F.sum((known + F.col("rows") > 0).cast("int") - (known > 0).cast("int")), F.lit(0)).alias("rows"))
            .select(F.lit("claims").alias("figure"), F.lit("").alias("label"), F.lit("").alias("label2"), "rows"))


def change_in_genders(lake: Lake, load: int, facts: DataFrame, patients: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """By how much the number of charges per department and gender changes:
    changed charges count for the gender now on record, and the earlier charges
    of changed patients (``patients``) move from the old gender to the new one."""
    now, before = _add_counts(lake, "patients", load, _counted(facts, "FK_PatientID", "FK_DeptID"))
    charges = now.join(dim_patient, F.col("FK_PatientID") == F.col("patient_key")).select("FK_DeptID", "gender", "rows")
    moved = (before.join(patients, F.col("FK_PatientID") == F.col("patient_key"))
             .select("FK_DeptID", "gender", (F.col("rows") * F.col("change")).alias("rows")))
    return (charges.unionByName(moved).filter("gender IS NOT NULL").groupBy("FK_DeptID", "gender").agg(F.sum("rows").alias("rows"))
            .select(F.lit("gender").alias("figure"), F.col("FK_DeptID").alias("label"), F.col("gender").alias("label2"), "rows"))


def update_totals(lake: Lake, at) -> DataFrame:
    """Bring ``totals`` up to the newest silver history and return them. The
    gold patient dimension must be of the same moment.

    The silver versions that the sums reflect are stored among them (figure
    ``silver version``), so a run that stops halfway is simply repeated, and
    loads that were missed are made up for."""
    spark, table = lake.spark, lake.snapshot("reports", "totals")
    load = (table.latest() or 0) + 1
    seen = {}
    if load > 1:
        seen = {r.label: r.rows for r in table.read().filter("figure = 'silver version'").collect()}  # one row per table
    history = {name: lake.history("silver", name) for name in LOADED_TABLES}
    newest = {name: h.latest() or 0 for name, h in history.items()}
    facts = _signed(lambda rows: G.fact_transactions(rows, at), history["transactions"].changes(seen.get("transactions", 0)))
    patients = _signed(G.dim_patient, history["patients"].changes(seen.get("patients", 0)))
    versions = spark.createDataFrame([("silver version", name, "", newest[name] - seen.get(name, 0)) for name in LOADED_TABLES],
                                     "figure string, label string, label2 string, rows bigint")
    parts = [sums_of_changes(facts), *map(_counts_only, (
        versions, change_in_claims(lake, load, facts),
        change_in_genders(lake, load, facts, patients, lake.snapshot("gold", "dim_patient").read())))]
    if load > 1:
        parts.append(table.read())
    summed = (union_by_name(*parts).groupBy(*FIGURE)
              .agg(F.sum("rows").alias("rows"), *[money_sum(c).alias(c) for c in SUMS], F.sum("days").alias("days")))
    table.write_version(summed.filter("rows != 0"), load)
    return table.read()


def reports_from_totals(totals: DataFrame, departments: DataFrame, as_of=R.AS_OF) -> dict[str, DataFrame]:
    """The dashboard's reports, in the columns of the functions in ``reports``."""
    def figure(name: str) -> DataFrame:
        return totals.filter(F.col("figure") == name)

    def three_sums(name: str, label: str) -> DataFrame:
        return figure(name).select(F.col("label").alias(label), F.col("charge").alias("Charge_Amount"),
                                   F.col("paid").alias("Paid_Amount"), F.col("outstanding").alias("Outstanding_Amount"))

    names = departments.groupBy("Dept_Id").agg(F.max("Name").alias("Department_Name")).filter("Department_Name IS NOT NULL")

    def by_department(name: str) -> DataFrame:
        return figure(name).join(names, F.col("label") == F.col("Dept_Id"))

    total = totals.filter(F.col("figure").isin("all", "claims"))
    claims = F.sum(F.when(F.col("figure") == "claims", F.col("rows")))
    waited = F.datediff(date_lit(as_of), F.col("label").cast("date"))
    ages = figure("paid after").select(F.col("label").alias("AR_Bucket"), "days", "rows").unionByName(
        figure("open since").select(R.aging_bucket(waited).alias("AR_Bucket"), (waited * F.col("rows")).alias("days"), "rows"))
    return {
        "kpi_overview": total.agg(money_sum("charge").alias("total_charges"), money_sum("paid").alias("total_paid"),
                                  money_sum("outstanding").alias("total_outstanding"),
                                  F.coalesce(claims, F.lit(0)).cast("bigint").alias("total_claims")),
        "monthly_revenue": three_sums("month", "Month"),
        "ar_aging": ages.groupBy("AR_Bucket").agg((F.sum("days") / F.sum("rows")).alias("Days_in_AR"), F.sum("rows").alias("rows")),
        "outstanding_by_department": by_department("department").groupBy("Department_Name").agg(
            money_sum("outstanding").alias("Outstanding_Amount")),
        "top_procedures": R.largest_procedures(three_sums("procedure", "ProcedureCode").select("ProcedureCode", "Charge_Amount")),
        "gender_by_department": by_department("gender").groupBy("Department_Name", F.col("label2").alias("Patient_Gender")).agg(
            F.sum("rows").alias("Count")),
        "payment_mix": R.payment_shares(three_sums("payment type", "AmountType").select("AmountType", "Paid_Amount")),
        "visit_type_financials": three_sums("visit type", "VisitType"),
    }


def publish_star(lake: Lake, departments: DataFrame, at) -> None:
    """Write the gold tables that the dashboard's reports rest on, from current silver rows."""
    def current(name: str) -> DataFrame:
        history = lake.history("silver", name)
        return history.current(history.read().schema)

    tables = {"fact_transactions": G.fact_transactions(current("transactions"), at),
              "dim_patient": G.dim_patient(current("patients")), "dim_department": G.dim_department(departments)}
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: lake.snapshot("gold", name).write(tables[name]), tables))


def load_and_report(spark: SparkSession, lake: Lake, sources: dict[tuple[str, str], DataFrame], departments: DataFrame,
                    audit_path: str, at, as_of=R.AS_OF) -> DataFrame:
    """One scheduled load of patients and transactions, the gold tables after
    it, and the dashboard's reports as of ``as_of`` in long form, stored as a
    new version of ``reports/dashboard``. ``departments`` are the silver ones."""
    loads.scheduled_load(spark, lake, sources, audit_path, at, loads.emr_config(*LOADED_TABLES))
    publish_star(lake, departments, at)
    reports = reports_from_totals(update_totals(lake, at), lake.snapshot("gold", "dim_department").read(), as_of)
    dashboard = lake.snapshot("reports", "dashboard")
    dashboard.write(reduce(DataFrame.unionByName, [R.long_form(report, name) for name, report in reports.items()]))
    return dashboard.read()


def moved_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every figure of two dashboards in long form with its value in each, NULL where it does not exist."""
    key = ["report", "label", "label2", "measure"]
    return (before.withColumnRenamed("value", "before")
            .join(after.withColumnRenamed("value", "after"), key, "full_outer").select(*key, "before", "after"))
