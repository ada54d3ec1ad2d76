"""Financial reports over the star schema.

``reporting_table`` joins the fact with department names and patient gender;
every report is then one aggregation over it (or over the fact or silver
transactions). Money sums are exact ``decimal(20,2)`` sums, so report totals
reconcile with each other: the monthly sums add up to the headline totals.
Receivable measures (outstanding amount, days in receivables, aging bucket)
are defined here: outstanding = charge - paid, not clamped; days run from
service to payment, or to the as-of date while unpaid.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from revcycle.functions.dates import date_lit, month_label
from revcycle.functions.money import MONEY, format_currency, money, money_sum
from revcycle.operators.joins import broadcast_if_small
from revcycle.operators.quality import current_clean
from revcycle.operators.ranking import competition_rank, top_k, top_k_per_group
from revcycle.plans import gold as G
from revcycle.sources.tables import Lake

AS_OF = _dt.date(2024, 12, 31)
# Aging bucket labels with the largest day count each holds; beyond the last
# bound a row is in OVER_LAST_BUCKET.
AGING_BUCKETS = (("0-30", 30), ("31-60", 60), ("61-90", 90))
OVER_LAST_BUCKET = ">90"


def reporting_table(fact: DataFrame, departments: DataFrame, patients: DataFrame) -> DataFrame:
    """Fact rows with their department name and patient gender (NULL when the
    key does not resolve); one output row per fact row.

    A department id with two clean names (a source data error) takes the
    greatest name, so the join can never multiply fact rows. The department
    lookup is small by nature and broadcast after a size check; the patient
    lookup grows with the data and is joined by key (adaptive execution may
    still broadcast it, or split a skewed patient's partition)."""
    dept = broadcast_if_small(departments.groupBy("Dept_Id").agg(F.max("Name").alias("Department_Name")))
    pat = (patients.filter(F.col("patient_key").isNotNull())
           .groupBy("patient_key").agg(F.max("gender").alias("Patient_Gender")))
    f = fact.select("TransactionID", "ClaimID", "ServiceDate", "PaidDate",
                    F.col("Amount").alias("Charge_Amount"), F.col("PaidAmount").alias("Paid_Amount"),
                    "ProcedureCode", "VisitType", "AmountType", "Datasource", "FK_DeptID", "FK_PatientID")
    j = (f.join(dept, f["FK_DeptID"] == dept["Dept_Id"], "left")
          .join(pat, f["FK_PatientID"] == pat["patient_key"], "left"))
    return j.select("TransactionID", "ClaimID", "ServiceDate", "PaidDate", "Charge_Amount", "Paid_Amount",
                    "ProcedureCode", "VisitType", "AmountType", "Department_Name", "Patient_Gender",
                    "Datasource")


def outstanding(rep: DataFrame):
    return money("Charge_Amount") - money("Paid_Amount")


def days_in_ar(as_of=AS_OF):
    return F.datediff(F.coalesce(F.col("PaidDate"), date_lit(as_of)), F.col("ServiceDate")).cast("int")


def aging_bucket(days) -> F.Column:
    expr = None
    for label, upper in AGING_BUCKETS:
        cond = days <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(days.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(OVER_LAST_BUCKET)))


def with_ar_measures(rep: DataFrame, as_of=AS_OF) -> DataFrame:
    days = days_in_ar(as_of)
    return (rep.withColumn("Outstanding_Amount", outstanding(rep).cast(MONEY))
               .withColumn("Days_in_AR", days)
               .withColumn("AR_Bucket", aging_bucket(F.col("Days_in_AR"))))


def ar_measures_of(rep: DataFrame, as_of=AS_OF) -> DataFrame:
    return with_ar_measures(rep, as_of).select("TransactionID", "Outstanding_Amount", "Days_in_AR", "AR_Bucket")


def kpi_overview_of(rep: DataFrame) -> DataFrame:
    return rep.agg(
        money_sum(money("Charge_Amount")).alias("total_charges"),
        money_sum(money("Paid_Amount")).alias("total_paid"),
        money_sum(outstanding(rep)).alias("total_outstanding"),
        F.countDistinct("ClaimID").cast("bigint").alias("total_claims"))


def kpi_overview_display_of(rep: DataFrame) -> DataFrame:
    k = kpi_overview_of(rep)
    return k.select(format_currency("total_charges").alias("total_charges"),
                    format_currency("total_paid").alias("total_paid"),
                    format_currency("total_outstanding").alias("total_outstanding"),
                    F.col("total_claims").cast("string").alias("total_claims"))


def _three_sums(rep: DataFrame, charge="Charge_Amount", paid="Paid_Amount", out="Outstanding_Amount"):
    return [money_sum(money("Charge_Amount")).alias(charge), money_sum(money("Paid_Amount")).alias(paid),
            money_sum(outstanding(rep)).alias(out)]


def monthly_revenue_of(rep: DataFrame) -> DataFrame:
    month = F.coalesce(month_label("ServiceDate"), F.lit("NaT"))
    return rep.groupBy(month.alias("Month")).agg(*_three_sums(rep)).orderBy("Month")


def ar_aging_of(rep: DataFrame, as_of=AS_OF) -> DataFrame:
    m = with_ar_measures(rep, as_of).filter(F.col("AR_Bucket").isNotNull())
    return (m.groupBy("AR_Bucket")
             .agg(F.avg(F.col("Days_in_AR").cast("double")).alias("Days_in_AR"),
                  F.count(F.lit(1)).cast("bigint").alias("rows"))
             .orderBy("AR_Bucket"))


def pct_ar_over_90_of(rep: DataFrame, as_of=AS_OF) -> DataFrame:
    m = with_ar_measures(rep, as_of)
    old = money_sum(F.when(F.col("Days_in_AR") > 90, F.col("Outstanding_Amount")))
    total = money_sum(F.col("Outstanding_Amount"))
    return m.agg(F.when(total == 0, F.lit(None).cast("double"))
                  .otherwise(F.lit(100.0) * old.cast("double") / total.cast("double")).alias("pct"))


def outstanding_by_department_of(rep: DataFrame) -> DataFrame:
    return (rep.filter(F.col("Department_Name").isNotNull())
               .groupBy("Department_Name").agg(money_sum(outstanding(rep)).alias("Outstanding_Amount"))
               .orderBy(F.col("Outstanding_Amount").desc(), "Department_Name"))


def top_procedures_of(rep: DataFrame, k: int = 10) -> DataFrame:
    sums = (rep.filter(F.col("ProcedureCode").isNotNull())
               .groupBy("ProcedureCode").agg(money_sum(money("Charge_Amount")).alias("Charge_Amount")))
    return largest_procedures(sums, k)


def largest_procedures(sums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest of one ``Charge_Amount`` per ``ProcedureCode``."""
    ranked = top_k(sums, [F.col("Charge_Amount").desc(), F.col("ProcedureCode").asc()], k)
    return ranked.select("rank", "ProcedureCode", "Charge_Amount").orderBy("rank")


def gender_by_department_of(rep: DataFrame) -> DataFrame:
    return (rep.filter(F.col("Department_Name").isNotNull() & F.col("Patient_Gender").isNotNull())
               .groupBy("Department_Name", "Patient_Gender")
               .agg(F.count(F.lit(1)).cast("bigint").alias("Count"))
               .orderBy("Department_Name", "Patient_Gender"))


def payment_mix_of(rep: DataFrame) -> DataFrame:
    by_type = (rep.filter(F.col("AmountType").isNotNull())
                  .groupBy("AmountType").agg(money_sum(money("Paid_Amount")).alias("Paid_Amount")))
    return payment_shares(by_type)


def payment_shares(by_type: DataFrame) -> DataFrame:
    """One ``Paid_Amount`` per ``AmountType`` with its share of them all."""
    # The types are few; the total is a window over the aggregated rows.
    total = F.sum("Paid_Amount").over(Window.partitionBy())
    return (by_type.withColumn("share", F.when(total == 0, F.lit(None).cast("double"))
                                         .otherwise(F.col("Paid_Amount").cast("double") / total.cast("double")))
                   .orderBy("AmountType"))


def visit_type_financials_of(rep: DataFrame) -> DataFrame:
    return (rep.filter(F.col("VisitType").isNotNull())
               .groupBy("VisitType").agg(*_three_sums(rep)).orderBy("VisitType"))


def ar_aging_by_department_of(rep: DataFrame, as_of=AS_OF) -> DataFrame:
    m = with_ar_measures(rep, as_of).filter(F.col("Department_Name").isNotNull() & F.col("AR_Bucket").isNotNull())
    return (m.groupBy("Department_Name", "AR_Bucket")
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  money_sum(F.col("Outstanding_Amount")).alias("Outstanding_Amount")))


def collection_rate_by_department_of(rep: DataFrame) -> DataFrame:
    g = (rep.filter(F.col("Department_Name").isNotNull()).groupBy("Department_Name")
            .agg(money_sum(money("Charge_Amount")).alias("charge"), money_sum(money("Paid_Amount")).alias("paid")))
    return g.withColumn("rate", F.when(F.col("charge") == 0, F.lit(None).cast("double"))
                                 .otherwise(F.col("paid").cast("double") / F.col("charge").cast("double")))


def top_procedures_by_department_of(rep: DataFrame, k: int = 5) -> DataFrame:
    sums = (rep.filter(F.col("Department_Name").isNotNull() & F.col("ProcedureCode").isNotNull())
               .groupBy("Department_Name", "ProcedureCode")
               .agg(money_sum(money("Charge_Amount")).alias("charge")))
    ranked = top_k_per_group(sums, ["Department_Name"], [F.col("charge").desc(), F.col("ProcedureCode").asc()], k)
    return ranked.select("Department_Name", "rank", "ProcedureCode", "charge")


def month_end_ar_balance_of(rep: DataFrame, first=_dt.date(2023, 1, 31), last=_dt.date(2024, 12, 31)) -> DataFrame:
    """Receivables balance at each month end from ``first`` to ``last``.

    Instead of pairing every row with every month end, each row contributes
    two events: its charge (and one open line) from the month end of its
    service date, and minus its payment (and minus the open line) from the
    month end of its payment, but not before its service month. Events are
    summed per month end and accumulated over the month-end calendar, so the
    work is one pass over the rows plus a few dozen calendar rows.
    """
    first_d, last_d = date_lit(first), date_lit(last)
    svc = F.greatest(F.last_day("ServiceDate"), first_d)
    paid_at = F.greatest(F.last_day("PaidDate"), svc)
    rows = rep.filter(F.col("ServiceDate").isNotNull())
    ev_charge = rows.select(svc.alias("month_end"), money("Charge_Amount").alias("amount"),
                            F.lit(1).cast("bigint").alias("lines"))
    # From its payment month a row's term is charge - paid, which is NULL
    # (ignored) when either amount is NULL: the payment event then takes back
    # the charge it added instead.
    charge, paid = money("Charge_Amount"), money("Paid_Amount")
    paid_amount = (F.when(charge.isNull(), F.lit(0).cast(MONEY))
                   .when(paid.isNull(), -charge).otherwise(-paid)).cast(MONEY)
    ev_paid = (rows.filter(F.col("PaidDate").isNotNull())
                   .select(paid_at.alias("month_end"), paid_amount.alias("amount"),
                           F.lit(-1).cast("bigint").alias("lines")))
    events = (ev_charge.unionByName(ev_paid).filter(F.col("month_end") <= last_d)
              .groupBy("month_end").agg(money_sum(F.col("amount")).alias("amount"),
                                        F.sum("lines").alias("lines")))
    spark = rep.sparkSession
    months = F.sequence(F.trunc(first_d, "month"), F.trunc(last_d, "month"), F.expr("interval 1 month"))
    calendar = spark.range(1).select(F.explode(months).alias("d"))
    calendar = calendar.select(F.last_day("d").alias("month_end"))
    w = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = calendar.join(F.broadcast(events), "month_end", "left")
    return j.select("month_end",
                    F.sum(F.coalesce("amount", F.lit(0).cast(MONEY))).over(w).cast(MONEY).alias("balance"),
                    F.sum(F.coalesce("lines", F.lit(0))).over(w).cast("bigint").alias("open_lines"))


# ---------------------------------------------------- reports over the fact

def provider_charge_ranking_of(fact: DataFrame) -> DataFrame:
    g = (fact.filter(F.col("FK_DeptID").isNotNull() & F.col("FK_ProviderID").isNotNull())
             .groupBy("FK_DeptID", "FK_ProviderID").agg(money_sum(money("Amount")).alias("charge")))
    return competition_rank(g, ["FK_DeptID"], "charge")


def approx_distinct_patients_by_month_of(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per service month estimated with HyperLogLog++
    sketches, which merge across partitions instead of shuffling every id."""
    return (fact.filter(F.col("ServiceDate").isNotNull() & F.col("FK_PatientID").isNotNull())
                .groupBy(month_label("ServiceDate").alias("month"))
                .agg(F.approx_count_distinct("FK_PatientID", rsd).cast("double").alias("patients")))


# ------------------------------------------ reports over silver transactions

def _paid_lags(silver_transactions: DataFrame) -> DataFrame:
    return (current_clean(silver_transactions)
            .filter(F.col("ServiceDate").isNotNull() & F.col("PaidDate").isNotNull() & F.col("PayorID").isNotNull())
            .select("PayorID", F.datediff("PaidDate", "ServiceDate").alias("lag")))


def days_to_payment_by_payor_of(silver_transactions: DataFrame) -> DataFrame:
    return (_paid_lags(silver_transactions).groupBy("PayorID")
            .agg(F.count(F.lit(1)).cast("bigint").alias("paid_lines"),
                 F.avg(F.col("lag").cast("double")).alias("mean_days"),
                 F.max("lag").cast("int").alias("max_days")))


def approx_payment_lag_quantiles_of(silver_transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of payment lag per payor from mergeable
    quantile sketches (rank error at most n / accuracy)."""
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (_paid_lags(silver_transactions).groupBy("PayorID")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
            .select("PayorID", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def revenue_by_line_of_business_month_of(silver_transactions: DataFrame) -> DataFrame:
    t = current_clean(silver_transactions).filter(F.col("ServiceDate").isNotNull()
                                                  & F.col("LineOfBusiness").isNotNull())
    return (t.groupBy(month_label("ServiceDate").alias("month"), "LineOfBusiness")
             .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                  money_sum(money("Amount")).alias("charge"), money_sum(money("PaidAmount")).alias("paid")))


def late_charge_report_of(silver_transactions: DataFrame, min_lag_days: int = 30) -> DataFrame:
    lag = F.datediff("SRC_InsertDate", "ServiceDate")
    t = (current_clean(silver_transactions)
         .filter(F.col("ServiceDate").isNotNull() & F.col("SRC_InsertDate").isNotNull() & (lag > min_lag_days)))
    return (t.groupBy("Datasource", month_label("SRC_InsertDate").alias("insert_month"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), money_sum(money("Amount")).alias("charge"),
                  F.max(lag).cast("int").alias("max_lag_days")))


# ------------------------------------------------------------ CSV extract

EXTRACT_SCHEMA = StructType([
    StructField("TransactionID", StringType()), StructField("ClaimID", StringType()),
    StructField("ServiceDate", DateType()), StructField("PaidDate", DateType()),
    StructField("Charge_Amount", DoubleType()), StructField("Paid_Amount", DoubleType()),
    StructField("ProcedureCode", StringType()), StructField("VisitType", StringType()),
    StructField("AmountType", StringType()), StructField("Department_Name", StringType()),
    StructField("Patient_Gender", StringType()), StructField("Datasource", StringType()),
    StructField("Outstanding_Amount", DoubleType()), StructField("Days_in_AR", IntegerType()),
    StructField("AR_Bucket", StringType()),
])
EXTRACT_DATE_FORMAT = "M/d/yyyy"
# NULL is written as \N (the usual marker of Hive and PostgreSQL text files)
# so that an empty string, written as "", stays distinct from NULL.
EXTRACT_NULL = "\\N"
_CSV_OPTIONS = {"header": True, "dateFormat": EXTRACT_DATE_FORMAT, "quote": '"', "escape": '"',
                "nullValue": EXTRACT_NULL}


def extract_rows(rep: DataFrame, as_of=AS_OF) -> DataFrame:
    """Report rows with their receivable measures, in extract column order."""
    m = with_ar_measures(rep, as_of).withColumn("Outstanding_Amount", F.col("Outstanding_Amount").cast("double"))
    return m.select(*EXTRACT_SCHEMA.names)


def write_extract(rows: DataFrame, path: str) -> None:
    """One headered CSV folder. Fields with commas, quotes or line breaks are
    quoted; NULL is written as ``\\N`` and an empty string as ``""``, so both
    survive a read (the text ``\\N`` itself would read back as NULL)."""
    w = (rows.write.mode("overwrite").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    for k, v in _CSV_OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    r = spark.read.schema(EXTRACT_SCHEMA).option("multiLine", True).option("mode", "FAILFAST")
    for k, v in _CSV_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)


# --------------------------------------------------------------- dashboard

DASHBOARD = {
    "kpi_overview": kpi_overview_of, "monthly_revenue": monthly_revenue_of, "ar_aging": ar_aging_of,
    "outstanding_by_department": outstanding_by_department_of, "top_procedures": top_procedures_of,
    "gender_by_department": gender_by_department_of, "payment_mix": payment_mix_of,
    "visit_type_financials": visit_type_financials_of,
}


def published_report_rows(lake: Lake) -> DataFrame:
    """The report table from the gold tables that a refresh published in ``lake``."""
    return reporting_table(*[lake.snapshot("gold", name).read()
                             for name in ("fact_transactions", "dim_department", "dim_patient")])


def long_form(report: DataFrame, name: str) -> DataFrame:
    """One row per report row and number: the report's name, its first two
    text columns (empty where it has none), the number's column and value."""
    texts = [f.name for f in report.schema.fields if isinstance(f.dataType, StringType)]
    labels = [*map(F.col, texts), F.lit(""), F.lit("")]
    numbers = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
               for c in report.columns if c not in texts]
    return report.select(F.lit(name).alias("report"), labels[0].alias("label"), labels[1].alias("label2"),
                         F.inline(F.array(*numbers)))


# -------------------------------------------------------------------- jobs

def dashboard_from_gold(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the star schema, then all dashboard reports from the published tables alone."""
    lake = lake if lake is not None else Lake.fresh(spark, "dashboard")
    G.gold_refresh(spark, source_dir, lake=lake)
    rows = published_report_rows(lake)
    return reduce(DataFrame.unionByName, [long_form(report(rows), name) for name, report in DASHBOARD.items()])


def report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report table of a first load of the raw extracts."""
    fact = G.fact_transactions(G.first_load_transactions(spark, source_dir), G.S.FIRST_LOAD_AT)
    return reporting_table(fact, G.dim_department(G.silver_departments_of(spark, source_dir)),
                           G.dim_patient(G.first_load_patients(spark, source_dir)))


def fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.fact_transactions(G.first_load_transactions(spark, source_dir), G.S.FIRST_LOAD_AT)


def reporting_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with department name and patient gender."""
    return report_rows(spark, source_dir)


def ar_measures(spark, source_dir):
    """Outstanding amount, days in receivables and aging bucket per report row."""
    return ar_measures_of(report_rows(spark, source_dir))


def kpi_overview(spark, source_dir):
    """Headline totals: charged, paid, outstanding, distinct claims."""
    return kpi_overview_of(report_rows(spark, source_dir))


def kpi_overview_display(spark, source_dir):
    """Headline totals as dashboard currency text."""
    return kpi_overview_display_of(report_rows(spark, source_dir))


def monthly_revenue(spark, source_dir):
    """Charges, payments and outstanding per service month."""
    return monthly_revenue_of(report_rows(spark, source_dir))


def ar_aging(spark, source_dir):
    """Average days in receivables per aging bucket."""
    return ar_aging_of(report_rows(spark, source_dir))


def pct_ar_over_90(spark, source_dir):
    """Share of the outstanding amount more than 90 days old."""
    return pct_ar_over_90_of(report_rows(spark, source_dir))


def outstanding_by_department(spark, source_dir):
    """Outstanding balance per department name, largest first."""
    return outstanding_by_department_of(report_rows(spark, source_dir))


def top_procedures(spark, source_dir):
    """The ten procedure codes with the largest total charge."""
    return top_procedures_of(report_rows(spark, source_dir))


def gender_by_department(spark, source_dir):
    """Report rows per department and patient gender."""
    return gender_by_department_of(report_rows(spark, source_dir))


def payment_mix(spark, source_dir):
    """Paid amount per payment type and its share of all payments."""
    return payment_mix_of(report_rows(spark, source_dir))


def visit_type_financials(spark, source_dir):
    """Charges, payments and outstanding per visit type."""
    return visit_type_financials_of(report_rows(spark, source_dir))


def ar_aging_by_department(spark, source_dir):
    """Outstanding balance and rows per department and aging bucket."""
    return ar_aging_by_department_of(report_rows(spark, source_dir))


def collection_rate_by_department(spark, source_dir):
    """Paid share of charges per department."""
    return collection_rate_by_department_of(report_rows(spark, source_dir))


def top_procedures_by_department(spark, source_dir):
    """The five procedures with the largest charge in each department."""
    return top_procedures_by_department_of(report_rows(spark, source_dir))


def month_end_ar_balance(spark, source_dir):
    """Receivables balance at each month end of 2023 and 2024."""
    return month_end_ar_balance_of(report_rows(spark, source_dir))


def provider_charge_ranking(spark, source_dir):
    """Providers ranked by total charge within each department."""
    return provider_charge_ranking_of(fact_rows(spark, source_dir))


def approx_distinct_patients_by_month(spark, source_dir):
    """Estimated distinct patients billed per service month."""
    return approx_distinct_patients_by_month_of(fact_rows(spark, source_dir))


def days_to_payment_by_payor(spark, source_dir):
    """Mean and longest days from service to payment per payor."""
    return days_to_payment_by_payor_of(G.first_load_transactions(spark, source_dir))


def approx_payment_lag_quantiles(spark, source_dir):
    """Approximate median and 90th percentile payment lag per payor."""
    return approx_payment_lag_quantiles_of(G.first_load_transactions(spark, source_dir))


def revenue_by_line_of_business_month(spark, source_dir):
    """Charges and payments per service month and line of business."""
    return revenue_by_line_of_business_month_of(G.first_load_transactions(spark, source_dir))


def late_charge_report(spark, source_dir):
    """Charges entered more than 30 days after service, per site and entry month."""
    return late_charge_report_of(G.first_load_transactions(spark, source_dir))


def report_extract(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """The report table with receivable measures exported as a headered CSV
    folder and read back with its schema."""
    lake = lake if lake is not None else Lake.fresh(spark, "report_extract")
    path = lake.path("exports", "rcm_data")
    write_extract(extract_rows(report_rows(spark, source_dir)), path)
    return read_extract(spark, path)
