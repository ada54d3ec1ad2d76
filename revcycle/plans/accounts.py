"""Patient accounts: monthly statements, how fast charges turn into cash, and
charges with the patient record of their day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import date_lit, month_label, utc_date
from revcycle.functions.keys import qualify_key
from revcycle.functions.money import MONEY, money, money_sum
from revcycle.operators.history import collapse_keyed
from revcycle.operators.quality import current_clean
from revcycle.plans import entities as E
from revcycle.plans import gold as G
from revcycle.sources.scans import scan_table

# Last day that statements and collection curves cover.
CLOSED_ON = _dt.date(2024, 12, 31)


def month_number(day: Column) -> Column:
    """Months since the year 0, so that months can be counted."""
    return F.year(day) * 12 + F.month(day) - 1


def month_of_number(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def patient_statements_of(silver_transactions: DataFrame, closed_on: _dt.date = CLOSED_ON) -> DataFrame:
    """One row per patient account and month with its opening balance, what was
    charged and paid, and its closing balance.

    Amounts are summed per account and month before accounts are put in order,
    so an account of any size needs no more than a row per month there. A month
    without movement follows from the one before it."""
    served = month_number(F.coalesce("ServiceDate", "SRC_InsertDate"))
    nothing = F.lit(0).cast(MONEY)
    moves = F.array(
        F.struct(served.alias("month"), money("Amount").alias("charged"), nothing.alias("paid")),
        F.struct(F.coalesce(month_number(F.col("PaidDate")), served).alias("month"), nothing.alias("charged"), money("PaidAmount").alias("paid")))
    last = closed_on.year * 12 + closed_on.month - 1
    months = (current_clean(silver_transactions)
              .select(qualify_key("PatientID", "Datasource").alias("patient_key"), F.inline(moves))
              .filter(F.col("month") <= last).groupBy("patient_key", "month")
              .agg(money_sum("charged").alias("charged"), money_sum("paid").alias("paid")))
    account = Window.partitionBy("patient_key").orderBy("month")
    balance = F.sum(F.col("charged") - F.col("paid")).over(account.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
    until = F.coalesce(F.lead("month").over(account) - 1, F.lit(last))
    moved = F.col("shown") == F.col("month")
    rows = (months.select("*", balance.alias("closing"), until.alias("until"))
            .select("*", F.explode(F.sequence("month", "until")).alias("shown"))
            .select("patient_key", month_of_number(F.col("shown")).alias("month"),
                    F.when(moved, F.col("closing") - F.col("charged") + F.col("paid")).otherwise(F.col("closing")).cast(MONEY).alias("opening"),
                    F.when(moved, F.col("charged")).otherwise(nothing).alias("charged"),
                    F.when(moved, F.col("paid")).otherwise(nothing).alias("paid"), "closing"))
    return rows.filter("opening != 0 OR charged != 0 OR paid != 0")


def collection_curve_of(fact: DataFrame, closed_on: _dt.date = CLOSED_ON) -> DataFrame:
    """Per month of service and per month since then (``age``): what was paid at
    that age, what was collected up to it, and its share of the month's charges.
    Payments before the month of service count at age 0."""
    end, served = date_lit(closed_on), month_number(F.col("ServiceDate"))
    age = F.when(F.col("PaidDate") <= end, F.greatest(month_number(F.col("PaidDate")) - served, F.lit(0)))
    per_age = (fact.filter(F.col("ServiceDate") <= end)
               .groupBy(month_label("ServiceDate").alias("month"), (month_number(end) - served).alias("last_age"), age.alias("paid_age"))
               .agg(money_sum(money("Amount")).alias("charge"), money_sum(money("PaidAmount")).alias("paid")))
    # From here on a month has at most one row per age.
    known = F.collect_list(F.when(F.col("paid_age").isNotNull(), F.struct("paid_age", "paid")))
    months = per_age.groupBy("month", "last_age").agg(money_sum("charge").alias("charge"), F.map_from_entries(known).alias("paid_at"))
    rows = (months.select("month", "charge", "paid_at", F.explode(F.sequence(F.lit(0), F.col("last_age"))).alias("age"))
            .select("month", "age", "charge", F.coalesce(F.try_element_at("paid_at", F.col("age")), F.lit(0)).cast(MONEY).alias("paid")))
    collected = F.sum("paid").over(Window.partitionBy("month").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
    share = F.when(F.col("charge") != 0, F.col("collected").cast("double") / F.col("charge").cast("double"))
    return rows.withColumn("collected", collected).withColumn("share", share)


def patient_periods(conformed_patients: DataFrame) -> DataFrame:
    """Every dated version of each patient with the days on which it held: from
    ``valid_from`` to before ``until`` (NULL: still). ``first`` marks the
    earliest one. Of versions of one day the last in the usual order counts."""
    dated = conformed_patients.withColumn("valid_from", utc_date("SRC_ModifiedDate")).filter("valid_from IS NOT NULL")
    versions = collapse_keyed(dated, E.PATIENTS_HISTORY, group=("valid_from",))
    in_order = Window.partitionBy("Patient_Key").orderBy("valid_from")
    return versions.select("Patient_Key", "LastName", "Address", "PhoneNumber", "valid_from", F.lead("valid_from").over(in_order).alias("until"),
                           F.lag("valid_from").over(in_order).isNull().alias("first"))


def charges_with_patient_of(fact: DataFrame, conformed_patients: DataFrame) -> DataFrame:
    """Every charge with the patient record that held on the day of service. A
    charge from before the first record takes that one and is ``backfilled``.

    Charges meet a patient's few versions in a join on the patient, which
    adaptive execution can split; they are never sorted per patient."""
    day = F.col("ServiceDate")
    held = (day.isNotNull() & (F.col("FK_PatientID") == F.col("Patient_Key")) & (F.col("first") | (day >= F.col("valid_from")))
            & (F.col("until").isNull() | (day < F.col("until"))))
    return (fact.select("TransactionID", "ServiceDate", "FK_PatientID").join(patient_periods(conformed_patients), held, "left")
            .select("TransactionID", "ServiceDate", "LastName", "Address", "PhoneNumber", "valid_from", (day < F.col("valid_from")).alias("backfilled")))


# -------------------------------------------------------------------- jobs

def patient_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly account statements of every patient up to December 2024."""
    return patient_statements_of(G.first_load_transactions(spark, source_dir))


def collection_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast each month's charges turned into cash by the end of 2024."""
    return collection_curve_of(G.fact_transactions(G.first_load_transactions(spark, source_dir), G.S.FIRST_LOAD_AT))


def charges_with_patient_at_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every charge with the patient's name, address and phone number on the day of service."""
    patients = E.conform_patients(scan_table(spark, source_dir, "patients_hosa"), scan_table(spark, source_dir, "patients_hosb"))
    return charges_with_patient_of(G.fact_transactions(G.first_load_transactions(spark, source_dir), G.S.FIRST_LOAD_AT), patients)
