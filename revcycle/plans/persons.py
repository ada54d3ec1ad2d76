"""One id per person across both hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.operators.components import connected
from revcycle.plans import gold as G


def identity_groups(dim_patient: DataFrame) -> DataFrame:
    """What tells that two patient records are one person, as (``node``,
    ``group``) rows: the birth date with the nine digits of the SSN, and the
    birth date with first and last name. Case, outer spaces and the separators
    of an SSN don't matter; accents do. A part that is missing, blank or no
    full SSN gives no group."""
    ssn = F.regexp_replace("ssn", "[- ]", "")
    first, last = F.lower(F.trim("firstname")), F.lower(F.trim("lastname"))
    by_ssn = F.when(ssn.rlike("^[0-9]{9}$"), F.struct(F.col("dob"), ssn.alias("a"), F.lit("").alias("b")))
    by_name = F.when((first != "") & (last != ""), F.struct(F.col("dob"), first.alias("a"), last.alias("b")))
    return (dim_patient.filter(F.col("dob").isNotNull())
            .select(F.col("patient_key").alias("node"), F.explode(F.array(by_ssn, by_name)).alias("group"))
            .filter("group IS NOT NULL"))


def patient_master_index_of(dim_patient: DataFrame) -> DataFrame:
    """Every patient record with its ``person_id``, the smallest patient key of
    that person, and the number of ``records`` the person has. Matching carries
    over: records that only a third one links are one person too."""
    roots = connected(identity_groups(dim_patient)).withColumnRenamed("node", "patient_key")
    persons = dim_patient.select("patient_key").join(roots, "patient_key", "left")
    persons = persons.select("patient_key", F.coalesce("root", "patient_key").alias("person_id"))
    sizes = roots.groupBy(F.col("root").alias("person_id")).agg(F.count(F.lit(1)).alias("records"))
    return persons.join(sizes, "person_id", "left").select("patient_key", "person_id", F.coalesce("records", F.lit(1)).cast("bigint").alias("records"))


def patient_master_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """One id per person over the current, clean patients of both hospitals."""
    return patient_master_index_of(G.dim_patient(G.first_load_patients(spark, source_dir)))
