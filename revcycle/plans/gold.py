"""Gold layer: the star schema the reports read.

One fact (billing transactions) and six dimensions, each built from current,
clean silver rows. Foreign keys of the fact are built, not checked; use
``orphan_fact_keys`` to measure how many do not resolve.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.dates import timestamp_lit
from revcycle.functions.keys import provider_key, qualify_key
from revcycle.operators.history import first_load
from revcycle.operators.quality import current_clean
from revcycle.plans import entities as E
from revcycle.plans import silver as S
from revcycle.sources import codesets
from revcycle.sources.scans import scan_table
from revcycle.sources.tables import Lake

GOLD_TABLES = ("dim_patient", "dim_provider", "dim_department", "dim_cpt_code", "dim_icd", "dim_npi",
               "fact_transactions")


def dim_patient(silver_patients: DataFrame) -> DataFrame:
    """Current, clean patients. SSN and address pass through unmasked."""
    return current_clean(silver_patients).select(
        F.col("Patient_Key").alias("patient_key"), F.col("SRC_PatientID").alias("src_patientid"),
        F.col("FirstName").alias("firstname"), F.col("LastName").alias("lastname"),
        F.col("MiddleName").alias("middlename"), F.col("SSN").alias("ssn"),
        F.col("PhoneNumber").alias("phonenumber"), F.col("Gender").alias("gender"),
        F.col("DOB").alias("dob"), F.col("Address").alias("address"), "Datasource")


def dim_provider(silver_providers: DataFrame) -> DataFrame:
    """Clean providers with site-qualified department keys; Specialization is
    dropped, so rows may repeat."""
    return current_clean(silver_providers, current=None).select(
        "ProviderID", "FirstName", "LastName",
        qualify_key("DeptID", "Datasource").alias("DeptID"), "NPI", "Datasource")


def dim_department(silver_departments: DataFrame) -> DataFrame:
    """Distinct clean departments; names compared exactly."""
    return current_clean(silver_departments, current=None).select(
        "Dept_Id", "SRC_Dept_Id", "Name", F.col("Datasource").alias("datasource")).distinct()


def dim_cpt_code(silver_cpt: DataFrame, at) -> DataFrame:
    return current_clean(silver_cpt).select(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
        timestamp_lit(at).alias("refreshed_at"))


def dim_icd(silver_icd: DataFrame, at) -> DataFrame:
    return (silver_icd.filter(F.col("is_current_flag"))
            .select("icd_code", "icd_code_type", "code_description").distinct()
            .withColumn("refreshed_at", timestamp_lit(at)))


def dim_npi(silver_npi: DataFrame, at) -> DataFrame:
    return silver_npi.filter(F.col("is_current_flag")).select(
        "npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated",
        timestamp_lit(at).alias("refreshed_at"))


def fact_transactions(silver_transactions: DataFrame, at) -> DataFrame:
    """One row per current, clean transaction with keys to the dimensions."""
    return current_clean(silver_transactions).select(
        "TransactionID", "SRC_TransactionID", "EncounterID",
        qualify_key("PatientID", "Datasource").alias("FK_PatientID"),
        provider_key("ProviderID", "Datasource").alias("FK_ProviderID"),
        qualify_key("DeptID", "Datasource").alias("FK_DeptID"),
        "ICDCode",
        F.col("ProcedureCode").cast("string").alias("ProcedureCode"),
        "VisitType", "ServiceDate", "PaidDate", "Amount", "PaidAmount", "AmountType", "ClaimID",
        "Datasource", timestamp_lit(at).alias("refreshed_at"))


# ------------------------------------------------- first-load silver inputs
# The gold jobs below build silver in memory from the raw extracts (a first
# load at ``at``) and publish gold from it, one query plan per table.

def first_load_patients(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    return first_load(E.conform_patients(scan_table(spark, source_dir, "patients_hosa"),
                                         scan_table(spark, source_dir, "patients_hosb")),
                      E.PATIENTS_HISTORY, at)


def first_load_transactions(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    return first_load(E.conform_transactions(scan_table(spark, source_dir, "transactions")),
                      E.TRANSACTIONS_HISTORY, at)


def first_load_encounters(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    return first_load(E.conform_encounters(scan_table(spark, source_dir, "encounters")),
                      E.ENCOUNTERS_HISTORY, at)


def first_load_claims(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    return first_load(E.conform_claims(E.tag_claims(scan_table(spark, source_dir, "claims"))),
                      E.CLAIMS_HISTORY, at)


def first_load_cpt(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    return first_load(E.conform_cpt(scan_table(spark, source_dir, "cpt_codes")), E.CPT_HISTORY, at)


def first_load_npi(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    extract = codesets.npi_extract(scan_table(spark, source_dir, "npi_searches"),
                                   scan_table(spark, source_dir, "npi_details"), at).drop("refreshed_at")
    return first_load(extract, E.NPI_HISTORY, at)


def first_load_icd(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT) -> DataFrame:
    return S.build_silver_icd(codesets.icd_leaf_codes(scan_table(spark, source_dir, "icd_nodes"), at))


def silver_departments_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.conform_departments(scan_table(spark, source_dir, "departments"))


def silver_providers_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.conform_providers(scan_table(spark, source_dir, "providers"))


def _publish(spark: SparkSession, name: str, df: DataFrame, lake: Lake | None) -> DataFrame:
    if lake is None:
        lake = Lake.fresh(spark, name)
    table = lake.snapshot("gold", name)
    table.write(df)
    return table.read()


def gold_dim_patient(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current, clean patients published as the patient dimension."""
    return _publish(spark, "dim_patient", dim_patient(first_load_patients(spark, source_dir)), lake)


def gold_dim_provider(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean providers with site-qualified department keys."""
    return _publish(spark, "dim_provider", dim_provider(silver_providers_of(spark, source_dir)), lake)


def gold_dim_department(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct clean departments."""
    return _publish(spark, "dim_department", dim_department(silver_departments_of(spark, source_dir)), lake)


def gold_dim_cpt_code(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current, clean procedure codes."""
    return _publish(spark, "dim_cpt_code", dim_cpt_code(first_load_cpt(spark, source_dir), S.FIRST_LOAD_AT), lake)


def gold_dim_icd(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Distinct current diagnosis codes, written to the gold table."""
    return _publish(spark, "dim_icd", dim_icd(first_load_icd(spark, source_dir), S.FIRST_LOAD_AT), lake)


def gold_dim_npi(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Current registry providers."""
    return _publish(spark, "dim_npi", dim_npi(first_load_npi(spark, source_dir), S.FIRST_LOAD_AT), lake)


def gold_fact_transactions(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """One fact row per current, clean transaction."""
    return _publish(spark, "fact_transactions",
                    fact_transactions(first_load_transactions(spark, source_dir), S.FIRST_LOAD_AT), lake)


def _run_concurrently(tasks: dict, workers: int) -> dict:
    """Run independent Spark jobs from a thread pool so they share the cluster;
    the first failure is raised after all tasks finish."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def refresh_gold(lake: Lake, silver: dict[str, DataFrame], at, workers: int = 4) -> DataFrame:
    """Rebuild all seven gold tables from silver, with one ``refreshed_at``,
    and report each table's row count after the run.

    The tables are independent, so their writes run as concurrent Spark jobs.
    Each table is written as a new version; a failed write leaves that table's
    previous version readable. Counts come from the written tables.
    """
    built = {
        "dim_patient": dim_patient(silver["patients"]),
        "dim_provider": dim_provider(silver["providers"]),
        "dim_department": dim_department(silver["departments"]),
        "dim_cpt_code": dim_cpt_code(silver["cptcodes"], at),
        "dim_icd": dim_icd(silver["icd_codes"], at),
        "dim_npi": dim_npi(silver["npi_extract"], at),
        "fact_transactions": fact_transactions(silver["transactions"], at),
    }
    _run_concurrently({name: (lambda n=name: lake.snapshot("gold", n).write(built[n])) for name in GOLD_TABLES},
                      workers)
    sizes = None
    for name in GOLD_TABLES:
        size = lake.snapshot("gold", name).read().agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    return sizes


def gold_refresh(spark: SparkSession, source_dir: str, at=S.FIRST_LOAD_AT, lake: Lake | None = None,
                 workers: int = 4) -> DataFrame:
    """First load of silver from the raw extracts (independent loads run
    concurrently), then the whole star schema."""
    lake = lake if lake is not None else Lake.fresh(spark, "gold_refresh")
    silver = _run_concurrently({
        "patients": lambda: S.silver_patients(spark, source_dir, at, lake=lake),
        "transactions": lambda: S.silver_transactions(spark, source_dir, at, lake=lake),
        "cptcodes": lambda: S.silver_cpt_codes(spark, source_dir, at, lake=lake),
        "npi_extract": lambda: S.silver_npi(spark, source_dir, at, lake=lake),
        "icd_codes": lambda: S.silver_icd_codes(spark, source_dir, at, lake=lake),
        "departments": lambda: S.silver_departments(spark, source_dir, lake=lake),
        "providers": lambda: S.silver_providers(spark, source_dir, lake=lake),
    }, workers)
    return refresh_gold(lake, silver, at, workers)
