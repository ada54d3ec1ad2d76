"""The common model: how each source becomes a silver entity.

Each ``conform_*`` function maps raw extract rows to silver columns (keys
qualified with the site, text dates parsed, quarantine flag set) without
touching history. Each ``*_HISTORY`` spec says how the entity is versioned.
In every versioned table the tracked set is every model column except the
key, including the quarantine flag and the source's own modified date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revcycle.functions.dates import iso_date, parse_date, parse_timestamp
from revcycle.functions.keys import qualify_key, site_from_path
from revcycle.operators.conform import normalize_headers, rename_columns, union_by_name
from revcycle.operators.history import HistorySpec
from revcycle.operators.quality import quarantine_flag


def _strict(df: DataFrame, strict: bool, key: str, parsed_required: tuple[str, ...]) -> DataFrame:
    """With ``strict``, also quarantine rows whose key is NULL (for example a
    claim from a file of no known site) or whose required date did not parse."""
    if not strict:
        return df
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (key, *parsed_required)])
    return df.withColumn("is_quarantined", F.col("is_quarantined") | bad)


def _spec(key, columns, latest_by=(), **kw) -> HistorySpec:
    return HistorySpec(key=key, columns=tuple(columns),
                       tracked=tuple(c for c in columns if c != key),
                       latest_by=tuple(latest_by), **kw)


# ---------------------------------------------------------------- patients

# Site B names its patient columns differently; this maps them to site A's.
SITE_B_PATIENT_COLUMNS = {
    "ID": "PatientID",
    "F_Name": "FirstName",
    "L_Name": "LastName",
    "M_Name": "MiddleName",
    "Updated_Date": "ModifiedDate",
}

PATIENT_COLUMNS = ("Patient_Key", "SRC_PatientID", "FirstName", "LastName", "MiddleName", "SSN",
                   "PhoneNumber", "Gender", "DOB", "Address", "SRC_ModifiedDate", "Datasource",
                   "is_quarantined")
PATIENTS_HISTORY = _spec("Patient_Key", PATIENT_COLUMNS, latest_by=("SRC_ModifiedDate",),
                         inserted="inserted_date", modified="modified_date")


def conform_patient_sites(*sites: DataFrame) -> DataFrame:
    """Raw patient rows of any sites under site A's column names."""
    return union_by_name(*[rename_columns(rows, SITE_B_PATIENT_COLUMNS) for rows in sites])


def conform_patients(*sites: DataFrame, strict: bool = False) -> DataFrame:
    """Patients of all given sites in the silver model. Quarantined: NULL id,
    birth date or first name, or a first name reading ``null`` in any case. A
    birth date that does not parse becomes NULL but stays clean (unless ``strict``)."""
    raw = conform_patient_sites(*sites)
    return _strict(raw.select(
        qualify_key("PatientID", "Datasource").alias("Patient_Key"),
        F.col("PatientID").alias("SRC_PatientID"),
        "FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender",
        parse_date("DOB").alias("DOB"),
        "Address",
        parse_timestamp("ModifiedDate").alias("SRC_ModifiedDate"),
        "Datasource",
        quarantine_flag(["PatientID", "DOB", "FirstName"], {"FirstName": ("null",)}).alias("is_quarantined"),
    ), strict, "Patient_Key", ("DOB",))


# -------------------------------------------------------------- encounters

ENCOUNTER_COLUMNS = ("EncounterID", "SRC_EncounterID", "PatientID", "EncounterDate", "EncounterType",
                     "ProviderID", "DepartmentID", "ProcedureCode", "SRC_InsertedDate", "SRC_ModifiedDate",
                     "Datasource", "is_quarantined")
ENCOUNTERS_HISTORY = _spec("EncounterID", ENCOUNTER_COLUMNS, latest_by=("SRC_ModifiedDate",))


def conform_encounters(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Encounters keyed by site. Quarantined: NULL encounter or patient id."""
    return _strict(raw.select(
        qualify_key("EncounterID", "Datasource").alias("EncounterID"),
        F.col("EncounterID").alias("SRC_EncounterID"),
        "PatientID",
        parse_date("EncounterDate").alias("EncounterDate"),
        "EncounterType", "ProviderID", "DepartmentID",
        F.col("ProcedureCode").cast("int").alias("ProcedureCode"),
        parse_date("InsertedDate").alias("SRC_InsertedDate"),
        parse_date("ModifiedDate").alias("SRC_ModifiedDate"),
        "Datasource",
        quarantine_flag(["EncounterID", "PatientID"]).alias("is_quarantined"),
    ), strict, "EncounterID", ())


# ------------------------------------------------------------ transactions

TRANSACTION_COLUMNS = ("TransactionID", "SRC_TransactionID", "EncounterID", "PatientID", "ProviderID",
                       "DeptID", "VisitDate", "ServiceDate", "PaidDate", "VisitType", "Amount",
                       "AmountType", "PaidAmount", "ClaimID", "PayorID", "ProcedureCode", "ICDCode",
                       "LineOfBusiness", "MedicaidID", "MedicareID", "SRC_InsertDate", "SRC_ModifiedDate",
                       "Datasource", "is_quarantined")
TRANSACTIONS_HISTORY = _spec("TransactionID", TRANSACTION_COLUMNS, latest_by=("SRC_ModifiedDate",))


def conform_transactions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Billing lines keyed by site, dates parsed once before any comparison.
    Quarantined: NULL encounter, patient or transaction id or visit date."""
    return _strict(raw.select(
        qualify_key("TransactionID", "Datasource").alias("TransactionID"),
        F.col("TransactionID").alias("SRC_TransactionID"),
        "EncounterID", "PatientID", "ProviderID", "DeptID",
        parse_date("VisitDate").alias("VisitDate"),
        parse_date("ServiceDate").alias("ServiceDate"),
        parse_date("PaidDate").alias("PaidDate"),
        "VisitType",
        F.col("Amount").cast("double").alias("Amount"),
        "AmountType",
        F.col("PaidAmount").cast("double").alias("PaidAmount"),
        "ClaimID", "PayorID",
        F.col("ProcedureCode").cast("int").alias("ProcedureCode"),
        "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID",
        parse_date("InsertDate").alias("SRC_InsertDate"),
        parse_date("ModifiedDate").alias("SRC_ModifiedDate"),
        "Datasource",
        quarantine_flag(["EncounterID", "PatientID", "TransactionID", "VisitDate"]).alias("is_quarantined"),
    ), strict, "TransactionID", ("VisitDate",))


# ------------------------------------------------------------------ claims

# Columns of the claim files, all text.
CLAIM_FILE_SCHEMA = StructType([StructField(c, StringType()) for c in (
    "ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ServiceDate", "ClaimDate",
    "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay",
    "InsertDate", "ModifiedDate")])

CLAIM_COLUMNS = ("ClaimID", "SRC_ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID",
                 "DeptID", "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount",
                 "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay", "SRC_InsertDate",
                 "SRC_ModifiedDate", "Datasource", "is_quarantined")
CLAIMS_HISTORY = _spec("ClaimID", CLAIM_COLUMNS, latest_by=("SRC_ModifiedDate",))


def tag_claims(raw: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Claim-file rows with the site taken from their file path."""
    return raw.withColumn("Datasource", site_from_path(path_col))


def conform_claims(tagged: DataFrame, strict: bool = False) -> DataFrame:
    """Claim lines keyed by site. Money stays text, so ``10.0`` and ``10.00``
    differ. Dates are ISO text, cast to dates; any other form gives NULL. Quarantined: NULL claim, transaction or patient id or service
    date; the text ``NULL`` is a value, not a NULL."""
    return _strict(tagged.select(
        qualify_key("ClaimID", "Datasource").alias("ClaimID"),
        F.col("ClaimID").alias("SRC_ClaimID"),
        "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
        iso_date("ServiceDate").alias("ServiceDate"),
        iso_date("ClaimDate").alias("ClaimDate"),
        "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType",
        "Deductible", "Coinsurance", "Copay",
        iso_date("InsertDate").alias("SRC_InsertDate"),
        iso_date("ModifiedDate").alias("SRC_ModifiedDate"),
        "Datasource",
        quarantine_flag(["ClaimID", "TransactionID", "PatientID", "ServiceDate"]).alias("is_quarantined"),
    ), strict, "ClaimID", ("ServiceDate",))


# ------------------------------------------------------------- CPT codes

CPT_COLUMNS = ("cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
               "is_quarantined")
CPT_HISTORY = _spec("cpt_codes", CPT_COLUMNS)


def conform_cpt(raw: DataFrame) -> DataFrame:
    """Procedure codes with normalized headers. Quarantined: NULL code or description."""
    df = normalize_headers(raw)
    return df.select(
        "cpt_codes", "procedure_code_category", "procedure_code_descriptions", "code_status",
        quarantine_flag(["cpt_codes", "procedure_code_descriptions"]).alias("is_quarantined"),
    )


# -------------------------------------------------------------------- NPI

NPI_COLUMNS = ("npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated")
NPI_HISTORY = _spec("npi_id", NPI_COLUMNS, latest_by=("last_updated",), inserted="inserted_date",
                    modified="updated_date", current="is_current_flag", stamp_type="date")


# ------------------------------------------------------ full-refresh tables

def conform_departments(raw: DataFrame) -> DataFrame:
    """Departments of both sites, ids qualified; repeats kept. Quarantined:
    NULL id or name. Names are not trimmed or case-folded."""
    return raw.select(
        qualify_key("DeptID", "Datasource").alias("Dept_Id"),
        F.col("DeptID").alias("SRC_Dept_Id"),
        "Name", "Datasource",
        quarantine_flag(["DeptID", "Name"]).alias("is_quarantined"),
    )


def conform_providers(raw: DataFrame) -> DataFrame:
    """Distinct whole provider rows. NPIs stay 64-bit. Quarantined: NULL
    provider or department id."""
    return raw.select(
        "ProviderID", "FirstName", "LastName", "Specialization", "DeptID",
        F.col("NPI").cast("bigint").alias("NPI"), "Datasource",
    ).distinct().withColumn("is_quarantined", quarantine_flag(["ProviderID", "DeptID"]))
