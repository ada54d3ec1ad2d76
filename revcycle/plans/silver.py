"""Silver layer: conformed, checked, versioned copies of every source.

Each ``build_*`` function is pure (DataFrames in, DataFrame out). Each job
function named after a silver table takes ``(spark, source_dir)``, reads the
raw tables ``<source_dir>/<name>.parquet``, writes bronze and silver into a
fresh lake under the shared root and returns the silver table as written.
``load_history`` is the incremental entry point used by scheduled loads.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import TimestampType

from revcycle.functions.dates import date_lit, midnight_utc, monday_after, timestamp_lit, utc_date
from revcycle.operators.history import (
    OPENED,
    HistorySpec,
    apply_batch,
    collapse_batch,
    first_load,
    replay_batches,
    upsert,
)
from revcycle.plans import entities as E
from revcycle.sources import codesets
from revcycle.sources.scans import scan_table
from revcycle.sources.tables import HistoryTable, Lake, publish_table

# Load time of the first silver load of the shipped extracts.
FIRST_LOAD_AT = _dt.datetime(2025, 1, 10, tzinfo=_dt.timezone.utc)
# Cut-over between the two batches of the two-batch history jobs.
SECOND_BATCH_FROM = _dt.date(2024, 7, 1)


def load_history(table: HistoryTable, batch: DataFrame, spec: HistorySpec, at,
                 null_safe: bool = False) -> int:
    """Merge one conformed batch into a stored history table and commit a new
    version. Only current rows are read and rewritten."""
    rows = first_load(batch, spec, at)
    opened = F.lit(True)
    if table.exists():
        # The merge reads the batch in several steps; collapse it once and
        # stage it next to the table, so those steps read a small written table.
        staged = f"{table.path}/_staging/v={(table.latest() or 0) + 1}"
        collapse_batch(batch, spec).write.mode("overwrite").parquet(staged)
        rows = apply_batch(table.current(rows.schema), batch.sparkSession.read.parquet(staged), spec, at,
                           null_safe, collapsed=True, mark_opened=True)
        opened = F.col(OPENED)
    return table.commit(rows.withColumn(OPENED, opened), OPENED)


def _as_date(df: DataFrame, column: str):
    if isinstance(df.schema[column].dataType, TimestampType):
        return utc_date(F.col(column))
    return F.col(column)


def two_batches(conformed: DataFrame, modified_col: str, split: _dt.date = SECOND_BATCH_FROM,
                first_at=None, second_at=FIRST_LOAD_AT) -> DataFrame:
    """Label rows for a two-batch replay: modified before ``split`` load first
    (at midnight of ``split``), every other row, unparseable dates included,
    loads second."""
    first_at = first_at if first_at is not None else split
    early = F.coalesce(_as_date(conformed, modified_col) < date_lit(split), F.lit(False))
    return (conformed
            .withColumn("_batch", F.when(early, F.lit(1)).otherwise(F.lit(2)))
            .withColumn("_at", F.when(early, timestamp_lit(first_at)).otherwise(timestamp_lit(second_at))))


def weekly_batches(conformed: DataFrame, modified_col: str, final_at=FIRST_LOAD_AT) -> DataFrame:
    """Label rows with their weekly load: rows modified in a Monday-to-Sunday
    week load at 00:00 UTC of the following Monday; rows whose modified date
    does not parse form a last batch at ``final_at``."""
    monday = monday_after(_as_date(conformed, modified_col))
    return (conformed
            .withColumn("_batch", F.coalesce(F.unix_date(monday), F.lit(2 ** 31 - 1)))
            .withColumn("_at", F.coalesce(midnight_utc(monday), timestamp_lit(final_at))))


# ---------------------------------------------------------------- builders

def build_silver_departments(raw: DataFrame) -> DataFrame:
    return E.conform_departments(raw)


def build_silver_providers(raw: DataFrame) -> DataFrame:
    return E.conform_providers(raw)


def build_silver_icd(extracted: DataFrame, target: DataFrame | None = None,
                     keep_current: bool = True) -> DataFrame:
    """Upsert extracted diagnosis codes into the code table, keyed by code.

    A changed description overwrites description and ``updated_date``; the
    current flag stays true with ``keep_current`` (otherwise it is cleared,
    and the code leaves the dimension). New codes insert as given; a code
    extracted twice keeps its greatest description.
    """
    if target is None:
        target = extracted.limit(0)
    return upsert(target, extracted, key="icd_code", compare=["code_description"],
                  overwrite=["code_description", "updated_date"],
                  on_change={"is_current_flag": F.lit(bool(keep_current))},
                  latest_by=["code_description"])


# -------------------------------------------------------------------- jobs

def _lake(spark: SparkSession, lake: Lake | None, name: str) -> Lake:
    return lake if lake is not None else Lake.fresh(spark, name)


def _history_job(spark, lake, name, batch, spec, at):
    table = lake.history("silver", name, spec.current)
    load_history(table, batch, spec, at)
    return table.read(first_load(batch, spec, at).schema)


def silver_patients(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                    lake: Lake | None = None) -> DataFrame:
    """Both sites' patients conformed, flagged and loaded as Type 2 history."""
    lake = _lake(spark, lake, "silver_patients")
    batch = E.conform_patients(scan_table(spark, source_dir, "patients_hosa"),
                               scan_table(spark, source_dir, "patients_hosb"))
    return _history_job(spark, lake, "patients", batch, E.PATIENTS_HISTORY, at)


def silver_encounters(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                      lake: Lake | None = None) -> DataFrame:
    """Encounters of both sites keyed, flagged and loaded as Type 2 history."""
    lake = _lake(spark, lake, "silver_encounters")
    batch = E.conform_encounters(scan_table(spark, source_dir, "encounters"))
    return _history_job(spark, lake, "encounters", batch, E.ENCOUNTERS_HISTORY, at)


def silver_transactions(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                        lake: Lake | None = None) -> DataFrame:
    """Billing transactions keyed, flagged and loaded as Type 2 history."""
    lake = _lake(spark, lake, "silver_transactions")
    batch = E.conform_transactions(scan_table(spark, source_dir, "transactions"))
    return _history_job(spark, lake, "transactions", batch, E.TRANSACTIONS_HISTORY, at)


def silver_claims(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                  lake: Lake | None = None) -> DataFrame:
    """Claim-file rows tagged with their site, written to bronze, then keyed,
    flagged and loaded as Type 2 history."""
    lake = _lake(spark, lake, "silver_claims")
    bronze = lake.snapshot("bronze", "claims")
    bronze.write(E.tag_claims(scan_table(spark, source_dir, "claims")))
    batch = E.conform_claims(bronze.read())
    return _history_job(spark, lake, "claims", batch, E.CLAIMS_HISTORY, at)


def silver_cpt_codes(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                     lake: Lake | None = None) -> DataFrame:
    """The procedure code file copied to bronze, headers normalized, rows
    flagged and loaded as Type 2 history."""
    lake = _lake(spark, lake, "silver_cpt_codes")
    bronze = lake.snapshot("bronze", "cpt_codes")
    bronze.write(scan_table(spark, source_dir, "cpt_codes"))
    batch = E.conform_cpt(bronze.read())
    return _history_job(spark, lake, "cptcodes", batch, E.CPT_HISTORY, at)


def silver_departments(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Both sites' departments, ids qualified, flagged; replaces only the
    silver departments table."""
    lake = _lake(spark, lake, "silver_departments")
    table = lake.snapshot("silver", "departments")
    table.write(build_silver_departments(scan_table(spark, source_dir, "departments")))
    return table.read()


def silver_providers(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Both sites' providers, whole-row repeats dropped, flagged; replaces the
    silver providers table."""
    lake = _lake(spark, lake, "silver_providers")
    table = lake.snapshot("silver", "providers")
    table.write(build_silver_providers(scan_table(spark, source_dir, "providers")))
    return table.read()


def npi_extract(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                lake: Lake | None = None, table_name: str = "npi_extract") -> DataFrame:
    """Registry extract: searched numbers with a successful latest detail
    call, flattened and written to bronze; the catalog's table ``table_name``
    then holds these rows."""
    lake = _lake(spark, lake, "npi_extract")
    rows = codesets.npi_extract(scan_table(spark, source_dir, "npi_searches"),
                                scan_table(spark, source_dir, "npi_details"), at)
    bronze = lake.snapshot("bronze", "npi_extract")
    bronze.write(rows)
    publish_table(spark, table_name, bronze)
    return bronze.read()


def silver_npi(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
               lake: Lake | None = None) -> DataFrame:
    """The registry extract loaded as Type 2 history keyed by NPI."""
    lake = _lake(spark, lake, "silver_npi")
    extract = npi_extract(spark, source_dir, at, lake=lake).drop("refreshed_at")
    return _history_job(spark, lake, "npi_extract", extract, E.NPI_HISTORY, at)


def icd_code_extract(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                     lake: Lake | None = None) -> DataFrame:
    """Leaf codes of the landed diagnosis hierarchy, written to a bronze folder of this run."""
    lake = _lake(spark, lake, "icd_code_extract")
    rows = codesets.icd_leaf_codes(scan_table(spark, source_dir, "icd_nodes"), at)
    path = lake.path("bronze", "icd_codes", uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def silver_icd_codes(spark: SparkSession, source_dir: str, at=FIRST_LOAD_AT,
                     lake: Lake | None = None) -> DataFrame:
    """Extracted diagnosis codes upserted into the silver code table."""
    lake = _lake(spark, lake, "silver_icd_codes")
    extracted = icd_code_extract(spark, source_dir, at, lake=lake)
    table = lake.snapshot("silver", "icd_codes")
    target = table.read() if table.exists() else None
    table.write(build_silver_icd(extracted, target))
    return table.read()


# ------------------------------------------------ multi-batch history jobs

def transactions_history_two_batches(spark: SparkSession, source_dir: str,
                                     lake: Lake | None = None) -> DataFrame:
    """Transactions loaded in two batches through the stored history table:
    rows modified before 2024-07-01 at that date, the rest at 2025-01-10."""
    lake = _lake(spark, lake, "transactions_history")
    conformed = E.conform_transactions(scan_table(spark, source_dir, "transactions"))
    return _load_twice(lake, "transactions", conformed, E.TRANSACTIONS_HISTORY)


def claims_history_two_batches(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Claim lines loaded in two batches through the stored history table, so a
    line sent again with another status closes the old row and succeeds it."""
    lake = _lake(spark, lake, "claims_history")
    conformed = E.conform_claims(E.tag_claims(scan_table(spark, source_dir, "claims")))
    return _load_twice(lake, "claims", conformed, E.CLAIMS_HISTORY)


def _load_twice(lake: Lake, name: str, conformed: DataFrame, spec: HistorySpec) -> DataFrame:
    early = F.coalesce(F.col("SRC_ModifiedDate") < date_lit(SECOND_BATCH_FROM), F.lit(False))
    table = lake.history("silver", name, spec.current)
    load_history(table, conformed.filter(early), spec, SECOND_BATCH_FROM)
    load_history(table, conformed.filter(~early), spec, FIRST_LOAD_AT)
    return table.read(first_load(conformed, spec, FIRST_LOAD_AT).schema)


def transactions_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction history rebuilt from weekly extract batches applied in
    order, computed in one pass over all batches."""
    conformed = E.conform_transactions(scan_table(spark, source_dir, "transactions"))
    return replay_batches(weekly_batches(conformed, "SRC_ModifiedDate"), E.TRANSACTIONS_HISTORY)


def patient_history_two_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    conformed = E.conform_patients(scan_table(spark, source_dir, "patients_hosa"),
                                   scan_table(spark, source_dir, "patients_hosb"))
    return replay_batches(two_batches(conformed, "SRC_ModifiedDate"), E.PATIENTS_HISTORY)


def encounter_history_two_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    conformed = E.conform_encounters(scan_table(spark, source_dir, "encounters"))
    return replay_batches(two_batches(conformed, "SRC_ModifiedDate"), E.ENCOUNTERS_HISTORY)


def transactions_two_batch_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    conformed = E.conform_transactions(scan_table(spark, source_dir, "transactions"))
    return two_batches(conformed, "SRC_ModifiedDate")
