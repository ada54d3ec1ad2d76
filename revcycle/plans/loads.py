"""Load jobs: extracting changed rows from the hospital systems into bronze."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from revcycle.functions.dates import utc_date
from revcycle.operators.conform import union_by_name
from revcycle.operators.history import HistorySpec
from revcycle.plans import entities as E
from revcycle.plans.silver import load_history
from revcycle.sources import ingest
from revcycle.sources.scans import scan_table
from revcycle.sources.tables import Lake

# Start time of the load run.
RUN_AT = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)

# Source table of each (site, config table name); the EMR extracts of the two
# sites share one table except for patients.
SOURCE_TABLES = {
    ("hos-a", "dbo.patients"): "patients_hosa",
    ("hos-b", "dbo.patients"): "patients_hosb",
}


def _site_rows(spark: SparkSession, source_dir: str, site: str, tablename: str) -> DataFrame:
    name = SOURCE_TABLES.get((site, tablename), tablename.split(".", 1)[-1])
    return scan_table(spark, source_dir, name).filter(F.col("Datasource") == site)


def last_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest load time per source and table from the audit log."""
    return ingest.last_watermarks(scan_table(spark, source_dir, "load_logs"))


def _write_batch(rows: DataFrame, lake: Lake, site: str, table: str) -> DataFrame:
    path = lake.path("bronze", ingest.site_folder(site), table, f"batch={ingest.new_batch_id(RUN_AT)}")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def incremental_extract_transactions(spark: SparkSession, source_dir: str,
                                     lake: Lake | None = None) -> DataFrame:
    """Transaction rows changed since each site's last logged load, added as a
    batch to every site's bronze table."""
    lake = lake if lake is not None else Lake.fresh(spark, "incremental_transactions")
    source = scan_table(spark, source_dir, "transactions")
    rows = ingest.incremental_by_site(source, scan_table(spark, source_dir, "load_logs"),
                                      "dbo.transactions", "ModifiedDate")
    # A handful of names: one per hospital.
    sites = [r[0] for r in source.filter("Datasource IS NOT NULL").select("Datasource").distinct().collect()]
    if not sites:
        return rows
    return union_by_name(*[_write_batch(rows.filter(F.col("Datasource") == site), lake, site, "transactions")
                           for site in sorted(sites)])


def incremental_extract_patients_hosb(spark: SparkSession, source_dir: str,
                                      lake: Lake | None = None) -> DataFrame:
    """Site B patient rows changed since the last logged load, added as a batch
    to the site's bronze table."""
    lake = lake if lake is not None else Lake.fresh(spark, "incremental_patients_hosb")
    audit = scan_table(spark, source_dir, "load_logs").filter(
        (F.col("data_source") == "hos-b") & (F.col("tablename") == "dbo.patients"))
    since = ingest.since_dates(audit).select(F.max("since")).first()[0]
    rows = ingest.changed_since(scan_table(spark, source_dir, "patients_hosb"), "Updated_Date", since)
    return _write_batch(rows, lake, "hos-b", "patients")


def ingest_active_loads(spark: SparkSession, source_dir: str, config=None, run_at=RUN_AT,
                        lake: Lake | None = None) -> DataFrame:
    """One load run: every active config entry extracted (full or
    incremental), written to bronze and logged. By default all ten entries
    of the shipped config run."""
    lake = lake if lake is not None else Lake.fresh(spark, "ingest")
    config = config if config is not None else ingest.all_active()
    audit_path = start_audit_log(spark, source_dir, lake)
    sources = site_sources(spark, source_dir, config)
    return ingest.ingest_active(spark, config, sources, audit_path, lake.path("bronze"), run_at)


# --------------------------------------------------------- scheduled loads
# A scheduled load is three steps: copy changed rows to new bronze batches, log
# the copies, and merge the batches that silver does not hold yet. If a run stops
# before logging, the next run copies the same rows again (the watermark has not
# moved) and merges both batches; if it stops between merging and recording the
# merge, the batches are merged again. Either way rows read twice collapse to the
# same latest version per key and compare as unchanged, so silver ends as after
# one clean run.

@dataclass(frozen=True)
class VersionedTable:
    """How the bronze rows of one table become silver history. ``conform``
    takes one DataFrame per site."""

    conform: Callable[..., DataFrame]
    history: HistorySpec


EMR_TABLES = {
    "patients": VersionedTable(E.conform_patients, E.PATIENTS_HISTORY),
    "encounters": VersionedTable(lambda *sites: E.conform_encounters(union_by_name(*sites)), E.ENCOUNTERS_HISTORY),
    "transactions": VersionedTable(lambda *sites: E.conform_transactions(union_by_name(*sites)), E.TRANSACTIONS_HISTORY),
}


def emr_config(*tables: str) -> tuple[ingest.LoadEntry, ...]:
    """Active incremental entries of the named tables (default: all versioned ones) at every site."""
    return tuple(e for e in ingest.all_active() if e.incremental and e.table in (tables or EMR_TABLES))


def merge_new_batches(spark: SparkSession, lake: Lake, table: str, sites: list[str], at) -> int:
    """Merge the bronze batches of ``table`` that silver does not hold yet, all
    sites together; returns how many there were. Older batches are not read."""
    merged_path = lake.path("control", f"merged_{table}")
    found = {f"{site}/{table}": ingest.pending_batches(spark, lake.path("bronze"), f"{site}/{table}", merged_path)
             for site in sites}
    found = {source: batches for source, batches in found.items() if batches}
    if found:
        rows = [spark.read.parquet(*[lake.path("bronze", source, f"batch={b}") for b in batches]) for source, batches in found.items()]
        spec = EMR_TABLES[table].history
        load_history(lake.history("silver", table, spec.current), EMR_TABLES[table].conform(*rows), spec, at)
        ingest.record_merged(spark, found, merged_path, at)
    return sum(map(len, found.values()))


def scheduled_load(spark: SparkSession, lake: Lake, sources: dict[tuple[str, str], DataFrame], audit_path: str,
                   run_at, config: tuple[ingest.LoadEntry, ...] | None = None) -> DataFrame:
    """One scheduled load of the hospital systems: changed rows to bronze, log
    rows, and the new batches into silver history. ``sources`` maps (site,
    config table name) to the source rows. Returns one row per copy."""
    config = config if config is not None else emr_config()
    copies = ingest.ingest_active(spark, config, sources, audit_path, lake.path("bronze"), run_at)
    tables = sorted({e.table for e in config})
    sites = sorted({e.targetpath for e in config})
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda table: merge_new_batches(spark, lake, table, sites, run_at), tables))
    return copies


def site_sources(spark: SparkSession, source_dir: str, config: tuple[ingest.LoadEntry, ...] | None = None) -> dict:
    """The source rows of every config entry, from the tables in ``source_dir``."""
    return {(e.datasource, e.tablename): _site_rows(spark, source_dir, e.datasource, e.tablename)
            for e in (config if config is not None else emr_config())}


def silver_history(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Every version of every row of a silver table, closed ones too."""
    return lake.history("silver", table, EMR_TABLES[table].history.current).read()


def history_stamps(spark: SparkSession, lake: Lake) -> DataFrame:
    """All history rows of the versioned tables with what an auditor looks at:
    key, source date, flags and the times of opening and closing."""
    rows = []
    for name, table in EMR_TABLES.items():
        spec, history = table.history, silver_history(spark, lake, name)
        modified = F.col("SRC_ModifiedDate")
        if history.schema["SRC_ModifiedDate"].dataType == TimestampType():
            modified = utc_date(modified)
        rows.append(history.select(
            F.lit(name).alias("table_name"), F.col(spec.key).alias("record_key"), modified.alias("source_modified"),
            "is_quarantined", F.col(spec.current).alias("is_current"),
            F.col(spec.inserted).alias("inserted_at"), F.col(spec.modified).alias("modified_at")))
    return union_by_name(*rows)


def start_audit_log(spark: SparkSession, source_dir: str, lake: Lake) -> str:
    """Copy the existing audit log into the lake's control area."""
    path = lake.path("control", "load_logs")
    scan_table(spark, source_dir, "load_logs").select(*ingest.AUDIT_SCHEMA.names).write.mode(
        "overwrite").parquet(path)
    return path


def empty_audit_log(spark: SparkSession, lake: Lake) -> str:
    """A new audit log in the lake's control area."""
    path = lake.path("control", "load_logs")
    spark.createDataFrame([], ingest.AUDIT_SCHEMA).write.parquet(path)
    return path
