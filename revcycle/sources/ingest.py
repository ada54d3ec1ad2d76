"""Config-driven ingestion from the hospital systems into bronze.

A load config lists, per site and source table, whether it loads in full or
incrementally (by a watermark column) and whether it is active. Incremental
loads copy rows whose watermark date is on or after the date of the last
logged load of that table (no log row: every row); full loads copy all rows
of the site. Every load appends one audit row after its write succeeds.

Only config rows, watermarks and row counts reach the Spark driver; rows move
from source to bronze inside Spark jobs.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from revcycle.functions.dates import parse_date, timestamp_lit, to_datetime_utc, utc_date
from revcycle.operators.conform import union_by_name
from revcycle.sources.tables import list_dirs, path_exists

# Loads that run at the same time; each is a Spark job of its own.
MAX_PARALLEL_LOADS = 8

AUDIT_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("data_source", StringType()),
    StructField("tablename", StringType()),
    StructField("numberofrowscopied", IntegerType()),
    StructField("watermarkcolumnname", StringType()),
    StructField("loaddate", TimestampType()),
])

RESULT_SCHEMA = StructType([
    StructField("data_source", StringType()),
    StructField("tablename", StringType()),
    StructField("loadtype", StringType()),
    StructField("since", DateType()),
    StructField("rows_copied", LongType()),
])


@dataclass(frozen=True)
class LoadEntry:
    """One row of the load config."""

    database: str
    datasource: str
    tablename: str
    loadtype: str          # "Full" or "Incremental"
    watermark: str         # watermark column; empty for full loads
    is_active: bool
    targetpath: str

    @property
    def table(self) -> str:
        """Table name without its ``dbo.`` schema."""
        return self.tablename.split(".", 1)[-1]

    @property
    def incremental(self) -> bool:
        return self.loadtype.lower() == "incremental"


def _entry(database, datasource, tablename, loadtype, watermark, is_active, targetpath):
    return LoadEntry(database, datasource, tablename, loadtype, watermark, bool(int(is_active)), targetpath)


# The shipped load config: database, datasource, tablename, loadtype,
# watermark, is_active, targetpath (one entry is active).
SHIPPED_LOAD_CONFIG = (
    _entry("city-hospital-a", "hos-a", "dbo.encounters", "Incremental", "ModifiedDate", 0, "hosa"),
    _entry("city-hospital-a", "hos-a", "dbo.patients", "Incremental", "ModifiedDate", 0, "hosa"),
    _entry("city-hospital-a", "hos-a", "dbo.transactions", "Incremental", "ModifiedDate", 0, "hosa"),
    _entry("city-hospital-a", "hos-a", "dbo.providers", "Full", "", 0, "hosa"),
    _entry("city-hospital-a", "hos-a", "dbo.departments", "Full", "", 0, "hosa"),
    _entry("city-hospital-b", "hos-b", "dbo.encounters", "Incremental", "ModifiedDate", 0, "hosb"),
    _entry("city-hospital-b", "hos-b", "dbo.patients", "Incremental", "Updated_Date", 1, "hosb"),
    _entry("city-hospital-b", "hos-b", "dbo.transactions", "Incremental", "ModifiedDate", 0, "hosb"),
    _entry("city-hospital-b", "hos-b", "dbo.providers", "Full", "", 0, "hosb"),
    _entry("city-hospital-b", "hos-b", "dbo.departments", "Full", "", 0, "hosb"),
)


def all_active(config=SHIPPED_LOAD_CONFIG) -> tuple[LoadEntry, ...]:
    return tuple(replace(e, is_active=True) for e in config)


def read_load_config(spark: SparkSession, path: str) -> tuple[LoadEntry, ...]:
    """Load config rows from a headered CSV file (a handful of rows)."""
    rows = spark.read.option("header", True).csv(path).collect()
    return tuple(_entry(r["database"], r["datasource"], r["tablename"], r["loadtype"], r["watermark"] or "",
                        r["is_active"], r["targetpath"]) for r in rows)


def last_watermarks(audit: DataFrame) -> DataFrame:
    """Latest load time, number of loads and rows copied per source and table."""
    return (audit.groupBy("data_source", "tablename")
            .agg(F.max("loaddate").alias("last_loaddate"),
                 F.count(F.lit(1)).cast("bigint").alias("loads"),
                 F.sum("numberofrowscopied").cast("bigint").alias("rows_copied")))


def since_dates(audit: DataFrame) -> DataFrame:
    """UTC calendar date of the latest logged load per source and table."""
    return (audit.groupBy("data_source", "tablename")
            .agg(utc_date(F.max("loaddate")).alias("since")))


def changed_since(df: DataFrame, watermark: str, since) -> DataFrame:
    """Rows whose watermark date is on or after ``since`` (a date or a date
    column); rows whose watermark does not parse are kept, since they cannot
    be proven old, and a NULL ``since`` keeps every row."""
    since = since if isinstance(since, F.Column) else F.lit(since).cast("date")
    d = parse_date(watermark)
    return df.filter(d.isNull() | since.isNull() | (d >= since))


def incremental_by_site(df: DataFrame, audit: DataFrame, tablename: str, watermark: str,
                        site_col: str = "Datasource") -> DataFrame:
    """Rows of every site changed since that site's last logged load of
    ``tablename``. The per-site watermarks (one row per site) are broadcast."""
    marks = (since_dates(audit.filter(F.col("tablename") == tablename))
             .select(F.col("data_source").alias("_site"), "since"))
    j = df.filter(F.col(site_col).isNotNull()).join(F.broadcast(marks), F.col(site_col) == F.col("_site"), "left")
    return changed_since(j, watermark, F.col("since")).select(*df.columns)


def one_row(spark: SparkSession, schema: StructType, values: tuple) -> DataFrame:
    """A table of one row of literals, which no Python worker has to make."""
    return spark.range(1).coalesce(1).select(*[
        (timestamp_lit(v) if isinstance(v, datetime) else F.lit(v)).cast(f.dataType).alias(f.name)
        for f, v in zip(schema.fields, values)])


def new_batch_id(run_at) -> str:
    """Name of a batch folder: the run's start time, so that batches sort by
    age, and a random part, so that a rerun never meets an earlier attempt."""
    return f"{to_datetime_utc(run_at):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def site_folder(site: str) -> str:
    """Folder of a site's bronze tables: its name without the dash."""
    return site.replace("-", "")


def copy_to_bronze(entry: LoadEntry, rows: DataFrame, since, bronze_root: str, batch: str) -> int:
    """Write one table's rows to ``<bronze_root>/<targetpath>/<table>`` and
    return how many were written. Incremental loads add the batch folder
    ``batch=<batch>`` with the rows changed since ``since``; full loads replace
    the table."""
    target = f"{bronze_root.rstrip('/')}/{entry.targetpath}/{entry.table}"
    count = Observation(f"copy_{uuid.uuid4().hex}")
    if entry.incremental:
        rows, mode, target = changed_since(rows, entry.watermark, since), "error", f"{target}/batch={batch}"
    else:
        mode = "overwrite"
    rows.observe(count, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(target)
    return int(count.get["n"])


def ingest_active(spark: SparkSession, config, sources: dict[tuple[str, str], DataFrame],
                  audit_path: str, bronze_root: str, run_at) -> DataFrame:
    """Run every active config entry; loads run side by side.

    ``sources`` maps (datasource, tablename) to that site's source rows. Once
    the rows are in bronze (see ``copy_to_bronze``), each load gets its audit
    row: ids continue after the largest existing id in the order of the config,
    ``loaddate`` is the run start. A load that fails is not logged; the others
    are, before the failure is raised. Returns one row per load.
    """
    run_at = to_datetime_utc(run_at)
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
    marks = {(r["data_source"], r["tablename"]): r["since"] for r in since_dates(audit).collect()}
    next_id = (audit.agg(F.max("id")).first()[0] or 0) + 1
    batch, logs, results, failures = new_batch_id(run_at), [], [], []

    def copy(e: LoadEntry):
        since = marks.get((e.datasource, e.tablename)) if e.incremental else None
        try:
            return since, copy_to_bronze(e, sources[(e.datasource, e.tablename)], since, bronze_root, batch)
        except Exception as failure:
            failures.append(failure)
            return since, None

    active = [e for e in config if e.is_active]
    with ThreadPoolExecutor(MAX_PARALLEL_LOADS) as pool:
        for e, (since, copied) in zip(active, pool.map(copy, active)):
            if copied is not None:
                logs.append(one_row(spark, AUDIT_SCHEMA, (next_id + len(logs), e.datasource, e.tablename, copied,
                                                          e.watermark if e.incremental else "", run_at)))
                results.append(one_row(spark, RESULT_SCHEMA, (e.datasource, e.tablename, e.loadtype, since, copied)))
    if logs:
        union_by_name(*logs).coalesce(1).write.mode("append").parquet(audit_path)
    if failures:
        raise failures[0]
    return union_by_name(*results) if results else spark.createDataFrame([], RESULT_SCHEMA)


# ------------------------------------------------------------ batch folders

MERGED_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("batches", ArrayType(StringType())),
    StructField("merged_at", TimestampType()),
])


def pending_batches(spark: SparkSession, bronze_root: str, source: str, merged_path: str) -> list[str]:
    """Complete batches of ``source`` (``<site>/<table>``), oldest first, that
    ``merged_path`` does not list yet. One name per load is held, never rows."""
    folder = f"{bronze_root.rstrip('/')}/{source}"
    done = set()
    if path_exists(spark, merged_path):
        done = {r[0] for r in spark.read.schema(MERGED_SCHEMA).parquet(merged_path)
                .filter(F.col("source") == source).select(F.explode("batches")).collect()}
    names = [d[len("batch="):] for d in list_dirs(spark, folder) if d.startswith("batch=")]
    return [n for n in sorted(names) if n not in done and path_exists(spark, f"{folder}/batch={n}/_SUCCESS")]


def record_merged(spark: SparkSession, batches: dict[str, list[str]], merged_path: str, at) -> None:
    """List the batches of each source as merged, all of them in one write."""
    rows = [one_row(spark, MERGED_SCHEMA, (source, names, to_datetime_utc(at))) for source, names in batches.items()]
    union_by_name(*rows).coalesce(1).write.mode("append").parquet(merged_path)


# ----------------------------------------------------------------- manifest

MANIFEST_SCHEMA = "Container string, FilePath string, FileName string, DatabaseName string, TableName string"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A JSON manifest: an array of (Container, FilePath, FileName,
    DatabaseName, TableName) entries."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)


def load_manifest(spark: SparkSession, manifest: DataFrame, landing_root: str, catalog_root: str,
                  reader=None) -> DataFrame:
    """Copy each file the manifest names into ``<catalog_root>/<DatabaseName>/<TableName>``.

    Files are read as headered CSV unless ``reader(spark, path)`` says
    otherwise. Each copy is its own distributed read and write; the manifest
    entries (a few rows) are the only data on the driver. Returns one row per
    entry with the rows copied.
    """
    read = reader or (lambda s, p: s.read.option("header", True).csv(p))
    out = []
    for m in manifest.collect():
        src = "/".join([landing_root.rstrip("/"), m["Container"], m["FilePath"], m["FileName"]])
        dst = "/".join([catalog_root.rstrip("/"), m["DatabaseName"], m["TableName"]])
        obs = Observation(f"copy_{len(out)}")
        read(spark, src).observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(dst)
        out.append((m["Container"], m["FilePath"], m["FileName"], m["DatabaseName"], m["TableName"],
                    int(obs.get["n"])))
    return spark.createDataFrame(out, MANIFEST_SCHEMA + ", rows_copied bigint")
