"""Transaction extracts processed as a stream of changes.

The stream keeps the latest version of every transaction (greatest parsed
modified date, ties to the greatest values column by column), so rows that
arrive out of date order never replace a newer version. Alongside, it keeps
daily charge totals per site: each micro-batch subtracts the previous
versions of the transactions it changed and adds their new versions, so
totals are revised in place and late rows are never dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from revcycle.functions.dates import parse_date
from revcycle.functions.money import MONEY, money
from revcycle.sources.tables import Lake, SnapshotTable
from revcycle.streaming.state import changed_keys, previous, stage_updates, upsert_keyed

KEY = ("TransactionID", "Datasource")
_DOUBLE = ("Amount", "PaidAmount")
_INT = ("ProcedureCode",)
RAW_COLUMNS = ("TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID", "VisitDate", "ServiceDate",
               "PaidDate", "VisitType", "Amount", "AmountType", "PaidAmount", "ClaimID", "PayorID",
               "ProcedureCode", "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID", "InsertDate",
               "ModifiedDate", "Datasource")
RAW_SCHEMA = StructType([
    StructField(c, DoubleType() if c in _DOUBLE else IntegerType() if c in _INT else StringType())
    for c in RAW_COLUMNS])


def latest_transactions(extracted: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest version of each keyed transaction."""
    keyed = extracted.filter(F.col("TransactionID").isNotNull() & F.col("Datasource").isNotNull())
    rest = [c for c in RAW_COLUMNS if c not in KEY]
    latest = F.max(F.struct(parse_date("ModifiedDate").alias("_o0"), *[F.col(c) for c in rest])).alias("_m")
    return (keyed.groupBy(*KEY).agg(latest)
            .select(*[F.col(f"_m.{c}").alias(c) if c not in KEY else F.col(c) for c in RAW_COLUMNS]))


def daily_totals(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Lines and exact charge and paid sums per service date and site, with
    the number of amounts in each sum."""
    d = parse_date("ServiceDate")
    return (rows.filter(d.isNotNull())
            .groupBy(d.alias("service_date"), "Datasource")
            .agg((F.count(F.lit(1)) * sign).cast("bigint").alias("lines"),
                 (F.count("Amount") * sign).cast("bigint").alias("charges"),
                 (F.count("PaidAmount") * sign).cast("bigint").alias("payments"),
                 (F.sum(money("Amount")) * sign).cast(MONEY).alias("charge"),
                 (F.sum(money("PaidAmount")) * sign).cast(MONEY).alias("paid")))


def combine_totals(a: DataFrame, b: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Add two sets of daily totals. With ``drop_empty`` (for totals, not for
    deltas, where a revised row nets to zero lines) days left without lines
    vanish, and a sum left without amounts is NULL."""
    keys = ["service_date", "Datasource"]
    u = a.unionByName(b)
    out = (u.groupBy(*keys)
           .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("lines", "charges", "payments")],
                F.sum("charge").cast(MONEY).alias("charge"),
                F.sum("paid").cast(MONEY).alias("paid")))
    if not drop_empty:
        return out
    return (out.filter(F.col("lines") != 0)
            .withColumn("charge", F.when(F.col("charges") != 0, F.col("charge")))
            .withColumn("paid", F.when(F.col("payments") != 0, F.col("paid"))))


def run_transactions_stream(spark: SparkSession, source_dir: str, latest: SnapshotTable, daily: SnapshotTable,
                            checkpoint: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every transaction extract file not yet processed, then stop."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    extracted = reader.schema(RAW_SCHEMA).parquet(source_dir)
    empty_latest = spark.createDataFrame([], RAW_SCHEMA)
    empty_daily = daily_totals(empty_latest)

    def merge(updates: DataFrame, batch_id: int) -> None:
        updates = stage_updates(updates, f"{latest.path}/_updates/batch={batch_id}")
        prev = previous(latest, batch_id, empty_latest)
        prev_daily = previous(daily, batch_id, empty_daily)
        replaced = prev.join(changed_keys(updates, list(KEY)), list(KEY), "left_semi")
        delta = combine_totals(daily_totals(updates), daily_totals(replaced, -1), drop_empty=False)
        daily.write_version(combine_totals(prev_daily, delta), batch_id + 1)
        latest.write_version(upsert_keyed(prev, updates, list(KEY)), batch_id + 1)

    q = (latest_transactions(extracted).writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _run(spark: SparkSession, source_dir: str, lake: Lake | None):
    lake = lake if lake is not None else Lake.fresh(spark, "transactions_stream")
    latest = lake.snapshot("silver", "transactions_latest")
    daily = lake.snapshot("gold", "daily_charges")
    run_transactions_stream(spark, source_dir, latest, daily, lake.path("_checkpoints", "transactions"),
                            file_glob="transactions.parquet")
    return latest, daily


def transactions_change_stream(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Latest version of every transaction from the stream of extracted changes."""
    latest, _ = _run(spark, source_dir, lake)
    return latest.read_or_empty(RAW_SCHEMA).select(*RAW_COLUMNS)


def daily_charges_stream(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Daily charge totals per site, revised as changed or late rows arrive."""
    _, daily = _run(spark, source_dir, lake)
    totals = daily.read_or_empty(daily_totals(spark.createDataFrame([], RAW_SCHEMA)).schema)
    return totals.select("service_date", "Datasource", "lines", "charge", "paid")
