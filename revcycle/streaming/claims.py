"""Claim files processed as they land.

Every landed row is tagged with its site from the file path, keyed, typed and
checked exactly as the silver claims load does; the stream keeps the current
state of every claim (the latest version by source modified date, ties to the
greatest values). Rows without a key are kept once per distinct content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revcycle.plans import entities as E
from revcycle.sources.scans import CSV_OPTIONS
from revcycle.sources.tables import Lake, SnapshotTable
from revcycle.streaming.state import previous, stage_updates, upsert_keyed

LANDED_SCHEMA = StructType([*E.CLAIM_FILE_SCHEMA.fields, StructField("source_file", StringType())])

STATE_COLUMNS = tuple(E.CLAIM_COLUMNS)


def current_claims(landed: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest version of each claim seen so far."""
    conformed = E.conform_claims(E.tag_claims(landed))
    spec = E.CLAIMS_HISTORY
    rest = [c for c in spec.columns if c != spec.key]
    # Keyless rows group by their whole content, so each distinct one is kept.
    content = F.when(F.col(spec.key).isNull(), F.struct(*[F.col(c) for c in rest]))
    latest = F.max(F.struct(F.col("SRC_ModifiedDate").alias("_o0"), *[F.col(c) for c in rest])).alias("_m")
    return (conformed.groupBy(F.col(spec.key), content.alias("_content")).agg(latest)
            .select(spec.key, *[F.col(f"_m.{c}").alias(c) for c in rest]))


def run_claims_stream(spark: SparkSession, landing_dir: str, state: SnapshotTable, checkpoint: str,
                      file_glob: str | None = None, file_format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> None:
    """Process every claim file landed under ``landing_dir`` that is not yet
    processed, then stop. Files are Parquet or headered CSV; for CSV the file
    path is recorded as ``source_file``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if file_format == "csv":
        landed = (reader.schema(E.CLAIM_FILE_SCHEMA).options(**CSV_OPTIONS).csv(landing_dir)
                  .withColumn("source_file", F.col("_metadata.file_path")))
    else:
        landed = reader.schema(LANDED_SCHEMA).parquet(landing_dir)

    empty = spark.createDataFrame([], current_claims(spark.createDataFrame([], LANDED_SCHEMA)).schema)

    def merge(updates: DataFrame, batch_id: int) -> None:
        updates = stage_updates(updates, f"{state.path}/_updates/batch={batch_id}")
        prev = previous(state, batch_id, empty)
        keyed = upsert_keyed(prev.filter(F.col("ClaimID").isNotNull()),
                             updates.filter(F.col("ClaimID").isNotNull()), ["ClaimID"])
        keyless = prev.filter(F.col("ClaimID").isNull()).unionByName(
            updates.filter(F.col("ClaimID").isNull())).distinct()
        state.write_version(keyed.unionByName(keyless), batch_id + 1)

    q = (current_claims(landed).writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_state(spark: SparkSession, state: SnapshotTable) -> DataFrame:
    if state.exists():
        df = state.read()
    else:
        df = spark.createDataFrame([], current_claims(spark.createDataFrame([], LANDED_SCHEMA)).schema)
    return df.select(*STATE_COLUMNS, F.lit(True).alias("is_current"))


def claims_landing_stream(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """The claims table consumed as a stream of landed rows; returns the
    current state of every claim."""
    lake = lake if lake is not None else Lake.fresh(spark, "claims_stream")
    state = lake.snapshot("silver", "claims_current")
    run_claims_stream(spark, source_dir, state, lake.path("_checkpoints", "claims"), file_glob="claims.parquet")
    return read_state(spark, state)
