"""Streams over landed files: the final state equals the batch computation,
whatever the batching, and a restart from the checkpoint neither loses nor
doubles rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revcycle.operators.history import first_load
from revcycle.plans import entities as E
from revcycle.sources.tables import Lake
from revcycle.streaming import claims as CS
from revcycle.streaming import transactions as TS
from tests.compare import duckdb_rows, normalized

LATEST_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionID, Datasource ORDER BY
    coalesce(try_strptime(ModifiedDate, '%m/%d/%Y'), try_strptime(ModifiedDate, '%Y-%m-%d')) DESC NULLS LAST,
    {order}) AS _rn
  FROM transactions WHERE TransactionID IS NOT NULL AND Datasource IS NOT NULL) WHERE _rn = 1"""

DAILY_SQL = """
WITH latest AS ({latest}),
d AS (SELECT *, coalesce(try_strptime(ServiceDate, '%m/%d/%Y'), try_strptime(ServiceDate, '%Y-%m-%d'))::DATE AS sd
      FROM latest)
SELECT sd AS service_date, Datasource, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS charge,
  CAST(sum(CAST(PaidAmount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS paid
FROM d WHERE sd IS NOT NULL GROUP BY 1, 2"""


def latest_sql():
    order = ", ".join(f"{c} DESC NULLS LAST" for c in TS.RAW_COLUMNS if c not in TS.KEY)
    return LATEST_SQL.format(order=order)


def land_in_chunks(source: str, table: str, folder: str, chunks: int, first: int, seed: int = 3):
    """Write a shuffled part of the table's rows as separate files (chunks
    ``first`` and on are left for later); returns a function landing the rest."""
    t = pq.read_table(os.path.join(source, f"{table}.parquet")).to_pandas().sample(frac=1.0, random_state=seed)
    parts = [t.iloc[i::chunks] for i in range(chunks)]

    def land(lo, hi):
        for i in range(lo, hi):
            parts[i].to_parquet(os.path.join(folder, f"{table}_{i:03d}.parquet"), index=False)
    land(0, first)
    return lambda: land(first, chunks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claims_stream_equals_silver_current(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    got = CS.claims_landing_stream(spark, src)
    silver = first_load(E.conform_claims(E.tag_claims(spark.read.parquet(f"{src}/claims.parquet"))),
                        E.CLAIMS_HISTORY, "2025-01-10")
    want = silver.filter("is_current").select(*got.columns)
    assert normalized(got.collect()) == normalized(want.collect())


def test_claims_stream_restart_in_chunks(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_rest = land_in_chunks(sf0001, "claims", landing, chunks=5, first=2)
    lake = Lake.fresh(spark, "test_claims_stream")
    state = lake.snapshot("silver", "claims_current")
    ck = lake.path("_checkpoints", "claims")
    CS.run_claims_stream(spark, landing, state, ck, max_files_per_trigger=1)
    first_versions = state.versions()
    assert len(first_versions) == 2
    land_rest()
    CS.run_claims_stream(spark, landing, state, ck, max_files_per_trigger=2)
    CS.run_claims_stream(spark, landing, state, ck)
    got = CS.read_state(spark, state)
    whole = CS.claims_landing_stream(spark, sf0001)
    assert normalized(got.collect()) == normalized(whole.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transactions_stream_final_state(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    got = TS.transactions_change_stream(spark, src)
    names, want = duckdb_rows(src, latest_sql())
    assert got.columns == names
    assert normalized(got.collect()) == normalized(want)


def test_daily_totals_revised_across_restarts(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land_rest = land_in_chunks(sf0001, "transactions", landing, chunks=6, first=3, seed=11)
    lake = Lake.fresh(spark, "test_daily")
    latest, daily = lake.snapshot("silver", "latest"), lake.snapshot("gold", "daily")
    ck = lake.path("_checkpoints", "t")
    TS.run_transactions_stream(spark, landing, latest, daily, ck)
    land_rest()
    TS.run_transactions_stream(spark, landing, latest, daily, ck)
    names, want = duckdb_rows(sf0001, DAILY_SQL.format(latest=latest_sql()))
    got = daily.read().select(*names)
    assert normalized(got.collect()) == normalized(want)
    assert latest.read().count() == len(duckdb_rows(sf0001, latest_sql())[1])


def test_claims_stream_from_landed_csv_files(spark, sf0001):
    """Claim files landed as CSV (one per original file name): the site comes
    from each file's own path, as in production."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = pq.read_table(os.path.join(sf0001, "claims.parquet")).to_pandas()
    for path, rows in t.groupby("source_file"):
        rows.drop(columns=["source_file"]).to_csv(os.path.join(landing, os.path.basename(path)), index=False)
    lake = Lake.fresh(spark, "test_csv_landing")
    state = lake.snapshot("silver", "claims_current")
    CS.run_claims_stream(spark, landing, state, lake.path("_checkpoints", "c"), file_format="csv",
                         max_files_per_trigger=12)
    got = CS.read_state(spark, state)
    batch = (spark.read.schema(E.CLAIM_FILE_SCHEMA).option("header", True).csv(landing)
             .withColumn("source_file", F.col("_metadata.file_path")))
    want = (first_load(E.conform_claims(E.tag_claims(batch)), E.CLAIMS_HISTORY, "2025-01-10")
            .filter("is_current").select(*got.columns))
    assert normalized(got.collect()) == normalized(want.collect())
    assert got.filter("Datasource = 'hosa'").count() > 0 and got.filter("Datasource = 'hosb'").count() > 0
