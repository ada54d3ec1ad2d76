"""Loading files that payers and code publishers land as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.operators.conform import normalize_headers
from revcycle.plans import entities as E
from revcycle.sources.scans import scan_csv, tag_source_by_file, with_file_path
from revcycle.sources.tables import Lake


def empty_as_null(rows: DataFrame) -> DataFrame:
    """A CSV file does not tell an empty text from a missing one; both are NULL here."""
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def load_claim_files(spark: SparkSession, landing_path: str, lake: Lake) -> DataFrame:
    """Replace bronze claims by the rows of all claim files under
    ``landing_path``, in any depth of folders. The site comes from each file's
    path (NULL when it names none). A file whose header has other columns is
    an error."""
    rows = with_file_path(scan_csv(spark, landing_path, E.CLAIM_FILE_SCHEMA, recursiveFileLookup=True), "_path")
    table = lake.snapshot("bronze", "claims")
    table.write(tag_source_by_file(empty_as_null(rows), "_path").drop("_path"))
    return table.read()


def load_procedure_codes(spark: SparkSession, landing_path: str, lake: Lake) -> DataFrame:
    """Replace bronze procedure codes by the rows of the landed file, under
    lower-case header names without spaces."""
    table = lake.snapshot("bronze", "cpt_codes")
    table.write(normalize_headers(empty_as_null(scan_csv(spark, landing_path))))
    return table.read()
