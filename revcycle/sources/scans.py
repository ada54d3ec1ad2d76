"""Reading landed data and writing bronze.

Raw extracts arrive as headered CSV files (every column text) or as Parquet
tables. Scans keep types as they are; conforming happens in silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revcycle.functions.keys import CLAIM_FILE_SITES, site_from_path


def scan_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


# Fields keep their text: quotes are doubled inside quotes, a backslash is a
# character like any other, and a quoted field may hold line breaks. The line
# separator is fixed, because Spark would otherwise guess it from the first
# break it meets, which may lie inside a field.
CSV_OPTIONS = {"header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "enforceSchema": False}


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Headered CSV files; without a schema every column is text. With one, a
    file whose header differs is an error. Files may hold line breaks inside
    fields, so each is read by one task: land large extracts as several files."""
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def with_file_path(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Add the path of the file each row came from (file scans only)."""
    return df.withColumn(column, F.col("_metadata.file_path"))


def tag_source_by_file(df: DataFrame, path_col: str = "source_file", rules=CLAIM_FILE_SITES,
                       out_col: str = "Datasource") -> DataFrame:
    """Site of each row from the path of its file; NULL when no rule matches."""
    return df.withColumn(out_col, site_from_path(path_col, rules))


def sink_overwrite(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset. Never point this at a path the plan reads."""
    df.write.mode("overwrite").parquet(path)


def sink_append(df: DataFrame, path: str) -> None:
    """Append to a Parquet dataset, without de-duplication."""
    df.write.mode("append").parquet(path)
