"""Intermediate results in the shared folder, and small tables made on the driver."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from revcycle.sources.tables import lake_root


#: Where ``stored`` has written each of its tables in this run.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used before."""
    return f"{lake_root(spark)}/revcycle/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str, *partitions: str) -> DataFrame:
    """The rows written as Parquet to the shared folder and read back, so that
    later steps neither compute them again nor lose them with an executor. Spark
    deletes shuffle files once the driver's JVM has collected the plans that made
    them; collecting here keeps the disk free of those of finished steps."""
    path = new_path(rows.sparkSession, name)
    writer = rows.write.partitionBy(*partitions) if partitions else rows.write
    writer.parquet(path)
    rows.sparkSession.sparkContext._jvm.System.gc()
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned, once nothing reads it any more."""
    spark, path = table.sparkSession, _written.pop(table)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_table(spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]) -> DataFrame:
    """A table of whole numbers held on the driver, at least one row."""
    values = ", ".join("(" + ", ".join(f"{int(x)}L" for x in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(names)})")
