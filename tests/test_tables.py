"""Versioned tables: a failed write never hides the previous version."""

import pytest
from pyspark.sql import functions as F

from revcycle.sources.tables import Lake


def test_failed_write_leaves_previous_version(spark):
    lake = Lake.fresh(spark, "test_tables")
    table = lake.snapshot("gold", "dim")
    table.write(spark.range(5).withColumn("v", F.lit("a")))
    # Casting this text to an integer fails at run time (ANSI mode), part-way through the write.
    bad = spark.createDataFrame([("1",), ("x",)], "s string").select(F.col("s").cast("int").alias("id"))
    with pytest.raises(Exception):
        table.write(bad.withColumn("v", F.lit("b")))
    assert table.versions() == [1]
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]
    table.write(spark.range(2).withColumn("v", F.lit("c")))
    assert table.versions() == [1, 2]
    assert {r.v for r in table.read().collect()} == {"c"}
    assert table.read(version=1).count() == 5


def test_history_table_reads_as_of_a_version(spark):
    lake = Lake.fresh(spark, "test_history_table")
    table = lake.history("silver", "h")
    schema = "k string, v string, is_current boolean"
    table.commit(spark.createDataFrame([("a", "1", True), ("b", "1", True)], schema))
    table.commit(spark.createDataFrame([("a", "1", False), ("a", "2", True), ("b", "1", True)], schema))
    s = spark.createDataFrame([], schema).schema
    assert sorted(map(tuple, table.read(s).collect())) == [("a", "1", False), ("a", "2", True), ("b", "1", True)]
    assert sorted(map(tuple, table.read(s, version=1).collect())) == [("a", "1", True), ("b", "1", True)]
    assert sorted(map(tuple, table.current(s).collect())) == [("a", "2", True), ("b", "1", True)]
