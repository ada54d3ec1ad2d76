"""Landed CSV files reach bronze with every text as it was written."""

import csv
import os

import pytest

from revcycle.operators.conform import align_to_schema, union_by_position
from revcycle.plans import entities as E
from revcycle.plans import landing
from revcycle.plans import silver as S
from revcycle.sources.tables import Lake

COLUMNS = E.CLAIM_FILE_SCHEMA.names
TEXTS = ["plain", " outer spaces ", "a,b", 'say "so"', '"', '""', "back\\slash", "\\", '\\"', "line\nbreak", "line\r\nbreak", "\r", "é ü 漢",
         "NULL", "null", "#note", "'", "tab\there", "\n", "x\n\n\"y\",\\\n"]


def land(folder, name, rows, header=COLUMNS):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(header)
        out.writerows(rows)


def test_every_text_survives(spark, tmp_path):
    """Texts made up to be hard for CSV, in every column and at both ends of a row."""
    rows = [[t if (i + j) % 3 else f"{i}" for j in range(len(COLUMNS))] for i, t in enumerate(TEXTS)] + [["k"] + [""] * 17]
    land(tmp_path, "claims/hospital1_claims_2024-01.csv", rows)
    land(tmp_path, "claims/2024/hospital2_claims_2024-02.csv", rows[:5])
    land(tmp_path, "claims/manual_upload.csv", rows[:1] * 2)
    lake = Lake.fresh(spark, "test_landing")
    for _ in range(2):  # a second load replaces the first
        found = landing.load_claim_files(spark, str(tmp_path / "claims"), lake)
        wanted = [(*[v or None for v in r], site) for site, part in (("hosa", rows), ("hosb", rows[:5]), (None, rows[:1] * 2)) for r in part]
        assert found.columns == [*COLUMNS, "Datasource"]
        assert sorted(map(repr, map(tuple, lake.snapshot("bronze", "claims").read().collect()))) == sorted(map(repr, wanted))


def test_a_file_with_other_columns_is_an_error(spark, tmp_path):
    land(tmp_path, "hospital1.csv", [["1"] * 18], header=["Other", *COLUMNS[1:]])
    with pytest.raises(Exception, match="(?i)header"):
        landing.load_claim_files(spark, str(tmp_path), Lake.fresh(spark, "test_header"))


def test_procedure_codes_get_plain_headers(spark, tmp_path):
    land(tmp_path, "codes.csv", [["10021", "two\nlines", ""]], header=["CPT Codes", "Procedure Code Descriptions", "Code Status"])
    found = landing.load_procedure_codes(spark, str(tmp_path / "codes.csv"), Lake.fresh(spark, "test_codes"))
    assert found.columns == ["cpt_codes", "procedure_code_descriptions", "code_status"]
    assert list(map(tuple, found.collect())) == [("10021", "two\nlines", None)]


def test_claim_dates_are_cast_not_guessed(spark):
    texts = {"2024-01-05": "2024-01-05", "2024-1-5": "2024-01-05", "2024-03": "2024-03-01", "2024": "2024-01-01",
             "2024-01-05 10:00": "2024-01-05", "2024-01-05Tx": "2024-01-05", "1/5/2024": None, "2024-02-30": None, "NULL": None, "": None}
    rows = spark.createDataFrame([(t, *["x"] * 17, "hosa") for t in texts], ["ServiceDate", *[c for c in COLUMNS if c != "ServiceDate"], "Datasource"])
    found = {t: r.ServiceDate and str(r.ServiceDate) for t, r in zip(texts, E.conform_claims(rows).collect())}
    assert found == texts


def test_registry_table_is_a_table_and_is_replaced(spark, sf0001):
    spark.sql("DROP TABLE IF EXISTS registry_test")
    first = S.npi_extract(spark, sf0001, table_name="registry_test")
    assert [(t.tableType, t.isTemporary) for t in spark.catalog.listTables() if t.name == "registry_test"] == [("EXTERNAL", False)]
    S.npi_extract(spark, sf0001, at="2025-02-01", table_name="registry_test")
    found = spark.table("registry_test")
    assert found.count() == first.count() and {str(r[0]) for r in found.select("refreshed_at").distinct().collect()} == {"2025-02-01"}


def test_rows_take_the_types_of_a_table(spark):
    a, b = spark.createDataFrame([("1", "2024-01-05")], "n string, d string"), spark.createDataFrame([("x", None)], "other string, name string")
    schema = spark.createDataFrame([], "d date, n int").schema
    rows = align_to_schema(union_by_position(a, b), schema)
    assert rows.schema.simpleString() == "struct<d:date,n:int>"
    assert [(str(r.d), r.n) for r in rows.collect()] == [("2024-01-05", 1), ("None", None)]
