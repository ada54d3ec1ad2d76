"""Code-set extraction from landed documents. The documents are made up for
these tests."""

import datetime as dt
import json

import pytest

from revcycle.sources import codesets

ROOT = "u/root"
TS = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def node(url, code=None, title=None, child=None, at=TS):
    body = {"@id": url}
    if code is not None:
        body["code"] = code
    if title is not None:
        body["title"] = {"@language": "en", "@value": title}
    if child is not None:
        body["child"] = child
    return (url, json.dumps(body), at)


def landed(spark, rows):
    return spark.createDataFrame(rows, "url string, body string, fetched_at timestamp")


def test_walk_handles_odd_trees(spark):
    rows = [
        node(ROOT, child=["u/ch1", "u/ch2"]),
        node("u/ch1", code="I", title="Chapter one", child=["u/b1", "u/b2", "u/gone"]),
        node("u/ch2", code="II", title="Chapter two", child=["u/b3"]),
        node("u/b1", code="A00-A09", title="Block", child=["u/A00", "u/shared"]),
        node("u/b2", code="A10-A19", title="Block 2", child=["u/shared", "u/empty"]),
        node("u/b3", code="B00-B09", title="Block 3", child=["u/B00"]),
        node("u/A00", code="A00", title="old title"),
        node("u/A00", code="A00", title="new title", at=LATER),
        node("u/A00", code="A00", title="new title", at=LATER),
        node("u/shared", code="A05", title="Shared leaf"),
        node("u/empty", code="A15", title="Coded but child list empty", child=[]),
        node("u/B00", code="B00"),
        node("u/unreached", code="Z99", title="Not linked"),
    ]
    paths = codesets.icd_hierarchy_paths(landed(spark, rows), root=ROOT).collect()
    got = sorted((r.icd_code, r.chapter_title, r.block_code, r.depth) for r in paths)
    assert got == [("A00", "Chapter one", "A00-A09", 3), ("A05", "Chapter one", "A00-A09", 3),
                   ("A05", "Chapter one", "A10-A19", 3)]
    codes = codesets.icd_leaf_codes(landed(spark, rows), TS, root=ROOT).collect()
    assert sorted((r.icd_code, r.code_description) for r in codes) == [
        ("A00", "new title"), ("A05", "Shared leaf"), ("A05", "Shared leaf")]
    assert {(r.icd_code_type, r.is_current_flag, r.inserted_date) for r in codes} == {("ICD-10", True, TS.date())}


def test_cycle_raises(spark):
    rows = [node(ROOT, child=["u/a"]), node("u/a", child=["u/b"]), node("u/b", child=["u/a"])]
    with pytest.raises(codesets.HierarchyError):
        codesets.walk_icd_paths(landed(spark, rows), root=ROOT, max_depth=10).count()


def test_missing_node_can_raise(spark):
    rows = [node(ROOT, child=["u/gone"])]
    assert codesets.walk_icd_paths(landed(spark, rows), root=ROOT).count() == 0
    with pytest.raises(codesets.HierarchyError):
        codesets.walk_icd_paths(landed(spark, rows), root=ROOT, on_missing="error")


def detail(number, status, body, at=TS):
    return (number, status, body if isinstance(body, str) else json.dumps(body), at)


def person(number, **basic):
    return {"results": [{"number": number, "enumeration_type": "NPI-1", "basic": basic}]}


def org(number, **basic):
    return {"results": [{"number": number, "enumeration_type": "NPI-2", "basic": basic}]}


@pytest.fixture
def registry(spark):
    searches = spark.createDataFrame([
        (1, "q1", json.dumps({"result_count": 3, "results": [{"number": "1"}, {"number": "2"}, {"number": "3"}]}), TS),
        (2, "q2", json.dumps({"result_count": 3, "results": [{"number": "3"}, {"number": "4"}, {"number": "5"}]}), TS),
        (3, "q3", json.dumps({"result_count": 0, "results": []}), TS),
    ], "search_id bigint, query string, body string, fetched_at timestamp")
    details = spark.createDataFrame([
        detail("1", 200, person("1", first_name="ANA", last_name="LEE", last_updated="2020-01-01")),
        detail("2", 200, org("2", organization_name="CLINIC", authorized_official_first_name="BO",
                             authorized_official_last_name=None, last_updated="2021-01-01")),
        detail("3", 404, {"Errors": [{"description": "not found"}]}),
        detail("3", 200, person("3", first_name="OLD"), at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)),
        detail("4", 429, "Too Many Requests"),
        detail("5", 200, {"result_count": 0, "results": []}),
        detail("6", 200, {"results": [{"number": "6", "enumeration_type": "NPI-1"}]}),
    ], "number string, status int, body string, fetched_at timestamp")
    return searches, details


def test_npi_lookup(registry):
    searches, details = registry
    got = {r.number: (r.calls, r.status, r.usable) for r in codesets.npi_lookup(searches, details).collect()}
    assert got == {"1": (1, 200, True), "2": (1, 200, True), "3": (2, 404, False), "4": (1, 429, False),
                   "5": (1, 200, False)}


def test_npi_flatten_defaults(registry):
    _, details = registry
    got = {(r.npi_id, r.first_name): r for r in codesets.npi_flatten(details, TS).collect()}
    a = got[("1", "ANA")]
    assert (a.last_name, a.position, a.organisation_name, a.last_updated) == ("LEE", "", "", "2020-01-01")
    b = got[("2", "BO")]
    assert (b.last_name, b.organisation_name, b.position) == (None, "CLINIC", "")
    c = got[("6", "")]
    assert (c.last_name, c.last_updated) == ("", "")
    assert ("3", "OLD") in got and len(got) == 4


def test_npi_extract_uses_latest_successful_call(registry):
    searches, details = registry
    got = sorted(r.npi_id for r in codesets.npi_extract(searches, details, TS).collect())
    assert got == ["1", "2"]
