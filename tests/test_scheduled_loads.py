"""Scheduled loads: what reaches bronze, the log and silver history, against a
plain Python replay of the same loads."""

import datetime as dt
import os

import pytest

from revcycle.functions.dates import parse_date
from revcycle.plans import entities as E
from revcycle.plans import loads as L
from revcycle.sources import ingest
from revcycle.sources.tables import Lake, list_dirs

FIRST, SECOND = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
CONFORM = {
    "patients": lambda s: E.conform_patients(*s), "encounters": lambda s: E.conform_encounters(s[0]),
    "transactions": lambda s: E.conform_transactions(s[0])}
SOURCES = {"patients": ("patients_hosa", "patients_hosb"), "encounters": ("encounters",), "transactions": ("transactions",)}


def run_two_loads(spark, source):
    lake, config = Lake.fresh(spark, "test_loads"), L.emr_config()
    audit, now = L.empty_audit_log(spark, lake), L.site_sources(spark, source, config)
    then = {(e.datasource, e.tablename): now[(e.datasource, e.tablename)].filter(parse_date(e.watermark) < FIRST.date()) for e in config}
    first = L.scheduled_load(spark, lake, then, audit, FIRST, config)
    second = L.scheduled_load(spark, lake, now, audit, SECOND, config)
    return lake, audit, first.collect(), second.collect()


def order(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def replay(rows, spec, first, second):
    """Histories of batches loaded one after another, row by row."""
    current, keyless, closed = {}, {}, []
    for at, batch in ((first, [r for r in rows if r["_early"]]), (second, [r for r in rows if not r["_early"]])):
        latest = {}
        for r in batch:
            values = tuple(r[c] for c in spec.tracked)
            if r[spec.key] is None:
                keyless.setdefault(values, at)
                continue
            rank = order((r["SRC_ModifiedDate"], *values))
            if r[spec.key] not in latest or rank > latest[r[spec.key]][0]:
                latest[r[spec.key]] = (rank, values)
        for key, (_, values) in latest.items():
            if key in current:
                old, since = current[key]
                if not any(a is not None and b is not None and a != b for a, b in zip(old, values)):
                    continue
                closed.append((key, old, False, since, at))
            current[key] = (values, at)
    return closed + [(k, v, True, at, at) for k, (v, at) in current.items()] + [(None, v, True, at, at) for v, at in keyless.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_loads_equal_a_plain_replay(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    lake, *_ = run_two_loads(spark, source)
    stamps = L.history_stamps(spark, lake).toPandas()
    for table, names in SOURCES.items():
        spec = L.EMR_TABLES[table].history
        conformed = CONFORM[table]([spark.read.parquet(f"{source}/{n}.parquet") for n in names])
        rows = [r.asDict() for r in conformed.collect()]
        for r in rows:
            day = r["SRC_ModifiedDate"]
            day = day.date() if isinstance(day, dt.datetime) else day
            r["_early"] = day is not None and day < FIRST.date()
        naive = [t.replace(tzinfo=None) for t in (FIRST, SECOND)]
        wanted = replay(rows, spec, *naive)
        history = L.silver_history(spark, lake, table).collect()
        found = [(r[spec.key], tuple(r[c] for c in spec.tracked), r.is_current, r[spec.inserted], r[spec.modified]) for r in history]
        assert sorted(map(repr, found)) == sorted(map(repr, wanted))
        assert (stamps.table_name == table).sum() == len(wanted)
        keys = [r[spec.key] for r in history if r.is_current and r[spec.key] is not None]
        assert len(keys) == len(set(keys))


def test_each_load_reads_only_new_batches(spark, sf0001):
    lake, audit, first, second = run_two_loads(spark, sf0001)
    logs = spark.read.parquet(audit).orderBy("id").collect()
    assert [r.id for r in logs] == list(range(1, 13))
    assert [r.numberofrowscopied for r in logs] == [r.rows_copied for r in first + second]
    assert all(r.since is None for r in first) and all(r.since == FIRST.date() for r in second)
    for site in ("hosa", "hosb"):
        batches = sorted(d for d in list_dirs(spark, lake.path("bronze", site, "patients")))
        assert len(batches) == 2
        assert ingest.pending_batches(spark, lake.path("bronze"), f"{site}/patients", lake.path("control", "merged_patients")) == []
    # The first batches are done with: nothing reads them again, even if they are damaged.
    before = lake.history("silver", "patients").latest()
    assert L.merge_new_batches(spark, lake, "patients", ["hosa", "hosb"], SECOND) == 0
    assert lake.history("silver", "patients").latest() == before


def test_closed_rows_are_not_rewritten(spark, sf0001):
    lake, audit, *_ = run_two_loads(spark, sf0001)
    files = spark.read.parquet(lake.path("silver", "transactions", "v=2", "_part=closed")).inputFiles()
    config = L.emr_config("transactions")
    L.scheduled_load(spark, lake, L.site_sources(spark, sf0001, config), audit, SECOND + dt.timedelta(days=7), config)
    history = lake.history("silver", "transactions")
    assert history.latest() == 3 and set(files) <= set(history.read().inputFiles())


def test_a_failed_load_is_not_logged_but_the_others_are(spark, sf0001):
    lake, config = Lake.fresh(spark, "test_failure"), L.emr_config("patients")
    audit, sources = L.empty_audit_log(spark, lake), L.site_sources(spark, sf0001, config)
    sources[("hos-b", "dbo.patients")] = sources[("hos-b", "dbo.patients")].selectExpr("*", "raise_error('lost connection') AS x")
    with pytest.raises(Exception, match="lost connection"):
        L.scheduled_load(spark, lake, sources, audit, FIRST, config)
    assert [(r.id, r.data_source) for r in spark.read.parquet(audit).collect()] == [(1, "hos-a")]
    L.scheduled_load(spark, lake, L.site_sources(spark, sf0001, config), audit, SECOND, config)
    people = L.silver_history(spark, lake, "patients")
    assert {r[0] for r in people.select("Datasource").distinct().collect()} == {"hos-a", "hos-b"}


def test_two_versions_of_a_patient_from_both_sites(spark):
    """Site B's column names, a changed address and a row without an id."""
    config = L.emr_config("patients")
    a = "PatientID string, FirstName string, LastName string, MiddleName string, SSN string, PhoneNumber string, Gender string, DOB string, Address string, ModifiedDate string, Datasource string"
    b = a.replace("PatientID", "ID").replace("FirstName", "F_Name").replace("LastName", "L_Name").replace("MiddleName", "M_Name").replace("ModifiedDate", "Updated_Date")

    def sources(address, day):  # people made up for the test
        rest = ("Ann", "Example", None, None, None, "F", "1/2/1980", address, day)
        return {("hos-a", "dbo.patients"): spark.createDataFrame([("P1", *rest, "hos-a"), (None, *rest[:-2], "same", "1/1/2024", "hos-a")], a),
                ("hos-b", "dbo.patients"): spark.createDataFrame([("P1", *rest, "hos-b")], b)}

    lake = Lake.fresh(spark, "test_sites")
    audit = L.empty_audit_log(spark, lake)
    L.scheduled_load(spark, lake, sources("old", "6/1/2024"), audit, FIRST, config)
    L.scheduled_load(spark, lake, sources("new", "2024-07-01"), audit, SECOND, config)
    found = sorted((str(r.Patient_Key), r.Address, r.is_current) for r in L.silver_history(spark, lake, "patients").collect())
    assert found == [("None", "same", True), ("P1-hos-a", "new", True), ("P1-hos-a", "old", False), ("P1-hos-b", "new", True), ("P1-hos-b", "old", False)]
