"""Readmissions against a search through each person's stays in plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from revcycle.plans import gold, persons
from revcycle.plans.readmissions import readmissions, readmissions_of


def searched(encounters, index):
    person, stays = {r.patient_key: r.person_id for r in index}, defaultdict(list)
    for r in encounters:
        if r.is_current and not r.is_quarantined and r.EncounterDate and (r.EncounterType or "").strip(" ").lower() == "inpatient":
            key = f"{r.PatientID}-{r.Datasource}"
            stays[person.get(key, key)].append(r)
    rows = []
    for who, mine in stays.items():
        for r in mine:
            later = min((s.EncounterDate for s in mine if s.EncounterDate > r.EncounterDate), default=None)
            days = later and (later - r.EncounterDate).days
            other = later and any(s.Datasource != r.Datasource for s in mine if s.EncounterDate == later)
            rows.append((r.EncounterID, who, r.EncounterDate, days, days is not None and days <= 30, other))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_search(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    encounters = gold.first_load_encounters(spark, source).collect()
    assert sorted(map(tuple, readmissions(spark, source).collect())) == searched(encounters, persons.patient_master_index(spark, source).collect())


def test_same_day_stays_and_a_return_to_the_other_hospital(spark):
    """Stays made up for the test: P1 and Q1 are one person."""
    day = dt.date(2024, 1, 1)

    def stay(number, patient, after, site, kind="Inpatient"):
        return number, patient, None if after is None else day + dt.timedelta(after), kind, site, True, False

    rows = [stay("a", "P1", 0, "hos-a"), stay("b", "P1", 0, "hos-a", " INPATIENT "), stay("c", "Q1", 30, "hos-b"), stay("d", "P1", 61, "hos-a"),
            stay("e", "P1", 5, "hos-a", "Outpatient"), stay("f", "P1", None, "hos-a"), stay("g", "Z9", 1, "hos-a"), stay("h", "Z9", 2, "hos-a", None)]
    encounters = spark.createDataFrame(rows, "EncounterID string, PatientID string, EncounterDate date, EncounterType string, Datasource string, "
                                             "is_current boolean, is_quarantined boolean")
    index = spark.createDataFrame([("P1-hos-a", "P1-hos-a"), ("Q1-hos-b", "P1-hos-a")], "patient_key string, person_id string")
    found = {r.EncounterID: (r.person_id, r.days_to_next, r.readmitted, r.other_hospital) for r in readmissions_of(encounters, index).collect()}
    assert found == {"a": ("P1-hos-a", 30, True, True), "b": ("P1-hos-a", 30, True, True), "c": ("P1-hos-a", 31, False, True),
                     "d": ("P1-hos-a", None, False, None), "g": ("Z9-hos-a", None, False, None)}
