"""One id per person, against a union-find in plain Python. All people are made up."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from revcycle.operators.components import connected
from revcycle.plans import gold, persons

SCHEMA = "patient_key string, firstname string, lastname string, ssn string, dob date"


def union_find(rows):
    root = {r.patient_key: r.patient_key for r in rows}

    def find(k):
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    first = defaultdict(lambda: None)
    for r in rows:
        ssn = re.sub("[- ]", "", r.ssn or "")
        names = tuple((n or "").strip(" ").lower() for n in (r.firstname, r.lastname))
        for key in ((r.dob, ssn) if re.fullmatch("[0-9]{9}", ssn) else None, (r.dob, *names) if all(names) else None):
            if key is None or r.dob is None:
                continue
            if first[key] is None:
                first[key] = r.patient_key
            a, b = sorted((find(first[key]), find(r.patient_key)))
            root[b] = a
    sizes = Counter(find(k) for k in root)
    return sorted((k, find(k), sizes[find(k)]) for k in root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_union_find(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = gold.dim_patient(gold.first_load_patients(spark, source)).collect()
    assert sorted(map(tuple, persons.patient_master_index(spark, source).collect())) == union_find(rows)


def test_long_chains_and_a_common_name(spark):
    """A chain in which each record shares only its name with the one before and
    only its SSN with the one after, 2,000 records of one name, and odd rows."""
    rng = random.Random(1)
    rows = [(f"c{rng.randrange(10**6):06}-{i}", f"n{i // 2}", "Chain", f"{(i + 1) // 2:09}", "1980-01-01") for i in range(301)]
    rows += [(f"m{i:05}", " ANN ", "müller" if i % 2 else "Müller", None, "1990-01-01") for i in range(2000)]
    rows += [("x1", "Ann", "Muller", None, "1990-01-01"), ("x2", "", " ", "123", "1990-01-01"), ("x3", "", " ", "123", "1990-01-01"),
             ("x4", "Eve", "Doe", "000-00-0001", None), ("x5", "Eve", "Doe", "000000001", None),
             ("x6", "A", "B", "111-22-3333", "1970-01-01"), ("x7", "C", "D", "111 22 3333", "1970-01-01")]
    people = spark.createDataFrame(rows, "patient_key string, firstname string, lastname string, ssn string, d string").selectExpr(
        "patient_key", "firstname", "lastname", "ssn", "cast(d as date) dob")
    found = sorted(map(tuple, persons.patient_master_index_of(people).collect()))
    assert found == union_find(people.collect())
    sizes = Counter(r[2] for r in found)
    assert sizes == {301: 301, 2000: 2000, 1: 5, 2: 2}


def test_empty_tables_have_no_components(spark):
    assert connected(spark.createDataFrame([], "node string, group string")).count() == 0
    assert persons.patient_master_index_of(spark.createDataFrame([], SCHEMA)).count() == 0
