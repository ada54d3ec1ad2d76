"""Type 2 history: hand-worked cases, a brute-force replay, and the stored
incremental path against the one-pass replay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revcycle.operators.history import apply_to_history, detect_changes, first_load, replay_batches
from revcycle.plans import entities as E
from revcycle.plans import gold as G
from revcycle.plans import silver as S
from revcycle.sources.scans import scan_table
from revcycle.sources.tables import Lake

T1 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
CPT_RAW = "CPT_Codes string, Procedure_Code_Category string, Procedure_Code_Descriptions string, Code_Status string"


def cpt(spark, rows):
    return E.conform_cpt(spark.createDataFrame(rows, CPT_RAW))


@pytest.fixture(scope="module")
def cpt_history(spark):
    batch1 = cpt(spark, [("1", "a", "x", "A"), ("2", "a", "x", "A"), ("3", "a", "x", "A"),
                         ("5", None, "x", "A"), ("6", "a", "x", "A"), (None, "a", "x", "A")])
    batch2 = cpt(spark, [("1", "a", "x", "A"), ("2", "a", "y", "A"), ("4", "a", "x", "A"),
                         ("5", "a", "x", "A"), ("6", "a", None, "A"), (None, "a", "x", "A")])
    h1 = first_load(batch1, E.CPT_HISTORY, T1)
    return apply_to_history(h1, batch2, E.CPT_HISTORY, T2), batch1, batch2


def test_hand_worked_cpt_history(cpt_history):
    h, _, _ = cpt_history
    rows = h.collect()
    assert len(rows) == 9
    assert sum(r.is_current for r in rows) == 7
    by_key = {}
    for r in rows:
        by_key.setdefault(r.cpt_codes, []).append(r)
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    (k1,) = by_key["1"]
    assert (k1.audit_insertdate, k1.audit_modifieddate, k1.is_current) == (t1, t1, True)
    old2, new2 = sorted(by_key["2"], key=lambda r: r.is_current)
    assert (old2.procedure_code_descriptions, old2.is_current, old2.audit_modifieddate) == ("x", False, t2)
    assert (new2.procedure_code_descriptions, new2.is_current, new2.audit_insertdate) == ("y", True, t2)
    assert [r.is_current for r in by_key["3"]] == [True]
    assert [(r.is_current, r.audit_insertdate) for r in by_key["4"]] == [(True, t2)]
    assert [r.procedure_code_category for r in by_key["5"]] == [None]
    cur6 = [r for r in by_key["6"] if r.is_current]
    assert len(by_key["6"]) == 2 and cur6[0].is_quarantined
    (n,) = by_key[None]
    assert n.is_quarantined and n.is_current


def test_gold_drops_quarantined_and_closed(cpt_history):
    h, _, _ = cpt_history
    assert sorted(r.cpt_codes for r in G.dim_cpt_code(h, T2).collect()) == ["1", "2", "3", "4", "5"]


def test_null_safe_change_test(spark, cpt_history):
    _, batch1, batch2 = cpt_history
    h = apply_to_history(first_load(batch1, E.CPT_HISTORY, T1), batch2, E.CPT_HISTORY, T2, null_safe=True)
    assert len([r for r in h.collect() if r.cpt_codes == "5"]) == 2


def test_replaying_a_batch_changes_nothing(cpt_history):
    h, _, batch2 = cpt_history
    again = apply_to_history(h, batch2, E.CPT_HISTORY, dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, h.collect()), key=str)


def test_detect_changes_names_columns(cpt_history):
    _, batch1, batch2 = cpt_history
    changed = {r.cpt_codes: r.changed_columns
               for r in detect_changes(first_load(batch1, E.CPT_HISTORY, T1), batch2, E.CPT_HISTORY).collect()}
    assert changed == {"2": "procedure_code_descriptions", "6": "is_quarantined"}


def test_repeated_key_keeps_greatest_values(spark):
    b = cpt(spark, [("9", "a", "x", "A"), ("9", "b", None, "A"), ("9", "a", "z", "A"), ("9", "b", "w", "A")])
    (r,) = first_load(b, E.CPT_HISTORY, T1).collect()
    assert (r.procedure_code_category, r.procedure_code_descriptions) == ("b", "w")


def test_replay_equals_incremental_merges(spark, cpt_history):
    _, batch1, batch2 = cpt_history
    b1 = batch1.withColumn("_batch", F.lit(1)).withColumn("_at", F.lit(T1))
    b2 = batch2.withColumn("_batch", F.lit(2)).withColumn("_at", F.lit(T2))
    replayed = replay_batches(b1.unionByName(b2), E.CPT_HISTORY)
    h, _, _ = cpt_history
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, h.collect()), key=str)


# --------------------------------------------------------- brute force

def _order_key(values):
    return tuple((0,) if v is None else (1, v) for v in values)


def brute_force_replay(rows, spec, batch_of, at_of):
    """Apply batches one by one with plain Python, to compare against."""
    cols, key = list(spec.columns), spec.key
    history, current = [], {}
    keyless = []
    for b in sorted({batch_of(r) for r in rows}):
        batch = [r for r in rows if batch_of(r) == b]
        at = at_of(batch[0])
        best = {}
        for r in batch:
            k = r[key]
            if k is None:
                continue
            o = _order_key([r[c] for c in spec.latest_by] + [r[c] for c in spec.tracked])
            if k not in best or o > best[k][0]:
                best[k] = (o, r)
        for k, (_, r) in best.items():
            cur = current.get(k)
            changed = cur is not None and any(
                cur[c] is not None and r[c] is not None and cur[c] != r[c] for c in spec.tracked)
            if cur is None or changed:
                if changed:
                    cur[spec.modified], cur[spec.current] = at, False
                new = {c: r[c] for c in cols}
                new.update({spec.inserted: at, spec.modified: at, spec.current: True})
                history.append(new)
                current[k] = new
        for r in {tuple(r[c] for c in cols) for r in batch if r[key] is None}:
            if r not in keyless:
                keyless.append(r)
                new = dict(zip(cols, r))
                new.update({spec.inserted: at, spec.modified: at, spec.current: True})
                history.append(new)
    return history


def _as_tuples(dicts, names):
    return sorted((tuple(d[n] for n in names) for d in dicts), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_replay_matches_brute_force(spark, data_dir, folder):
    conformed = E.conform_transactions(scan_table(spark, os.path.join(data_dir, folder), "transactions"))
    labelled = S.weekly_batches(conformed, "SRC_ModifiedDate")
    spec = E.TRANSACTIONS_HISTORY
    rows = [r.asDict() for r in labelled.collect()]
    expected = brute_force_replay(rows, spec, lambda r: r["_batch"], lambda r: r["_at"])
    got = [r.asDict() for r in replay_batches(labelled, spec).collect()]
    names = list(spec.history_columns)
    assert _as_tuples(got, names) == _as_tuples(expected, names)
    current = [g for g in got if g["is_current"] and g["TransactionID"] is not None]
    assert len(current) == len({g["TransactionID"] for g in current})


def test_stored_two_batches_equal_replay(spark, sf0001):
    stored = S.transactions_history_two_batches(spark, sf0001)
    replayed = replay_batches(S.transactions_two_batch_labels(spark, sf0001), E.TRANSACTIONS_HISTORY)
    names = list(E.TRANSACTIONS_HISTORY.history_columns)
    assert sorted(map(tuple, stored.select(*names).collect()), key=str) == \
        sorted(map(tuple, replayed.select(*names).collect()), key=str)


def test_history_table_keeps_closed_rows_and_one_current(spark, sf0001):
    lake = Lake.fresh(spark, "test_history")
    table = lake.history("silver", "transactions")
    conformed = E.conform_transactions(scan_table(spark, sf0001, "transactions"))
    early = F.col("SRC_ModifiedDate") < F.lit(dt.date(2024, 7, 1))
    S.load_history(table, conformed.filter(early), E.TRANSACTIONS_HISTORY, T1)
    schema = first_load(conformed, E.TRANSACTIONS_HISTORY, T1).schema
    after_one = table.read(schema).collect()
    S.load_history(table, conformed.filter(~early | F.col("SRC_ModifiedDate").isNull()), E.TRANSACTIONS_HISTORY, T2)
    after_two = table.read(schema)
    closed_before = {tuple(r) for r in after_one if not r.is_current}
    assert closed_before <= {tuple(r) for r in after_two.collect()}
    dup = (after_two.filter("is_current AND TransactionID IS NOT NULL").groupBy("TransactionID").count()
           .filter("count > 1").count())
    assert dup == 0
    assert table.versions() == [1, 2]
    assert len(table.read(schema, version=1).collect()) == len(after_one)


def test_expire_then_insert_equals_full_merge(cpt_history):
    from revcycle.operators.history import expire_changed, expire_or_insert, insert_new
    _, batch1, batch2 = cpt_history
    h1 = first_load(batch1, E.CPT_HISTORY, T1)
    two_step = insert_new(expire_changed(h1, batch2, E.CPT_HISTORY, T2), batch2, E.CPT_HISTORY, T2)
    full = apply_to_history(h1, batch2, E.CPT_HISTORY, T2)
    assert sorted(map(tuple, two_step.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    one_pass = {r.cpt_codes: r for r in expire_or_insert(h1, batch2, E.CPT_HISTORY, T2).collect() if r.is_current}
    assert "2" not in one_pass and "4" in one_pass


def test_icd_upsert_flag_option(spark):
    from revcycle.plans.silver import build_silver_icd
    schema = ("icd_code string, icd_code_type string, code_description string, inserted_date date, "
              "updated_date date, is_current_flag boolean")
    d1, d2 = dt.date(2025, 1, 10), dt.date(2025, 2, 1)
    target = spark.createDataFrame([("A00", "ICD-10", "old", d1, d1, True), ("B00", "ICD-10", "same", d1, d1, True)],
                                   schema)
    batch = spark.createDataFrame([("A00", "ICD-10", "new", d2, d2, True), ("B00", "ICD-10", "same", d2, d2, True),
                                   ("C00", "ICD-10", "x", d2, d2, True), ("C00", "ICD-10", "y", d2, d2, True)],
                                  schema)
    kept = {r.icd_code: tuple(r) for r in build_silver_icd(batch, target, keep_current=True).collect()}
    assert kept == {"A00": ("A00", "ICD-10", "new", d1, d2, True), "B00": ("B00", "ICD-10", "same", d1, d1, True),
                    "C00": ("C00", "ICD-10", "y", d2, d2, True)}
    cleared = {r.icd_code: r.is_current_flag for r in build_silver_icd(batch, target, keep_current=False).collect()}
    assert cleared == {"A00": False, "B00": True, "C00": True}


def test_strict_quarantine(spark):
    # A made-up claim from a file naming no site, and one with an impossible date.
    cols = ["ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ServiceDate", "ClaimDate",
            "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay",
            "InsertDate", "ModifiedDate", "source_file"]
    base = ["C1", "T1", "P1", "E1", "PR", "D1", "2024-01-05", "2024-01-06", "PY", "1.00", "0.00", "Paid", "x",
            "0", "0", "0", "2024-01-06", "2024-01-06"]
    rows = [tuple(base + ["landing/claims/manual_upload.csv"]),
            tuple(["C2"] + base[1:6] + ["2024-02-30"] + base[7:] + ["landing/claims/hospital1_claims_2024-01.csv"])]
    raw = E.tag_claims(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))
    lenient = {r.SRC_ClaimID: r.is_quarantined for r in E.conform_claims(raw).collect()}
    strict = {r.SRC_ClaimID: r.is_quarantined for r in E.conform_claims(raw, strict=True).collect()}
    assert lenient == {"C1": False, "C2": False}
    assert strict == {"C1": True, "C2": True}


def test_broadcast_split_equals_full_join(spark, sf0001):
    conformed = E.conform_transactions(scan_table(spark, sf0001, "transactions"))
    early = F.coalesce(F.col("SRC_ModifiedDate") < F.lit(dt.date(2024, 7, 1)), F.lit(False))
    h1 = first_load(conformed.filter(early), E.TRANSACTIONS_HISTORY, T1)
    late = conformed.filter(~early)
    split = apply_to_history(h1, late, E.TRANSACTIONS_HISTORY, T2)
    full = apply_to_history(h1, late, E.TRANSACTIONS_HISTORY, T2, broadcast_keys=0)
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
