"""Jobs whose results SQL does not state exactly: checked against brute-force
computations, exact round trips or held-out accuracy."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revcycle.plans import analytics as A
from revcycle.plans import gold as G
from revcycle.plans import loads as L
from revcycle.plans import reports as R
from revcycle.plans import risk
from revcycle.plans import silver as S
from revcycle.sources import ingest
from revcycle.sources.tables import Lake, list_dirs


def raw(src, name):
    return pd.read_parquet(os.path.join(src, f"{name}.parquet"))


# ------------------------------------------------------------- ingestion

def test_ingest_runs_active_entries_and_logs(spark, sf001):
    config = list(ingest.all_active())
    config[0] = ingest.LoadEntry(**{**config[0].__dict__, "is_active": False})
    lake = Lake.fresh(spark, "test_ingest")
    out = {(r.data_source, r.tablename): r for r in L.ingest_active_loads(spark, sf001, config=config,
                                                                          lake=lake).collect()}
    assert len(out) == 9 and ("hos-a", "dbo.encounters") not in out
    logs = raw(sf001, "load_logs")
    audit = spark.read.parquet(lake.path("control", "load_logs")).toPandas()
    new = audit[audit.id > logs.id.max()].sort_values("id")
    assert list(new.id) == list(range(logs.id.max() + 1, logs.id.max() + 10))
    assert set(new.loaddate.dt.tz_localize(None) if new.loaddate.dt.tz is not None else new.loaddate) == {
        pd.Timestamp("2025-01-01")}
    for (site, table), r in out.items():
        n = spark.read.parquet(lake.path("bronze", site.replace("-", ""), table.split(".")[1])).count()
        assert n == r.rows_copied
        last = logs[(logs.data_source == site) & (logs.tablename == table)].loaddate.max()
        if r.loadtype == "Incremental":
            assert r.since == last.tz_convert("UTC").date()
        else:
            assert r.since is None


def test_full_load_replaces_and_incremental_appends(spark, sf0001):
    lake = Lake.fresh(spark, "test_ingest_twice")
    config = [e for e in ingest.all_active() if e.datasource == "hos-b" and e.table in ("patients", "departments")]
    first = {r.tablename: r.rows_copied for r in L.ingest_active_loads(spark, sf0001, config=config, lake=lake).collect()}
    audit = lake.path("control", "load_logs")
    sources = {(e.datasource, e.tablename): L._site_rows(spark, sf0001, e.datasource, e.tablename) for e in config}
    second = {r.tablename: (r.rows_copied, r.since) for r in ingest.ingest_active(
        spark, config, sources, audit, lake.path("bronze"), dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)).collect()}
    assert second["dbo.patients"][1] == dt.date(2025, 1, 1)
    assert spark.read.parquet(lake.path("bronze", "hosb", "departments")).count() == first["dbo.departments"]
    assert spark.read.parquet(lake.path("bronze", "hosb", "patients")).count() == \
        first["dbo.patients"] + second["dbo.patients"][0]


def test_restarted_load_ends_like_a_clean_run(spark, sf0001):
    config = L.emr_config("transactions")
    results = []
    for attempts in (1, 2):
        lake = Lake.fresh(spark, "t_restart")
        audit, sources = L.start_audit_log(spark, sf0001, lake), L.site_sources(spark, sf0001, config)
        if attempts == 2:  # the first attempt reaches bronze, then stops before logging
            since = {(r.data_source, r.tablename): r.since for r in ingest.since_dates(spark.read.parquet(audit)).collect()}
            for e in config:
                name = (e.datasource, e.tablename)
                ingest.copy_to_bronze(e, sources[name], since[name], lake.path("bronze"), "1")
        L.scheduled_load(spark, lake, sources, audit, L.RUN_AT, config)
        assert len(list_dirs(spark, lake.path("bronze", "hosa", "transactions"))) == attempts
        results.append(L.silver_history(spark, lake, "transactions"))
    assert sorted(map(tuple, results[0].collect()), key=str) == sorted(map(tuple, results[1].collect()), key=str)


# --------------------------------------------------------------- sampling

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_sample_is_a_per_payor_draw(spark, data_dir, folder):
    sf001 = os.path.join(data_dir, folder)
    status = A.claims_current_status(spark, sf001)
    sample = A.claims_audit_sample(spark, sf001).toPandas()
    sizes = status.filter("PayorID IS NOT NULL").groupBy("PayorID").count().toPandas().set_index("PayorID")["count"]
    assert sample.ClaimID.is_unique
    got = sample.groupby("PayorID").size()
    assert all(got[p] == min(20, n) for p, n in sizes.items())
    pool = {(r.ClaimID, r.PayorID, r.status) for r in status.collect()}
    assert all(tuple(r) in pool for r in sample.itertuples(index=False))


def test_audit_sample_is_uniform(spark):
    # 60 claims of one payor drawn 20 at a time with many seeds: each claim
    # should be drawn about a third of the time.
    status = spark.createDataFrame([(f"C{i}", "P", "paid") for i in range(60)], "ClaimID string, PayorID string, status string")
    counts = Counter()
    for seed in range(150):
        counts.update(r.ClaimID for r in A.claims_audit_sample_of(status, seed=seed).collect())
    freq = [counts[f"C{i}"] / 150 for i in range(60)]
    assert abs(sum(freq) / 60 - 1 / 3) < 1e-9
    assert max(abs(f - 1 / 3) for f in freq) < 0.2


# ---------------------------------------------------------- approximations

def test_approx_distinct_patients_within_five_percent(spark, sf001):
    got = {r.month: r.patients for r in A_approx(spark, sf001)}
    fact = R.fact_rows(spark, sf001).filter("ServiceDate IS NOT NULL AND FK_PatientID IS NOT NULL")
    exact = {r.m: r.n for r in fact.groupBy(F.date_format("ServiceDate", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("FK_PatientID").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def A_approx(spark, src):
    return R.approx_distinct_patients_by_month(spark, src).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_lag_quantiles_rank_error(spark, data_dir, folder):
    sf001 = os.path.join(data_dir, folder)
    got = {r.PayorID: r for r in R.approx_payment_lag_quantiles(spark, sf001).collect()}
    lags = defaultdict(list)
    for r in R._paid_lags(G.first_load_transactions(spark, sf001)).collect():
        lags[r.PayorID].append(r.lag)
    assert set(got) == set(lags)
    for p, values in lags.items():
        values.sort()
        n = len(values)
        assert got[p].n == n
        for q, v in ((0.5, got[p].p50), (0.9, got[p].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (p, q)


# --------------------------------------------------------------- registry

def test_npi_lookup_brute_force(spark, sf001):
    searches, details = raw(sf001, "npi_searches"), raw(sf001, "npi_details")
    numbers = {r["number"] for b in searches.body for r in json.loads(b).get("results", [])}
    got = {r.number: (r.calls, r.status, r.usable) for r in A.npi_lookup(spark, sf001).collect()}
    assert set(got) == numbers
    for n in numbers:
        calls = details[details.number == n].sort_values("fetched_at")
        if calls.empty:
            assert got[n] == (0, None, False)
            continue
        last = calls.iloc[-1]
        try:
            usable = last.status == 200 and bool(json.loads(last.body).get("results"))
        except ValueError:
            usable = False
        assert got[n] == (len(calls), last.status, usable)


def test_provider_enrichment_brute_force(spark, sf001):
    got = sorted(map(tuple, A.provider_npi_enrichment(spark, sf001).collect()), key=str)
    dim_provider = G.dim_provider(G.silver_providers_of(spark, sf001)).toPandas()
    dim_npi = G.dim_npi(G.first_load_npi(spark, sf001), S.FIRST_LOAD_AT).toPandas()
    reg = {r.npi_id: r for r in dim_npi.itertuples()}
    want = []
    for p in dim_provider.itertuples():
        if pd.isna(p.NPI):
            continue
        m = reg.get(str(int(p.NPI)))
        same = None if m is None else (
            m.first_name is not None and m.last_name is not None and p.FirstName is not None
            and p.LastName is not None and p.FirstName.strip().lower() == m.first_name.strip().lower()
            and p.LastName.strip().lower() == m.last_name.strip().lower())
        want.append((p.ProviderID, p.Datasource, int(p.NPI), m is not None, same))
    assert got == sorted(want, key=str)


# ---------------------------------------------------------- diagnosis codes

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_icd_chapter_charges_brute_force(spark, data_dir, folder):
    sf001 = os.path.join(data_dir, folder)
    paths = A.icd_hierarchy_paths(spark, sf001).collect()
    chapters = defaultdict(set)
    for p in paths:
        chapters[p.icd_code].add(p.chapter_title)
    lines, charge = Counter(), defaultdict(lambda: 0)
    from decimal import Decimal
    for f in R.fact_rows(spark, sf001).select("ICDCode", "Amount").collect():
        for c in chapters.get(f.ICDCode, {None}):
            lines[c] += 1
            if f.Amount is not None:
                charge[c] += Decimal(repr(f.Amount)).quantize(Decimal("0.01"))
    got = {r.chapter_title: (r.lines, r.charge) for r in A.icd_chapter_charges(spark, sf001).collect()}
    assert got == {c: (lines[c], charge[c]) for c in lines}


def test_gold_dim_icd_is_written_and_distinct(spark, sf001):
    lake = Lake.fresh(spark, "t_icd")
    dim = G.gold_dim_icd(spark, sf001, lake=lake)
    assert lake.snapshot("gold", "dim_icd").exists()
    assert dim.count() == dim.distinct().count() > 0


def test_gold_refresh_counts_each_table(spark, sf0001):
    lake = Lake.fresh(spark, "t_refresh")
    sizes = {r.table_name: r.rows for r in G.gold_refresh(spark, sf0001, lake=lake).collect()}
    assert set(sizes) == set(G.GOLD_TABLES)
    for name, n in sizes.items():
        table = lake.snapshot("gold", name)
        assert table.read().count() == n
    stamps = {r[0] for name in G.GOLD_TABLES if "refreshed_at" in lake.snapshot("gold", name).read().columns
              for r in lake.snapshot("gold", name).read().select("refreshed_at").distinct().collect()}
    assert len(stamps) == 1


def test_orphan_fact_keys_brute_force(spark, sf0001):
    got = {r.fk: (r.unresolved, r.fact_rows) for r in A.orphan_fact_keys(spark, sf0001).collect()}
    fact = R.fact_rows(spark, sf0001).toPandas()
    dims = {
        "patient": ("FK_PatientID", G.dim_patient(G.first_load_patients(spark, sf0001)), "patient_key"),
        "department": ("FK_DeptID", G.dim_department(G.silver_departments_of(spark, sf0001)), "Dept_Id"),
        "procedure": ("ProcedureCode", G.dim_cpt_code(G.first_load_cpt(spark, sf0001), S.FIRST_LOAD_AT), "cpt_codes"),
    }
    for fk, (col, dim, dcol) in dims.items():
        keys = {r[0] for r in dim.select(dcol).collect() if r[0] is not None}
        unresolved = sum(1 for v in fact[col] if v is None or v not in keys)
        assert got[fk] == (unresolved, len(fact))


# ------------------------------------------------------------ denial model

def test_denial_model_holdout_auc(spark, data_dir):
    src = os.path.join(data_dir, "sf0.1")
    feats = risk.claim_features(G.first_load_claims(spark, src), G.first_load_transactions(spark, src)).cache()
    lake, areas = Lake.fresh(spark, "t_model"), []
    for seed in range(7, 12):
        scored, model = risk.score_open_claims(feats, lake.path("models", f"denial{seed}"), seed=seed)
        areas.append(risk.holdout_auc(feats, model, seed=seed))
    assert sum(areas) / len(areas) >= 0.65, areas
    probs = scored.agg(F.min("p_denial"), F.max("p_denial"), F.count("*")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert probs[2] == feats.filter(F.col("status").isin("pending", "submitted")).count()
    feats.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_provider_npi_check_brute_force(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    got = sorted(map(tuple, A.provider_npi_check(spark, src).collect()), key=str)
    want = set()
    for r in raw(src, "providers").itertuples():
        npi = None if pd.isna(r.NPI) else int(r.NPI)
        if npi is None:
            status = "missing"
        elif not 1000000000 <= npi <= 9999999999:
            status = "not_10_digits"
        else:
            digits = [int(c) for c in "80840" + str(npi)[:9]]
            total = sum((d * 2 - 9 if d * 2 > 9 else d * 2) if i % 2 == 0 else d
                        for i, d in enumerate(reversed(digits)))
            status = "ok" if (10 - total % 10) % 10 == npi % 10 else "bad_check_digit"
        pid = None if pd.isna(r.ProviderID) else r.ProviderID
        site = None if pd.isna(r.Datasource) else r.Datasource
        want.add((pid, site, npi, status, None if npi is None else npi > 2147483647))
    assert got == sorted(want, key=str)


def _latest_bodies(nodes):
    latest = {}
    for r in nodes.itertuples():
        if r.url not in latest or r.fetched_at > latest[r.url][0]:
            latest[r.url] = (r.fetched_at, r.body)
    return {u: json.loads(b) for u, (_, b) in latest.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_icd_extract_matches_depth_first_walk(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    docs = _latest_bodies(raw(src, "icd_nodes"))
    want = []

    def walk(url, depth):
        assert depth < 64
        doc = docs.get(url)
        if doc is None:
            return
        if "child" in doc:
            for c in doc["child"] or []:
                walk(c, depth + 1)
        elif doc.get("code") is not None and (doc.get("title") or {}).get("@value") is not None:
            want.append((doc["code"], doc["title"]["@value"]))

    walk("http://id.icd.invalid/release/10/2019/root", 0)
    got = [(r.icd_code, r.code_description) for r in S.icd_code_extract(spark, src).collect()]
    assert sorted(got) == sorted(want) and len(want) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_npi_extract_brute_force(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    numbers = {r["number"] for b in raw(src, "npi_searches").body for r in json.loads(b).get("results", [])
               if r.get("number") is not None}
    details = raw(src, "npi_details")
    want = []
    for n in numbers:
        calls = details[details.number == n]
        if calls.empty:
            continue
        last = calls.sort_values("fetched_at").iloc[-1]
        if last.status != 200:
            continue
        try:
            doc = json.loads(last.body)
        except ValueError:
            continue
        for e in (doc or {}).get("results") or []:
            basic = e.get("basic") or {}
            person = e.get("enumeration_type") == "NPI-1"
            first = basic.get("first_name", "") if person else basic.get("authorized_official_first_name", "")
            last_name = basic.get("last_name", "") if person else basic.get("authorized_official_last_name", "")
            want.append((e.get("number"), first, last_name, basic.get("authorized_official_title_or_position", ""),
                         basic.get("organization_name", ""), basic.get("last_updated", "")))
    got = [tuple(r)[:6] for r in S.npi_extract(spark, src).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_icd_paths_match_depth_first_walk(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    docs = _latest_bodies(raw(src, "icd_nodes"))
    want = []

    def walk(url, depth, chapter, block):
        doc = docs.get(url)
        if doc is None:
            return
        title = (doc.get("title") or {}).get("@value")
        chapter = title if depth == 1 else chapter
        block = doc.get("code") if depth == 2 else block
        if "child" in doc:
            for c in doc["child"] or []:
                walk(c, depth + 1, chapter, block)
        elif doc.get("code") is not None and title is not None:
            want.append((doc["code"], chapter, block, depth))

    walk("http://id.icd.invalid/release/10/2019/root", 0, None, None)
    got = [tuple(r) for r in A.icd_hierarchy_paths(spark, src).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want
