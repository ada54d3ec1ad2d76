"""Operational analytics: claims, payors, providers, patients, data quality.

Each ``*_of`` function is pure; the job functions named after the reports take
``(spark, source_dir)`` and build their inputs from a first load of the raw
extracts.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.dates import date_lit, utc_date
from revcycle.functions.keys import qualify_key
from revcycle.functions.money import MONEY, money, money_sum, text_money
from revcycle.functions.npi import npi_status, over_int32
from revcycle.operators.history import collapse_batch, detect_changes, first_load
from revcycle.operators.joins import broadcast_if_small
from revcycle.operators.quality import current_clean, filter_source, quarantine_first
from revcycle.operators.ranking import top_k_per_group
from revcycle.plans import entities as E
from revcycle.plans import gold as G
from revcycle.plans import silver as S
from revcycle.plans.reports import aging_bucket
from revcycle.sources import codesets
from revcycle.sources.scans import scan_table

# Claim sites are spelled without the hyphen in claim files; this maps them to
# the EMR spelling.
CLAIM_SITE_TO_EMR = {"hosa": "hos-a", "hosb": "hos-b"}


# ------------------------------------------------------------------ claims

def claims_current_status_of(silver_claims: DataFrame) -> DataFrame:
    """Latest status of every claim: trimmed, lower-cased; paid as a decimal."""
    return (silver_claims.filter(F.col("is_current") & F.col("ClaimID").isNotNull())
            .select("ClaimID", F.lower(F.trim("ClaimStatus")).alias("status"), "PayorID",
                    text_money("PaidAmount").alias("paid")))


def denial_rate_by_payor_of(status: DataFrame) -> DataFrame:
    denied = F.coalesce(F.col("status") == "denied", F.lit(False))
    return (status.filter(F.col("PayorID").isNotNull()).groupBy("PayorID")
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                 F.count(F.when(denied, 1)).cast("bigint").alias("denied"))
            .withColumn("rate", F.col("denied").cast("double") / F.col("claims").cast("double")))


def claims_audit_sample_of(status: DataFrame, per_payor: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``per_payor`` claims per payor drawn uniformly without replacement.

    Each claim gets a pseudo-random sort key from a hash of its id and the
    seed (stable across task retries); the draw keeps the smallest keys per
    payor. Spark applies the per-payor limit before the shuffle, so a payor
    with a third of all claims ships at most ``per_payor`` rows per task.
    """
    keyed = (status.filter(F.col("PayorID").isNotNull())
             .withColumn("_r", F.xxhash64(F.col("ClaimID"), F.lit(seed))))
    drawn = top_k_per_group(keyed, ["PayorID"], [F.col("_r").asc(), F.col("ClaimID").asc()], per_payor, "_rank")
    return drawn.select("ClaimID", "PayorID", "status")


def reconcile_claims_of(silver_claims: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """Current claims matched to current transactions by transaction id and
    site: ``no_transaction``, ``charge_mismatch``, ``paid_mismatch`` or ``ok``
    (first rule wins); amounts compared at cents."""
    emr_site = F.lit(None).cast("string")
    for claim_site, site in CLAIM_SITE_TO_EMR.items():
        emr_site = F.when(F.col("Datasource") == claim_site, F.lit(site)).otherwise(emr_site)
    c = (silver_claims.filter(F.col("is_current") & F.col("ClaimID").isNotNull())
         .select("ClaimID", F.col("TransactionID").alias("c_trx"), emr_site.alias("c_site"),
                 text_money("ClaimAmount").alias("c_charge"), text_money("PaidAmount").alias("c_paid")))
    t = (silver_transactions.filter(F.col("is_current") & F.col("SRC_TransactionID").isNotNull())
         .select(F.col("SRC_TransactionID").alias("t_trx"), F.col("Datasource").alias("t_site"),
                 money("Amount").alias("t_charge"), money("PaidAmount").alias("t_paid"), F.lit(True).alias("_t")))
    j = c.join(t, (c["c_trx"] == t["t_trx"]) & (c["c_site"] == t["t_site"]), "left")

    def differs(a, b):
        return F.coalesce(F.col(a) != F.col(b), F.lit(True))

    status = (F.when(F.col("_t").isNull(), F.lit("no_transaction"))
              .when(differs("c_charge", "t_charge"), F.lit("charge_mismatch"))
              .when(differs("c_paid", "t_paid"), F.lit("paid_mismatch"))
              .otherwise(F.lit("ok")))
    return j.select("ClaimID", status.alias("status"))


def emr_site(claim_site) -> F.Column:
    """The EMR spelling of a claim file's site; NULL for an unknown one."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in CLAIM_SITE_TO_EMR.items() for x in pair]), claim_site)


def claim_status_churn_of(history: DataFrame) -> DataFrame:
    """Status changes per payor and kind of change, from closed claim rows and
    their current successors, with their share of the payor's current claims.
    Statuses are compared trimmed and in lower case; NULL is one of them."""
    rows = history.filter(F.col("ClaimID").isNotNull()).withColumn("_status", F.lower(F.trim("ClaimStatus")))
    now = rows.filter("is_current").select("ClaimID", "PayorID", F.col("_status").alias("to_status"))
    before = rows.filter("NOT is_current").select("ClaimID", F.col("_status").alias("from_status"))
    changes = (before.join(now, "ClaimID").filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
               .groupBy("PayorID", "from_status", "to_status").agg(F.count(F.lit(1)).cast("bigint").alias("changes")))
    claims = now.groupBy(F.col("PayorID").alias("_payor")).agg(F.count(F.lit(1)).alias("_claims"))
    return (changes.join(claims, F.col("PayorID").eqNullSafe(F.col("_payor")))
            .select("PayorID", "from_status", "to_status", "changes",
                    (F.col("changes").cast("double") / F.col("_claims")).alias("share")))


def denials_by_reason_of(tagged_denials: DataFrame, status: DataFrame) -> DataFrame:
    """Denied claims and amounts per payor and reason, and how many of the
    claims are still denied or were paid after all.

    Notices are summed per claim and reason first, so a claim counts once
    under each of its reasons, however many notices it has."""
    notices = tagged_denials.distinct().select(
        qualify_key("ClaimID", "Datasource").alias("ClaimID"), F.upper(F.trim("ReasonCode")).alias("reason"),
        text_money(F.col("DeniedAmount").cast("string")).alias("_amount"))
    per_claim = notices.groupBy("ClaimID", "reason").agg(F.sum("_amount").alias("_amount"))
    found = per_claim.join(status.select("ClaimID", "PayorID", "status"), "ClaimID")
    return (found.groupBy("PayorID", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
                 F.count(F.when(F.col("status") == "denied", 1)).cast("bigint").alias("still_denied"),
                 F.count(F.when(F.col("status").isin("paid", "partially paid"), 1)).cast("bigint").alias("recovered"),
                 money_sum(F.col("_amount")).alias("denied_amount")))


def encounter_revenue_cycle_of(silver_encounters: DataFrame, silver_transactions: DataFrame,
                               silver_claims: DataFrame) -> DataFrame:
    """Each encounter with its billed lines, claims and payments, and the stage
    at which its money waits: ``uncharged``, ``charged``, ``claimed`` or
    ``settled``. Lines and claims are summed per encounter before they meet,
    so several claims never multiply an amount."""
    e = current_clean(silver_encounters).select("EncounterID", "EncounterDate", F.col("SRC_EncounterID").alias("_e"),
                                                F.col("Datasource").alias("_s"))
    lines = (current_clean(silver_transactions).groupBy(F.col("EncounterID").alias("_e"), F.col("Datasource").alias("_s"))
             .agg(F.count(F.lit(1)).alias("lines"), F.count("PaidDate").alias("_paid_lines"),
                  money_sum(money("Amount")).alias("charge"), money_sum(money("PaidAmount")).alias("paid"),
                  F.min("SRC_InsertDate").alias("charged_on"), F.max("PaidDate").alias("_last_paid")))
    claims = (current_clean(silver_claims)
              .groupBy(F.col("EncounterID").alias("_e"), emr_site(F.col("Datasource")).alias("_s"))
              .agg(F.count(F.lit(1)).alias("claims"), F.min("ClaimDate").alias("claimed_on")))
    settled = F.col("lines") == F.col("_paid_lines")
    stage = (F.when(F.col("lines").isNull(), "uncharged").when(settled, "settled")
             .when(F.col("claims").isNotNull(), "claimed").otherwise("charged"))
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    return e.join(lines, ["_e", "_s"], "left").join(claims, ["_e", "_s"], "left").select(
        "EncounterID", "EncounterDate", F.coalesce("lines", none).alias("lines"),
        F.coalesce("claims", none).alias("claims"), F.coalesce("charge", nothing).alias("charge"),
        F.coalesce("paid", nothing).alias("paid"), "charged_on", "claimed_on",
        F.when(settled, F.col("_last_paid")).alias("settled_on"), stage.alias("stage"))


# ------------------------------------------------------- providers and NPI

def provider_npi_check_of(providers: DataFrame) -> DataFrame:
    return (providers.select("ProviderID", "Datasource", F.col("NPI").cast("bigint").alias("NPI")).distinct()
            .select("ProviderID", "Datasource", "NPI", npi_status("NPI").alias("status"),
                    over_int32("NPI").alias("over_int32")))


def provider_npi_enrichment_of(dim_provider: DataFrame, dim_npi: DataFrame) -> DataFrame:
    """Providers matched to the registry by NPI, flagging name disagreements
    (names compared ignoring case and surrounding spaces)."""
    reg = (dim_npi.groupBy("npi_id")
           .agg(F.max(F.struct(F.lower(F.trim("first_name")).alias("f"),
                               F.lower(F.trim("last_name")).alias("l"))).alias("_n")))
    p = dim_provider.filter(F.col("NPI").isNotNull()).withColumn("_npi", F.col("NPI").cast("string"))
    j = p.join(broadcast_if_small(reg), p["_npi"] == reg["npi_id"], "left")
    matched = F.col("npi_id").isNotNull()
    same = (F.lower(F.trim("FirstName")) == F.col("_n.f")) & (F.lower(F.trim("LastName")) == F.col("_n.l"))
    return j.select("ProviderID", "Datasource", "NPI", matched.alias("in_registry"),
                    F.when(matched, F.coalesce(same, F.lit(False))).alias("name_match"))


# ----------------------------------------------------------------- patients

def patient_cross_site_match_of(dim_patient: DataFrame, site_a: str = "hos-a", site_b: str = "hos-b") -> DataFrame:
    """Pairs of patients at the two sites with the same nine SSN digits and
    birth date; names are not compared."""
    digits = F.regexp_replace(F.col("ssn"), "[- ]", "")
    base = (dim_patient.filter(F.col("dob").isNotNull())
            .select("patient_key", "Datasource", "dob", digits.alias("ssn9"))
            .filter(F.col("ssn9").rlike("^[0-9]{9}$")))
    a = base.filter(F.col("Datasource") == site_a).select(F.col("patient_key").alias("patient_key_a"), "ssn9", "dob")
    b = base.filter(F.col("Datasource") == site_b).select(F.col("patient_key").alias("patient_key_b"), "ssn9", "dob")
    return a.join(b, ["ssn9", "dob"], "inner").select("patient_key_a", "patient_key_b")


def patients_as_of_of(conformed_patients: DataFrame, as_of) -> DataFrame:
    """Each patient's latest version modified on or before ``as_of``."""
    eligible = conformed_patients.filter(F.col("Patient_Key").isNotNull()
                                         & (utc_date("SRC_ModifiedDate") <= date_lit(as_of)))
    latest = collapse_batch(eligible, E.PATIENTS_HISTORY)
    return latest.select("Patient_Key", "FirstName", "LastName", "Address", "PhoneNumber",
                         utc_date("SRC_ModifiedDate").alias("valid_from"))


# -------------------------------------------------------------- data quality

def version_counts_of(history: DataFrame, key: str) -> DataFrame:
    return (history.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
            .orderBy(F.col("versions").desc(), key))


def encounter_version_counts_of(history: DataFrame) -> DataFrame:
    return (history.groupBy("SRC_EncounterID", "Datasource")
            .agg(F.count("PatientID").cast("bigint").alias("patients"))
            .orderBy(F.col("patients").desc(), "SRC_EncounterID", "Datasource"))


def quarantine_summary_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        site = F.col("Datasource") if "Datasource" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(name).alias("table_name"), site.alias("Datasource"), "is_quarantined"))
    u = reduce(lambda a, b: a.unionByName(b), parts)
    return (u.groupBy("table_name", "Datasource")
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count(F.when(F.col("is_quarantined"), 1)).cast("bigint").alias("quarantined")))


def bronze_duplicate_report_of(raw_transactions: DataFrame) -> DataFrame:
    """Transaction keys stored more than once: row count, distinct whole rows
    and distinct modified-date texts.

    Three aggregations on shrinking data, with no joins: whole rows collapse
    to distinct rows with their counts (exact repeats merge on the map side),
    those collapse per key and modified date, then per key. No step gathers
    a key's rows in one place, however often the key is stored."""
    keyed = raw_transactions.filter(F.col("TransactionID").isNotNull() & F.col("Datasource").isNotNull())
    whole = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_version = (whole.groupBy("TransactionID", "Datasource", "ModifiedDate")
                   .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d")))
    return (per_version.groupBy("TransactionID", "Datasource")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.sum("_d").cast("bigint").alias("distinct_rows"),
                 F.count("ModifiedDate").cast("bigint").alias("versions"))
            .filter(F.col("rows") > 1))


def orphan_fact_keys_of(fact: DataFrame, dims: dict[str, tuple[str, DataFrame, str]],
                        small_dims: tuple[str, ...] = ("provider", "department", "procedure", "diagnosis")
                        ) -> DataFrame:
    """Per foreign key, the fact rows whose key is NULL or matches no
    dimension key, with the fact row count. Each dimension contributes its
    distinct keys through a left join, then one aggregation counts all keys.
    The keys of ``small_dims`` (code sets, departments, providers) are
    broadcast after a size check; the others are joined by key."""
    f = fact
    flags = []
    for i, (fk, (fact_col, dim, dim_col)) in enumerate(dims.items()):
        keys = dim.filter(F.col(dim_col).isNotNull()).select(F.col(dim_col).alias(f"_k{i}")).distinct()
        keys = keys.withColumn(f"_hit{i}", F.lit(True))
        if fk in small_dims:
            keys = broadcast_if_small(keys)
        f = f.join(keys, f[fact_col] == keys[f"_k{i}"], "left")
        flags.append((fk, F.count(F.when(F.col(f"_hit{i}").isNull(), 1)).cast("bigint")))
    agg = f.agg(F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
                *[expr.alias(f"u{i}") for i, (_, expr) in enumerate(flags)])
    stack = ", ".join(f"'{fk}', u{i}" for i, (fk, _) in enumerate(flags))
    return agg.selectExpr(f"stack({len(flags)}, {stack}) as (fk, unresolved)", "fact_rows")


def encounters_without_transactions_of(silver_encounters: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    e = current_clean(silver_encounters)
    # Billing lines repeat encounter ids many times; de-duplicate them (on the
    # map side) before they are shuffled for the anti-join.
    t = raw_transactions.select(F.col("EncounterID").alias("_e"), F.col("Datasource").alias("_s")).distinct()
    return (e.join(t, (e["SRC_EncounterID"] == t["_e"]) & (e["Datasource"] == t["_s"]), "left_anti")
             .select("EncounterID"))


def icd_chapter_charges_of(fact: DataFrame, paths: DataFrame) -> DataFrame:
    """Charges per diagnosis chapter; a code in two chapters counts in each,
    a code in none counts under NULL."""
    chapters = paths.select("icd_code", "chapter_title").distinct()
    chapters = broadcast_if_small(chapters)
    j = fact.select("ICDCode", "Amount").join(chapters, fact["ICDCode"] == chapters["icd_code"], "left")
    return (j.groupBy("chapter_title")
             .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), money_sum(money("Amount")).alias("charge")))


# -------------------------------------------------------------------- jobs

def _silver_claims(spark, source_dir):
    return G.first_load_claims(spark, source_dir)


def claims_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest normalized status of every claim."""
    return claims_current_status_of(_silver_claims(spark, source_dir))


def denial_rate_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of claims denied per payor."""
    return denial_rate_by_payor_of(claims_current_status(spark, source_dir))


def claims_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A random audit sample of current claims, up to twenty per payor."""
    return claims_audit_sample_of(claims_current_status(spark, source_dir))


def claim_transaction_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current claims matched to current transactions, with mismatches flagged."""
    return reconcile_claims_of(_silver_claims(spark, source_dir), G.first_load_transactions(spark, source_dir))


def claim_status_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often claims change status after their first load, per payor."""
    return claim_status_churn_of(S.claims_history_two_batches(spark, source_dir))


def denials_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each payor denies claims, for how much, and how many were paid after all."""
    return denials_by_reason_of(E.tag_claims(scan_table(spark, source_dir, "claim_denials")),
                                claims_current_status(spark, source_dir))


def encounter_revenue_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every encounter from visit to charge, claim and payment."""
    return encounter_revenue_cycle_of(G.first_load_encounters(spark, source_dir),
                                      G.first_load_transactions(spark, source_dir), _silver_claims(spark, source_dir))


def provider_npi_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity of provider NPIs: present, ten digits, check digit, 32-bit fit."""
    return provider_npi_check_of(scan_table(spark, source_dir, "providers"))


def provider_npi_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site providers joined to the registry dimension by NPI, names compared."""
    return provider_npi_enrichment_of(G.dim_provider(G.silver_providers_of(spark, source_dir)),
                                      G.dim_npi(G.first_load_npi(spark, source_dir), S.FIRST_LOAD_AT))


def patient_cross_site_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered at both hospitals: same SSN digits and birth date."""
    return patient_cross_site_match_of(G.dim_patient(G.first_load_patients(spark, source_dir)))


def patients_as_of(spark: SparkSession, source_dir: str, as_of: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """Each patient's record as it stood on ``as_of``."""
    conformed = E.conform_patients(scan_table(spark, source_dir, "patients_hosa"),
                                   scan_table(spark, source_dir, "patients_hosb"))
    return patients_as_of_of(conformed, as_of)


def patient_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """History versions per patient key after two loads, most first."""
    return version_counts_of(S.patient_history_two_batches(spark, source_dir), "Patient_Key")


def encounter_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL patient ids per source encounter and site across two loads."""
    return encounter_version_counts_of(S.encounter_history_two_batches(spark, source_dir))


def quarantine_review_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver patient rows, quarantined rows first."""
    return quarantine_first(G.first_load_patients(spark, source_dir))


def encounters_for_site(spark: SparkSession, source_dir: str, site: str = "hos-a") -> DataFrame:
    """One site's silver encounter rows."""
    return filter_source(G.first_load_encounters(spark, source_dir), site)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and quarantined rows per silver table and site after a first load."""
    return quarantine_summary_of({
        "patients": G.first_load_patients(spark, source_dir),
        "encounters": G.first_load_encounters(spark, source_dir),
        "transactions": G.first_load_transactions(spark, source_dir),
        "claims": G.first_load_claims(spark, source_dir),
        "cpt_codes": G.first_load_cpt(spark, source_dir),
        "departments": G.silver_departments_of(spark, source_dir),
        "providers": G.silver_providers_of(spark, source_dir),
    })


def changed_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions whose second load changes tracked columns, naming them."""
    labelled = S.transactions_two_batch_labels(spark, source_dir)
    spec = E.TRANSACTIONS_HISTORY
    after_first = first_load(labelled.filter(F.col("_batch") == 1).drop("_batch", "_at"), spec, S.SECOND_BATCH_FROM)
    return detect_changes(after_first, labelled.filter(F.col("_batch") == 2).drop("_batch", "_at"), spec)


def bronze_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction keys stored more than once, split into repeats and versions."""
    return bronze_duplicate_report_of(scan_table(spark, source_dir, "transactions"))


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose foreign keys do not resolve, per key."""
    fact = G.fact_transactions(G.first_load_transactions(spark, source_dir), S.FIRST_LOAD_AT)
    return orphan_fact_keys_of(fact, {
        "patient": ("FK_PatientID", G.dim_patient(G.first_load_patients(spark, source_dir)), "patient_key"),
        "provider": ("FK_ProviderID", G.dim_provider(G.silver_providers_of(spark, source_dir)), "ProviderID"),
        "department": ("FK_DeptID", G.dim_department(G.silver_departments_of(spark, source_dir)), "Dept_Id"),
        "procedure": ("ProcedureCode", G.dim_cpt_code(G.first_load_cpt(spark, source_dir), S.FIRST_LOAD_AT),
                      "cpt_codes"),
        "diagnosis": ("ICDCode", G.dim_icd(G.first_load_icd(spark, source_dir), S.FIRST_LOAD_AT), "icd_code"),
    })


def encounters_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current clean encounters that have no billing transaction at all."""
    return encounters_without_transactions_of(G.first_load_encounters(spark, source_dir),
                                              scan_table(spark, source_dir, "transactions"))


def icd_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reachable diagnosis leaf under its chapter and block, with depth."""
    return codesets.icd_hierarchy_paths(scan_table(spark, source_dir, "icd_nodes"))


def icd_chapter_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges per diagnosis chapter."""
    fact = G.fact_transactions(G.first_load_transactions(spark, source_dir), S.FIRST_LOAD_AT)
    return icd_chapter_charges_of(fact, icd_hierarchy_paths(spark, source_dir))


def npi_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searched registry numbers with their detail calls and usability."""
    return codesets.npi_lookup(scan_table(spark, source_dir, "npi_searches"),
                               scan_table(spark, source_dir, "npi_details"))


def npi_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat provider rows from every successful registry detail call."""
    return codesets.npi_flatten(scan_table(spark, source_dir, "npi_details"), S.FIRST_LOAD_AT)


# ------------------------------------------------------------- payor views

def payor_scorecard_of(status: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """One row per payor: current claims and the share denied (from the claim
    files), and billed lines with charges, payments, collection rate and mean
    days from service to payment (from the EMR). Each side is aggregated per
    payor before the two meet, so the join is between per-payor rows."""
    c = (status.filter(F.col("PayorID").isNotNull()).groupBy("PayorID")
         .agg(F.count(F.lit(1)).cast("bigint").alias("claims"),
              F.count(F.when(F.col("status") == "denied", 1)).cast("bigint").alias("denied")))
    t = current_clean(silver_transactions).filter(F.col("PayorID").isNotNull())
    lag = F.datediff("PaidDate", "ServiceDate")
    tx = (t.groupBy("PayorID")
          .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
               money_sum(money("Amount")).alias("charge"), money_sum(money("PaidAmount")).alias("paid"),
               F.avg(lag.cast("double")).alias("mean_days_to_payment")))
    j = c.join(tx, "PayorID", "full_outer")
    return j.select(
        "PayorID",
        F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"),
        F.when(F.col("claims") > 0, F.col("denied").cast("double") / F.col("claims").cast("double"))
         .alias("denial_rate"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("charge", F.lit(0).cast(MONEY)).alias("charge"),
        F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
        F.when(F.col("charge") != 0, F.col("paid").cast("double") / F.col("charge").cast("double"))
         .alias("collection_rate"),
        "mean_days_to_payment")


def ar_aging_by_payor_of(silver_transactions: DataFrame, as_of=_dt.date(2024, 12, 31)) -> DataFrame:
    """Outstanding balance and lines per payor and aging bucket, over current,
    clean transactions (the fact rows) with a payor."""
    t = current_clean(silver_transactions).filter(F.col("PayorID").isNotNull())
    days = F.datediff(F.coalesce(F.col("PaidDate"), date_lit(as_of)), F.col("ServiceDate"))
    bucket = aging_bucket(days)
    return (t.filter(bucket.isNotNull())
             .groupBy("PayorID", bucket.alias("AR_Bucket"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  money_sum(money("Amount") - money("PaidAmount")).alias("Outstanding_Amount")))


def payor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims, denial rate, charges, collection rate and payment speed per payor."""
    return payor_scorecard_of(claims_current_status(spark, source_dir), G.first_load_transactions(spark, source_dir))


def ar_aging_by_payor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outstanding balance per payor and aging bucket as of 2024-12-31."""
    return ar_aging_by_payor_of(G.first_load_transactions(spark, source_dir))
