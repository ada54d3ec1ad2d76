"""Physical plans: every job stays on the JVM (no Python UDF evaluation) and
never pairs all rows of two inputs (no cartesian product)."""

import contextlib
import io

import pytest

from revcycle.plans import analytics, gold, reports, silver
from revcycle.streaming import transactions as transactions_stream

JOBS = [
    silver.silver_transactions, silver.silver_patients, silver.silver_claims, silver.transactions_history_replay,
    gold.gold_fact_transactions, gold.gold_dim_patient, reports.reporting_table_job, reports.kpi_overview,
    reports.monthly_revenue, reports.month_end_ar_balance, reports.top_procedures_by_department,
    reports.provider_charge_ranking, reports.approx_payment_lag_quantiles, analytics.claims_audit_sample,
    analytics.patient_cross_site_match, analytics.claim_transaction_reconciliation, analytics.orphan_fact_keys,
    analytics.bronze_duplicate_report, analytics.icd_chapter_charges, analytics.payor_scorecard,
    analytics.npi_flatten, transactions_stream.daily_charges_stream,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_stays_on_the_jvm(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in text], text


def test_fact_reads_its_source_once(spark, sf0001):
    """Rows are collapsed to their latest version first, which decides whether
    a key is quarantined, so one scan without pushed filters is right."""
    text = plan_text(gold.fact_transactions(gold.first_load_transactions(spark, sf0001), silver.FIRST_LOAD_AT))
    assert text.count("ReadSchema") == 1


def test_npi_check_reads_only_needed_columns(spark, sf0001):
    text = plan_text(analytics.provider_npi_check(spark, sf0001))
    (schema,) = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema.strip() == "ReadSchema: struct<ProviderID:string,NPI:bigint,Datasource:string>"
