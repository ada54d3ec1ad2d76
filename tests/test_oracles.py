"""Each job against an independent DuckDB statement of its result."""

import os

import pytest

from revcycle.plans import accounts, analytics, gold, loads, reports, silver
from revcycle.plans.duckdb_sql import SQL
from revcycle.streaming import claims as claims_stream
from revcycle.streaming import transactions as transactions_stream
from tests.compare import assert_same_rows

JOBS = {
    "claims_history_two_batches": silver.claims_history_two_batches,
    "claim_status_churn": analytics.claim_status_churn,
    "denials_by_reason": analytics.denials_by_reason,
    "encounter_revenue_cycle": analytics.encounter_revenue_cycle,
    "silver_transactions": silver.silver_transactions,
    "silver_patients": silver.silver_patients,
    "silver_encounters": silver.silver_encounters,
    "silver_claims": silver.silver_claims,
    "silver_cpt_codes": silver.silver_cpt_codes,
    "silver_departments": silver.silver_departments,
    "silver_providers": silver.silver_providers,
    "gold_fact_transactions": gold.gold_fact_transactions,
    "gold_dim_department": gold.gold_dim_department,
    "gold_dim_patient": gold.gold_dim_patient,
    "gold_dim_provider": gold.gold_dim_provider,
    "gold_dim_cpt_code": gold.gold_dim_cpt_code,
    "reporting_table": reports.reporting_table_job,
    "ar_measures": reports.ar_measures,
    "kpi_overview": reports.kpi_overview,
    "monthly_revenue": reports.monthly_revenue,
    "ar_aging": reports.ar_aging,
    "pct_ar_over_90": reports.pct_ar_over_90,
    "outstanding_by_department": reports.outstanding_by_department,
    "top_procedures": reports.top_procedures,
    "gender_by_department": reports.gender_by_department,
    "payment_mix": reports.payment_mix,
    "visit_type_financials": reports.visit_type_financials,
    "ar_aging_by_department": reports.ar_aging_by_department,
    "collection_rate_by_department": reports.collection_rate_by_department,
    "month_end_ar_balance": reports.month_end_ar_balance,
    "top_procedures_by_department": reports.top_procedures_by_department,
    "provider_charge_ranking": reports.provider_charge_ranking,
    "days_to_payment_by_payor": reports.days_to_payment_by_payor,
    "revenue_by_line_of_business_month": reports.revenue_by_line_of_business_month,
    "late_charge_report": reports.late_charge_report,
    "claims_current_status": analytics.claims_current_status,
    "denial_rate_by_payor": analytics.denial_rate_by_payor,
    "last_watermarks": loads.last_watermarks,
    "incremental_extract_patients_hosb": loads.incremental_extract_patients_hosb,
    "incremental_extract_transactions": loads.incremental_extract_transactions,
    "bronze_duplicate_report": analytics.bronze_duplicate_report,
    "encounters_without_transactions": analytics.encounters_without_transactions,
    "patient_cross_site_match": analytics.patient_cross_site_match,
    "quarantine_review_patients": analytics.quarantine_review_patients,
    "encounters_for_site": analytics.encounters_for_site,
    "claim_transaction_reconciliation": analytics.claim_transaction_reconciliation,
    "patients_as_of": analytics.patients_as_of,
    "changed_keys_report": analytics.changed_keys_report,
    "quarantine_summary": analytics.quarantine_summary,
    "payor_scorecard": analytics.payor_scorecard,
    "provider_npi_check": analytics.provider_npi_check,
    "patient_version_counts": analytics.patient_version_counts,
    "encounter_version_counts": analytics.encounter_version_counts,
    "transactions_history_two_batches": silver.transactions_history_two_batches,
    "transactions_change_stream": transactions_stream.transactions_change_stream,
    "daily_charges_stream": transactions_stream.daily_charges_stream,
    "claims_landing_stream": claims_stream.claims_landing_stream,
    "ar_aging_by_payor": analytics.ar_aging_by_payor,
    "patient_statements": accounts.patient_statements,
    "collection_curve": accounts.collection_curve,
    "charges_with_patient_at_service": accounts.charges_with_patient_at_service,
}


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, data_dir, name):
    """The small tables with extra NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])
