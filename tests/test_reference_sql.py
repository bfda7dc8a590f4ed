"""Each job with reference SQL must return exactly the rows the SQL returns.

The SQL sits beside the job's module as ``<job>.sql`` and runs in DuckDB over the
same raw tables.
"""

from __future__ import annotations

from pathlib import Path

import pytest

import medledger.plans as plans
from medledger.plans import backfill, bills, claims, codesets, gold, ingest, monthly_fact, quality, receivables, reports, revenue, silver
from tests.compare import assert_same_rows, write_without_ties
from tests.conftest import data_dir

JOBS = {
    "silver_transactions": silver.silver_transactions,
    "silver_encounters": silver.silver_encounters,
    "silver_patients": silver.silver_patients,
    "silver_claims": silver.silver_claims,
    "silver_procedure_codes": silver.silver_procedure_codes,
    "silver_providers": silver.silver_providers,
    "silver_departments": silver.silver_departments,
    "gold_fact_transactions": gold.gold_fact_transactions,
    "gold_reload_twice": gold.gold_reload_twice,
    "gold_dim_provider": gold.gold_dim_provider,
    "gold_dim_department": gold.gold_dim_department,
    "gold_dim_patient": gold.gold_dim_patient,
    "gold_dim_cpt_code": gold.gold_dim_cpt_code,
    "gold_dim_npi": gold.gold_dim_npi,
    "gold_dim_icd_code": gold.gold_dim_icd_code,
    "fact_with_provider_department": reports.fact_with_provider_department_report,
    "charges_by_provider_department": reports.charges_by_provider_department_report,
    "monthly_charges_payments": reports.monthly_charges_payments_report,
    "active_load_entries": ingest.active_load_entries,
    "last_loaded_dates": ingest.last_loaded_dates,
    "incremental_transactions_extract": ingest.incremental_transactions_extract,
    "incremental_patients_extract": ingest.incremental_patients_extract,
    "claims_landing_to_bronze": ingest.claims_landing_to_bronze,
    "cpt_landing_to_bronze": ingest.cpt_landing_to_bronze,
    "ar_aging_buckets": reports.ar_aging_buckets_report,
    "ar_aging_by_payor": reports.ar_aging_by_payor_report,
    "ar_over_90_share": reports.ar_over_90_share_report,
    "days_in_ar": reports.days_in_ar_report,
    "observed_collection_by_age": reports.observed_collection_by_age_report,
    "payment_anomalies": quality.payment_anomalies_report,
    "collection_rate_by_service_month": revenue.collection_rate_by_service_month,
    "payer_mix_by_month": revenue.payer_mix_by_month,
    "claim_denials_by_payor": revenue.claim_denials_by_payor,
    "claim_submission_lag": revenue.claim_submission_lag,
    "top_providers_by_charges": reports.top_providers_by_charges,
    "never_loaded_rows": ingest.never_loaded_rows,
    "duplicate_rows_report": quality.duplicate_rows_report,
    "quarantine_summary": quality.quarantine_summary_report,
    "orphan_fact_references": quality.orphan_fact_references,
    "unknown_procedure_codes": quality.unknown_procedure_codes_report,
    "unknown_diagnosis_codes": quality.unknown_diagnosis_codes_report,
    "charges_by_procedure_category": revenue.charges_by_procedure_category_report,
    "encounters_by_provider_month": revenue.encounters_by_provider_month,
    "unbilled_encounters": quality.unbilled_encounters,
    "claim_transaction_reconciliation": quality.claim_transaction_reconciliation,
    "registry_extract": codesets.registry_extract,
    "provider_registry_match": quality.provider_registry_match,
    "transactions_two_batch_history": backfill.transactions_two_batch_history,
    "transactions_history_reference_compare": backfill.transactions_history_reference_compare,
    "encounters_two_batch_history": backfill.encounters_two_batch_history,
    "patients_two_batch_history": backfill.patients_two_batch_history,
    "claims_two_batch_history": backfill.claims_two_batch_history,
    "transactions_as_of": backfill.transactions_as_of,
    "transaction_change_log": backfill.transaction_change_log,
    "encounter_version_counts": backfill.encounter_version_counts,
    "encounter_history_as_of": backfill.encounter_history_as_of,
    "denial_rate_trend_by_payor_month": revenue.denial_rate_trend_by_payor_month,
    "first_pass_resolution_by_payor": revenue.first_pass_resolution_by_payor,
    "charge_entry_lag_by_month": revenue.charge_entry_lag_by_month,
    "emr_metadata_load": ingest.emr_metadata_load,
    "load_restart_after_stop": ingest.load_restart_after_stop,
    "silver_provider_registry_history": codesets.silver_provider_registry_history,
    "diagnosis_hierarchy_extract": codesets.diagnosis_hierarchy_extract,
    "diagnosis_code_depths": codesets.diagnosis_code_depths,
    "silver_diagnosis_codes_upsert": codesets.silver_diagnosis_codes_upsert,
    "charges_by_diagnosis_chapter": revenue.charges_by_diagnosis_chapter,
    "receivables_by_day": receivables.receivables_by_day_report,
    "accounts_payable_credits": receivables.payable_credits_report,
    "claims_typed_load": claims.typed_claims_load,
    "patient_bills": bills.patient_bills,
    "fact_by_service_month": monthly_fact.fact_by_service_month,
    "star_schema_build": gold.star_schema_build,
}

SQL = {p.stem: p.read_text() for p in Path(plans.__file__).parent.glob("*.sql")}
ORDERED = {"monthly_charges_payments"}


@pytest.fixture(scope="module")
def medium_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("medium"))
    write_without_ties(data_dir("sf0.01"), folder)
    return folder


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd"))
    write_without_ties(data_dir("odd"), folder)
    return folder


def test_every_sql_file_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, medium_dir, name):
    result = JOBS[name](spark, medium_dir)
    assert_same_rows(result, SQL[name], medium_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    assert_same_rows(result, SQL[name], odd_dir)


@pytest.mark.parametrize("name", sorted(ORDERED & set(SQL)))
def test_job_order_matches_reference_sql(spark, medium_dir, name):
    result = JOBS[name](spark, medium_dir)
    # Ties after the stated sort keys may come in any order: compare the sort keys only.
    keys = ["Provider_Name", "YYYYMM"]
    sql = f"SELECT {', '.join(keys)} FROM ({SQL[name]}) ORDER BY Provider_Name ASC NULLS FIRST, YYYYMM"
    assert_same_rows(result.select(*keys), sql, medium_dir, ordered=True)
