"""Every job with expected-result SQL returns what the SQL states, on the regular
tables and on the odd ones (nulls, repeated rows, repeated keys)."""

import pytest

from tablecheck.plans import (audit, combined, consistency, contracts, history, hotspots, insights, payroll, players,
                              profiles, repairs, sport_events, trial_balance, vendor_payments)
from tablecheck.streaming import payments as payment_streams
from tablecheck.streaming import payroll as payroll_stream
from tablecheck.streaming import sport_events as sport_event_stream
from tests.helpers import assert_same, data_dir

CASES = [
    (sport_events.sport_events_assessment, sport_events.SPORT_EVENTS_SUMMARY_SQL),
    (sport_events.sport_events_failures, sport_events.SPORT_EVENTS_FAILURES_SQL),
    (sport_events.sport_events_annotated, sport_events.SPORT_EVENTS_ANNOTATED_SQL),
    (sport_events.sport_events_verdict, sport_events.SPORT_EVENTS_VERDICT_SQL),
    (sport_events.sport_events_medal_check, sport_events.SPORT_EVENTS_MEDAL_CHECK_SQL),
    (sport_events.sport_events_summary_by_category,
     sport_events.SPORT_EVENTS_SUMMARY_BY_CATEGORY_SQL),
    (sport_events.report_round_trip, sport_events.REPORT_ROUND_TRIP_SQL),
    (trial_balance.trial_balance_assessment, trial_balance.TRIAL_BALANCE_SUMMARY_SQL),
    (trial_balance.trial_balance_failures, trial_balance.TRIAL_BALANCE_FAILURES_SQL),
    (trial_balance.trial_balance_first_error, trial_balance.TRIAL_BALANCE_FIRST_ERROR_SQL),
    (trial_balance.trial_balance_table_failures,
     trial_balance.TRIAL_BALANCE_TABLE_FAILURES_SQL),
    (trial_balance.trial_balance_contract, trial_balance.TRIAL_BALANCE_CONTRACT_SQL),
    (trial_balance.trial_balance_verdict, trial_balance.TRIAL_BALANCE_VERDICT_SQL),
    (trial_balance.trial_balance_summary_by_company,
     trial_balance.TRIAL_BALANCE_SUMMARY_BY_COMPANY_SQL),
    (payroll.payroll_assessment, payroll.PAYROLL_SUMMARY_SQL),
    (payroll.payroll_failures, payroll.PAYROLL_FAILURES_SQL),
    (payroll.payroll_annotated, payroll.PAYROLL_ANNOTATED_SQL),
    (payroll.payroll_gross_reconciliation, payroll.PAYROLL_GROSS_RECONCILIATION_SQL),
    (payroll.payroll_gross_tolerance, payroll.PAYROLL_GROSS_TOLERANCE_SQL),
    (payroll.payroll_date_formats, payroll.PAYROLL_DATE_FORMATS_SQL),
    (payroll.payroll_accounts_per_employee, payroll.PAYROLL_ACCOUNTS_PER_EMPLOYEE_SQL),
    (payroll.payroll_multiple_accounts, payroll.PAYROLL_MULTIPLE_ACCOUNTS_SQL),
    (payroll.payroll_verdict, payroll.PAYROLL_VERDICT_SQL),
    (payroll.payroll_summary_by_company, payroll.PAYROLL_SUMMARY_BY_COMPANY_SQL),
    (payroll.payroll_failures_by_employee, payroll.PAYROLL_FAILURES_BY_EMPLOYEE_SQL),
    (payroll.shared_iban_employees, payroll.SHARED_IBAN_EMPLOYEES_SQL),
    (vendor_payments.vendor_payments_assessment, vendor_payments.VENDOR_PAYMENTS_SUMMARY_SQL),
    (vendor_payments.vendor_payments_prepared, vendor_payments.VENDOR_PAYMENTS_PREPARED_SQL),
    (vendor_payments.vendor_payments_duplicate_groups,
     vendor_payments.VENDOR_PAYMENTS_DUPLICATE_GROUPS_SQL),
    (vendor_payments.vendor_payments_first_error,
     vendor_payments.VENDOR_PAYMENTS_FIRST_ERROR_SQL),
    (vendor_payments.vendor_payments_failures, vendor_payments.VENDOR_PAYMENTS_FAILURES_SQL),
    (vendor_payments.vendor_payments_terms_different,
     vendor_payments.VENDOR_PAYMENTS_TERMS_DIFFERENT_SQL),
    (vendor_payments.vendor_payments_terms_late, vendor_payments.VENDOR_PAYMENTS_TERMS_LATE_SQL),
    (vendor_payments.vendor_payments_verdict, vendor_payments.VENDOR_PAYMENTS_VERDICT_SQL),
    (vendor_payments.vendor_term_compliance, vendor_payments.VENDOR_TERM_COMPLIANCE_SQL),
    (vendor_payments.payment_term_codes, vendor_payments.PAYMENT_TERM_CODES_SQL),
    (players.players_assessment, players.PLAYERS_SUMMARY_SQL),
    (players.players_event_pairs, players.PLAYERS_EVENT_PAIRS_SQL),
    (players.players_duplicate_keys, players.PLAYERS_DUPLICATE_KEYS_SQL),
    (players.players_contract_coverage, players.PLAYERS_CONTRACT_COVERAGE_SQL),
    (players.players_contract_coverage_by_player,
     players.PLAYERS_CONTRACT_COVERAGE_BY_PLAYER_SQL),
    (players.players_sentinel_failures, players.PLAYERS_SENTINEL_FAILURES_SQL),
    (players.players_annotated, players.PLAYERS_ANNOTATED_SQL),
    (players.players_pairs_annotated, players.PLAYERS_PAIRS_ANNOTATED_SQL),
    (players.players_verdict, players.PLAYERS_VERDICT_SQL),
    (combined.combined_summary, combined.COMBINED_SUMMARY_SQL),
    (combined.summary_labelled, combined.SUMMARY_LABELLED_SQL),
    (combined.quality_scorecard, combined.QUALITY_SCORECARD_SQL),
    (combined.error_cooccurrence, combined.ERROR_COOCCURRENCE_SQL),
    (combined.errors_per_row_histogram, combined.ERRORS_PER_ROW_HISTOGRAM_SQL),
    (combined.failure_examples, combined.FAILURE_EXAMPLES_SQL),
    (combined.custom_rule_check, combined.CUSTOM_RULE_CHECK_SQL),
    (insights.insight_requests, insights.INSIGHT_REQUESTS_SQL),
    (profiles.column_missing_profile, profiles.COLUMN_MISSING_PROFILE_SQL),
    (profiles.sentinel_variants, profiles.SENTINEL_VARIANTS_SQL),
    (sport_event_stream.streaming_sport_event_checks,
     sport_event_stream.STREAMING_SPORT_EVENT_CHECKS_SQL),
    (payment_streams.streaming_payment_checks, payment_streams.STREAMING_PAYMENT_CHECKS_SQL),
    (payment_streams.incremental_payment_checks,
     payment_streams.INCREMENTAL_PAYMENT_CHECKS_SQL),
    (payment_streams.failures_per_payment_day, payment_streams.FAILURES_PER_PAYMENT_DAY_SQL),
    (payroll_stream.streaming_failure_counts, payroll_stream.STREAMING_FAILURE_COUNTS_SQL),
    (sport_events.sport_events_duplicate_entries, sport_events.SPORT_EVENTS_DUPLICATE_ENTRIES_SQL),
    (payroll.payroll_duplicate_lines, payroll.PAYROLL_DUPLICATE_LINES_SQL),
    (sport_events.sport_events_date_order, sport_events.SPORT_EVENTS_DATE_ORDER_SQL),
    (players.sport_events_orphan_categories, players.SPORT_EVENTS_ORPHAN_CATEGORIES_SQL),
    (players.players_field_formats, players.PLAYERS_FIELD_FORMATS_SQL),
    (vendor_payments.vendor_payments_late_extractions,
     vendor_payments.VENDOR_PAYMENTS_LATE_EXTRACTIONS_SQL),
    (payroll.payroll_gross_drift_by_employee, payroll.PAYROLL_GROSS_DRIFT_BY_EMPLOYEE_SQL),
    (trial_balance.trial_balance_balance_roll, trial_balance.TRIAL_BALANCE_BALANCE_ROLL_SQL),
    (trial_balance.trial_balance_account_type_variants,
     trial_balance.TRIAL_BALANCE_ACCOUNT_TYPE_VARIANTS_SQL),
    (trial_balance.trial_balance_totals, trial_balance.TRIAL_BALANCE_TOTALS_SQL),
    (vendor_payments.vendor_name_matches, vendor_payments.VENDOR_NAME_MATCHES_SQL),
    (vendor_payments.vendor_double_payments, vendor_payments.VENDOR_DOUBLE_PAYMENTS_SQL),
    (payroll.employee_master, payroll.EMPLOYEE_MASTER_SQL),
    (consistency.entity_consistency, consistency.ENTITY_CONSISTENCY_SQL),
    (audit.trial_balance_audit_sample, audit.TRIAL_BALANCE_AUDIT_SAMPLE_SQL),
    (repairs.payroll_repairs, repairs.PAYROLL_REPAIRS_SQL),
    (history.quality_history, history.QUALITY_HISTORY_SQL),
    (hotspots.failure_hotspots, hotspots.FAILURE_HOTSPOTS_SQL),
    (contracts.inferred_contracts, contracts.INFERRED_CONTRACTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same(job(spark, d), sql, d)
