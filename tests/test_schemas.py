"""Every query entry point returns its declared columns, in order, with their types."""

from __future__ import annotations

import pytest

from regulus.plans import catalog as Q

DECLARED = {
    "account_branches": "account_id bigint, customer_id bigint, branch_id int, branch_name string",
    "account_key_conflicts": "account_id bigint, row_count bigint, distinct_customers bigint, distinct_branches bigint",
    "account_transaction_totals": "account_id bigint, transaction_count bigint, total_amount decimal(28,2)",
    "active_branch_details": "branch_id int, region string, last_audit_date date, is_active string",
    "aml_customer_transactions": "customer_id bigint, name string, account_id bigint, transaction_id bigint, amount decimal(18,2), transaction_type string, transaction_date date",
    "approx_branch_amount_quantiles": "branch_id int, branch_name string, median_amount double, p99_amount double",
    "approx_branch_distinct_accounts": "branch_id int, branch_name string, approx_accounts double, total_transactions bigint",
    "atomic_dual_publish": "report string, row_count bigint, total_amount decimal(38,2)",
    "branch_account_counts": "branch_id int, branch_name string, account_rows bigint, distinct_accounts bigint, distinct_customers bigint",
    "branch_details_quarantine": "branch_id int, region string, manager_name string, last_audit_date date, is_active string, broken_rules array<string>",
    "branch_details_validation": "rule string, violations bigint",
    "branch_directory": "branch_id int, branch_name string, region string, manager_name string, last_audit_date date, is_active string",
    "branch_distinct_customers": "branch_id int, branch_name string, customer_count bigint, transaction_count bigint",
    "branch_monthly_totals": "branch_id int, branch_name string, booking_month string, total_transactions bigint, total_amount decimal(28,2)",
    "branch_name_conflicts": "branch_id int, name_count bigint, names array<string>",
    "branch_summary_conformed": "branch_id int, branch_name string, total_transactions bigint, total_amount double, region string, last_audit_date date",
    "branch_summary_matched_only": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2), region string, last_audit_date date",
    "branch_summary_report": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2), region string, last_audit_date date",
    "branch_summary_wide": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2), region string, manager_name string, last_audit_date date, is_active string",
    "branch_totals": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2)",
    "branch_transaction_detail": "branch_id int, branch_name string, account_id bigint, transaction_id bigint, amount decimal(18,2), transaction_type string, transaction_date date",
    "branch_type_totals": "branch_id int, branch_name string, transaction_type string, total_transactions bigint, total_amount decimal(28,2)",
    "branches_without_details": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2)",
    "conform_stored_summary": "branch_id int, branch_name string, total_transactions bigint, total_amount double, region string, last_audit_date date",
    "customer_account_counts": "customer_id bigint, name string, account_rows bigint, distinct_accounts bigint, distinct_branches bigint",
    "customer_accounts": "customer_id bigint, name string, account_id bigint, branch_id int",
    "customer_branch_totals": "customer_id bigint, branch_id int, branch_name string, transaction_count bigint, total_amount decimal(28,2)",
    "customer_transaction_totals": "customer_id bigint, name string, transaction_count bigint, total_amount decimal(28,2)",
    "customers_without_accounts": "customer_id bigint, name string",
    "details_flag_profile": "is_active string, row_count bigint, counts_as_active boolean",
    "details_key_conflicts": "branch_id int, row_count bigint, distinct_rows bigint, active_rows bigint",
    "dormant_accounts": "account_id bigint",
    "gated_branch_summary_publish": "rule string, violations bigint, blocking boolean",
    "inactive_branch_activity": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2), manager_name string, last_audit_date date, is_active string",
    "ledger_id_repeats": "transaction_id bigint, row_count bigint, distinct_rows bigint, distinct_amounts bigint",
    "matched_only_compatibility_diff": "change string, branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2)",
    "orphan_accounts": "account_id bigint, customer_id bigint, branch_id int, missing_customer boolean, missing_branch boolean",
    "partitioned_ledger_scan": "transaction_id bigint, account_id bigint, amount decimal(18,2), transaction_type string, transaction_date date",
    "prior_summary_drift": "branch_id int, prior_transactions bigint, current_transactions bigint, prior_amount double, current_amount double, status string",
    "region_summary": "region string, branch_rows bigint, total_transactions bigint, total_amount decimal(38,2)",
    "regulatory_reporting_run": "report string, row_count bigint, total_amount decimal(38,2)",
    "source_key_profile": "table_name string, key_column string, row_count bigint, null_keys bigint, distinct_keys bigint, repeated_keys bigint, repeated_rows bigint",
    "source_reconciliation": "report string, bucket string, row_count bigint, amount decimal(38,2)",
    "stage_source_snapshot": "table_name string, row_count bigint",
    "streaming_aml_customer_transactions": "customer_id bigint, name string, account_id bigint, transaction_id bigint, amount decimal(18,2), transaction_type string, transaction_date date",
    "streaming_branch_summary": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2), region string, last_audit_date date",
    "streaming_unreported_transactions": "transaction_id bigint, account_id bigint, amount decimal(18,2), transaction_type string, transaction_date date, in_aml boolean, in_branch_summary boolean",
    "streaming_branch_totals": "branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2)",
    "summary_compatibility_diff": "change string, branch_id int, branch_name string, total_transactions bigint, total_amount decimal(28,2)",
    "top_accounts_by_activity": "rank_no int, account_id bigint, transaction_count bigint, total_amount decimal(28,2)",
    "transaction_type_profile": "transaction_type string, row_count bigint, total_amount decimal(28,2)",
    "unreported_transactions": "transaction_id bigint, account_id bigint, amount decimal(18,2), transaction_type string, transaction_date date, in_aml boolean, in_branch_summary boolean",
}


@pytest.mark.parametrize("name", sorted(DECLARED))
def test_declared_columns_and_types(spark, small_dir, name):
    df = getattr(Q, name)(spark, small_dir)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == DECLARED[name]


def test_monthly_merge_columns(spark, small_dir):
    df = Q.incremental_branch_totals_merge(spark, small_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "string", "bigint", "decimal(28,2)"]
