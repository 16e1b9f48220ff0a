"""Each query compared with its SQL statement, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from regulus.plans import analytics as A
from regulus.plans import catalog as Q
from regulus.plans import checks as C
from regulus.plans import jobs as J
from regulus.plans import profiles as P
from regulus.plans import reports as R
from regulus.plans.audit_sample import BRANCH_AUDIT_SAMPLE_SQL
from regulus.plans.restatement import BRANCH_TOTALS_RESTATEMENT_SQL
from tests.conftest import assert_same_bag, duck_rows, scale_dir

CASES = [
    (Q.customer_accounts, R.CUSTOMER_ACCOUNTS_SQL),
    (Q.account_branches, R.ACCOUNT_BRANCHES_SQL),
    (Q.customer_transactions_report, R.AML_CUSTOMER_TRANSACTIONS_SQL),
    (Q.aml_customer_transactions, R.AML_CUSTOMER_TRANSACTIONS_SQL),
    (Q.branch_transaction_detail, R.BRANCH_TRANSACTION_DETAIL_SQL),
    (Q.branch_totals, R.BRANCH_TOTALS_SQL),
    (Q.branch_type_totals, R.BRANCH_TYPE_TOTALS_SQL),
    (Q.branch_summary_report, R.BRANCH_SUMMARY_REPORT_SQL),
    (Q.branch_summary_wide, R.BRANCH_SUMMARY_WIDE_SQL),
    (Q.branch_summary_matched_only, R.BRANCH_SUMMARY_MATCHED_ONLY_SQL),
    (Q.branch_summary_conformed, R.BRANCH_SUMMARY_CONFORMED_SQL),
    (Q.active_branch_details, R.ACTIVE_BRANCH_DETAILS_SQL),
    (Q.conform_stored_summary, R.CONFORM_STORED_SUMMARY_SQL),
    (Q.partitioned_ledger_scan, R.LEDGER_SQL),
    (Q.branch_details_validation, C.BRANCH_DETAILS_VALIDATION_SQL),
    (Q.branch_details_quarantine, C.BRANCH_DETAILS_QUARANTINE_SQL),
    (Q.source_reconciliation, C.SOURCE_RECONCILIATION_SQL),
    (Q.unreported_transactions, C.UNREPORTED_TRANSACTIONS_SQL),
    (Q.summary_compatibility_diff, C.SUMMARY_COMPATIBILITY_DIFF_SQL),
    (Q.matched_only_compatibility_diff, C.MATCHED_ONLY_COMPATIBILITY_DIFF_SQL),
    (Q.prior_summary_drift, C.PRIOR_SUMMARY_DRIFT_SQL),
    (Q.orphan_accounts, C.ORPHAN_ACCOUNTS_SQL),
    (Q.gated_branch_summary_publish, J.GATED_BRANCH_SUMMARY_PUBLISH_SQL),
    (Q.source_key_profile, P.SOURCE_KEY_PROFILE_SQL),
    (Q.details_flag_profile, P.DETAILS_FLAG_PROFILE_SQL),
    (Q.transaction_type_profile, P.TRANSACTION_TYPE_PROFILE_SQL),
    (Q.branch_name_conflicts, P.BRANCH_NAME_CONFLICTS_SQL),
    (Q.details_key_conflicts, P.DETAILS_KEY_CONFLICTS_SQL),
    (Q.account_key_conflicts, P.ACCOUNT_KEY_CONFLICTS_SQL),
    (Q.ledger_id_repeats, P.LEDGER_ID_REPEATS_SQL),
    (Q.customers_without_accounts, P.CUSTOMERS_WITHOUT_ACCOUNTS_SQL),
    (Q.dormant_accounts, P.DORMANT_ACCOUNTS_SQL),
    (Q.account_transaction_totals, P.ACCOUNT_TRANSACTION_TOTALS_SQL),
    (Q.top_accounts_by_activity, P.TOP_ACCOUNTS_BY_ACTIVITY_SQL),
    (Q.customer_account_counts, A.CUSTOMER_ACCOUNT_COUNTS_SQL),
    (Q.branch_account_counts, A.BRANCH_ACCOUNT_COUNTS_SQL),
    (Q.customer_transaction_totals, A.CUSTOMER_TRANSACTION_TOTALS_SQL),
    (Q.customer_branch_totals, A.CUSTOMER_BRANCH_TOTALS_SQL),
    (Q.branch_distinct_customers, A.BRANCH_DISTINCT_CUSTOMERS_SQL),
    (Q.region_summary, A.REGION_SUMMARY_SQL),
    (Q.inactive_branch_activity, A.INACTIVE_BRANCH_ACTIVITY_SQL),
    (Q.branches_without_details, A.BRANCHES_WITHOUT_DETAILS_SQL),
    (Q.branch_directory, A.BRANCH_DIRECTORY_SQL),
    (Q.branch_monthly_totals, A.BRANCH_MONTHLY_TOTALS_SQL),
    (Q.branch_activity_since_audit, A.BRANCH_ACTIVITY_SINCE_AUDIT_SQL),
    (Q.customer_activity_shift, A.CUSTOMER_ACTIVITY_SHIFT_SQL),
    (Q.branch_totals_restatement, BRANCH_TOTALS_RESTATEMENT_SQL),
    (Q.branch_audit_sample, BRANCH_AUDIT_SAMPLE_SQL),
    (Q.year_end_report_archive, J.YEAR_END_REPORT_ARCHIVE_SQL),
    (Q.regulatory_reporting_run, J.REGULATORY_REPORTING_RUN_SQL),
    (Q.atomic_dual_publish, J.REGULATORY_REPORTING_RUN_SQL),
    (Q.stage_source_snapshot, J.STAGE_SOURCE_SNAPSHOT_SQL),
    (Q.streaming_branch_totals, R.BRANCH_TOTALS_SQL),
    (Q.streaming_branch_summary, R.BRANCH_SUMMARY_REPORT_SQL),
    (Q.streaming_aml_customer_transactions, R.AML_CUSTOMER_TRANSACTIONS_SQL),
    (Q.streaming_unreported_transactions, C.UNREPORTED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, query, sql, scale):
    folder = scale_dir(scale)
    assert_same_bag(query(spark, folder), duck_rows(sql, folder))


def test_monthly_merge_equals_totals(spark, small_dir):
    assert_same_bag(Q.incremental_branch_totals_merge(spark, small_dir),
                    duck_rows(R.BRANCH_TOTALS_SQL, small_dir))


def test_declared_types(spark, small_dir):
    """Output types follow the declared models (sums of decimal(18,2) are decimal(28,2))."""
    types = {f.name: f.dataType.simpleString()
             for f in Q.branch_summary(spark, small_dir).schema.fields}
    assert types == {"branch_id": "int", "branch_name": "string",
                     "total_transactions": "bigint", "total_amount": "decimal(28,2)",
                     "region": "string", "last_audit_date": "date"}
    log = Q.regulatory_reporting_run(spark, small_dir)
    assert log.schema["total_amount"].dataType.simpleString() == "decimal(38,2)"
