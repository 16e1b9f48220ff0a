"""Entry points of every query: ``(spark, folder) -> DataFrame``.

``folder`` holds the source extracts as Parquet files named after the tables
(``txn_ledger.parquet``, ``acct_master.parquet``, ...).  Queries that publish
tables write into a new database below the session's shared work folder
(``regulus.session``), one per call, and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulus.plans import analytics as A
from regulus.plans import checks as C
from regulus.plans import dependencies as D
from regulus.plans import jobs as J
from regulus.plans import name_variants
from regulus.plans import profiles as P
from regulus.plans import reports as R
from regulus.plans.audit_sample import draw_audit_sample
from regulus.session import fresh_location, fresh_namespace
from regulus.sources import schemas as S
from regulus.sources.readers import (
    read_path_in_key_slices, read_sources, read_table_from_folder, table_path)
from regulus.streaming import ledger_stream as ST

# Key-range slices of the parallel ledger scan.
LEDGER_SCAN_SLICES = 8


def _prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_from_folder(spark, folder, S.PRIOR_SUMMARY)


# Reports -------------------------------------------------------------------

def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row with its customer: the link the extract uses."""
    s = read_sources(spark, folder)
    return R.customer_accounts(s.customers, s.accounts)


def account_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row with its branch name: the link the summary uses."""
    s = read_sources(spark, folder)
    return R.account_branches(s.accounts, s.branches)


def customer_transactions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The customer transaction extract as a plan, without publishing it."""
    s = read_sources(spark, folder)
    return R.aml_customer_transactions(s.customers, s.accounts, s.ledger)


def aml_customer_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer transaction extract and publish it as a table."""
    ns = fresh_namespace(spark, "regulus_extract")
    target = f"{ns}.aml_customer_transactions"
    J.publish_table(customer_transactions_report(spark, folder), target)
    return spark.table(target)


def branch_transaction_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its branch: drill-down behind branch totals."""
    s = read_sources(spark, folder)
    return R.branch_transaction_detail(s.ledger, s.accounts, s.branches)


def branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact amount per (branch_id, branch_name): the core of the summary, before
    details are added."""
    s = read_sources(spark, folder)
    return R.branch_totals(s.ledger, s.accounts, s.branches)


def branch_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Branch totals by raw transaction type: type mix per branch, raw variants kept."""
    s = read_sources(spark, folder)
    return R.branch_type_totals(s.ledger, s.accounts, s.branches)


def branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The branch summary as a plan, without publishing it."""
    s = read_sources(spark, folder)
    return R.branch_summary(s.ledger, s.accounts, s.branches, s.details)


def branch_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the branch summary and publish it as a table."""
    ns = fresh_namespace(spark, "regulus_summary")
    target = f"{ns}.branch_summary_report"
    J.publish_table(branch_summary(spark, folder), target)
    return spark.table(target)


def branch_summary_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The summary plus manager name and raw flag, unmasked: shows which details row each
    summary row was paired with."""
    s = read_sources(spark, folder)
    return R.branch_summary(s.ledger, s.accounts, s.branches, s.details, wide=True)


def branch_summary_matched_only(spark: SparkSession, folder: str) -> DataFrame:
    """The summary without branches that have no details: the inner-join variant of the
    enrichment."""
    s = read_sources(spark, folder)
    return R.branch_summary(s.ledger, s.accounts, s.branches, s.details, how="inner")


def branch_summary_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """The summary cast to the declared target model (amount as double): what the published
    table's declared layout holds."""
    return R.conformed_summary(branch_summary(spark, folder))


def active_branch_details(spark: SparkSession, folder: str) -> DataFrame:
    """Details rows with region and audit date kept only when active: the masked view every
    enrichment uses."""
    return R.active_branch_details(read_table_from_folder(spark, folder, S.DETAILS))


def conform_stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The old four-column stored summary in the six-column model: reading an old table with
    new code."""
    return R.conform_stored_summary(_prior(spark, folder))


# Checks --------------------------------------------------------------------

def branch_details_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per rule of the declared details model (five rows): data quality before
    enrichment."""
    return C.validate_details(read_table_from_folder(spark, folder, S.DETAILS))


def branch_details_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Details rows breaking a rule, with the rules; clean rows go to a second table: keeps bad
    details out of the summary."""
    ns = fresh_namespace(spark, "regulus_details")
    details = read_table_from_folder(spark, folder, S.DETAILS)
    return J.publish_details_quarantine(spark, details, f"{ns}.branch_ops_details_clean",
                                        f"{ns}.branch_ops_details_quarantine")


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts per report: source, dropped by reason, matched, reported: proves where
    every entry went."""
    s = read_sources(spark, folder)
    return C.reconcile(s.ledger, s.accounts, s.customers, s.branches)


def unreported_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that a report drops, flagged per report, as a quarantine table: the list behind
    the reconciliation."""
    ns = fresh_namespace(spark, "regulus_quarantine")
    return J.publish_unreported(spark, read_sources(spark, folder),
                                f"{ns}.unreported_transactions")


def summary_compatibility_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the old four-column summary lost or gained by enrichment: backward-compatibility
    check."""
    s = read_sources(spark, folder)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    return C.compatibility_diff(totals, R.enrich(totals, s.details))


def matched_only_compatibility_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The same check for the matched-only variant: shows what an inner join breaks."""
    s = read_sources(spark, folder)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    return C.compatibility_diff(totals, R.enrich(totals, s.details, how="inner"))


def prior_summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch code: previous run's figures next to current ones, with a status: run-to-run
    drift."""
    s = read_sources(spark, folder)
    return C.prior_summary_drift(_prior(spark, folder),
                                 R.branch_totals(s.ledger, s.accounts, s.branches))


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose customer or branch is missing: rows both reports drop."""
    s = read_sources(spark, folder)
    return C.orphan_accounts(s.accounts, s.customers, s.branches)


def gated_branch_summary_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the details and publish the summary only if no rule blocks.

    A blocked publication raises ``DetailsGateError`` inside the job; this
    entry point returns the rule report either way.
    """
    ns = fresh_namespace(spark, "regulus_gated")
    try:
        return J.publish_summary_if_valid(spark, read_sources(spark, folder),
                                          f"{ns}.branch_summary_report")
    except J.DetailsGateError as blocked:
        return blocked.report


# Profiles ------------------------------------------------------------------

def source_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows, NULL keys, distinct and repeated keys, repeated rows: key health, the
    cause of dropped or multiplied rows."""
    return P.source_key_profile(read_sources(spark, folder).as_dict())


def source_dependency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and links found in the sources, with their violations: what the extract's tables are
    joined on, since nothing declares it."""
    return D.source_dependency_profile(read_sources(spark, folder).as_dict())


def details_flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw activity flag value and whether it counts as active: shows ``'y'``, ``'Y
    '``, NULL are not active."""
    return P.details_flag_profile(read_table_from_folder(spark, folder, S.DETAILS))


def transaction_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount per raw transaction type: case, blank and free-text variants."""
    return P.transaction_type_profile(read_table_from_folder(spark, folder, S.LEDGER))


def branch_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Branch codes stored under several names: they split a branch into several rows."""
    return P.branch_name_conflicts(read_table_from_folder(spark, folder, S.BRANCHES))


def details_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Branch codes with several details rows: they repeat summary rows."""
    return P.details_key_conflicts(read_table_from_folder(spark, folder, S.DETAILS))


def account_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Account numbers stored more than once: they multiply report rows."""
    return P.account_key_conflicts(read_table_from_folder(spark, folder, S.ACCOUNTS))


def ledger_id_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered more than once: re-extractions and corrections."""
    return P.ledger_id_repeats(read_table_from_folder(spark, folder, S.LEDGER))


def customers_without_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding no account: never in the extract."""
    s = read_sources(spark, folder)
    return P.customers_without_accounts(s.customers, s.accounts)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with no ledger entry: never counted in the summary."""
    s = read_sources(spark, folder)
    return P.dormant_accounts(s.accounts, s.ledger)


def account_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger account number, known or not: entries and amount: activity including unknown
    accounts."""
    return P.account_transaction_totals(read_table_from_folder(spark, folder, S.LEDGER))


def top_accounts_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most active account numbers: exposes suspense and clearing accounts."""
    return P.top_accounts_by_activity(read_table_from_folder(spark, folder, S.LEDGER))


# Roll-ups ------------------------------------------------------------------

def customer_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: account rows, distinct accounts and branches: customers spread over many
    accounts."""
    s = read_sources(spark, folder)
    return A.customer_account_counts(s.customers, s.accounts)


def branch_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: account rows, distinct accounts and customers: size of each branch's book."""
    s = read_sources(spark, folder)
    return A.branch_account_counts(s.accounts, s.branches)


def customer_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: extract rows and amount: review of customers by volume."""
    s = read_sources(spark, folder)
    return A.customer_transaction_totals(s.customers, s.accounts, s.ledger)


def customer_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and branch: entries and amount: where a customer's money moves."""
    s = read_sources(spark, folder)
    return A.customer_branch_totals(s.ledger, s.accounts, s.customers, s.branches)


def branch_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch: distinct known customers and entries: branch reach."""
    return A.branch_distinct_customers(customer_branch_totals(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows with a shown region rolled up per region: regional view of active branches."""
    return A.region_summary(branch_summary(spark, folder))


def inactive_branch_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Branches flagged inactive that still carry entries: compliance follow-up."""
    s = read_sources(spark, folder)
    return A.inactive_branch_activity(R.branch_totals(s.ledger, s.accounts, s.branches),
                                      s.details)


def branches_without_details(spark: SparkSession, folder: str) -> DataFrame:
    """Branch totals rows with no details row: what the matched-only variant loses."""
    s = read_sources(spark, folder)
    return A.branches_without_details(R.branch_totals(s.ledger, s.accounts, s.branches),
                                      s.details)


def branch_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Branch totals per booking month: monthly breakdown of the summary."""
    s = read_sources(spark, folder)
    return A.branch_monthly_totals(s.ledger, s.accounts, s.branches)


def branch_activity_since_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch, entries and amount booked since its last audit: planning the next audits."""
    s = read_sources(spark, folder)
    return A.branch_activity_since_audit(s.ledger, s.accounts, s.branches, s.details)


def customer_activity_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly turnover of each customer beside the customer's own earlier average: sudden
    changes."""
    s = read_sources(spark, folder)
    return A.customer_activity_shift(s.customers, s.accounts, s.ledger)


def approx_branch_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct transacting accounts per branch (HyperLogLog++): cheap at full
    scale."""
    s = read_sources(spark, folder)
    return A.approx_branch_distinct_accounts(s.ledger, s.accounts, s.branches)


def approx_branch_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of amounts per branch: threshold setting for
    reviewers."""
    s = read_sources(spark, folder)
    return A.approx_branch_amount_quantiles(s.ledger, s.accounts, s.branches)


def branch_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every branch with its (masked) details, with or without entries: a reference list of
    branches."""
    s = read_sources(spark, folder)
    return A.branch_directory(s.branches, s.details)


# Jobs ----------------------------------------------------------------------

def regulatory_reporting_run(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly job over staged sources; returns the publication log."""
    ns = fresh_namespace(spark, "regulus_run")
    targets = J.RunTargets(extract=f"{ns}.aml_customer_transactions",
                           summary=f"{ns}.branch_summary_report", staging_namespace=ns)
    return J.run_regulatory_reporting(spark, read_sources(spark, folder), targets)


def atomic_dual_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both reports together; returns the publication log."""
    staged = J.stage_sources(spark, read_sources(spark, folder).as_dict(),
                             fresh_namespace(spark, "regulus_dual"))
    extract = R.aml_customer_transactions(staged[S.CUSTOMERS], staged[S.ACCOUNTS],
                                          staged[S.LEDGER])
    summary = R.branch_summary(staged[S.LEDGER], staged[S.ACCOUNTS], staged[S.BRANCHES],
                               staged[S.DETAILS])
    return J.publish_both(spark, extract, summary, fresh_location(spark, "reports"))


def stage_source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The five sources staged as read; rows per staged table: one snapshot for every report of
    a run."""
    ns = fresh_namespace(spark, "regulus_stage")
    staged = J.stage_sources(spark, read_sources(spark, folder).as_dict(), ns)
    return J.staged_row_counts(staged)


def partitioned_ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger read as eight key-range slices: parallel reads that lose and repeat nothing."""
    return read_path_in_key_slices(spark, table_path(folder, S.LEDGER), S.LEDGER,
                                   "transaction_id", LEDGER_SCAN_SLICES)


def incremental_branch_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored branch totals after merging the ledger month by month: maintaining totals without
    recomputing history."""
    ns = fresh_namespace(spark, "regulus_merge")
    return J.merge_months(spark, read_sources(spark, folder), f"{ns}.branch_totals")


def branch_totals_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Branch totals with each entry counted once, disputed entries apart: what repeats in the
    sources add to the published figures."""
    ns = fresh_namespace(spark, "regulus_restated")
    return J.publish_restatement(spark, read_sources(spark, folder), f"{ns}.branch_totals_restated",
                                 f"{ns}.disputed_entries")


def stored_branch_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts and typical amounts of the last twelve months, per branch and month, from
    small stored summaries."""
    ns = fresh_namespace(spark, "regulus_sketches")
    return J.publish_branch_sketches(spark, read_sources(spark, folder), f"{ns}.branch_months")


def year_end_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports as they stood at each year end, kept side by side; returns the archive's log."""
    return J.archive_year_ends(spark, read_sources(spark, folder), fresh_location(spark, "archive"))


def branch_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger entries auditors test at each branch, larger amounts more surely than small ones."""
    s = read_sources(spark, folder)
    return draw_audit_sample(s.ledger, s.accounts, s.branches)


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who may be recorded twice under slightly different spellings."""
    return name_variants.customer_name_variants(read_sources(spark, folder).customers)


# Streaming -----------------------------------------------------------------

def _landing(folder: str) -> str:
    # Ledger deliveries land beside the other extracts as txn_ledger*.parquet.
    return f"{folder.rstrip('/')}/{S.LEDGER}*.parquet"


def streaming_branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Branch totals kept current over a streamed ledger: continuous figures."""
    s = read_sources(spark, folder)
    ns = fresh_namespace(spark, "regulus_stream")
    table = f"{ns}.branch_totals"
    ST.stream_branch_totals(spark, _landing(folder), s.accounts, s.branches, table,
                            fresh_location(spark, "checkpoint"))
    return spark.table(table).select(*S.TOTALS_COLUMNS)


def streaming_branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The branch summary kept current over a streamed ledger: continuous summary."""
    s = read_sources(spark, folder)
    ns = fresh_namespace(spark, "regulus_stream")
    summary = f"{ns}.branch_summary_report"
    ST.stream_branch_summary(spark, _landing(folder), s.accounts, s.branches, s.details,
                             f"{ns}.branch_totals", summary,
                             fresh_location(spark, "checkpoint"))
    return spark.table(summary).select(*S.SUMMARY_COLUMNS)


def streaming_aml_customer_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The extract appended as ledger files arrive: continuous review feed."""
    s = read_sources(spark, folder)
    ns = fresh_namespace(spark, "regulus_stream")
    table = f"{ns}.aml_customer_transactions"
    ST.stream_customer_transactions(spark, _landing(folder), s.customers, s.accounts, table,
                                    fresh_location(spark, "checkpoint"))
    return spark.table(table).select(*S.EXTRACT_COLUMNS)


def streaming_unreported_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine list of dropped ledger entries, kept current over a streamed ledger."""
    s = read_sources(spark, folder)
    ns = fresh_namespace(spark, "regulus_stream")
    table = f"{ns}.unreported_transactions"
    ST.stream_unreported_transactions(spark, _landing(folder), s.accounts, s.customers,
                                      s.branches, table, fresh_location(spark, "checkpoint"))
    return spark.table(table).select(*S.SOURCE_MODELS[S.LEDGER].names, "in_aml",
                                     "in_branch_summary")
