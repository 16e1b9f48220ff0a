"""The two published reports and the variants built from the same parts.

* Customer transaction extract: every ledger entry with its account and the
  customer holding it.  Unmatched keys drop the entry; nothing is
  deduplicated, so repeated account rows multiply entries.
* Branch totals: entry count and exact amount per (branch_id, branch_name).
* Branch summary: branch totals enriched with region and last audit date,
  shown only where the branch is flagged exactly ``'Y'``.

Plan shape at scale.  The ledger is the only large input, and one suspense
account may hold a large share of it.  Aggregating reports therefore combine
the ledger per account first (``ledger_per_account``): partial aggregation
folds each account, hot ones included, into one row per map task before the
shuffle, and the join to the account table then moves one row per account
instead of one per entry.  Sums of decimals are exact, so summing per account
and then per branch gives the same totals as summing the joined entries.
Row-level outputs join the ledger with ``split_hot_join``, which spreads the
rows of each hot account over salt buckets sized from its row count.  Branch
tables are small; Catalyst broadcasts them when its size estimate is below the
broadcast threshold and shuffles otherwise.

Each query here has a ``*_SQL`` constant beside it: the same result stated in
plain SQL over tables named after the sources, which the tests run with
DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.functions.columns import shown_if_active
from regulus.operators.skew import split_hot_join
from regulus.sources import schemas as S

DETAIL_COLUMNS = ("region", "manager_name", "last_audit_date", "is_active")


def ledger_per_account(ledger: DataFrame, *by: str) -> DataFrame:
    """Ledger entries combined per account (and optional extra keys).

    ``entries`` counts rows, repeats included; ``amount_sum`` is the exact sum
    of non-null amounts, NULL when there is none.  Entries with a NULL account
    match no account and are left out.
    """
    return (ledger.where(F.col("account_id").isNotNull())
            .groupBy("account_id", *by)
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("amount").alias("amount_sum")))


def customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account row with the customer holding it.

    One row per pair of a customer row and an account row with equal
    customer_id; NULL keys never match.  A customer with very many accounts
    is a hot key of the account table, so the join splits it off.
    """
    acc = accounts.select("account_id", "customer_id", "branch_id")
    cus = customers.select("customer_id", "name")
    return (split_hot_join(acc, cus, "customer_id", "inner")
            .select("customer_id", "name", "account_id", "branch_id"))


CUSTOMER_ACCOUNTS_SQL = """
SELECT c.customer_id, c.name, a.account_id, a.branch_id
FROM cust_master c JOIN acct_master a ON c.customer_id = a.customer_id
"""


def account_branches(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Every account row with its home branch name (one row per account-branch pair)."""
    acc = accounts.select("account_id", "customer_id", "branch_id")
    br = branches.select("branch_id", "branch_name")
    return (split_hot_join(acc, br, "branch_id", "inner")
            .select("account_id", "customer_id", "branch_id", "branch_name"))


ACCOUNT_BRANCHES_SQL = """
SELECT a.account_id, a.customer_id, a.branch_id, b.branch_name
FROM acct_master a JOIN branch_master b ON a.branch_id = b.branch_id
"""


def aml_customer_transactions(customers: DataFrame, accounts: DataFrame,
                              ledger: DataFrame) -> DataFrame:
    """Customer transaction extract for anti-money-laundering review.

    One row per ledger entry, matching account row and the customer of that
    account row, with all values as stored.  No threshold, score or date
    filter applies: the reviewers get every entry.
    """
    links = customer_accounts(customers, accounts).select("account_id", "customer_id", "name")
    entries = ledger.select("transaction_id", "account_id", "amount",
                            "transaction_type", "transaction_date")
    return split_hot_join(entries, links, "account_id", "inner").select(*S.EXTRACT_COLUMNS)


AML_CUSTOMER_TRANSACTIONS_SQL = """
SELECT c.customer_id, c.name, a.account_id, t.transaction_id, t.amount,
       t.transaction_type, t.transaction_date
FROM cust_master c
JOIN acct_master a ON c.customer_id = a.customer_id
JOIN txn_ledger t ON a.account_id = t.account_id
"""


def branch_transaction_detail(ledger: DataFrame, accounts: DataFrame,
                              branches: DataFrame) -> DataFrame:
    """Each ledger entry with the branch of its account: the rows behind branch totals."""
    links = account_branches(accounts, branches).select("account_id", "branch_id", "branch_name")
    entries = ledger.select("transaction_id", "account_id", "amount",
                            "transaction_type", "transaction_date")
    return split_hot_join(entries, links, "account_id", "inner").select(
        "branch_id", "branch_name", "account_id", "transaction_id", "amount",
        "transaction_type", "transaction_date")


BRANCH_TRANSACTION_DETAIL_SQL = """
SELECT b.branch_id, b.branch_name, a.account_id, t.transaction_id, t.amount,
       t.transaction_type, t.transaction_date
FROM txn_ledger t
JOIN acct_master a ON t.account_id = a.account_id
JOIN branch_master b ON a.branch_id = b.branch_id
"""


def totals_by_branch(per_key: DataFrame, accounts: DataFrame, branches: DataFrame,
                      *extra: str) -> DataFrame:
    """Roll per-account figures up to (branch_id, branch_name, *extra).

    Figures are summed per branch code first, then paired with every branch
    row of that code: a code stored under two names gives both names the full
    figures, as joining the entries would.
    """
    acc = accounts.where(F.col("branch_id").isNotNull()).select("account_id", "branch_id")
    per_code = (per_key.join(acc, "account_id", "inner")
                .groupBy("branch_id", *extra)
                .agg(F.sum("entries").alias("entries"),
                     F.sum("amount_sum").alias("amount_sum")))
    named = per_code.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
    return (named.groupBy("branch_id", "branch_name", *extra)
            .agg(F.sum("entries").alias("total_transactions"),
                 F.sum("amount_sum").cast(S.TOTAL_MONEY).alias("total_amount")))


def totals_from_links(per_account: DataFrame, links: DataFrame) -> DataFrame:
    """Roll per-account figures up to branches through account-branch links.

    ``links`` holds one row per (account row, branch row) pair with equal
    branch code (``account_branches``), so each entry counts once per pair.
    """
    pairs = links.select("account_id", "branch_id", "branch_name")
    return (per_account.join(pairs, "account_id", "inner")
            .groupBy("branch_id", "branch_name")
            .agg(F.sum("entries").cast("bigint").alias("total_transactions"),
                 F.sum("amount_sum").cast(S.TOTAL_MONEY).alias("total_amount")))


def branch_totals(ledger: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Entry count and exact amount per (branch_id, branch_name).

    Entries join every account row of their account and every branch row of
    that account's branch; NULL or unmatched keys drop the entry.  NULL
    amounts count but do not add, and a branch whose amounts are all NULL has
    a NULL total.  The sign is summed as booked, whatever the type.
    """
    out = totals_by_branch(ledger_per_account(ledger), accounts, branches)
    return out.select(*S.TOTALS_COLUMNS)


BRANCH_TOTALS_SQL = """
SELECT b.branch_id, b.branch_name, count(*) AS total_transactions,
       sum(t.amount) AS total_amount
FROM txn_ledger t
JOIN acct_master a ON t.account_id = a.account_id
JOIN branch_master b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
"""


def branch_type_totals(ledger: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch totals split by the transaction type exactly as stored."""
    per = ledger_per_account(ledger, "transaction_type")
    out = totals_by_branch(per, accounts, branches, "transaction_type")
    return out.select("branch_id", "branch_name", "transaction_type",
                      "total_transactions", "total_amount")


BRANCH_TYPE_TOTALS_SQL = """
SELECT b.branch_id, b.branch_name, t.transaction_type, count(*) AS total_transactions,
       sum(t.amount) AS total_amount
FROM txn_ledger t
JOIN acct_master a ON t.account_id = a.account_id
JOIN branch_master b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name, t.transaction_type
"""


def active_branch_details(details: DataFrame) -> DataFrame:
    """Branch details with region and audit date kept only where the flag is exactly 'Y'.

    Every stored row stays, repeats and NULL keys included; this is the
    masked view every enrichment uses.
    """
    return details.select(
        "branch_id",
        shown_if_active("region").alias("region"),
        shown_if_active("last_audit_date").alias("last_audit_date"),
        "is_active")


ACTIVE_BRANCH_DETAILS_SQL = """
SELECT branch_id,
       CASE WHEN is_active = 'Y' THEN region END AS region,
       CASE WHEN is_active = 'Y' THEN last_audit_date END AS last_audit_date,
       is_active
FROM branch_ops_details
"""


def enrich(summary: DataFrame, details: DataFrame, how: str = "left",
           wide: bool = False) -> DataFrame:
    """Add region and last audit date to a branch summary.

    Each summary row is paired with every details row of equal branch_id
    (``how='left'`` keeps unmatched rows once with NULL details,
    ``how='inner'`` drops them).  Region and audit date are shown only where
    the flag is exactly ``'Y'``.  Detail columns already on the summary are
    replaced, not duplicated, so enriching twice equals enriching once.
    ``wide`` also carries the manager name and the raw flag, unmasked.
    """
    if how not in ("left", "inner"):
        raise ValueError("enrichment is a left or an inner join")
    keep = [c for c in summary.columns if c.lower() not in DETAIL_COLUMNS]
    base = summary.select(*keep)
    d = details.where(F.col("branch_id").isNotNull()).select(
        "branch_id",
        shown_if_active("region").alias("region"),
        "manager_name",
        shown_if_active("last_audit_date").alias("last_audit_date"),
        "is_active")
    joined = base.join(d, "branch_id", how)
    tail = (["region", "manager_name", "last_audit_date", "is_active"] if wide
            else ["region", "last_audit_date"])
    return joined.select(*keep, *tail)


def branch_summary(ledger: DataFrame, accounts: DataFrame, branches: DataFrame,
                   details: DataFrame, how: str = "left", wide: bool = False) -> DataFrame:
    """Branch summary for regulators: branch totals enriched with active-only details."""
    totals = branch_totals(ledger, accounts, branches)
    return enrich(totals, details, how=how, wide=wide)


BRANCH_SUMMARY_REPORT_SQL = """
WITH totals AS (""" + BRANCH_TOTALS_SQL + """)
SELECT s.branch_id, s.branch_name, s.total_transactions, s.total_amount,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS region,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS last_audit_date
FROM totals s LEFT JOIN branch_ops_details d ON s.branch_id = d.branch_id
"""

BRANCH_SUMMARY_WIDE_SQL = """
WITH totals AS (""" + BRANCH_TOTALS_SQL + """)
SELECT s.branch_id, s.branch_name, s.total_transactions, s.total_amount,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS region,
       d.manager_name,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS last_audit_date,
       d.is_active
FROM totals s LEFT JOIN branch_ops_details d ON s.branch_id = d.branch_id
"""

BRANCH_SUMMARY_MATCHED_ONLY_SQL = """
WITH totals AS (""" + BRANCH_TOTALS_SQL + """)
SELECT s.branch_id, s.branch_name, s.total_transactions, s.total_amount,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS region,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS last_audit_date
FROM totals s JOIN branch_ops_details d ON s.branch_id = d.branch_id
"""

BRANCH_SUMMARY_CONFORMED_SQL = """
WITH summary AS (""" + BRANCH_SUMMARY_REPORT_SQL + """)
SELECT CAST(branch_id AS INTEGER) AS branch_id, CAST(branch_name AS VARCHAR) AS branch_name,
       CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(region AS VARCHAR) AS region, CAST(last_audit_date AS DATE) AS last_audit_date
FROM summary
"""


def conformed_summary(summary: DataFrame) -> DataFrame:
    """A branch summary cast to the declared target model (total amount as double).

    The exact decimal total is converted once, after summing, so each total is
    the double nearest the exact sum.
    """
    return S.conform(summary, S.SUMMARY_TARGET)


def conform_stored_summary(stored: DataFrame) -> DataFrame:
    """A stored summary of any older layout presented in the target model.

    Columns the old layout lacks (region, last audit date) are added as typed
    NULLs; nothing else changes and no source is read.
    """
    return S.conform(stored, S.SUMMARY_TARGET, fill_missing=True)


CONFORM_STORED_SUMMARY_SQL = """
SELECT CAST(branch_id AS INTEGER) AS branch_id, branch_name,
       CAST(total_transactions AS BIGINT) AS total_transactions,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(NULL AS VARCHAR) AS region, CAST(NULL AS DATE) AS last_audit_date
FROM branch_summary_prior
"""


LEDGER_SQL = """
SELECT transaction_id, account_id, amount, transaction_type, transaction_date FROM txn_ledger
"""
