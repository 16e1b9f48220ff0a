"""Roll-ups and drill-downs around the two reports.

All roll-ups start from the ledger combined per account
(``ledger_per_account``), so the large input is reduced before any join and
hot accounts never concentrate in one task.

Each query here has a ``*_SQL`` constant beside it: the same result stated in
plain SQL over tables named after the sources, which the tests run with
DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulus.functions.columns import is_active, shown_if_active
from regulus.operators.skew import split_hot_join
from regulus.plans import reports as R
from regulus.sources import schemas as S

# Relative standard deviation of the distinct-account sketch (HyperLogLog++).
DISTINCT_ACCOUNTS_RSD = 0.01

# Accuracy of the quantile sketch; the rank error is at most n / accuracy.
# Reviewers accept one percent of the ranks; 1000 leaves a tenfold margin and
# keeps each branch's partial sketch small.
QUANTILE_ACCURACY = 1000


def customer_account_counts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per known customer with accounts: account rows, distinct accounts and branches."""
    per_customer = (accounts.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("account_rows"),
                         F.count_distinct("account_id").alias("distinct_accounts"),
                         F.count_distinct("branch_id").alias("distinct_branches")))
    return (customers.select("customer_id", "name").join(per_customer, "customer_id", "inner")
            .select("customer_id", "name", "account_rows", "distinct_accounts",
                    "distinct_branches"))


CUSTOMER_ACCOUNT_COUNTS_SQL = """
SELECT c.customer_id, c.name, count(*) AS account_rows,
       count(DISTINCT a.account_id) AS distinct_accounts,
       count(DISTINCT a.branch_id) AS distinct_branches
FROM cust_master c JOIN acct_master a ON c.customer_id = a.customer_id
GROUP BY c.customer_id, c.name
"""


def branch_account_counts(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Size of each branch's account book from the account table alone."""
    per_code = (accounts.where(F.col("branch_id").isNotNull())
                .groupBy("branch_id")
                .agg(F.count(F.lit(1)).alias("account_rows"),
                     F.count_distinct("account_id").alias("distinct_accounts"),
                     F.count_distinct("customer_id").alias("distinct_customers")))
    named = per_code.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
    return (named.groupBy("branch_id", "branch_name")
            .agg(F.sum("account_rows").cast("bigint").alias("account_rows"),
                 F.max("distinct_accounts").alias("distinct_accounts"),
                 F.max("distinct_customers").alias("distinct_customers")))


BRANCH_ACCOUNT_COUNTS_SQL = """
SELECT b.branch_id, b.branch_name, count(*) AS account_rows,
       count(DISTINCT a.account_id) AS distinct_accounts,
       count(DISTINCT a.customer_id) AS distinct_customers
FROM acct_master a JOIN branch_master b ON a.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name
"""


def customer_transaction_totals(customers: DataFrame, accounts: DataFrame,
                                ledger: DataFrame) -> DataFrame:
    """Per customer in the extract: its number of extract rows and exact amount."""
    per_acct = R.ledger_per_account(ledger)
    acc = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    per_customer = (per_acct.join(acc, "account_id", "inner")
                    .groupBy("customer_id")
                    .agg(F.sum("entries").alias("entries"),
                         F.sum("amount_sum").alias("amount_sum")))
    named = customers.select("customer_id", "name").join(per_customer, "customer_id", "inner")
    return named.select("customer_id", "name",
                        F.col("entries").cast("bigint").alias("transaction_count"),
                        F.col("amount_sum").cast(S.TOTAL_MONEY).alias("total_amount"))


CUSTOMER_TRANSACTION_TOTALS_SQL = """
SELECT customer_id, name, count(*) AS transaction_count, sum(amount) AS total_amount
FROM (""" + R.AML_CUSTOMER_TRANSACTIONS_SQL + """) GROUP BY customer_id, name
"""


def customer_branch_totals(ledger: DataFrame, accounts: DataFrame, customers: DataFrame,
                           branches: DataFrame) -> DataFrame:
    """Per (customer, branch_id, branch_name): entries and exact amount through its accounts."""
    per_acct = R.ledger_per_account(ledger)
    acc = (accounts.where(F.col("customer_id").isNotNull() & F.col("branch_id").isNotNull())
           .select("account_id", "customer_id", "branch_id"))
    per_pair = (per_acct.join(acc, "account_id", "inner")
                .groupBy("customer_id", "branch_id")
                .agg(F.sum("entries").alias("entries"), F.sum("amount_sum").alias("amount_sum")))
    known = per_pair.join(customers.select("customer_id"), "customer_id", "inner")
    named = known.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
    return (named.groupBy("customer_id", "branch_id", "branch_name")
            .agg(F.sum("entries").cast("bigint").alias("transaction_count"),
                 F.sum("amount_sum").cast(S.TOTAL_MONEY).alias("total_amount")))


CUSTOMER_BRANCH_TOTALS_SQL = """
SELECT c.customer_id, b.branch_id, b.branch_name, count(*) AS transaction_count,
       sum(t.amount) AS total_amount
FROM txn_ledger t
JOIN acct_master a ON t.account_id = a.account_id
JOIN cust_master c ON a.customer_id = c.customer_id
JOIN branch_master b ON a.branch_id = b.branch_id
GROUP BY c.customer_id, b.branch_id, b.branch_name
"""


def branch_distinct_customers(customer_branch: DataFrame) -> DataFrame:
    """Per branch: distinct known customers transacting there, and joined entries.

    ``customer_branch`` is ``customer_branch_totals``, which already holds one
    row per (customer, branch), so counting its rows counts distinct customers.
    """
    return (customer_branch.groupBy("branch_id", "branch_name")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("transaction_count").cast("bigint").alias("transaction_count")))


BRANCH_DISTINCT_CUSTOMERS_SQL = """
SELECT branch_id, branch_name, count(DISTINCT customer_id) AS customer_count,
       sum(transaction_count) AS transaction_count
FROM (""" + CUSTOMER_BRANCH_TOTALS_SQL + """) GROUP BY branch_id, branch_name
"""


def region_summary(summary: DataFrame) -> DataFrame:
    """Branch summary rows with a shown region, rolled up per region as stored."""
    return (summary.where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("branch_rows"),
                 F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                 F.sum("total_amount").cast(S.GRAND_MONEY).alias("total_amount")))


REGION_SUMMARY_SQL = """
SELECT region, count(*) AS branch_rows, sum(total_transactions) AS total_transactions,
       sum(total_amount) AS total_amount
FROM (""" + R.BRANCH_SUMMARY_REPORT_SQL + """) WHERE region IS NOT NULL GROUP BY region
"""


def inactive_branch_activity(totals: DataFrame, details: DataFrame) -> DataFrame:
    """Branches with transactions whose paired details row is not flagged exactly 'Y'."""
    d = (details.where(F.col("branch_id").isNotNull() & ~is_active("is_active"))
         .select("branch_id", "manager_name", "last_audit_date", "is_active"))
    return totals.join(d, "branch_id", "inner").select(
        *S.TOTALS_COLUMNS, "manager_name", "last_audit_date", "is_active")


INACTIVE_BRANCH_ACTIVITY_SQL = """
SELECT s.branch_id, s.branch_name, s.total_transactions, s.total_amount,
       d.manager_name, d.last_audit_date, d.is_active
FROM (""" + R.BRANCH_TOTALS_SQL + """) s
JOIN branch_ops_details d ON s.branch_id = d.branch_id
WHERE d.is_active IS DISTINCT FROM 'Y'
"""


def branches_without_details(totals: DataFrame, details: DataFrame) -> DataFrame:
    """Branch totals rows with no details row: what a matched-only enrichment loses."""
    codes = details.where(F.col("branch_id").isNotNull()).select("branch_id").distinct()
    return totals.join(codes, "branch_id", "left_anti").select(*S.TOTALS_COLUMNS)


BRANCHES_WITHOUT_DETAILS_SQL = """
SELECT * FROM (""" + R.BRANCH_TOTALS_SQL + """) s
WHERE NOT EXISTS (SELECT 1 FROM branch_ops_details d WHERE d.branch_id = s.branch_id)
"""


def approx_branch_distinct_accounts(ledger: DataFrame, accounts: DataFrame,
                                    branches: DataFrame,
                                    rsd: float = DISTINCT_ACCOUNTS_RSD) -> DataFrame:
    """Approximate distinct transacting accounts per branch, with exact entry counts.

    The ledger is combined per account first; a HyperLogLog++ sketch per
    branch code then counts the accounts.  Sketches merge map-side, so the
    flagship branch costs one sketch per map task.
    """
    per_acct = R.ledger_per_account(ledger)
    acc = accounts.where(F.col("branch_id").isNotNull()).select("account_id", "branch_id")
    per_code = (per_acct.join(acc, "account_id", "inner")
                .groupBy("branch_id")
                .agg(F.approx_count_distinct("account_id", rsd).alias("_accounts"),
                     F.sum("entries").alias("_entries")))
    named = per_code.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
    return (named.groupBy("branch_id", "branch_name")
            .agg(F.max("_accounts").cast("double").alias("approx_accounts"),
                 F.sum("_entries").cast("bigint").alias("total_transactions")))


def approx_branch_amount_quantiles(ledger: DataFrame, accounts: DataFrame,
                                   branches: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of entry amounts per branch.

    Entries with a non-null amount are joined to the branch code of every
    matching account row (hot accounts split off), and a quantile sketch per
    code is merged map-side.  Both values are amounts of the group, within
    ``n / accuracy`` ranks of the exact ones.
    """
    codes = branches.where(F.col("branch_id").isNotNull()).select("branch_id").distinct()
    acc = (accounts.where(F.col("branch_id").isNotNull()).select("account_id", "branch_id")
           .join(codes, "branch_id", "left_semi"))
    # The id spreads equal amounts of a hot account over the salts.
    entries = ledger.where(F.col("amount").isNotNull()).select(
        "transaction_id", "account_id", "amount")
    joined = split_hot_join(entries, acc, "account_id", "inner")
    per_code = joined.groupBy("branch_id").agg(
        F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("_q"))
    named = per_code.join(branches.select("branch_id", "branch_name").distinct(),
                          "branch_id", "inner")
    return named.select("branch_id", "branch_name",
                        F.col("_q")[0].cast("double").alias("median_amount"),
                        F.col("_q")[1].cast("double").alias("p99_amount"))


def branch_directory(branches: DataFrame, details: DataFrame) -> DataFrame:
    """Every branch row with its details, region and audit date shown only when active."""
    return R.enrich(branches.select("branch_id", "branch_name"), details, how="left", wide=True)


BRANCH_DIRECTORY_SQL = """
SELECT b.branch_id, b.branch_name,
       CASE WHEN d.is_active = 'Y' THEN d.region END AS region, d.manager_name,
       CASE WHEN d.is_active = 'Y' THEN d.last_audit_date END AS last_audit_date, d.is_active
FROM branch_master b LEFT JOIN branch_ops_details d ON b.branch_id = d.branch_id
"""


def customer_transaction_lookup(customers: DataFrame, accounts: DataFrame, ledger: DataFrame,
                                review: DataFrame) -> DataFrame:
    """The extract rows of a set of customers under review.

    ``review`` is a DataFrame with a ``customer_id`` column, so the set may be
    as large as the customer table.  The set selects customers before the
    ledger join, which keeps the joined side small.
    """
    ids = review.select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct()
    chosen = customers.join(ids, "customer_id", "left_semi")
    return R.aml_customer_transactions(chosen, accounts, ledger)


def branch_monthly_totals(ledger: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch totals per booking month ('YYYY-MM'; NULL for undated entries).

    The monthly breakdown of ``branch_totals``: summed over months, each
    branch's figures equal its branch totals row.
    """
    month = F.date_format("transaction_date", "yyyy-MM").alias("booking_month")
    per = R.ledger_per_account(ledger.withColumn("booking_month", month), "booking_month")
    out = R.totals_by_branch(per, accounts, branches, "booking_month")
    return out.select("branch_id", "branch_name", "booking_month", "total_transactions",
                      "total_amount")


BRANCH_MONTHLY_TOTALS_SQL = """
SELECT b.branch_id, b.branch_name, strftime(t.transaction_date, '%Y-%m') AS booking_month,
       count(*) AS total_transactions, sum(t.amount) AS total_amount
FROM txn_ledger t
JOIN acct_master a ON t.account_id = a.account_id
JOIN branch_master b ON a.branch_id = b.branch_id
GROUP BY ALL
"""


def branch_activity_since_audit(ledger: DataFrame, accounts: DataFrame, branches: DataFrame,
                                details: DataFrame) -> DataFrame:
    """Branch totals beside what was booked after the branch's last audit day.

    The audit date is the latest one among the branch's details rows flagged
    exactly 'Y'; without one, the figures since the audit are NULL.  Undated
    entries never count as since the audit and are listed on their own.  The
    ledger is combined per account and day, so no entry is joined by itself, and
    audit dates per branch, so several details rows never multiply figures.
    """
    daily = R.totals_by_branch(R.ledger_per_account(ledger, "transaction_date"), accounts, branches,
                             "transaction_date")
    audits = (details.where(F.col("branch_id").isNotNull()).groupBy("branch_id")
              .agg(F.max(shown_if_active("last_audit_date")).alias("last_audit_date")))
    later = F.col("transaction_date") > F.col("last_audit_date")
    audited = F.col("last_audit_date").isNotNull()
    count = lambda rows: F.sum(F.when(rows, F.col("total_transactions")).otherwise(0))
    return (daily.join(audits, "branch_id", "left")
            .groupBy("branch_id", "branch_name", "last_audit_date")
            .agg(F.sum("total_transactions").alias("total_transactions"),
                 count(later).alias("_since"),
                 F.sum(F.when(later, F.col("total_amount"))).cast(S.TOTAL_MONEY).alias("amount_since_audit"),
                 count(F.col("transaction_date").isNull()).alias("undated_transactions"))
            .select("branch_id", "branch_name", "total_transactions", "last_audit_date",
                    F.when(audited, F.col("_since")).alias("transactions_since_audit"),
                    "amount_since_audit", "undated_transactions"))


BRANCH_ACTIVITY_SINCE_AUDIT_SQL = """
SELECT b.branch_id, b.branch_name, count(*) AS total_transactions, d.last_audit_date,
       CASE WHEN d.last_audit_date IS NOT NULL
            THEN count(*) FILTER (t.transaction_date > d.last_audit_date) END AS transactions_since_audit,
       sum(t.amount) FILTER (t.transaction_date > d.last_audit_date) AS amount_since_audit,
       count(*) FILTER (t.transaction_date IS NULL) AS undated_transactions
FROM txn_ledger t
JOIN acct_master a ON t.account_id = a.account_id
JOIN branch_master b ON a.branch_id = b.branch_id
LEFT JOIN (SELECT branch_id, max(last_audit_date) AS last_audit_date
           FROM branch_ops_details WHERE is_active = 'Y' GROUP BY branch_id) d
  ON b.branch_id = d.branch_id
GROUP BY b.branch_id, b.branch_name, d.last_audit_date
"""


def customer_activity_shift(customers: DataFrame, accounts: DataFrame,
                            ledger: DataFrame) -> DataFrame:
    """Monthly turnover per customer beside the customer's own earlier monthly average.

    Turnover sums amounts without their sign.  The average runs over all months
    from the customer's first one up to the month before; months without
    entries count as zero by dividing by the calendar, and no row is made for
    them.  A customer's history has one row per month, so no customer is large.
    """
    dated = ledger.where(F.col("transaction_date").isNotNull()).select(
        "account_id", F.trunc("transaction_date", "month").alias("month"),
        F.abs("amount").alias("amount"))
    held = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    monthly = (R.ledger_per_account(dated, "month").join(held, "account_id")
               .groupBy("customer_id", "month")
               .agg(F.sum("entries").alias("entries"), F.sum("amount_sum").alias("amount_sum"))
               .join(customers.select("customer_id"), "customer_id")
               .groupBy("customer_id", "month")
               .agg(F.sum("entries").alias("transaction_count"),
                    F.coalesce(F.sum("amount_sum"), F.lit(0)).cast(S.TOTAL_MONEY).alias("turnover")))
    history = Window.partitionBy("customer_id").orderBy("month")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    months = F.months_between("month", F.min("month").over(earlier))
    average = F.sum("turnover").over(earlier).cast("double") / months
    return monthly.select("customer_id", "month", "transaction_count", "turnover",
                          average.alias("earlier_average"))


CUSTOMER_ACTIVITY_SHIFT_SQL = """
WITH monthly AS (
  SELECT c.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
         count(*) AS transaction_count, coalesce(sum(abs(t.amount)), 0) AS turnover
  FROM cust_master c
  JOIN acct_master a ON c.customer_id = a.customer_id
  JOIN txn_ledger t ON a.account_id = t.account_id
  WHERE t.transaction_date IS NOT NULL
  GROUP BY ALL)
SELECT m.customer_id, m.month, m.transaction_count, m.turnover,
       (SELECT CAST(sum(e.turnover) AS DOUBLE) / date_diff('month', min(e.month), m.month)
        FROM monthly e WHERE e.customer_id = m.customer_id AND e.month < m.month) AS earlier_average
FROM monthly m
"""
