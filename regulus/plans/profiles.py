"""Profiles of the raw sources: key health, raw value spreads and conflicts.

Each profile explains a way the reports go quietly wrong: NULL or dangling
keys drop rows, repeated keys multiply them, and raw flag or type variants
('y', 'Y ', lower-case types) are not what they look like.  Every profile is
an aggregation; repeated-row counts group by all columns first, so a key with
very many rows is combined map-side and never gathered in one task.

Each query here has a ``*_SQL`` constant beside it: the same result stated in
plain SQL over tables named after the sources, which the tests run with
DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulus.functions.columns import is_active
from regulus.operators.skew import dealt_by
from regulus.plans.reports import ledger_per_account
from regulus.sources import schemas as S

# The key column profiled for each source table.
PROFILED_KEYS = (
    (S.CUSTOMERS, "customer_id"),
    (S.ACCOUNTS, "account_id"),
    (S.LEDGER, "transaction_id"),
    (S.BRANCHES, "branch_id"),
    (S.DETAILS, "branch_id"),
)


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row of key health for a table: rows, NULL keys, distinct and repeated keys, repeats."""
    cols = df.columns
    if table_name == S.LEDGER:  # one shuffle serves both groupings; no ledger id is frequent
        df = dealt_by(df, key)
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                    F.count(F.lit(1)).alias("_distinct_rows"))
    k = F.col(key)
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count(k).alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0)))
        .cast("bigint").alias("repeated_rows"),
    )


def source_key_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Key health of the five job sources, one row per (table_name, key_column)."""
    parts = [key_profile(tables[t], t, k) for t, k in PROFILED_KEYS]
    return reduce(DataFrame.unionByName, parts)


def _key_profile_sql(table: str, key: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
       count(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})) AS repeated_rows
FROM {table}"""


SOURCE_KEY_PROFILE_SQL = " UNION ALL ".join([
    _key_profile_sql(S.CUSTOMERS, "customer_id", "customer_id, name"),
    _key_profile_sql(S.ACCOUNTS, "account_id", "account_id, customer_id, branch_id"),
    _key_profile_sql(S.LEDGER, "transaction_id",
                     "transaction_id, account_id, amount, transaction_type, transaction_date"),
    _key_profile_sql(S.BRANCHES, "branch_id", "branch_id, branch_name"),
    _key_profile_sql(S.DETAILS, "branch_id",
                     "branch_id, region, manager_name, last_audit_date, is_active"),
])


def details_flag_profile(details: DataFrame) -> DataFrame:
    """Rows per raw activity flag value, and whether that value counts as active."""
    return (details.groupBy("is_active").agg(F.count(F.lit(1)).alias("row_count"))
            .select("is_active", "row_count", is_active("is_active").alias("counts_as_active")))


DETAILS_FLAG_PROFILE_SQL = """
SELECT is_active, count(*) AS row_count, coalesce(is_active = 'Y', false) AS counts_as_active
FROM branch_ops_details GROUP BY is_active
"""


def transaction_type_profile(ledger: DataFrame) -> DataFrame:
    """Rows and exact amount per raw transaction type, NULL being one type."""
    return (ledger.groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("amount").cast(S.TOTAL_MONEY).alias("total_amount")))


TRANSACTION_TYPE_PROFILE_SQL = """
SELECT transaction_type, count(*) AS row_count, sum(amount) AS total_amount
FROM txn_ledger GROUP BY transaction_type
"""


def branch_name_conflicts(branches: DataFrame) -> DataFrame:
    """Branch codes stored under more than one name (NULL counts as a name).

    ``names`` lists the distinct names by code point, NULL first.  Names are
    deduplicated per code before they are gathered, so each list holds only
    the distinct names of one code.
    """
    names = branches.where(F.col("branch_id").isNotNull()).select(
        "branch_id", "branch_name").distinct()
    per_code = names.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.max(F.col("branch_name").isNull().cast("int")).alias("_has_null"),
        F.sort_array(F.collect_list("branch_name")).alias("_named"))
    null_first = F.when(F.col("_has_null") == 1,
                        F.concat(F.array(F.lit(None).cast("string")), F.col("_named"))
                        ).otherwise(F.col("_named"))
    return (per_code.where(F.col("name_count") > 1)
            .select("branch_id", "name_count", null_first.alias("names")))


BRANCH_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT DISTINCT branch_id, branch_name FROM branch_master WHERE branch_id IS NOT NULL)
SELECT branch_id, count(*) AS name_count,
       CASE WHEN bool_or(branch_name IS NULL)
            THEN list_concat([NULL::VARCHAR],
                 coalesce(list_sort(list(branch_name) FILTER (WHERE branch_name IS NOT NULL)), []))
            ELSE list_sort(list(branch_name)) END AS names
FROM n GROUP BY branch_id HAVING count(*) > 1
"""


def details_key_conflicts(details: DataFrame) -> DataFrame:
    """Branch codes with several details rows: rows, distinct rows, active rows."""
    cols = details.columns
    rows = (details.where(F.col("branch_id").isNotNull())
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    return (rows.groupBy("branch_id")
            .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.coalesce(F.sum(F.when(is_active("is_active"), F.col("_copies"))), F.lit(0))
                 .cast("bigint").alias("active_rows"))
            .where(F.col("row_count") > 1))


DETAILS_KEY_CONFLICTS_SQL = """
SELECT branch_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_ops_details d2
                              WHERE d2.branch_id = d.branch_id)) AS distinct_rows,
       count(*) FILTER (WHERE is_active = 'Y') AS active_rows
FROM branch_ops_details d WHERE branch_id IS NOT NULL
GROUP BY branch_id HAVING count(*) > 1
"""


def account_key_conflicts(accounts: DataFrame) -> DataFrame:
    """Account numbers stored more than once, with their distinct holders and branches."""
    return (accounts.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("customer_id").alias("distinct_customers"),
                 F.count_distinct("branch_id").alias("distinct_branches"))
            .where(F.col("row_count") > 1))


ACCOUNT_KEY_CONFLICTS_SQL = """
SELECT account_id, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customers,
       count(DISTINCT branch_id) AS distinct_branches
FROM acct_master GROUP BY account_id HAVING count(*) > 1
"""


def ledger_id_repeats(ledger: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: rows, distinct rows, distinct amounts."""
    cols = S.SOURCE_MODELS[S.LEDGER].names
    # One shuffle by id serves every grouping below; no ledger id is frequent.
    rows = (dealt_by(ledger.select(*cols), "transaction_id")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    return (rows.groupBy("transaction_id")
            .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("amount").alias("distinct_amounts"))
            .where(F.col("row_count") > 1))


LEDGER_ID_REPEATS_SQL = """
WITH r AS (SELECT transaction_id, account_id, amount, transaction_type, transaction_date,
                  count(*) AS copies
           FROM txn_ledger GROUP BY ALL)
SELECT transaction_id, sum(copies) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT amount) AS distinct_amounts
FROM r GROUP BY transaction_id HAVING sum(copies) > 1
"""


def customers_without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers holding no account, who never appear in the extract."""
    holders = accounts.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.select("customer_id", "name").join(holders, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ACCOUNTS_SQL = """
SELECT c.customer_id, c.name FROM cust_master c
WHERE NOT EXISTS (SELECT 1 FROM acct_master a WHERE a.customer_id = c.customer_id)
"""


def dormant_accounts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct account numbers with no ledger entry at all.

    The ledger's account numbers are deduplicated first (map-side), so a hot
    suspense account contributes one row per map task to the anti join.
    """
    booked = ledger.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return (accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
            .join(booked, "account_id", "left_anti"))


DORMANT_ACCOUNTS_SQL = """
SELECT DISTINCT a.account_id FROM acct_master a
WHERE NOT EXISTS (SELECT 1 FROM txn_ledger t WHERE t.account_id = a.account_id)
"""


def account_transaction_totals(ledger: DataFrame) -> DataFrame:
    """Per account number in the ledger, known or not: entries and exact amount."""
    return ledger_per_account(ledger).select(
        "account_id", F.col("entries").alias("transaction_count"),
        F.col("amount_sum").cast(S.TOTAL_MONEY).alias("total_amount"))


ACCOUNT_TRANSACTION_TOTALS_SQL = """
SELECT account_id, count(*) AS transaction_count, sum(amount) AS total_amount
FROM txn_ledger WHERE account_id IS NOT NULL GROUP BY account_id
"""

# Length of the most-active-accounts report.
TOP_ACCOUNTS = 100


def top_accounts_by_activity(ledger: DataFrame, top: int = TOP_ACCOUNTS) -> DataFrame:
    """The ``top`` most active account numbers, ranked by entries then account number.

    The per-account counts are combined map-side; the top-k is taken per
    partition and merged, so only ``top`` rows per task travel.
    """
    per = account_transaction_totals(ledger)
    ranked = per.orderBy(F.col("transaction_count").desc(), F.col("account_id").asc()).limit(top)
    w = Window.orderBy(F.col("transaction_count").desc(), F.col("account_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank_no"),
                         "account_id", "transaction_count", "total_amount")


TOP_ACCOUNTS_BY_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, account_id) AS INTEGER) AS rank_no,
       account_id, transaction_count, total_amount
FROM (""" + ACCOUNT_TRANSACTION_TOTALS_SQL + """)
ORDER BY transaction_count DESC, account_id LIMIT 100
"""
