"""Validation, reconciliation and compatibility checks around the reports.

These make visible what the reports do silently: drop entries with unmatched
keys, multiply entries under repeated keys, and mask inactive branches.

Each query here has a ``*_SQL`` constant beside it: the same result stated in
plain SQL over tables named after the sources, which the tests run with
DuckDB and compare with the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulus.functions.columns import VALID_FLAGS
from regulus.operators.bags import bag_difference
from regulus.operators.skew import split_hot_join
from regulus.plans import reports as R
from regulus.sources import schemas as S

# Names of the rules of the declared branch details model, in ascending order.
DETAIL_RULES = (
    "invalid_is_active",
    "manager_too_long",
    "null_branch_id",
    "region_too_long",
    "repeated_branch_id",
)


def _detail_rule_flags(details: DataFrame) -> DataFrame:
    """Details rows, each with one boolean column per rule of the declared model.

    Repeated keys are found with a count per branch code (combined map-side)
    joined back to the rows, so no code's rows are gathered in one task.
    """
    d = details.select(*S.SOURCE_MODELS[S.DETAILS].names)
    per_code = (d.where(F.col("branch_id").isNotNull())
                .groupBy("branch_id").agg(F.count(F.lit(1)).alias("_rows_of_code")))
    flagged = d.join(per_code, "branch_id", "left")

    def longer(col: str, limit: int) -> Column:
        return F.coalesce(F.length(col) > F.lit(limit), F.lit(False))

    rules = {
        "null_branch_id": F.col("branch_id").isNull(),
        "repeated_branch_id": F.coalesce(F.col("_rows_of_code") > 1, F.lit(False)),
        "invalid_is_active": ~F.coalesce(F.col("is_active").isin(*VALID_FLAGS), F.lit(False)),
        "region_too_long": longer("region", S.REGION_MAX_CHARS),
        "manager_too_long": longer("manager_name", S.MANAGER_MAX_CHARS),
    }
    return flagged.select(*S.SOURCE_MODELS[S.DETAILS].names,
                          *[rules[name].alias(name) for name in DETAIL_RULES])


def validate_details(details: DataFrame) -> DataFrame:
    """Violations of the declared branch details model: five rows (rule, violations)."""
    flags = _detail_rule_flags(details)
    counts = flags.agg(*[F.count_if(F.col(name)).alias(name) for name in DETAIL_RULES])
    pairs = ", ".join(f"'{name}', `{name}`" for name in DETAIL_RULES)
    return counts.selectExpr(f"stack({len(DETAIL_RULES)}, {pairs}) AS (rule, violations)") \
        .select("rule", F.col("violations").cast("bigint").alias("violations"))


BRANCH_DETAILS_VALIDATION_SQL = """
WITH codes AS (
  SELECT branch_id, count(*) AS n FROM branch_ops_details
  WHERE branch_id IS NOT NULL GROUP BY branch_id),
f AS (
  SELECT d.branch_id IS NULL AS null_branch_id,
         coalesce(c.n > 1, false) AS repeated_branch_id,
         NOT coalesce(d.is_active IN ('Y', 'N'), false) AS invalid_is_active,
         coalesce(length(d.region) > 50, false) AS region_too_long,
         coalesce(length(d.manager_name) > 100, false) AS manager_too_long
  FROM branch_ops_details d LEFT JOIN codes c ON d.branch_id = c.branch_id)
SELECT 'null_branch_id' AS rule, count(*) FILTER (WHERE null_branch_id) AS violations FROM f
UNION ALL SELECT 'repeated_branch_id', count(*) FILTER (WHERE repeated_branch_id) FROM f
UNION ALL SELECT 'invalid_is_active', count(*) FILTER (WHERE invalid_is_active) FROM f
UNION ALL SELECT 'region_too_long', count(*) FILTER (WHERE region_too_long) FROM f
UNION ALL SELECT 'manager_too_long', count(*) FILTER (WHERE manager_too_long) FROM f
"""


def quarantine_details(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split details into (clean rows, quarantined rows with ``broken_rules``).

    ``broken_rules`` lists the rules a row breaks, ascending and without
    repeats; clean rows are returned unchanged.  Per rule, the quarantined
    rows listing it number that rule's violations.
    """
    flags = _detail_rule_flags(details)
    cols = S.SOURCE_MODELS[S.DETAILS].names
    broken = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in DETAIL_RULES]))
    tagged = flags.select(*cols, broken.alias("broken_rules"))
    quarantined = tagged.where(F.size("broken_rules") > 0)
    clean = tagged.where(F.size("broken_rules") == 0).select(*cols)
    return clean, quarantined


BRANCH_DETAILS_QUARANTINE_SQL = """
WITH codes AS (
  SELECT branch_id, count(*) AS n FROM branch_ops_details
  WHERE branch_id IS NOT NULL GROUP BY branch_id),
f AS (
  SELECT d.*,
         list_filter([
           CASE WHEN NOT coalesce(d.is_active IN ('Y', 'N'), false) THEN 'invalid_is_active' END,
           CASE WHEN coalesce(length(d.manager_name) > 100, false) THEN 'manager_too_long' END,
           CASE WHEN d.branch_id IS NULL THEN 'null_branch_id' END,
           CASE WHEN coalesce(length(d.region) > 50, false) THEN 'region_too_long' END,
           CASE WHEN coalesce(c.n > 1, false) THEN 'repeated_branch_id' END
         ], lambda x: x IS NOT NULL) AS broken_rules
  FROM branch_ops_details d LEFT JOIN codes c ON d.branch_id = c.branch_id)
SELECT branch_id, region, manager_name, last_audit_date, is_active, broken_rules
FROM f WHERE len(broken_rules) > 0
"""


def account_match_stats(accounts: DataFrame, customers: DataFrame,
                        branches: DataFrame) -> DataFrame:
    """Per account_id: its account rows and how many report rows each entry yields.

    ``customer_pairs`` is the number of (account row, customer row) pairs, the
    multiplicity of an entry in the extract; ``branch_pairs`` the number of
    (account row, branch row) pairs, its multiplicity in the branch totals.
    """
    cust = (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cust_rows")))
    br = (branches.where(F.col("branch_id").isNotNull())
          .groupBy("branch_id").agg(F.count(F.lit(1)).alias("_branch_rows")))
    acc = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", "customer_id", "branch_id")
    with_cust = split_hot_join(acc, cust, "customer_id", "left")
    with_both = split_hot_join(with_cust, br, "branch_id", "left", keys_from=acc)
    return (with_both.groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("account_rows"),
                 F.sum(F.coalesce(F.col("_cust_rows"), F.lit(0))).alias("customer_pairs"),
                 F.sum(F.coalesce(F.col("_branch_rows"), F.lit(0))).alias("branch_pairs")))


def _ledger_with_match_stats(ledger: DataFrame, accounts: DataFrame,
                             customers: DataFrame, branches: DataFrame) -> DataFrame:
    """The ledger combined per account (NULL account included) with its match stats."""
    per_acct = (ledger.groupBy("account_id")
                .agg(F.count(F.lit(1)).alias("entries"),
                     F.sum("amount").alias("amount_sum")))
    stats = account_match_stats(accounts, customers, branches)
    return per_acct.join(stats, "account_id", "left")


def reconcile(ledger: DataFrame, accounts: DataFrame, customers: DataFrame,
              branches: DataFrame) -> DataFrame:
    """Ledger rows and amounts split into what each report kept and dropped.

    Ten rows (report, bucket, row_count, amount).  Buckets per report:
    ``source`` (every ledger row), ``no_account``, ``no_customer`` (extract)
    or ``no_branch`` (summary), ``matched``, and ``reported`` (the report's
    own rows and amounts, where repeated keys multiply entries).  One pass
    over the ledger, combined per account before the join.
    """
    j = _ledger_with_match_stats(ledger, accounts, customers, branches)
    known = F.col("account_rows").isNotNull()
    n, amt = F.col("entries"), F.col("amount_sum")

    def bucket(cond: Column | None, name: str, weight: Column | None = None):
        rows = n if weight is None else n * weight
        money = amt if weight is None else amt * weight
        if cond is not None:
            rows, money = F.when(cond, rows), F.when(cond, money)
        return [F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias(f"{name}_rows"),
                F.sum(money).cast(S.GRAND_MONEY).alias(f"{name}_amount")]

    cust, brn = F.col("customer_pairs"), F.col("branch_pairs")
    parts = {
        ("aml_customer_transactions", "source"): (None, None),
        ("aml_customer_transactions", "no_account"): (~known, None),
        ("aml_customer_transactions", "no_customer"): (known & (cust == 0), None),
        ("aml_customer_transactions", "matched"): (known & (cust > 0), None),
        ("aml_customer_transactions", "reported"): (known & (cust > 0), cust),
        ("branch_summary_report", "source"): (None, None),
        ("branch_summary_report", "no_account"): (~known, None),
        ("branch_summary_report", "no_branch"): (known & (brn == 0), None),
        ("branch_summary_report", "matched"): (known & (brn > 0), None),
        ("branch_summary_report", "reported"): (known & (brn > 0), brn),
    }
    aggs, stack = [], []
    for i, ((report, name), (cond, weight)) in enumerate(parts.items()):
        aggs += bucket(cond, f"b{i}", weight)
        stack.append(f"'{report}', '{name}', b{i}_rows, b{i}_amount")
    totals = j.agg(*aggs)
    return totals.selectExpr(
        f"stack({len(parts)}, {', '.join(stack)}) AS (report, bucket, row_count, amount)")


SOURCE_RECONCILIATION_SQL = """
WITH cust AS (SELECT customer_id, count(*) AS c FROM cust_master GROUP BY customer_id),
br AS (SELECT branch_id, count(*) AS b FROM branch_master GROUP BY branch_id),
stats AS (
  SELECT a.account_id, count(*) AS account_rows,
         sum(coalesce(cust.c, 0)) AS cp, sum(coalesce(br.b, 0)) AS bp
  FROM acct_master a LEFT JOIN cust ON a.customer_id = cust.customer_id
  LEFT JOIN br ON a.branch_id = br.branch_id
  GROUP BY a.account_id),
t AS (
  SELECT l.amount, s.account_rows IS NOT NULL AS known, coalesce(s.cp, 0) AS cp,
         coalesce(s.bp, 0) AS bp
  FROM txn_ledger l LEFT JOIN stats s ON l.account_id = s.account_id),
e AS (
  SELECT l.amount FROM txn_ledger l JOIN acct_master a ON l.account_id = a.account_id
  JOIN cust_master c ON a.customer_id = c.customer_id),
bt AS (""" + R.BRANCH_TOTALS_SQL + """)
SELECT 'aml_customer_transactions' AS report, 'source' AS bucket, count(*) AS row_count, sum(amount) AS amount FROM t
UNION ALL SELECT 'aml_customer_transactions', 'no_account', count(*), sum(amount) FROM t WHERE NOT known
UNION ALL SELECT 'aml_customer_transactions', 'no_customer', count(*), sum(amount) FROM t WHERE known AND cp = 0
UNION ALL SELECT 'aml_customer_transactions', 'matched', count(*), sum(amount) FROM t WHERE cp > 0
UNION ALL SELECT 'aml_customer_transactions', 'reported', count(*), sum(amount) FROM e
UNION ALL SELECT 'branch_summary_report', 'source', count(*), sum(amount) FROM t
UNION ALL SELECT 'branch_summary_report', 'no_account', count(*), sum(amount) FROM t WHERE NOT known
UNION ALL SELECT 'branch_summary_report', 'no_branch', count(*), sum(amount) FROM t WHERE known AND bp = 0
UNION ALL SELECT 'branch_summary_report', 'matched', count(*), sum(amount) FROM t WHERE bp > 0
UNION ALL SELECT 'branch_summary_report', 'reported', coalesce(sum(total_transactions), 0), sum(total_amount) FROM bt
"""


def unreported_transactions(ledger: DataFrame, accounts: DataFrame, customers: DataFrame,
                            branches: DataFrame) -> DataFrame:
    """Ledger rows that at least one report drops, flagged per report.

    ``in_aml``: the entry matches an account row whose customer is known;
    ``in_branch_summary``: it matches an account row whose branch is known.
    Every stored repeat is its own row.
    """
    stats = account_match_stats(accounts, customers, branches).select(
        "account_id",
        (F.col("customer_pairs") > 0).alias("_in_aml"),
        (F.col("branch_pairs") > 0).alias("_in_bs"))
    entries = ledger.select(*S.SOURCE_MODELS[S.LEDGER].names)
    joined = split_hot_join(entries, stats, "account_id", "left")
    in_aml = F.coalesce(F.col("_in_aml"), F.lit(False))
    in_bs = F.coalesce(F.col("_in_bs"), F.lit(False))
    return (joined.where(~in_aml | ~in_bs)
            .select(*S.SOURCE_MODELS[S.LEDGER].names,
                    in_aml.alias("in_aml"), in_bs.alias("in_branch_summary")))


UNREPORTED_TRANSACTIONS_SQL = """
WITH s AS (
  SELECT a.account_id,
         bool_or(c.customer_id IS NOT NULL) AS in_aml,
         bool_or(b.branch_id IS NOT NULL) AS in_bs
  FROM acct_master a
  LEFT JOIN (SELECT DISTINCT customer_id FROM cust_master) c ON a.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT branch_id FROM branch_master) b ON a.branch_id = b.branch_id
  GROUP BY a.account_id)
SELECT l.transaction_id, l.account_id, l.amount, l.transaction_type, l.transaction_date,
       coalesce(s.in_aml, false) AS in_aml, coalesce(s.in_bs, false) AS in_branch_summary
FROM txn_ledger l LEFT JOIN s ON l.account_id = s.account_id
WHERE NOT coalesce(s.in_aml, false) OR NOT coalesce(s.in_bs, false)
"""


def compatibility_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the four-column summary lost, gained or changed by enrichment.

    Empty means the enriched summary, cut to its first four columns, holds
    exactly the rows of the old summary.
    """
    return bag_difference(before, after, list(S.TOTALS_COLUMNS))


SUMMARY_COMPATIBILITY_DIFF_SQL = """
WITH b AS (""" + R.BRANCH_TOTALS_SQL + """),
a AS (SELECT branch_id, branch_name, total_transactions, total_amount FROM (""" + \
    R.BRANCH_SUMMARY_REPORT_SQL + """))
SELECT 'lost' AS change, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
UNION ALL
SELECT 'gained' AS change, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
"""

MATCHED_ONLY_COMPATIBILITY_DIFF_SQL = """
WITH b AS (""" + R.BRANCH_TOTALS_SQL + """),
a AS (SELECT branch_id, branch_name, total_transactions, total_amount FROM (""" + \
    R.BRANCH_SUMMARY_MATCHED_ONLY_SQL + """))
SELECT 'lost' AS change, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
UNION ALL
SELECT 'gained' AS change, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
"""


def prior_summary_drift(prior: DataFrame, totals: DataFrame) -> DataFrame:
    """Per branch code, the previous run's figures next to freshly computed ones.

    ``status``: ``new`` (only current), ``closed`` (only prior),
    ``unchanged`` (equal counts, amounts equal to the cent, NULL equal to
    NULL) or ``changed``.
    """
    p = (prior.groupBy("branch_id")
         .agg(F.sum("total_transactions").alias("prior_transactions"),
              F.sum("total_amount").alias("prior_amount"),
              F.lit(True).alias("_in_prior")))
    c = (totals.groupBy("branch_id")
         .agg(F.sum("total_transactions").alias("current_transactions"),
              F.sum("total_amount").alias("_current_exact"),
              F.lit(True).alias("_in_current")))
    j = p.join(c, "branch_id", "full")
    same_amount = F.round(F.col("prior_amount").cast("decimal(38,6)"), 2).eqNullSafe(
        F.col("_current_exact"))
    status = (F.when(F.col("_in_prior").isNull(), "new")
              .when(F.col("_in_current").isNull(), "closed")
              .when(F.col("prior_transactions").eqNullSafe(F.col("current_transactions"))
                    & same_amount, "unchanged")
              .otherwise("changed"))
    return j.select("branch_id", "prior_transactions", "current_transactions",
                    "prior_amount",
                    F.col("_current_exact").cast("double").alias("current_amount"),
                    status.alias("status"))


PRIOR_SUMMARY_DRIFT_SQL = """
WITH p AS (SELECT branch_id, sum(total_transactions) AS pt, sum(total_amount) AS pa
           FROM branch_summary_prior GROUP BY branch_id),
bt AS (""" + R.BRANCH_TOTALS_SQL + """),
c AS (SELECT branch_id, sum(total_transactions) AS ct, sum(total_amount) AS ca
      FROM bt GROUP BY branch_id)
SELECT coalesce(p.branch_id, c.branch_id) AS branch_id, p.pt AS prior_transactions,
       c.ct AS current_transactions, p.pa AS prior_amount,
       CAST(c.ca AS DOUBLE) AS current_amount,
       CASE WHEN p.branch_id IS NULL THEN 'new'
            WHEN c.branch_id IS NULL THEN 'closed'
            WHEN p.pt IS NOT DISTINCT FROM c.ct
                 AND round(CAST(p.pa AS DECIMAL(38,6)), 2) IS NOT DISTINCT FROM c.ca
            THEN 'unchanged' ELSE 'changed' END AS status
FROM p FULL JOIN c ON p.branch_id = c.branch_id
"""


def orphan_accounts(accounts: DataFrame, customers: DataFrame,
                    branches: DataFrame) -> DataFrame:
    """Account rows whose holder or home branch is missing, each repeat separately."""
    cust = customers.select("customer_id").distinct().withColumn("_has_customer", F.lit(True))
    br = branches.select("branch_id").distinct().withColumn("_has_branch", F.lit(True))
    acc = accounts.select("account_id", "customer_id", "branch_id")
    j = split_hot_join(acc, cust, "customer_id", "left")
    j = split_hot_join(j, br, "branch_id", "left", keys_from=acc)
    missing_c = F.col("_has_customer").isNull()
    missing_b = F.col("_has_branch").isNull()
    return (j.where(missing_c | missing_b)
            .select("account_id", "customer_id", "branch_id",
                    missing_c.alias("missing_customer"), missing_b.alias("missing_branch")))


ORPHAN_ACCOUNTS_SQL = """
SELECT a.account_id, a.customer_id, a.branch_id,
       c.customer_id IS NULL AS missing_customer, b.branch_id IS NULL AS missing_branch
FROM acct_master a
LEFT JOIN (SELECT DISTINCT customer_id FROM cust_master) c ON a.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT branch_id FROM branch_master) b ON a.branch_id = b.branch_id
WHERE c.customer_id IS NULL OR b.branch_id IS NULL
"""
