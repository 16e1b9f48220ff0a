"""Branch totals restated with each ledger entry counted once.

Deliveries repeat ledger rows, correct them under the same id, and repeat
accounts under other branches.  The published totals count every combination.
Here an entry (a transaction id) counts once if all of its rows agree and reach
one branch; otherwise it is disputed, counted apart and listed for review.

Nearly all ids have a single row.  One aggregation over the ledger tells them
apart; only the rows of repeated ids are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.plans.reports import branch_totals
from regulus.session import fresh_location
from regulus.sources import schemas as S

ENTRY_COLUMNS = ("transaction_id", "account_id", "amount", "transaction_type", "transaction_date")


def account_reach(accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """(account_id, branches) with the distinct known branch codes of every account that has one."""
    known = branches.select("branch_id").where(F.col("branch_id").isNotNull()).distinct()
    links = accounts.select("account_id", "branch_id").join(known, "branch_id", "left_semi")
    return links.groupBy("account_id").agg(F.collect_set("branch_id").alias("branches"))


def settle_entries(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transaction_id, account_id, amount) of the ids whose rows all agree, and the distinct rows of all others."""
    spark = ledger.sparkSession
    ids = ledger.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("account_id").alias("account_id"),
        F.min("amount").alias("amount"))
    place = fresh_location(spark, "entries")
    ids.write.parquet(place)
    ids = spark.read.schema(ids.schema).parquet(place)
    repeated = ids.where(F.col("_rows") > 1).select("transaction_id")
    versions = ledger.join(repeated, "transaction_id", "left_semi").select(*ENTRY_COLUMNS).distinct()
    place = fresh_location(spark, "versions")
    versions.write.parquet(place)
    versions = spark.read.schema(versions.schema).parquet(place)
    corrected = versions.groupBy("transaction_id").count().where(F.col("count") > 1).select("transaction_id")
    agreed = ids.join(corrected, "transaction_id", "left_anti").select("transaction_id", "account_id", "amount")
    return agreed, versions.join(corrected, "transaction_id", "left_semi")


def branch_totals_restatement(ledger: DataFrame, accounts: DataFrame,
                              branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Figures per branch code as reported, undisputed and disputed; and the review table.

    The review table holds the distinct rows of every disputed id that reaches a
    branch, with the branch codes that the row itself reaches.  Repeating a
    source row changes nothing but the reported columns.
    """
    agreed, versions = settle_entries(ledger)
    reach = account_reach(accounts, branches)
    per_account = (agreed.groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"))
                   .join(reach, "account_id"))
    single = F.size("branches") == 1
    settled = (per_account.select(F.explode("branches").alias("branch_id"), single.alias("single"), "entries", "amount")
               .groupBy("branch_id")
               .agg(F.sum(F.when(F.col("single"), F.col("entries")).otherwise(0)).alias("undisputed_transactions"),
                    F.sum(F.when(F.col("single"), F.col("amount"))).cast(S.GRAND_MONEY).alias("undisputed_amount"),
                    F.sum(F.when(~F.col("single"), F.col("entries")).otherwise(0)).alias("disputed")))
    corrected = versions.join(reach, "account_id", "left")
    corrections = (corrected.select("transaction_id", F.explode("branches").alias("branch_id")).distinct()
                   .groupBy("branch_id").agg(F.count(F.lit(1)).alias("corrected")))
    reported = (branch_totals(ledger, accounts, branches).groupBy("branch_id")
                .agg(F.sum("total_transactions").alias("reported_transactions"),
                     F.sum("total_amount").cast(S.GRAND_MONEY).alias("reported_amount")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    restated = (reported.join(settled, "branch_id", "left").join(corrections, "branch_id", "left")
                .select("branch_id", "reported_transactions", "reported_amount",
                        count("undisputed_transactions").alias("undisputed_transactions"), "undisputed_amount",
                        (count("disputed") + count("corrected")).alias("disputed_transactions")))

    reaching = corrected.where(F.col("branches").isNotNull()).select("transaction_id").distinct()
    moved = (ledger.select(*ENTRY_COLUMNS).join(reach.where(~single), "account_id")
             .join(versions.select("transaction_id"), "transaction_id", "left_anti").distinct())
    review = corrected.join(reaching, "transaction_id", "left_semi").unionByName(moved)
    return restated, review.select(*ENTRY_COLUMNS, F.array_sort("branches").alias("branches"))


BRANCH_TOTALS_RESTATEMENT_SQL = """
WITH reached AS (
  SELECT t.transaction_id, a.branch_id
  FROM txn_ledger t JOIN acct_master a ON t.account_id = a.account_id
  WHERE a.branch_id IN (SELECT branch_id FROM branch_master) GROUP BY ALL),
disputed AS (
  SELECT transaction_id FROM (SELECT DISTINCT * FROM txn_ledger) GROUP BY transaction_id HAVING count(*) > 1
  UNION SELECT transaction_id FROM reached GROUP BY transaction_id HAVING count(*) > 1),
entries AS (
  SELECT r.branch_id, r.transaction_id, d.transaction_id IS NOT NULL AS is_disputed,
         (SELECT any_value(t.amount) FROM txn_ledger t WHERE t.transaction_id = r.transaction_id) AS amount
  FROM reached r LEFT JOIN disputed d ON r.transaction_id = d.transaction_id)
SELECT e.branch_id, any_value(p.n) AS reported_transactions, any_value(p.amount) AS reported_amount,
       count(*) FILTER (NOT is_disputed) AS undisputed_transactions,
       sum(e.amount) FILTER (NOT is_disputed) AS undisputed_amount,
       count(*) FILTER (is_disputed) AS disputed_transactions
FROM entries e JOIN (
  SELECT b.branch_id, count(*) AS n, sum(t.amount) AS amount
  FROM txn_ledger t JOIN acct_master a ON t.account_id = a.account_id
  JOIN branch_master b ON a.branch_id = b.branch_id GROUP BY b.branch_id) p ON e.branch_id = p.branch_id
GROUP BY e.branch_id
"""
