"""Draw the ledger entries that auditors test at each branch.

A branch's entries lie end to end, each as long as its absolute amount, and
evenly spaced points pick the entries they fall on: larger amounts more surely,
and the same ones on every run.

An entry's place needs the sum of all amounts before it, and one branch may hold
a third of the ledger.  So ids are cut into slices of about equally many entries.
Sums per slice, combined per account first, show which slices hold a point: at
most one per point and branch.  Only their entries are joined and sorted.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulus.plans.reports import account_branches, branch_transaction_detail

SLICES = 1024
POINTS = 25

ENTRY_ORDER = ("transaction_id", "account_id", "amount", "transaction_type", "transaction_date")


def _cents() -> Column:
    return (F.coalesce(F.abs("amount"), F.lit(0)) * 100).cast("decimal(20,0)")


def _points_up_to(end: str, points: int) -> Column:
    """How many points lie in the first ``end`` cents of ``total``; NULL where there are none to lie in."""
    return F.expr(f"({2 * points} * {end} + total) div nullif(2 * total, 0)")


def draw_audit_sample(ledger: DataFrame, accounts: DataFrame, branches: DataFrame, points: int = POINTS) -> DataFrame:
    """The entries that cover a point, with the number of points each covers (``selections``).

    A missing amount has length zero, so it is never drawn; a branch without any
    amount gives no rows.  Equal entries are drawn separately.
    """
    bounds = ledger.approxQuantile("transaction_id", [i / SLICES for i in range(1, SLICES)], 0.1 / SLICES)
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    place = F.coalesce(F.col("transaction_id").cast("double"), F.lit(-2.0 ** 63))

    def sliced(df: DataFrame) -> DataFrame:
        if len(splits) < 3:  # an empty ledger
            return df.withColumn("slice", F.lit(0.0))
        return Bucketizer(splits=splits, inputCol="place", outputCol="slice").transform(df.withColumn("place", place)).drop("place")

    per_account = sliced(ledger).groupBy("account_id", "slice").agg(F.sum(_cents()).alias("cents"))
    links = account_branches(accounts, branches).select("account_id", "branch_id", "branch_name")
    per_slice = per_account.join(links, "account_id").groupBy("branch_id", "branch_name", "slice").agg(F.sum("cents").alias("cents"))
    branch = Window.partitionBy("branch_id", "branch_name")
    so_far = branch.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda column, window: F.sum(column).over(window).cast("decimal(34,0)")
    chosen = (per_slice.withColumn("total", total("cents", branch)).withColumn("upto", total("cents", so_far))
              .withColumn("before", (F.col("upto") - F.col("cents")).cast("decimal(34,0)"))
              .where(_points_up_to("upto", points) > _points_up_to("before", points))
              .select(F.col("branch_id").alias("at_branch"), F.col("branch_name").alias("at_name"), F.col("slice").alias("at_slice"), "total", "before"))

    entries = sliced(branch_transaction_detail(ledger, accounts, branches))
    entries = entries.join(chosen, (F.col("branch_id") == F.col("at_branch")) & F.col("branch_name").eqNullSafe(F.col("at_name"))
                           & (F.col("slice") == F.col("at_slice")))
    in_slice = (Window.partitionBy("branch_id", "branch_name", "slice").orderBy(*ENTRY_ORDER)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (entries.withColumn("finish", (F.col("before") + F.sum(_cents()).over(in_slice)).cast("decimal(34,0)"))
              .withColumn("start", (F.col("finish") - _cents()).cast("decimal(34,0)")))
    drawn = placed.withColumn("selections", (_points_up_to("finish", points) - _points_up_to("start", points)).cast("int"))
    return drawn.where("selections > 0").select(
        "branch_id", "branch_name", "account_id", "transaction_id", "amount", "transaction_type", "transaction_date", "selections")


BRANCH_AUDIT_SAMPLE_SQL = """
WITH entries AS (
  SELECT b.branch_id, b.branch_name, t.account_id, t.transaction_id, t.amount, t.transaction_type,
         t.transaction_date, CAST(coalesce(abs(t.amount), 0) * 100 AS HUGEINT) AS cents
  FROM txn_ledger t
  JOIN acct_master a ON t.account_id = a.account_id
  JOIN branch_master b ON a.branch_id = b.branch_id),
placed AS (
  SELECT *, CAST(sum(cents) OVER (PARTITION BY branch_id, branch_name) AS HUGEINT) AS total,
         CAST(sum(cents) OVER (PARTITION BY branch_id, branch_name
           ORDER BY transaction_id NULLS FIRST, account_id NULLS FIRST, amount NULLS FIRST,
                    transaction_type NULLS FIRST, transaction_date NULLS FIRST
           ROWS UNBOUNDED PRECEDING) AS HUGEINT) AS finish
  FROM entries),
drawn AS (
  SELECT *, (50 * finish + total) // (2 * total) - (50 * (finish - cents) + total) // (2 * total) AS selections
  FROM placed WHERE total > 0)
SELECT branch_id, branch_name, account_id, transaction_id, amount, transaction_type, transaction_date,
       CAST(selections AS INT) AS selections
FROM drawn WHERE selections > 0
"""
