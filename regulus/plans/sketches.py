"""Monthly summaries per branch that answer questions about any span of months.

Distinct accounts and typical amounts don't add up over months, so the plain
answer reads the ledger again for every span asked for.  A sketch does add up:
each branch and month keeps one for its accounts and one for its amounts, of a
size that doesn't depend on the number of entries, and merging twelve of them
describes a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulus.operators.skew import dealt_by, split_hot_join

# Sizes of the sketches (the base-2 logarithm of the registers, and the items of
# a level).  Distinct accounts then have a standard error of 0.8%, and amounts
# lie within 0.3% of the wanted rank.
ACCOUNT_SKETCH = 14
AMOUNT_SKETCH = 2000


def monthly_branch_sketches(ledger: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """One summary per branch and booking month: entries, amounts, and both sketches."""
    named = (branches.where(F.col("branch_id").isNotNull()).groupBy("branch_id", "branch_name")
             .agg(F.count(F.lit(1)).alias("copies")))
    held = accounts.join(named.select("branch_id").distinct(), "branch_id", "left_semi").select("account_id", "branch_id")
    entries = ledger.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id", "account_id", "amount", F.trunc("transaction_date", "month").alias("month"))
    monthly = (split_hot_join(entries, held, "account_id").groupBy("branch_id", "month")
               .agg(F.count(F.lit(1)).alias("entries"), F.count("amount").alias("amounts"),
                    F.hll_sketch_agg("account_id", ACCOUNT_SKETCH).alias("account_sketch"),
                    F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_SKETCH).alias("amount_sketch")))
    return monthly.join(named, "branch_id").select(
        "branch_id", "branch_name", "month", (F.col("entries") * F.col("copies")).alias("entries"),
        "amounts", "account_sketch", "amount_sketch")


def _merged(summaries: DataFrame, *keys: str, where: Column | None = None) -> DataFrame:
    quantile = lambda q: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_sketch", F.lit(q)))
    return (summaries.groupBy("branch_id", "branch_name", *keys)
            .agg(F.sum("entries").alias("total_transactions"), F.sum("amounts").alias("amounts"),
                 F.hll_union_agg("account_sketch").alias("account_sketch"),
                 F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("amount_sketch"))).alias("amount_sketch"),
                 (F.lit(True) if where is None else where).alias("wanted"))
            .where("wanted").select("branch_id", "branch_name", *keys, "total_transactions",
                    F.hll_sketch_estimate("account_sketch").cast("double").alias("approx_accounts"),
                    quantile(0.5).alias("median_amount"), quantile(0.99).alias("p99_amount")))


def branch_activity_between(summaries: DataFrame, first: Column | str, last: Column | str) -> DataFrame:
    """Entries, distinct accounts, median and 99th percentile per branch from month ``first`` to month ``last``."""
    month = lambda m: F.trunc(F.lit(m).cast("date"), "month")
    return _merged(summaries.where(F.col("month").between(month(first), month(last))))


def rolling_branch_activity(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The same figures over the ``months`` calendar months that end with each stored month.

    A summary counts in several months. It moves once, to the task of its branch, and is
    repeated there; months without a summary of their own are left out.
    """
    by_branch = dealt_by(summaries, "branch_id", "branch_name")
    spread = by_branch.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later"))
    own = F.count_if(F.col("later") == 0)
    return _merged(spread.withColumn("month", F.expr("add_months(month, later)")), "month", where=own > 0)
