"""Both published reports kept up to date from what changed in the five sources overnight.

A night's changes to a source are its rows with a column ``copies``: 1 for a row
that came, -1 for one that went.  A replaced row goes with its old values and
comes with its new ones.  Changes are stored as they are, so a source is the sum
of its changes, and a join of changes multiplies their ``copies``.  That gives
each report's own changes without computing it again:

* Extract: links of accounts and customers are kept as changes too.  New ledger
  changes meet all links; changed links meet the earlier ledger, of which only the range of accounts concerned is
  read and hardly any entry of another account is shuffled.  The published table
  is a view that leaves out what went again.  Only rows with a counterpart are
  counted against each other, so reading it is a scan as long as few rows went.
* Branch summary: changes are added up per branch code, a few rows a night.  The
  sums over all nights meet the current branches and details, which are small.

A night is taken once.  One that was cut off is finished by delivering it again,
and until then no other night is taken, since each builds on those before it.  A
row that goes before it came is owed, and cancels the next equal one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regulus.operators.bags import bag_difference
from regulus.operators.skew import grouped_in_parts, split_hot_join
from regulus.plans import reports as R
from regulus.sources import schemas as S
from regulus.sources.publish import append_batch, loaded_batches, publish_table, table_exists

EXTRACT, SUMMARY = "aml_customer_transactions", "branch_summary_report"
NIGHTS, BRANCH_CHANGES, LINKS = "nights", "branch_code_changes", "account_links"
COPIES, BATCH = "copies", "load_batch"
#: Bits that tell which accounts changed; sent to all tasks, 64 a row.
MARKS = 1 << 26

# What is left of signed rows: those that nothing was taken from, and the balance of the others.
SETTLED_SQL = """
WITH signed AS (SELECT {columns}, copies, xxhash64({columns}) AS row_hash FROM {rows}),
gone AS (SELECT DISTINCT row_hash FROM signed WHERE copies < 0),
settled AS (
  SELECT {columns}, CAST(copies AS BIGINT) AS copies FROM signed LEFT ANTI JOIN gone USING (row_hash)
  UNION ALL
  SELECT {columns}, sum(copies) AS copies FROM signed LEFT SEMI JOIN gone USING (row_hash) GROUP BY {columns})
SELECT {columns} FROM settled LATERAL VIEW explode(array_repeat(0, CAST(copies AS INT))) AS one_copy
"""


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn one state of a source into another, for sources that only deliver whole tables."""
    changed = bag_difference(before, after, before.columns)
    return changed.select(*before.columns, F.when(F.col("change") == "lost", -1).otherwise(1).alias(COPIES))


def _changes_table(database: str, table: str) -> str:
    return f"{database}.{table}_changes"


def _of_nights(nights: Iterable[str]) -> str:
    return f"{BATCH} IN ({', '.join(repr(n) for n in sorted(nights))})" if nights else "false"


def _changes(spark: SparkSession, database: str, table: str, nights: Iterable[str]) -> DataFrame:
    """All stored changes of a source in these nights."""
    name = _changes_table(database, table)
    if not table_exists(spark, name):
        model = T.StructType([*S.SOURCE_MODELS[table].fields, T.StructField(COPIES, T.IntegerType())])
        return spark.createDataFrame([], model)
    return spark.table(name).where(_of_nights(nights)).drop(BATCH)


def _settled_sql(name: str, nights: Iterable[str], columns: Iterable[str]) -> str:
    return SETTLED_SQL.format(columns=", ".join(columns), rows=f"{name} WHERE {_of_nights(nights)}")


def _current(spark: SparkSession, database: str, table: str, nights: Iterable[str]) -> DataFrame:
    """The rows of a source after these nights."""
    name = _changes_table(database, table)
    if not table_exists(spark, name):
        return spark.createDataFrame([], S.SOURCE_MODELS[table])
    return spark.sql(_settled_sql(name, nights, S.SOURCE_MODELS[table].names))


def _joined(many: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Signed rows joined: the copies of a pair are the product of both sides' copies."""
    pairs = split_hot_join(many, few.withColumnRenamed(COPIES, "times"), key)
    return pairs.withColumn(COPIES, F.col(COPIES) * F.col("times")).drop("times")


def _balanced(rows: DataFrame) -> DataFrame:
    """Equal signed rows as one, without those that cancel out."""
    columns = [c for c in rows.columns if c != COPIES]
    return rows.groupBy(*columns).agg(F.sum(COPIES).cast("int").alias(COPIES)).where(F.col(COPIES) != 0)


def _entries_of(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ledger entries of these accounts, and a few of others, which a join with the accounts drops.

    Each account sets one of ``MARKS`` bits.  Entries without theirs are left out
    where they are read, and the bits stay small however many accounts there are.
    """
    low, high = accounts.agg(F.min("account_id"), F.max("account_id")).first()
    if low is None:
        return ledger.limit(0)
    mark = F.pmod(F.xxhash64("account_id"), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), (mark % 64).cast("int"))
    marks = accounts.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (ledger.where(F.col("account_id").between(low, high)).join(F.broadcast(marks), word == F.col("_word"))
            .where(F.col("_bits").bitwiseAND(bit) != 0).select(*ledger.columns))


def _link_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Signed links of accounts and customers that the changes ``new`` add to the state ``old``."""
    accounts, new_accounts = (s[S.ACCOUNTS].select("account_id", "customer_id", COPIES) for s in (old, new))
    customers, new_customers = (s[S.CUSTOMERS].select("customer_id", "name", COPIES) for s in (old, new))
    return _balanced(_joined(new_accounts, customers, "customer_id")
                     .unionByName(_joined(accounts.unionByName(new_accounts), new_customers, "customer_id")))


def _links(spark: SparkSession, database: str, nights: set[str], sources: Mapping[str, DataFrame]) -> DataFrame:
    """The signed links after these nights; joined anew if some were taken before links were kept."""
    name = _changes_table(database, LINKS)
    if nights <= loaded_batches(spark, name):
        return spark.table(name).where(_of_nights(nights)).drop(BATCH)
    return _joined(sources[S.ACCOUNTS].select("account_id", "customer_id", COPIES), sources[S.CUSTOMERS].select("customer_id", "name", COPIES), "customer_id")


def _extract_changes(old: DataFrame, new: DataFrame, links: DataFrame, changed: DataFrame) -> DataFrame:
    """Signed extract rows that ``new`` ledger entries and ``changed`` links add to the ``old`` entries and ``links``."""
    rows = (_joined(new, links.unionByName(changed), "account_id")
            .unionByName(_joined(_entries_of(old, changed), changed, "account_id")))
    return rows.select(*S.EXTRACT_COLUMNS, COPIES)


def _branch_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """What the changes ``new`` add to the entries, amounts and non-null amounts of each branch code."""
    accounts, moved = (s[S.ACCOUNTS].where("branch_id IS NOT NULL").select("account_id", "branch_id", COPIES) for s in (old, new))

    def per_account(ledger: DataFrame) -> DataFrame:
        return ledger.where("account_id IS NOT NULL").groupBy("account_id").agg(
            F.sum(COPIES).alias("entries"), F.sum(F.col("amount") * F.col(COPIES)).alias("amount_sum"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col(COPIES))).alias("amounts"))

    earlier = _entries_of(old[S.LEDGER], moved)
    pairs = (per_account(new[S.LEDGER]).join(accounts.unionByName(moved), "account_id")
             .unionByName(per_account(earlier).join(moved, "account_id")))
    return pairs.groupBy("branch_id").agg(*(
        F.sum(F.col(c) * F.col(COPIES)).cast(kind).alias(c)
        for c, kind in (("entries", "bigint"), ("amount_sum", S.GRAND_MONEY), ("amounts", "bigint"))))


def _summary(spark: SparkSession, database: str, nights: Iterable[str]) -> DataFrame:
    """The branch summary after these nights, from the sums per branch code."""
    codes = (spark.table(f"{database}.{BRANCH_CHANGES}").where(_of_nights(nights)).groupBy("branch_id")
             .agg(*(F.sum(c).alias(c) for c in ("entries", "amount_sum", "amounts"))).where("entries > 0"))
    totals = (codes.join(_current(spark, database, S.BRANCHES, nights), "branch_id").groupBy("branch_id", "branch_name")
              .agg(F.sum("entries").alias("total_transactions"),
                   F.sum(F.when(F.col("amounts") > 0, F.col("amount_sum"))).cast(S.TOTAL_MONEY).alias("total_amount")))
    return R.enrich(totals, _current(spark, database, S.DETAILS, nights)).select(*S.SUMMARY_COLUMNS)


def apply_night(spark: SparkSession, database: str, night: str, changes: Mapping[str, DataFrame]) -> bool:
    """Bring both reports in ``database`` up to date; returns False if the night was taken before.

    ``changes`` maps source tables to their changes; tables without any may be
    left out.  The first night usually brings the whole tables.
    """
    if not re.fullmatch(r"[\w.-]+", night):
        raise ValueError(f"a night's name consists of letters, digits, dots and dashes: {night!r}")
    if unknown := set(changes) - set(S.JOB_SOURCES):
        raise ValueError(f"the reports don't read {', '.join(sorted(unknown))}")
    done = loaded_batches(spark, f"{database}.{NIGHTS}")
    if night in done:
        return False
    begun = set().union(*(loaded_batches(spark, _changes_table(database, t)) for t in S.JOB_SOURCES))
    if cut_off := begun - done - {night}:
        raise ValueError(f"deliver night {min(cut_off)} again first: it was cut off")

    for table, rows in changes.items():
        model = T.StructType([*S.SOURCE_MODELS[table].fields, T.StructField(COPIES, T.IntegerType())])
        rows = S.conform(rows, model)
        with grouped_in_parts(rows):  # so that a part is sorted in memory
            append_batch(rows.sortWithinPartitions("account_id") if table == S.LEDGER else rows, _changes_table(database, table), night)
    old, new = ({t: _changes(spark, database, t, nights) for t in S.JOB_SOURCES} for nights in (done, {night}))
    append_batch(_link_changes(old, new), _changes_table(database, LINKS), night)
    links, changed = _links(spark, database, done, old), _links(spark, database, {night}, new)
    append_batch(_extract_changes(old[S.LEDGER], new[S.LEDGER], links, changed), _changes_table(database, EXTRACT), night)
    append_batch(_branch_changes(old, new), f"{database}.{BRANCH_CHANGES}", night)

    nights = done | {night}
    publish_table(_summary(spark, database, nights), f"{database}.{SUMMARY}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{EXTRACT} AS "
              + _settled_sql(_changes_table(database, EXTRACT), nights, S.EXTRACT_COLUMNS))
    counts = [new[t].agg(F.lit(t).alias("source"), F.count_if(F.col(COPIES) > 0).alias("came"), F.count_if(F.col(COPIES) < 0).alias("went"))
              for t in S.JOB_SOURCES]
    log = counts[0]
    for count in counts[1:]:
        log = log.unionByName(count)
    append_batch(log.coalesce(1), f"{database}.{NIGHTS}", night)
    return True
