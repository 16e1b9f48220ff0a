"""The customer transaction extract kept complete while its three sources arrive in pieces.

Ledger, account and customer rows come in deliveries of their own, in any order,
so a ledger entry may arrive long before its account or customer.  Every delivery
is stored with its table.  Its rows are then joined with what is stored of the two
other tables, and just the new extract rows are added.  A combination of an entry,
an account row and a customer row thus appears with the last of the three to
arrive, once, and what was in the extract before is never rewritten.

A late account or customer needs old ledger entries.  The stored ledger is sorted
by account within each delivery, so Parquet skips what lies outside the range of
accounts concerned; no entry is shuffled while the new rows are few.

All steps are recorded by delivery.  A repeated delivery changes nothing, and one
that was cut off is finished from its stored rows before the next is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.plans import reports as R
from regulus.sources import schemas as S
from regulus.sources.publish import append_batch, loaded_batches, table_exists

EXTRACT = "aml_customer_transactions"
TABLES = (S.LEDGER, S.ACCOUNTS, S.CUSTOMERS)
BATCH = "load_batch"


def _stored(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The completely stored deliveries of a source table, with their keys."""
    name = f"{database}.{table}"
    if not table_exists(spark, name):
        return spark.createDataFrame([], S.SOURCE_MODELS[table]).withColumn(BATCH, F.lit(""))
    return spark.table(name).where(F.col(BATCH).isin(sorted(loaded_batches(spark, name))))


def _joined(new: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Extract rows of ``sources``, of which table ``new`` holds one delivery and the others all rows."""
    ledger, accounts, customers = (sources[t] for t in TABLES)
    if new != S.LEDGER:  # only entries of the accounts concerned
        concerned = accounts.join(customers.select("customer_id"), "customer_id", "left_semi")
        low, high = concerned.agg(F.min("account_id"), F.max("account_id")).first()
        ledger = ledger.where(F.col("account_id").between(low, high))
    return R.aml_customer_transactions(customers, accounts, ledger)


def _finish(spark: SparkSession, database: str) -> None:
    """Add the extract rows of stored deliveries that have none yet (at most the latest one)."""
    extract = f"{database}.{EXTRACT}"
    done = loaded_batches(spark, extract)
    for table in TABLES:
        for key in sorted(loaded_batches(spark, f"{database}.{table}")):
            if f"{table}.{key}" not in done:
                sources = {t: _stored(spark, database, t) for t in TABLES}
                sources[table] = sources[table].where(F.col(BATCH) == key)
                append_batch(_joined(table, sources), extract, f"{table}.{key}")


def deliver(spark: SparkSession, database: str, table: str, key: str, rows: DataFrame) -> bool:
    """Take one delivery of a source table into the extract; returns False if it was taken before.

    ``key`` names the delivery among those of its table.  Deliveries of one
    database are taken one after the other.
    """
    if table not in TABLES:
        raise ValueError(f"the extract is built from {', '.join(TABLES)}, not {table}")
    _finish(spark, database)
    name = f"{database}.{table}"
    if key in loaded_batches(spark, name):
        return False
    rows = S.as_source(rows, table)
    append_batch(rows.sortWithinPartitions("account_id") if table == S.LEDGER else rows, name, key)
    _finish(spark, database)
    return True


def delivered_extract(spark: SparkSession, database: str) -> DataFrame:
    """The extract over everything delivered so far."""
    return spark.table(f"{database}.{EXTRACT}").select(*S.EXTRACT_COLUMNS)
