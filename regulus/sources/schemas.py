"""Declared column models of the source tables and of the published reports.

The core banking extract enforces no key or foreign key, so every column is
nullable.  Reports project each input to its declared columns first, so an
extra column in a source (a ``region`` on the branch table, say) can neither
clash with an output column nor be picked up by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source tables as the nightly extract delivers them (lower-case names).
LEDGER = "txn_ledger"
ACCOUNTS = "acct_master"
CUSTOMERS = "cust_master"
BRANCHES = "branch_master"
DETAILS = "branch_ops_details"
PRIOR_SUMMARY = "branch_summary_prior"

MONEY = T.DecimalType(18, 2)

SOURCE_MODELS: dict[str, T.StructType] = {
    LEDGER: T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
    ]),
    ACCOUNTS: T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("branch_id", T.IntegerType()),
    ]),
    CUSTOMERS: T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    BRANCHES: T.StructType([
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("branch_name", T.StringType()),
    ]),
    # Declared as BRANCH_ID INT, REGION VARCHAR(50), MANAGER_NAME VARCHAR(100),
    # LAST_AUDIT_DATE DATE, IS_ACTIVE CHAR(1); lengths are checked by validation.
    DETAILS: T.StructType([
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("manager_name", T.StringType()),
        T.StructField("last_audit_date", T.DateType()),
        T.StructField("is_active", T.StringType()),
    ]),
    # The branch summary as published before region and audit date existed.
    PRIOR_SUMMARY: T.StructType([
        T.StructField("branch_id", T.IntegerType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]),
}

# The five tables the nightly job reads.
JOB_SOURCES = (CUSTOMERS, ACCOUNTS, LEDGER, BRANCHES, DETAILS)

# Declared lengths of the branch details text columns.
REGION_MAX_CHARS = 50
MANAGER_MAX_CHARS = 100

# Target model of the published branch summary.
SUMMARY_TARGET = T.StructType([
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("last_audit_date", T.DateType()),
])

# Column order of the customer transaction extract.
EXTRACT_COLUMNS = (
    "customer_id", "name", "account_id", "transaction_id", "amount",
    "transaction_type", "transaction_date",
)

# Column order of the branch totals before enrichment.
TOTALS_COLUMNS = ("branch_id", "branch_name", "total_transactions", "total_amount")

# Column order of the branch summary.
SUMMARY_COLUMNS = TOTALS_COLUMNS + ("region", "last_audit_date")

# Column order of the wide branch summary (manager and flag unmasked).
WIDE_SUMMARY_COLUMNS = TOTALS_COLUMNS + (
    "region", "manager_name", "last_audit_date", "is_active",
)

# Exact sums of decimal(18,2) amounts are decimal(28,2).
TOTAL_MONEY = T.DecimalType(28, 2)
GRAND_MONEY = T.DecimalType(38, 2)


def _field_map(df: DataFrame) -> dict[str, str]:
    return {f.name.lower(): f.name for f in df.schema.fields}


def conform(df: DataFrame, model: T.StructType, fill_missing: bool = False) -> DataFrame:
    """Order and cast ``df`` to ``model``.

    Column names match without regard to case.  A column of the model that
    ``df`` lacks raises, unless ``fill_missing`` is set, in which case it is
    added as a typed NULL (an older layout that predates the column).  Casts
    run under the session's ANSI setting, so a value that does not fit raises
    instead of turning into NULL.
    """
    present = _field_map(df)
    cols: list[Column] = []
    for field in model.fields:
        source = present.get(field.name.lower())
        if source is None:
            if not fill_missing:
                raise ValueError(
                    f"column {field.name!r} of the declared model is missing; "
                    f"found {sorted(present.values())}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def as_source(df: DataFrame, table: str) -> DataFrame:
    """Project a raw source to its declared columns and types."""
    return conform(df, SOURCE_MODELS[table])
