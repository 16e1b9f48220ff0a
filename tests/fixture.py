"""The hand-sized banking fixture: a few rows per table, one per edge case.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from regulus.sources import schemas as S
from regulus.sources.readers import Sources

D = Decimal


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


CUSTOMERS = [(1, "Ada"), (2, "Ben"), (3, "Cy")]

ACCOUNTS = [
    (10, 1, 100),   # ordinary
    (11, 1, 200),   # inactive branch
    (12, 2, 300),   # branch without details
    (13, 99, 100),  # unknown customer
    (14, 2, 999),   # unknown branch
    (15, 2, 500),   # no transactions
    (16, 2, 400),   # only a NULL amount
]

LEDGER = [
    (1, 10, D("100.00"), "DEPOSIT", day("2024-01-01")),
    (2, 10, D("-25.50"), "REVERSAL", day("2024-01-02")),
    (3, 10, None, "FEE", day("2024-01-03")),
    (4, 11, D("40.00"), "WITHDRAWAL", day("2024-01-04")),
    (5, 12, D("7.25"), "DEPOSIT", day("2024-01-05")),
    (6, 13, D("10.00"), "DEPOSIT", day("2024-01-06")),
    (7, 14, D("5.00"), "DEPOSIT", day("2024-01-07")),
    (8, 77, D("1.00"), "DEPOSIT", day("2024-01-08")),
    (9, None, D("2.00"), "DEPOSIT", day("2024-01-09")),
    (10, 16, None, "FEE", day("2024-01-10")),
]

BRANCHES = [(100, "North"), (200, "South"), (300, "East"), (400, "West"), (500, "Idle")]

DETAILS = [
    (100, "Upland", "Dee", day("2023-06-01"), "Y"),
    (200, "Coast", "Eli", day("2023-07-01"), "N"),
    (400, "Plain", "Flo", day("2023-08-01"), "y"),
    (500, "Valley", "Gus", day("2023-09-01"), "Y"),
    (600, "Island", "Hal", day("2023-10-01"), "Y"),
]


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, S.SOURCE_MODELS[table])


def sources(spark: SparkSession, customers=None, accounts=None, ledger=None, branches=None,
            details=None) -> Sources:
    return Sources(
        ledger=frame(spark, S.LEDGER, LEDGER if ledger is None else ledger),
        accounts=frame(spark, S.ACCOUNTS, ACCOUNTS if accounts is None else accounts),
        customers=frame(spark, S.CUSTOMERS, CUSTOMERS if customers is None else customers),
        branches=frame(spark, S.BRANCHES, BRANCHES if branches is None else branches),
        details=frame(spark, S.DETAILS, DETAILS if details is None else details),
    )
