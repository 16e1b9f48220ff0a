"""Restated branch totals and the review table on a few made-up rows."""

from __future__ import annotations

from regulus.plans import jobs as J
from regulus.session import fresh_namespace
from tests import fixture as FX
from tests.conftest import assert_same_bag

D = FX.D
LEDGER = [*FX.LEDGER,
          FX.LEDGER[3],                                          # an exact repeat is no dispute
          (5, 12, D("8.00"), "DEPOSIT", FX.day("2024-01-05")),   # a corrected amount
          (6, 77, D("10.00"), "DEPOSIT", FX.day("2024-01-06")),  # corrected to an unknown account
          (11, 15, D("1.00"), "FEE", None)]
ACCOUNTS = [*FX.ACCOUNTS, (15, 2, 100), (15, 2, 100)]             # a moved account
EXPECTED = {100: (3, D("74.50"), 2), 200: (1, D("40.00"), 0), 300: (0, None, 1), 400: (1, None, 0), 500: (0, None, 1)}


def restated(spark, **rows):
    ns = fresh_namespace(spark, "restated")
    totals = J.publish_restatement(spark, FX.sources(spark, **rows), f"{ns}.totals", f"{ns}.disputed")
    return {r["branch_id"]: tuple(r)[1:] for r in totals.collect()}, spark.table(f"{ns}.disputed")


def test_entries_count_once_and_disputes_stand_apart(spark):
    totals, review = restated(spark, ledger=LEDGER, accounts=ACCOUNTS)
    assert {b: r[2:] for b, r in totals.items()} == EXPECTED
    assert totals[100][:2] == (6, D("86.50")) and totals[200][:2] == (2, D("80.00"))
    assert_same_bag(review.select("transaction_id", "account_id", "amount", "branches"), [
        (5, 12, D("7.25"), [300]), (5, 12, D("8.00"), [300]), (6, 13, D("10.00"), [100]), (6, 77, D("10.00"), None),
        (11, 15, D("1.00"), [100, 500])])


def test_repeated_rows_change_only_the_reported_figures(spark):
    totals, _ = restated(spark, ledger=LEDGER + LEDGER[:7], accounts=ACCOUNTS * 2, branches=FX.BRANCHES + [(100, "Old North"), (300, "East")])
    assert {b: r[2:] for b, r in totals.items()} == EXPECTED
