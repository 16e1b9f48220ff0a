"""Property tests on random tiny tables (all rows made up), against brute-force versions.

The tables mix NULL keys, dangling keys, repeated account rows, branch codes
under two names, a hot account and NULL amounts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regulus.operators.skew import split_hot_join
from regulus.plans import checks as C
from regulus.plans import reports as R
from tests import fixture as FX

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2,
                                           allow_nan=False, allow_infinity=False))
names = st.one_of(st.none(), st.sampled_from(["A", "B", "a", "B "]))

tables = st.fixed_dictionaries({
    "ledger": st.lists(st.tuples(st.integers(1, 40), st.one_of(keys, st.just(1)), amounts,
                                 st.sampled_from(["DEPOSIT", "fee", None])), max_size=40),
    "accounts": st.lists(st.tuples(st.integers(1, 6), keys, keys), max_size=10),
    "customers": st.lists(st.tuples(st.integers(1, 6), names), max_size=6,
                          unique_by=lambda r: r[0]),
    "branches": st.lists(st.tuples(st.integers(1, 6), names), max_size=8),
})


def build(spark, t):
    ledger = [(tid, acc, amt, typ, FX.day("2024-01-01")) for tid, acc, amt, typ in t["ledger"]]
    return FX.sources(spark, customers=t["customers"], accounts=t["accounts"], ledger=ledger,
                      branches=t["branches"], details=[])


def brute_extract(t):
    out = Counter()
    for tid, acc, amt, typ in t["ledger"]:
        for a_id, cust, _ in t["accounts"]:
            if acc is not None and a_id == acc:
                for c_id, name in t["customers"]:
                    if cust is not None and c_id == cust:
                        out[(c_id, name, a_id, tid, amt, typ, FX.day("2024-01-01"))] += 1
    return out


def brute_totals(t):
    count, money = defaultdict(int), {}
    for _, acc, amt, _ in t["ledger"]:
        for a_id, _, branch in t["accounts"]:
            if acc is not None and a_id == acc and branch is not None:
                for b_id, name in t["branches"]:
                    if b_id == branch:
                        key = (b_id, name)
                        count[key] += 1
                        money.setdefault(key, None)
                        if amt is not None:
                            money[key] = (money[key] or Decimal(0)) + amt
    return Counter({(k[0], k[1], count[k], money[k]): 1 for k in count})


@SETTINGS
@given(t=tables)
def test_reports_equal_brute_force(spark, t):
    s = build(spark, t)
    extract = R.aml_customer_transactions(s.customers, s.accounts, s.ledger)
    assert Counter(tuple(r) for r in extract.collect()) == brute_extract(t)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    assert Counter(tuple(r) for r in totals.collect()) == brute_totals(t)


@SETTINGS
@given(t=tables, parts=st.integers(1, 5))
def test_partitioning_does_not_change_totals(spark, t, parts):
    s = build(spark, t)
    base = Counter(tuple(r) for r in R.branch_totals(s.ledger, s.accounts, s.branches).collect())
    moved = R.branch_totals(s.ledger.repartition(parts), s.accounts.repartition(parts),
                            s.branches)
    assert Counter(tuple(r) for r in moved.collect()) == base


@SETTINGS
@given(t=tables)
def test_reconciliation_buckets_add_up(spark, t):
    s = build(spark, t)
    b = {(r["report"], r["bucket"]): (r["row_count"], r["amount"] or Decimal(0))
         for r in C.reconcile(s.ledger, s.accounts, s.customers, s.branches).collect()}
    for report, drop in (("aml_customer_transactions", "no_customer"),
                         ("branch_summary_report", "no_branch")):
        parts = [b[(report, k)] for k in ("no_account", drop, "matched")]
        assert sum(p[0] for p in parts) == b[(report, "source")][0]
        assert sum(p[1] for p in parts) == b[(report, "source")][1]
    extract = brute_extract(t)
    assert b[("aml_customer_transactions", "reported")][0] == sum(extract.values())
    assert b[("aml_customer_transactions", "reported")][1] == sum(
        (k[4] or Decimal(0)) * n for k, n in extract.items())


@SETTINGS
@given(t=tables)
def test_summary_keeps_totals_when_details_are_unique(spark, t):
    s = build(spark, t)
    details = [(b, f"R{b}", "M", FX.day("2020-01-01"), "Y" if b % 2 else "N")
               for b in sorted({b for b, _ in t["branches"]})]
    d = FX.frame(spark, "branch_ops_details", details)
    totals = R.branch_totals(s.ledger, s.accounts, s.branches)
    summary = R.enrich(totals, d)
    first_four = Counter(tuple(r)[:4] for r in summary.collect())
    assert first_four == Counter(tuple(r) for r in totals.collect())
    assert C.compatibility_diff(totals, summary).count() == 0


@SETTINGS
@given(t=tables)
def test_hot_split_equals_plain_join(spark, t):
    s = build(spark, t)
    plain = Counter(tuple(r) for r in s.ledger.join(s.accounts, "account_id", "left").collect())
    split = split_hot_join(s.ledger, s.accounts, "account_id", "left")
    assert Counter(tuple(r) for r in split.collect()) == plain
