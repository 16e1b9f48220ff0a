"""The approximate reports checked against brute-force exact answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from regulus.plans import catalog as Q
from regulus.plans.sketches import branch_activity_between, monthly_branch_sketches, rolling_branch_activity
from regulus.sources.readers import read_sources
from tests.conftest import duck_rows, scale_dir

JOINED_AMOUNTS = """
SELECT b.branch_id, b.branch_name, t.amount, t.account_id
FROM txn_ledger t JOIN acct_master a ON t.account_id = a.account_id
JOIN branch_master b ON a.branch_id = b.branch_id
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    folder = scale_dir(scale)
    groups: dict = {}
    for bid, name, amount, _ in duck_rows(JOINED_AMOUNTS, folder):
        if amount is not None:
            groups.setdefault((bid, name), []).append(float(amount))
    out = {(r[0], r[1]): (r[2], r[3]) for r in Q.approx_branch_amount_quantiles(spark, folder)
           .collect()}
    assert set(out) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, got in zip((0.5, 0.99), out[key]):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert positions, (key, q, got)
            assert min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9, (key, q)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_accounts_within_five_percent(spark, scale):
    folder = scale_dir(scale)
    exact: dict = {}
    counts: dict = {}
    for bid, name, _, account in duck_rows(JOINED_AMOUNTS, folder):
        exact.setdefault((bid, name), set()).add(account)
        counts[(bid, name)] = counts.get((bid, name), 0) + 1
    out = {(r[0], r[1]): (r[2], r[3]) for r in Q.approx_branch_distinct_accounts(spark, folder)
           .collect()}
    assert set(out) == set(exact)
    for key, accounts in exact.items():
        approx, total = out[key]
        assert abs(approx - len(accounts)) <= 0.05 * len(accounts)
        assert total == counts[key]


def month_after(month: dt.date, months: int) -> dt.date:
    at = month.year * 12 + month.month - 1 + months
    return dt.date(at // 12, at % 12 + 1, 1)


def check_span(row, entries) -> None:
    """Exact count, distinct accounts within 5%, amounts within 1% of their ranks."""
    total, accounts, median, high = row
    distinct = len({account for _, account in entries})
    assert total == len(entries) and abs(accounts - distinct) <= 0.05 * distinct
    amounts = sorted(float(a) for a, _ in entries if a is not None)
    for q, got in ((0.5, median), (0.99, high)):
        places = [i + 1 for i, a in enumerate(amounts) if a == got]
        assert not amounts and got is None or min(
            abs(p - math.ceil(q * len(amounts))) for p in places) <= 0.01 * len(amounts)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_sketches_answer_any_span(spark, scale):
    folder = scale_dir(scale)
    s = read_sources(spark, folder)
    summaries = monthly_branch_sketches(s.ledger, s.accounts, s.branches).persist()
    dated = JOINED_AMOUNTS.replace("t.account_id\n", "t.account_id, t.transaction_date\n")
    entries: dict = {}
    for branch, name, amount, account, date in duck_rows(dated, folder):
        if date is not None:
            entries.setdefault((branch, name), {}).setdefault(date.replace(day=1), []).append((amount, account))
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in rolling_branch_activity(summaries).collect()}
    assert set(got) == {(*branch, month) for branch, months in entries.items() for month in months}
    for (branch, name, month), row in got.items():
        months = entries[branch, name]
        check_span(row, [e for m, rows in months.items() if month_after(month, -12) < m <= month for e in rows])
    for row in branch_activity_between(summaries, "2023-05-01", "2024-09-01").collect():
        months = entries[row[0], row[1]]
        check_span(tuple(row)[2:], [e for m, rows in months.items() if dt.date(2023, 5, 1) <= m <= dt.date(2024, 9, 1) for e in rows])
    summaries.unpersist()


def test_rolling_figures_move_each_summary_once(spark, small_dir):
    from regulus.plans import sketches
    s = read_sources(spark, small_dir)
    stored = sketches.monthly_branch_sketches(s.ledger, s.accounts, s.branches).localCheckpoint()
    plan = sketches.rolling_branch_activity(stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
